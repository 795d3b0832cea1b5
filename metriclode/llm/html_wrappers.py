"""Wrapper induction: union-free regular expressions over the tags and texts of a host's pages.

Follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). A page is itself a wrapper that matches
only that page. Aligning a wrapper with a sample resolves each mismatch by generalizing the
wrapper:

- a text mismatch turns a constant into a *slot*;
- a term present on only one side becomes *optional*;
- a term that recurs in the sample closes a *repeated group*.

The sample may be another wrapper, so a host's partial wrappers can be merged like pages. Terms are
aligned by a key that each page computes independently. As a result, term statistics do not depend
on page order, and the cost per page does not depend on the wrapper's size. All traversals are
iterative.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from metriclode.llm import distinct

TEXT = "#text"

# The gap between positions can be halved this many times before a sequence must be renumbered.
_POSITION_BITS = 256


@dataclass(eq=False, repr=False, slots=True, weakref_slot=True)
class Term:
    """An element with its ``children``, or a text node, along with its occurrence statistics.

    Attributes:
        variant: Distinguishes siblings that share a label but start differently.
        count: Number of occurrences; ``chars`` and ``link_chars`` are totals over all nested text.
        digests: Distinct-count sketch of its texts; ``pages`` is the same for its pages.
        constants: Digests of the texts that a slot contained on every one of its pages.
        settled: Cardinalities of the two sketches, set when :func:`finalize_wrapper` drops them.
        text: The raw text, for terms that belong to a page.
    """

    label: str
    variant: int = 0
    optional: bool = False
    count: int = 0
    chars: int = 0
    link_chars: int = 0
    digests: set[int] = field(default_factory=set)
    children: list[Term] = field(default_factory=list)
    text: str = ""
    pages: set[int] | None = None
    constants: set[int] | None = None
    settled: tuple[int, int] | None = None
    _sequence: _SequenceAligner | None = None

    @property
    def tag(self) -> str:
        """The tag part of the label, a space-separated tag, optional name and optional hint."""
        return self.label.partition(" ")[0]

    @property
    def variety(self) -> int:
        """The number of distinct texts seen for this term."""
        return self.settled[0] if self.settled else distinct.count(self.digests)

    @property
    def page_variety(self) -> int:
        """The number of distinct pages this term occurred on."""
        if self.settled:
            return self.settled[1]
        return distinct.count(self.pages) if self.pages else 1

    @property
    def sequence(self) -> _SequenceAligner:
        """The children, indexed for alignment."""
        self._sequence = self._sequence or _SequenceAligner(self.children)
        return self._sequence

    def repeated_groups(self) -> list[tuple[int, int]]:
        """Return the first and last child index of each repeated group."""
        return self._sequence.group_indices() if self._sequence else []

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children[::-1]

    def pattern(self) -> str:
        """Return the content's regular expression, e.g. ``(<li>#text</li>)+(<p></p>)?``."""
        patterns: dict[Term, str] = {}
        for term in reversed([*self.walk()]):
            parts = []
            for child in term.children:
                inner = patterns.pop(child)
                part = (
                    TEXT
                    if child.label == TEXT
                    else f"<{child.label}>{inner}</{child.tag}>"
                )
                parts.append(f"({part})?" if child.optional else part)
            for first, last in term.repeated_groups():
                parts[first] = "(" + parts[first]
                parts[last] += ")+"
            patterns[term] = "".join(parts)
        return patterns[self]


def dumps(wrapper: Term) -> bytes:
    """Serialize a wrapper as a compressed JSON list of terms, each with its parent's index."""
    rows, queue = [], [(wrapper, None, None)]
    for index, (term, parent, parent_pages) in enumerate(queue):
        attrs = [
            term.label,
            term.variant,
            term.optional,
            term.count,
            term.chars,
            term.link_chars,
        ]
        # Most terms occur on the same pages as their parent, so omit the sketch in that case.
        pages = (
            None
            if term.pages in (None, parent_pages)
            else distinct.get_min_hashes(term.pages)
        )
        stats = [
            distinct.get_min_hashes(term.digests),
            pages,
            sorted(term.constants or ()),
            term.settled,
        ]
        rows.append([parent, attrs, *stats, term.repeated_groups()])
        queue += [(child, index, term.pages) for child in term.children]
    return zlib.compress(json.dumps(rows).encode())


def loads(stored: bytes) -> Term:
    """Deserialize a wrapper produced by :func:`dumps`."""
    rows = json.loads(zlib.decompress(stored))
    terms = []
    for parent, attrs, digests, pages, constants, cardinalities, _ in rows:
        term = Term(*attrs, set(digests), constants=set(constants))
        if parent is not None:
            terms[parent].children.append(term)
            pages = pages or terms[parent].pages
        term.pages, term.settled = pages and set(pages), cardinalities and tuple(
            cardinalities
        )
        terms.append(term)
    for term, (*_, groups) in zip(terms, rows):
        for first, last in groups:
            term.sequence.repeat(term.children[first], term.children[last])
    return terms[0]


def finalize_wrapper(wrapper: Term) -> None:
    """Replace a finished wrapper's sketches with their counts, which suffice for extraction."""
    for term in wrapper.walk():
        term.settled, term.digests, term.pages = (
            (term.variety, term.page_variety),
            set(),
            None,
        )


def generalize(wrapper: Term, sample: Term) -> None:
    """Generalize a wrapper in place so that it also matches everything the sample matches."""
    queue = [(wrapper, sample, sample.digests)]
    sample_constants = defaultdict(set)
    for term, node, pages in queue:
        pages, is_new = node.pages or pages, term.count == 0
        term.count += node.count
        term.chars += node.chars
        term.link_chars += node.link_chars
        term.pages = term.pages or set()
        distinct.add(term.digests, node.digests)
        distinct.add(term.pages, pages)
        if term.label == TEXT:
            sample_constants[term] |= (
                node.digests if node.constants is None else node.constants
            )
        else:
            aligned = term.sequence.align(node, is_new)
            queue += [
                (matched, child, pages)
                for matched, child in zip(aligned, node.children)
            ]
    for slot, digests in sample_constants.items():
        slot.constants = digests if slot.constants is None else slot.constants & digests


def match(wrapper: Term, page: Term) -> dict[Term, Term]:
    """Map each page term to its matching wrapper term, omitting unmatched terms."""
    pairs = [(page, wrapper)]
    for node, term in pairs:
        pairs += [
            (child, matched)
            for child in node.children
            if (matched := term.sequence.find(child))
        ]
    return dict(pairs)


class _SequenceAligner:
    """Aligns samples with a wrapper's sequence of terms, generalizing it on each mismatch.

    Every term has a *position*, a sparse sort key that preserves order across insertions. Required
    terms and repeated groups are kept sorted by position, so each step is a binary search.
    """

    def __init__(self, terms: list[Term]) -> None:
        self._terms = terms
        self._by_key = {(term.label, term.variant): term for term in terms}
        self._required = [term for term in terms if not term.optional]
        self._firsts: list[Term] = []
        self._lasts: list[Term] = []
        self._number()

    def find(self, child: Term) -> Term | None:
        """Return the term that aligns with a sample's child, or ``None`` if there is none yet."""
        return self._by_key.get((child.label, child.variant))

    def align(self, sample: Term, is_new: bool) -> list[Term]:
        """Generalize the sequence to match a sample's children and return each child's term."""
        aligned, current = [], None
        for child in sample.children:
            term = self.find(child) or self._insert(child, current, is_new)
            if self._place(term) > self._place(current):
                self._make_optional(self._place(current) + 1, self._place(term) - 1)
            else:
                self.repeat(term, current)
            if child.optional:
                self._make_optional(self._place(term), self._place(term))
            aligned.append(current := term)
        self._make_optional(self._place(current) + 1, math.inf)
        for first, last in sample.repeated_groups():
            members = sorted(aligned[first : last + 1], key=self._place)
            self.repeat(members[0], members[-1], keep_required=first == last)
        return aligned

    def repeat(self, first: Term, last: Term, keep_required: bool = True) -> None:
        """Merge a range of terms and all groups that overlap it into one repeated group."""
        position = self._place
        overlapping = slice(
            bisect_left(self._lasts, position(first), key=position),
            bisect_right(self._firsts, position(last), key=position),
        )
        firsts = self._firsts[overlapping]
        lasts = self._lasts[overlapping]
        if keep_required and firsts == [first] and lasts == [last]:
            return
        start = min([first, *firsts], key=position)
        end = max([last, *lasts], key=position)
        if not keep_required or (firsts and (firsts, lasts) != ([start], [end])):
            self._make_optional(position(start), position(end))
        self._make_optional(position(start), position(first) - 1)
        self._make_optional(position(last) + 1, position(end))
        self._firsts[overlapping], self._lasts[overlapping] = [start], [end]

    def group_indices(self) -> list[tuple[int, int]]:
        """Return the first and last term index of each repeated group."""
        return [*zip(map(self._index, self._firsts), map(self._index, self._lasts))]

    def _number(self) -> None:
        """Assign evenly spaced positions. ``None`` is a sentinel that precedes the first term."""
        self._places = {
            term: i << _POSITION_BITS for i, term in enumerate([None, *self._terms])
        }
        self._place = self._places.__getitem__

    def _index(self, term: Term | None) -> int:
        return bisect_right(self._terms, self._place(term), key=self._place) - 1

    def _insert(self, child: Term, after: Term | None, is_new: bool) -> Term:
        index = self._index(after) + 1
        low = self._place(after)
        is_last = index == len(self._terms)
        high = (
            low + (2 << _POSITION_BITS) if is_last else self._place(self._terms[index])
        )
        groups_opened = bisect_right(self._firsts, low, key=self._place)
        groups_closed = bisect_right(self._lasts, low, key=self._place)
        term = Term(
            child.label,
            child.variant,
            optional=groups_opened > groups_closed or not is_new,
        )
        self._terms.insert(index, term)
        self._by_key[term.label, term.variant], self._places[term] = (
            term,
            (low + high) // 2,
        )
        if high - low < 2:
            self._number()
        if not term.optional:
            insort(self._required, term, key=self._place)
        return term

    def _make_optional(self, low: int, high: float) -> None:
        """Mark the terms at positions ``low`` to ``high``, inclusive, as optional."""
        start = bisect_left(self._required, low, key=self._place)
        while (
            start < len(self._required) and self._place(self._required[start]) <= high
        ):
            self._required.pop(start).optional = True
