"""Select the wrapper slots that contain the article and extract their text from a page."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple
from weakref import WeakKeyDictionary

from metriclode.llm.html_tokens import DOUBTFUL, FLOW_TAGS, FURNITURE, HEADER, HEADINGS
from metriclode.llm.html_wrappers import TEXT, Term, match

_MAX_LINK_SHARE = 0.8
# A slot is template text if the enclosing article has at least this many times its distinct values.
_MAX_TEMPLATE_RATIO = 3
# An individual text is template text if it appears in every article, given at least this many.
_MIN_ARTICLES_FOR_BOILERPLATE = 6
_ARTICLE_MARKUP_BONUS = 4
# A sibling with less than this fraction of the body's prose is excluded from the article.
_MIN_SECTION_SHARE = 1 / 8
_ARTICLE_TAGS = ("article", "main")
_NON_CONTAINER_TAGS = ("nav", "aside", "header", "footer")
# List items and table cells naturally repeat, so these count as template text only as a whole.
_LIST_AND_TABLE_TAGS = ("ul", "ol", "dl", "table")


def extract_article_text(page: Term, wrapper: Term) -> str:
    """Return the article's text nodes in document order, joined by single spaces."""
    return _PageAnalyzer(page, wrapper).text()


def _iter_prose_terms(terms: list[Term]) -> Iterator[Term]:
    for term in terms:
        if (term.label == TEXT or term.tag in FLOW_TAGS) and not term.label.endswith(
            FURNITURE
        ):
            yield term


def _collect_text_terms(node: Term) -> list[Term]:
    """Return the text terms under a node, skipping subtrees marked as boilerplate."""
    texts, stack = [], node.children[::-1] or [node]
    while stack:
        if (current := stack.pop()).text:
            texts.append(current)
        elif not current.label.endswith(FURNITURE):
            stack += current.children[::-1]
    return texts


def _count_variable_chars(term: Term) -> float:
    """Count non-link characters, down-weighting text that varies little across its pages."""
    return (term.chars - term.link_chars) * min(
        term.variety / term.page_variety, 1
    ) ** 2


class _SlotStats(NamedTuple):
    """Statistics of a slot's direct children over its ``count`` occurrences: the mean length of
    variable prose (``chars``), its distinct count (``variety``), and whether a headline occurred.
    """

    count: int
    chars: float
    variety: int
    has_headline: bool


# A slot can have a child term for each of thousands of pages, so cache its statistics.
_slot_stats_cache: WeakKeyDictionary[Term, _SlotStats] = WeakKeyDictionary()


def _get_slot_stats(slot: Term) -> _SlotStats:
    if (cached := _slot_stats_cache.get(slot)) and cached.count == slot.count:
        return cached
    prose_stats = [
        (round(_count_variable_chars(term)), term.variety)
        for term in _iter_prose_terms(slot.children)
    ]
    _slot_stats_cache[slot] = stats = _SlotStats(
        slot.count,
        sum(chars for chars, _ in prose_stats) / max(slot.count, 1),
        # A rotating notice makes duplicates of an article look distinct, but their prose is equal.
        min(slot.variety, max(prose_stats, default=(0, slot.variety))[1]),
        any(term.tag == "h1" for term in slot.children),
    )
    return stats


class _PageAnalyzer:
    """Classifies a page's terms using the statistics of their slots across the host's pages."""

    def __init__(self, page: Term, wrapper: Term) -> None:
        self._page = page
        self._slots = match(wrapper, page)
        self._parents = {child: node for node in page.walk() for child in node.children}
        # Ancestors (inclusive) of any h1 or main element, and of the article's headline.
        self._frames: set[Term] = set()
        self._headed: set[Term] = set()
        for node, parent in reversed(self._parents.items()):
            if node in self._frames or node.tag in ("h1", "main"):
                self._frames |= {node, parent}
                if node.tag == "h1":
                    self._note_headline(node)

    def text(self) -> str:
        body = max(self._containers(), key=lambda candidate: candidate[0])[1]
        region = self._region(body)
        slot = self._slot(body)
        variety = _get_slot_stats(slot).variety
        title_varieties = [
            self._slot(node).variety for node in region if node.tag == "h1"
        ]
        drop_constants = (
            min(variety, max(title_varieties, default=variety))
            >= _MIN_ARTICLES_FOR_BOILERPLATE
        )
        return " ".join(self._texts(region, slot.count, variety, drop_constants))

    def _slot(self, node: Term) -> Term:
        return self._slots.get(node, node)

    def _note_headline(self, node: Term | None) -> None:
        """Mark an ``h1`` and its ancestors as containing the article's headline.

        A constant ``h1`` is treated as the site name, as is one in a header unless it varies.
        """
        slot = self._slot(node)
        if slot.variety > 1 or slot.page_variety == 1:
            stop_hints = FURNITURE if slot.variety > 1 else (FURNITURE, HEADER)
            while (
                node
                and node not in self._headed
                and not node.label.endswith(stop_hints)
            ):
                self._headed.add(node)
                node = self._parents.get(node)

    def _is_furniture(self, node: Term) -> bool:
        """Return whether a node is boilerplate.

        Variable prose overrides an ambiguous hint. Any hint is overridden on a container that
        holds most of the page's text along with an ``h1`` or ``main`` element.
        """
        if not node.label.endswith((HEADER, FURNITURE, DOUBTFUL)):
            return False
        slot = self._slot(node)
        page_slot = self._slot(self._page)
        if node.label.endswith(DOUBTFUL):
            is_single = (
                slot.count <= self._slot(self._parents[node]).count
                or node.tag in FLOW_TAGS
            )
            if is_single and 2 * _count_variable_chars(slot) > slot.chars:
                return False
        has_most_text = 2 * slot.chars * page_slot.count > page_slot.chars * slot.count
        return (
            node.tag in _NON_CONTAINER_TAGS
            or not has_most_text
            or node not in self._frames
        )

    def _containers(self) -> Iterator[tuple[tuple[float, int], Term]]:
        """Yield ``(score, element)`` for each candidate article container, in document order."""
        stack = [(self._page, False, False)]
        while stack:
            node, in_article_tag, is_ambiguous = stack.pop()
            in_article_tag |= node.tag in _ARTICLE_TAGS
            is_ambiguous |= node.label.endswith(DOUBTFUL) and node not in self._frames
            prose_chars, has_headline = self._running_text(node)
            bonus = _ARTICLE_MARKUP_BONUS ** (
                in_article_tag + has_headline - is_ambiguous
            )
            yield ((prose_chars + 1) * bonus, self._own_chars(node)), node
            stack += [
                (child, in_article_tag, is_ambiguous)
                for child in reversed(node.children)
                if child.children
                and child.tag not in FLOW_TAGS
                and not self._is_furniture(child)
            ]

    def _running_text(self, node: Term) -> tuple[float, bool]:
        """Return a container's mean variable, non-link text length and whether it has a headline.

        Only direct children are considered.
        """
        slot = self._slot(node)
        _, prose_chars, _, has_headline = _get_slot_stats(slot)
        # Children with no matching slot are scored as they would be on a page without a wrapper.
        unmatched = (
            [] if slot is node else [c for c in node.children if c not in self._slots]
        )
        prose_chars += sum(map(_count_variable_chars, _iter_prose_terms(unmatched)))
        return prose_chars, has_headline or any(
            child.tag == "h1" for child in unmatched
        )

    def _own_chars(self, node: Term) -> int:
        texts = (
            text
            for child in _iter_prose_terms(node.children)
            for text in _collect_text_terms(child)
        )
        return sum(
            text.chars - text.link_chars
            for text in texts
            if not self._is_constant(text)
        )

    def _is_constant(self, text: Term) -> bool:
        slot = self._slot(text)
        is_always_present = slot.constants and text.digests <= slot.constants
        return (
            bool(is_always_present)
            and slot.page_variety >= _MIN_ARTICLES_FOR_BOILERPLATE
        )

    def _region(self, body: Term) -> list[Term]:
        """Expand the body to its enclosing ``article`` or sibling sections, plus the headline."""
        ancestors = [body]
        while ancestors[-1].tag != "article" and ancestors[-1] in self._parents:
            ancestors.append(self._parents[ancestors[-1]])
        if ancestors[-1].tag == "article" or len(ancestors) == 1:
            region = ancestors[-1].children
            current = ancestors[-1]
        else:
            region = self._parts(body, ancestors[1].children)
            current = region[0]
        while self._headed.isdisjoint(region) and (
            parent := self._parents.get(current)
        ):
            preceding = parent.children[: parent.children.index(current)]
            if headline_indices := [
                i for i, node in enumerate(preceding) if node in self._headed
            ]:
                if ancestors[-1].tag != "article":
                    return preceding[headline_indices[-1] :] + region
                titles = (
                    node
                    for node in preceding[headline_indices[-1]].walk()
                    if node.tag == "h1"
                )
                return [
                    title for title in titles if self._slot(title).variety > 1
                ] + region
            current = parent
        return region

    def _parts(self, body: Term, siblings: list[Term]) -> list[Term]:
        """Return the span of siblings similar to the body, plus named neighbors that continue it."""
        body_slot = self._slot(body)

        def is_prose(node: Term) -> bool:
            slot = self._slot(node)
            has_paragraphs = any(child.tag == "p" for child in node.children)
            return (
                has_paragraphs
                and 2 * _get_slot_stats(slot).chars * slot.count > slot.chars
            )

        def is_similar(node: Term) -> bool:
            if node.tag == body.tag == "section":
                return node.label == body.label or is_prose(node)
            return self._slot(node) is body_slot

        def is_continuation(node: Term) -> bool:
            slot = self._slot(node)
            has_hint = node.label.endswith((HEADER, FURNITURE, DOUBTFUL))
            if node.label == node.tag or has_hint or slot.count != body_slot.count:
                return False
            return (
                is_prose(node)
                and _get_slot_stats(slot).chars
                >= _MIN_SECTION_SHARE * _get_slot_stats(body_slot).chars
            )

        def continuation_length(nodes: list[Term]) -> int:
            """Count the leading nodes that extend the article, allowing boilerplate in between."""
            adjacent = takewhile(
                lambda node: is_continuation(node) or self._is_furniture(node), nodes
            )
            return max(
                (i + 1 for i, node in enumerate(adjacent) if is_continuation(node)),
                default=0,
            )

        similar_indices = [i for i, node in enumerate(siblings) if is_similar(node)]
        start = similar_indices[0]
        stop = similar_indices[-1] + 1
        if _get_slot_stats(body_slot).variety >= _MAX_TEMPLATE_RATIO:
            start = start - continuation_length(siblings[:start][::-1])
            stop = stop + continuation_length(siblings[stop:])
        return siblings[start:stop]

    def _texts(
        self, region: list[Term], num_articles: int, variety: int, drop_constants: bool
    ) -> Iterator[str]:
        """Yield the region's text, skipping boilerplate and template text.

        A recurring or linked subheading is buffered and emitted only if content follows under it.
        """

        def is_template(text: Term, in_list_or_table: bool) -> bool:
            slot = self._slot(text)
            if slot.link_chars > _MAX_LINK_SHARE * slot.chars:
                return True
            is_recurring = (
                2 * slot.count >= num_articles
                and _MAX_TEMPLATE_RATIO * slot.variety <= variety
            )
            return not in_list_or_table and (
                is_recurring or (drop_constants and self._is_constant(text))
            )

        pending_headings: list[tuple[int, Term]] = []
        stack = [(node, 0, False, False) for node in reversed(region)]
        while stack:
            node, depth, in_list_or_table, in_header = stack.pop()
            tag = node.tag
            while pending_headings and (
                pending_headings[-1][0] > depth
                or (tag in HEADINGS and pending_headings[-1][1].tag >= tag)
            ):
                pending_headings.pop()
            if (
                tag != "h1"
                and not node.label.endswith(HEADER)
                and self._is_furniture(node)
            ):
                continue
            if tag in HEADINGS or (node.text and not in_header):
                texts = _collect_text_terms(node)
                if tag == "h1" or not all(
                    is_template(text, in_list_or_table) for text in texts
                ):
                    heading_texts = [
                        text
                        for _, heading in pending_headings
                        for text in _collect_text_terms(heading)
                    ]
                    yield from (text.text for text in heading_texts + texts)
                    pending_headings.clear()
                elif tag in HEADINGS:
                    pending_headings.append((depth, node))
            elif node.label.endswith(HEADER):
                # Keep only a header's headings. They apply to the content after the header.
                stack += [
                    (child, depth, in_list_or_table, True)
                    for child in reversed(node.children)
                ]
            elif tag != "article":
                # Nested article elements are skipped because they are reader comments.
                in_list_or_table |= (
                    tag in _LIST_AND_TABLE_TAGS and self._slot(node).variety > 1
                )
                child_state = (depth + (not in_header), in_list_or_table, in_header)
                stack += [(child, *child_state) for child in reversed(node.children)]
