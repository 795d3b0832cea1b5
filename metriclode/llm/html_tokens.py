"""Parse HTML into a well-nested tree of block elements and text nodes for wrapper inference."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import lru_cache

from metriclode.llm.html_wrappers import TEXT, Term

# Role hints appended to a label: the element is a header, is other boilerplate, or is ambiguous
# because its name only mentions a boilerplate word (e.g. "related-work").
HEADER, FURNITURE, DOUBTFUL = "~", "!", "?"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags. These are distinguished by label only; all other tags also by their content.
FLOW_TAGS = HEADINGS | {
    *"p ul ol li dl dt dd blockquote pre figure figcaption caption hr".split()
}

# Inline tags, which do not split a text node.
_INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb rp
    rt ruby s samp small span strike strong sub sup time tt u var
    """.split())
# Void and document-level tags, which add no useful structure.
_IGNORED_TAGS = frozenset(
    "area base body col head html img input link meta source track wbr".split()
)
_VOID_TAGS = frozenset(("embed", "frame", "hr", "param"))
# End-tag patterns for raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
# Maps each tag with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label template svg object audio video".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
_HEADER_WORDS = frozenset(("header", "masthead"))
# Generic layout words, ignored so that "ad-slot" and "nav-top" still count as boilerplate.
_LAYOUT_WORDS = frozenset("""
    area articles bar block body bottom box btn button buttons card col column container content
    count form holder icon icons inline inner item items label left link links list main message
    mid middle module outer overlay panel post posts primary right row secondary section signup slot
    stories text thread title tools top unit wrap wrapper zone
    """.split())
# Prefixes of names that describe a topic or property, such as "category-social".
_PROPERTY_WORDS = frozenset("cat category has is no tag topic with without".split())

# Longer tags and names are replaced by their hash in labels.
_MAX_NAME_LENGTH = 40

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


def parse_page(markup: str | None) -> Term:
    """Parse HTML into a wrapper that matches only that page. Any string is valid input."""
    builder = _TreeBuilder()
    markup = markup or ""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        (is_end_tag, tag, attributes), position = match.groups(), match.end()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        else:
            builder.start(tag, attributes)
    builder.add_text(markup[position:])
    return builder.finish()


class _TreeBuilder:
    """Builds the tree incrementally, closing unclosed tags and ignoring unmatched end tags."""

    def __init__(self) -> None:
        self._open: list[tuple[str, Term | None]] = [("", Term("page", count=1))]
        self._elements = [self._open[0][1]]
        self._open_tags: Counter[str] = Counter()
        self._beginnings: dict[Term, int] = {}
        self._texts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self._texts.append(text)
        self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        label = (
            _build_label(tag, attributes)
            if len(attributes) > 200
            else _build_label_cached(tag, attributes)
        )
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag == "br":
            self._texts.append(" ")
        elif tag not in _INLINE_TAGS or (
            label.endswith(FURNITURE) and not self._is_in_code()
        ):
            self._end_text()
            while _is_implicitly_closed_by(self._open[-1][0], tag):
                self._pop()
            self._push(tag, Term(label, count=1))
            if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
                self._pop()
        elif self._open_tags[tag] or tag == "code":
            # Track the tag so its end tag does not close an enclosing inline boilerplate element.
            self._push(tag, None)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._texts.append(" ")

    def finish(self) -> Term:
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        return self._summed_up(self._elements[0])

    def _is_in_code(self) -> bool:
        """Return whether a code block is open, where a class like "comment" is syntax highlighting."""
        return bool(self._open_tags["pre"] or self._open_tags["code"])

    def _push(self, tag: str, element: Term | None) -> None:
        self._open.append((tag, element))
        self._open_tags[tag] += 1
        if element:
            self._elements.append(element)

    def _pop(self) -> str:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        if element:
            self._end_text()
            self._elements.pop()
            # An unclosed link in a menu must not cause the article to count as link text.
            self._in_link &= tag not in ("li", "nav", "td")
            self._elements[-1].children.append(self._summed_up(element))
        return tag

    def _end_text(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            term = Term(TEXT, count=1, digests={zlib.crc32(text.encode())}, text=text)
            term.chars, term.link_chars = len(text), min(self._link_chars, len(text))
            self._elements[-1].children.append(term)
            self._beginnings[term] = int(2 * term.link_chars > term.chars)
        self._texts, self._link_chars = [], 0

    def _summed_up(self, element: Term) -> Term:
        """Aggregate the children's character counts and digests into the element.

        Children that share a label get a ``variant``: a hash of the label path to their first text.
        """
        digest, first_by_label = 0, {}
        for child in element.children:
            element.chars += child.chars
            element.link_chars += child.link_chars
            digest = (31 * digest + min(child.digests)) & 0xFFFFFFFF
            if (sibling := first_by_label.setdefault(child.label, child)) is child:
                continue
            if child.label != TEXT and child.tag not in FLOW_TAGS:
                child.variant, sibling.variant = (
                    self._beginnings[child],
                    self._beginnings[sibling],
                )
        element.digests = {digest}
        first_child_hash = (
            self._beginnings[element.children[0]] if element.children else 2
        )
        self._beginnings[element] = zlib.crc32(element.label.encode(), first_child_hash)
        return element


def _is_implicitly_closed_by(open_tag: str, tag: str) -> bool:
    if open_tag == "p":
        return tag not in _INLINE_TAGS and tag not in (
            "button",
            "label",
            "select",
            "svg",
        )
    return tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class, id or role (letters only), and any role hint."""
    parsed_attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in HEADINGS:
        # Ignore heading ids because they are derived from the heading text.
        parsed_attrs.pop("id", None)
    names = " ".join(
        parsed_attrs.get(name, "") for name in ("class", "id", "role")
    ).split()
    hints = {*map(_infer_role_hint, names), HEADER * (tag == "header")}
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in parsed_attrs
        or _HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", ""))
    ):
        hints.add(FURNITURE)
    hint = next((hint for hint in (FURNITURE, HEADER, DOUBTFUL) if hint in hints), "")
    name = re.sub("[^a-z]", "", names[0].lower()) if names else ""
    return " ".join(
        filter(None, (_hash_if_too_long(tag), _hash_if_too_long(name), hint))
    )


def _infer_role_hint(name: str) -> str:
    """Infer a role hint from a class, id or role name, based on its last non-layout word."""
    # Skip the hash-like parts of generated names such as "css-1ad4f".
    alpha_parts = re.findall(r"(?<![^-_])[A-Za-z]+(?=[0-9]*(?:[-_]|$))", name)
    words = [
        word.lower()
        for part in alpha_parts
        for word in _NAME_WORD_PATTERN.findall(part)
    ]
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return "" if _HEADER_WORDS.isdisjoint(words) else HEADER
    role_word = next(word for word in reversed(words) if word not in _LAYOUT_WORDS)
    return (
        FURNITURE
        if role_word in _BOILERPLATE_WORDS and words[0] not in _PROPERTY_WORDS
        else DOUBTFUL
    )


def _hash_if_too_long(name: str) -> str:
    return (
        name
        if len(name) <= _MAX_NAME_LENGTH
        else hashlib.md5(name.encode()).hexdigest()
    )


_build_label_cached = lru_cache(maxsize=1 << 14)(_build_label)
