"""Parse a web page into a tree of block elements, with text runs as leaves.

The parser tolerates any malformed markup. Unclosed elements end with their parent, unmatched end tags
are ignored, and parsing time is linear in the length of the page.
"""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class NodeKind(IntEnum):
    """The node type. ``ASIDE`` covers all elements that HTML defines as outside the main content."""

    (
        PAGE,
        DIVISION,
        MAIN,
        ARTICLE,
        HEADLINE,
        HEADING,
        PARAGRAPH,
        LIST,
        ITEM,
        HEADER,
        ASIDE,
        TEXT,
    ) = range(12)


class Hint(IntEnum):
    """The category inferred from an element's class, id or role. ``FURNITURE`` means boilerplate."""

    NONE, CONTENT, HEADER, FURNITURE = range(4)


class Node(NamedTuple):
    """An element or a text run. Only text runs have nonzero character counts."""

    parent: int
    depth: int
    kind: int
    hint: int
    chars: int = 0
    link_chars: int = 0


_BLOCK_TAGS = {
    NodeKind.DIVISION: "address center details div fieldset hgroup section summary",
    NodeKind.MAIN: "main",
    NodeKind.ARTICLE: "article",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.PARAGRAPH: "blockquote figcaption figure p pre",
    NodeKind.LIST: "dl ol table ul",
    NodeKind.ITEM: "caption dd dt li td th",
    NodeKind.HEADER: "header",
    NodeKind.ASIDE: "aside dialog footer form menu nav",
}
_KIND_OF_TAG = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_RAW_TAGS = "iframe noscript script style textarea title".split()
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        |!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Keep at most eight digits: that already exceeds Unicode, and thousands exceed Python's int parsing limit.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with)[-_]\w+")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Words and prefixes in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set("ad ads alert cta foot nav side tags".split())
_BOILERPLATE_STEMS = tuple(
    """adsense advert banner breadcrumb comment complementary consent contentinfo cookie copyright dialog
    discussion disqus footer gdpr masthead menu modal navbar navigation newsletter notice pagination popup
    promo recommend related replies reply share sharing sidebar signup social sponsor subscri toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = set("article body content entry main post story text".split())


def parse_page(html: str) -> tuple[list[Node], list[str]]:
    """Return the nodes in document order, root first, and the text of each ``TEXT`` node.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. Scripts, styles, comments, controls and hidden elements produce no text.
    """
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.write(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_END_PATTERNS[tag].search(html, position).end()
    builder.write(html[position:])
    builder.end_block()
    return builder.nodes, builder.texts


def _decode_references(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _read_attributes(attributes: str) -> tuple[Hint, bool]:
    """Return the hint inferred from an element's class, id and role, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [
        word.lower() for word in _NAME_PART.findall(_LAYOUT_MODIFIER.sub("", names))
    ]
    if any(
        word in _BOILERPLATE_WORDS or word.startswith(_BOILERPLATE_STEMS)
        for word in words
    ):
        return Hint.FURNITURE, is_hidden
    if "header" in words and _CONTENT_WORDS.isdisjoint(words):
        return Hint.HEADER, is_hidden
    return Hint.NONE if _CONTENT_WORDS.isdisjoint(words) else Hint.CONTENT, is_hidden


class _OpenElement(NamedTuple):
    """An open element on the parser stack, with the state inherited by the text inside it."""

    tag: str
    block_tag: str
    block: int
    is_link: bool
    is_furniture: bool
    is_hidden: bool


class _PageBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, NodeKind.PAGE, Hint.NONE)]
        self.texts: list[str] = []
        self._stack = [_OpenElement("", "", 0, False, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def write(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._run.append((_decode_references(text), self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.write(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        kind = _KIND_OF_TAG.get(tag)
        if kind and self._stack[-1].block_tag == "p" and not self._stack[-1].is_hidden:
            self.close("p")
        if (
            kind == NodeKind.ITEM
            and _KIND_OF_TAG.get(self._stack[-1].block_tag) == NodeKind.ITEM
        ):
            self.close(self._stack[-1].block_tag)
        hint, is_hidden = (
            _read_attributes(attributes) if attributes else (Hint.NONE, False)
        )
        parent = self._stack[-1]
        is_link = parent.is_link or tag == "a"
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS
        if kind:
            self.end_block()
            self._stack.append(
                _OpenElement(tag, tag, len(self.nodes), is_link, False, is_hidden)
            )
            self.nodes.append(
                Node(parent.block, self.nodes[parent.block].depth + 1, kind, hint)
            )
        else:
            is_boilerplate = parent.is_furniture or hint == Hint.FURNITURE
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.block_tag,
                    parent.block,
                    is_link,
                    is_boilerplate,
                    is_hidden,
                )
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _KIND_OF_TAG:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        run, self._run = self._run, []
        if run and (text := " ".join("".join(fragment for fragment, _ in run).split())):
            link_chars = min(
                sum(len(fragment) for fragment, element in run if element.is_link),
                len(text),
            )
            is_boilerplate = all(
                element.is_furniture or not fragment.strip()
                for fragment, element in run
            )
            hint = Hint.FURNITURE if is_boilerplate else Hint.NONE
            parent = self._stack[-1].block
            depth = self.nodes[parent].depth + 1
            self.nodes.append(
                Node(parent, depth, NodeKind.TEXT, hint, len(text), link_chars)
            )
            self.texts.append(text)
