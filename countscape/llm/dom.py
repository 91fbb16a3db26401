"""Parse HTML pages into trees of block elements, with text runs as leaves.

Inline elements are merged into the surrounding text run. Scripts, styles, controls and hidden
elements have no visible text and produce no nodes. Malformed markup is repaired with the usual
recovery rules and never fails a page. A tag or comment truncated at the end of the page is dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class NodeKind(IntEnum):
    """Node categories that the model distinguishes."""

    TEXT = 0
    PAGE = 1
    BOX = 2
    PARAGRAPH = 3
    HEADLINE = 4
    HEADING = 5
    LIST = 6
    ITEM = 7
    QUOTE = 8


class NodeHint(IntEnum):
    """Bit flags for an element's purpose, inferred from its tag, role, id or class."""

    NONE = 0
    FURNITURE = 1
    HEADER = 2
    MAIN = 4
    CONTENT = 8


class Node(NamedTuple):
    """A tree node. Parents precede their children.

    Only text nodes set `text` and `n_linked`, the number of characters inside links.
    """

    parent: int
    depth: int
    kind: int
    hints: int
    n_linked: int = 0
    text: str = ""


def _build_lookup(names_by_value: dict[int, str]) -> dict[str, int]:
    return {
        name: value for value, names in names_by_value.items() for name in names.split()
    }


_BLOCK_KINDS = _build_lookup(
    {
        NodeKind.BOX: """address article aside center details dialog div fieldset figure footer form
            header hgroup main menu nav section""",
        NodeKind.PARAGRAPH: "caption figcaption legend p summary",
        NodeKind.HEADLINE: "h1",
        NodeKind.HEADING: "h2 h3 h4 h5 h6",
        NodeKind.LIST: "dl ol table tbody tfoot thead tr ul",
        NodeKind.ITEM: "dd dt li td th",
        NodeKind.QUOTE: "blockquote pre",
    }
)
_TAG_HINTS = _build_lookup(
    {
        NodeHint.FURNITURE: "aside dialog footer form menu nav",
        NodeHint.HEADER: "header",
        NodeHint.MAIN: "article main",
    }
)
# Keywords commonly used in roles, ids and class names.
_NAME_HINTS = _build_lookup(
    {
        NodeHint.FURNITURE: """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment
            comments complementary consent contentinfo cookie cookies copyright disclaimer
            discussion foot footer gdpr legal login masthead menu modal nav navbar navigation
            newsletter notice pagination popup promo recommended related replies reply search share
            sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""",
        NodeHint.HEADER: "head header",
        NodeHint.CONTENT: "article body content entry main post story text",
    }
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to (tags it closes, scope boundaries). The start tag implicitly closes the
# innermost open element in the first tuple, unless one in the second is nested deeper.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_INLINE_CONTENT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Modifier classes such as `has-comments` or `tag-social` do not describe the element's purpose.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ABRUPT_COMMENT = re.compile(r"<!---?>")
_MARKUP = re.compile(r"<[A-Za-z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first is the page root and is its own parent."""
    html = _OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    builder = _TreeBuilder()
    builder.feed(_ABRUPT_COMMENT.sub("<!---->", html).replace("--!>", "-->"))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element, with the node index and stack position of its own or enclosing block."""

    tag: str
    node: int
    block: int
    hidden: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, NodeKind.PAGE, NodeHint.NONE)]
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._positions: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._n_linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._handle_void(tag)
            return
        if tag in ("html", "head", "body"):
            return
        kind = _BLOCK_KINDS.get(tag)
        if kind:
            self._end_implied(tag)
        hints, hidden = _read_attributes(attrs)
        parent = self._stack[-1]
        hidden = hidden or parent.hidden or tag in _INVISIBLE_TAGS
        if not kind and hints & NodeHint.FURNITURE and self._stands_alone():
            kind = NodeKind.BOX
        node = parent.node
        block = len(self._stack) if kind else parent.block
        if kind and not hidden:
            self._end_run()
            node = len(self.nodes)
            depth = self.nodes[parent.node].depth + 1
            self.nodes.append(
                Node(parent.node, depth, kind, hints | _TAG_HINTS.get(tag, 0))
            )
        in_link = (
            parent.linked or tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._positions[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, block, hidden, in_link))

    def handle_endtag(self, tag: str) -> None:
        position = self._nearest(tag)
        in_scope = (
            tag in _BLOCK_KINDS
            or tag in _INVISIBLE_TAGS
            or position >= self._stack[-1].block
        )
        if position and in_scope:
            self._end_from(position)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.hidden and (self._run or data.strip()):
            self._run.append(data)
            self._n_linked += len(data.strip()) if current.linked else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop unterminated markup, which the standard parser converts to text in quadratic time.

        If a tag only appears unterminated because of an unmatched quote, drop just that quote.
        """
        for quote in "'", '"':
            before, _, after = self.rawdata.rpartition(quote)
            if _MARKUP.match(before) and before.rstrip().endswith("="):
                self.rawdata = ""
                self.feed(before + after)
        if _MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def _end_run(self) -> None:
        """Flush the buffered text to a leaf node under the current block."""
        if self._run:
            text = " ".join("".join(self._run).split())
            parent = self._stack[-1].node
            depth = self.nodes[parent].depth + 1
            n_linked = min(self._n_linked, len(text))
            self.nodes.append(
                Node(parent, depth, NodeKind.TEXT, NodeHint.NONE, n_linked, text)
            )
            self._run, self._n_linked = [], 0

    def _handle_void(self, tag: str) -> None:
        """Treat one `<br>` as whitespace. End the text run on consecutive `<br>`s or an `<hr>`."""
        if self._stack[-1].hidden:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_run()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _stands_alone(self) -> bool:
        return not self._run and self.nodes[self._stack[-1].node].kind in (
            NodeKind.PAGE,
            NodeKind.BOX,
        )

    def _end_implied(self, tag: str) -> None:
        block = self._stack[-1].block
        open_tag = self._stack[block].tag
        closes_block = (
            open_tag == "p"
            or open_tag in _INLINE_CONTENT_TAGS
            and tag in _INLINE_CONTENT_TAGS
        )
        if closes_block and self._stack[block].hidden == self._stack[-1].hidden:
            self._end_from(block)
        if tag in _IMPLIED_END_TAGS:
            sibling, container = (
                max(map(self._nearest, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling > container:
                self._end_from(sibling)

    def _nearest(self, tag: str) -> int:
        positions = self._positions.get(tag)
        return positions[-1] if positions else 0

    def _end_from(self, position: int) -> None:
        if self._stack[position - 1].node != self._stack[-1].node:
            self._end_run()
        while len(self._stack) > position:
            self._positions[self._stack.pop().tag].pop()


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's hint flags and whether it is hidden."""
    hints, hidden = 0, False
    for name, value in attributes:
        if name == "role" and value in ("article", "main"):
            hints |= NodeHint.MAIN
        elif name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(_MODIFIER.sub("", value or "")):
                hints |= _NAME_HINTS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDING_STYLE.search(value or ""):
            hidden = True
    return hints, hidden
