"""A lenient HTML tree builder that infers omitted optional tags."""

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser
from itertools import pairwise

# Tag categories based on the HTML standard's parsing and default style rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_PHRASING = frozenset(
    "abbr bdi bdo cite data del dfn ins kbd label mark q samp span sub sup time var".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup", "col"}
_SCOPES = CELLS | {"table", "caption", "template", "object", "button", "select"}

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_LIST_SCOPES = _SCOPES | (BLOCKS - {"address", "div", "p"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPES),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _LIST_SCOPES)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS)),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
    "a": ({"a"}, _SCOPES | BLOCKS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
# Table tag -> (valid parent tags, parent to insert if none is open).
_TABLE_PARENTS = {
    **dict.fromkeys(_TABLE_PARTS, ({"table"}, None)),
    **dict.fromkeys(CELLS, ({"tr"}, "tr")),
    "tr": (ROW_GROUPS, "tbody"),
}
_UNCLOSED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
# Python's int() raises on strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{99,}")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """Parse a page and return its body element, tolerating malformed markup."""
    builder = _TreeBuilder()
    html = _OVERLONG_CHAR_REFERENCE.sub(
        "&#0", html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    )
    # As in browsers, treat marked sections as comments and drop a tag truncated at the end of the input.
    builder.feed(_UNCLOSED_TAG.sub("", html.replace("<![", "<!-[")))
    builder.close()
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "title",
        "textarea",
        "iframe",
        "noembed",
        "noframes",
        "xmp",
    )

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("body", {})]
        # Stack depths of open elements, indexed by tag so that lookup time is independent of nesting depth.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def close(self) -> None:
        """Close any open raw text element first, since the tokenizer buffers its content until the end tag."""
        if self.open[-1].tag in self.CDATA_CONTENT_ELEMENTS:
            self.feed(f"</{self.open[-1].tag}>")
        super().close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._end({"p"}, _SCOPES)
        element = Element(tag, dict(reversed(attrs)))
        self._add(element, belongs_in_table=tag in _TABLE_PARTS)
        if tag not in _VOID:
            self._open(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Treat a self-closing tag as a plain start tag, except in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self._find({"svg", "math"}, BLOCKS):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPES)):
            self._add(Element(tag, {}))
        elif tag in _TABLE_PARTS or tag == "table":
            self._end({tag}, {"table", "template"})
        elif tag in BLOCKS:
            self._end(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPES | {"ul", "ol"} if tag == "li" else _SCOPES,
            )
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag in _PHRASING:
            self._end({tag}, _SCOPES | BLOCKS)
        else:
            self._end({tag}, CELLS | {"table"} if tag != "template" else set())

    def handle_data(self, data: str) -> None:
        self._add(
            unescape(data) if self.open[-1].tag == "textarea" else data,
            belongs_in_table=data.isspace(),
        )

    def _add(self, node: Element | str, belongs_in_table: bool = False) -> None:
        """Append a node to the current element. Misplaced table content goes before the table (foster parenting)."""
        parent = self.open[-1]
        is_misplaced = not belongs_in_table and (
            parent.tag in ("table", "tr", "colgroup") or parent.tag in ROW_GROUPS
        )
        if is_misplaced and (depth := self._find({"table"}, set())):
            self.open[depth - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _enter_table(self, tag: str) -> bool:
        """Close or open elements until the current one is a valid parent for ``tag``. Return False outside a table."""
        parents, implied_parent = _TABLE_PARENTS[tag]
        if implied_parent and not self._find(parents, {"table", "template"}):
            self.handle_starttag(implied_parent, [])
        depth = self._find(parents, {"table", "template"})
        if depth:
            self._close_from(depth + 1)
        return bool(depth)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element and reparent any blocks still open inside it.

        Each block stays open, with its existing content wrapped in a copy of the formatting element.
        """
        if not (depth := self._find({tag}, _SCOPES)):
            return
        closed = self.open[depth:]
        self._close_from(depth)
        for block in [
            parent.children.pop()
            for parent, child in pairwise(closed)
            if child.tag in BLOCKS
        ]:
            _wrap_content(block, closed[0])
            self._add(block)
            self._open(block)

    def _end(self, tags: set[str], scope_boundaries: set[str]) -> None:
        if depth := self._find(tags, scope_boundaries):
            self._close_from(depth)

    def _open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _find(self, tags: set[str], scope_boundaries: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_boundaries) else 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )


def _wrap_content(block: Element, wrapper: Element) -> None:
    """Wrap the block's children in a copy of ``wrapper``, unless they are already wrapped in one."""
    match block.children:
        case [Element(tag=wrapper.tag, attributes=wrapper.attributes)]:
            return
    copy = Element(wrapper.tag, dict(wrapper.attributes))
    copy.children, block.children = block.children, [copy]
