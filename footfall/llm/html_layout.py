"""Render a page's visible text as lines, similar to a text-based browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Generator
from itertools import accumulate
from typing import NamedTuple

from footfall.llm.html_tree import BLOCKS, CELLS, HEADINGS, ROW_GROUPS, Element

# Tag categories based on the HTML standard's default style rules.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_MARGIN_TAGS = HEADINGS | frozenset(
    "blockquote dir dl figure hr listing menu ol p pre table ul xmp".split()
)
_LISTS = frozenset("dir menu ol ul".split())
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_ROW_GROUP_ORDER = ("thead", "tbody", "tfoot")
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

_SPACES = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_DECLARATION = re.compile(r"(?<![\w-])([\w-]+)\s*:\s*([\w-]+)")
_COLUMN_GAP = 2
# Cells beyond these width and column limits are not aligned, so padding can't dominate the output size.
_MAX_ALIGNED_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

# (indent, text), stored separately so that nested blocks don't copy the text at each level.
type _Line = tuple[int, str]
# A generator that yields a layout task for each child element and resumes when that task completes.
type _Layout[Result] = Generator[_Layout[None], None, Result]


class _Style(NamedTuple):
    """Style properties inherited from the parent element."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[_Line]


def render(body: Element) -> str:
    """Render the visible text with blank lines around paragraphs, list markers and aligned table cells."""
    flow = _Flow()
    # Use an explicit stack because page nesting can exceed Python's recursion limit.
    stack = [_lay_out(body.children, _Style(), flow)]
    while stack:
        if child_task := next(stack[-1], None):
            stack.append(child_task)
        else:
            stack.pop()
    return "\n".join(_indent_lines(flow.lines()))


class _Flow:
    """Output line buffer. Line breaks are deferred until more text is written, so adjacent margins collapse."""

    def __init__(self) -> None:
        self._finished: list[_Line] = []
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False
        self.numbers: list[tuple[int, int] | None] = [None]

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self.write_verbatim(words)
            self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        if not text:
            return
        if self._parts:
            breaks = self._breaks - self._parts[-1].endswith("\n")
            self._parts.append("\n" * breaks if self._breaks else " " * self._space)
        self._parts.append(text)
        self._breaks, self._space = 0, False

    def write_lines(self, lines: list[_Line], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        if not lines:
            return
        offset = len(marker)
        # Only the first non-blank line and the last line can merge with surrounding text.
        n_leading = next(
            line_number
            for line_number, (_, text) in enumerate(lines, 1)
            if text.strip()
        )
        self.write_verbatim(
            marker + f"\n{' ' * offset}".join(_indent_lines(lines[:n_leading]))
        )
        rest = [
            (indent + offset, line) if (line := text.rstrip()) else (0, "")
            for indent, text in lines[n_leading:]
        ]
        if rest:
            self._finished += self._latest_lines() + rest[:-1]
            self._parts = _indent_lines(rest[-1:])

    def ensure_breaks(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def add_break(self) -> None:
        self._breaks += 1

    def lines(self) -> list[_Line]:
        return self._finished + self._latest_lines()

    def _latest_lines(self) -> list[_Line]:
        text = (
            "".join(self._parts)
            .replace("\N{NO-BREAK SPACE}", " ")
            .rstrip()
            .lstrip("\n")
        )
        return [(0, line.rstrip()) for line in text.split("\n")] if text else []


def _indent_lines(lines: list[_Line]) -> list[str]:
    return [" " * indent + text for indent, text in lines]


def _render_lines(nodes: list[Element | str], style: _Style) -> _Layout[list[_Line]]:
    flow = _Flow()
    yield from _lay_out(nodes, style, flow)
    return flow.lines()


def _lay_out(
    nodes: list[Element | str], inherited: _Style, flow: _Flow
) -> _Layout[None]:
    for node in nodes:
        if isinstance(node, str):
            if inherited.visible:
                (flow.write_verbatim if inherited.preformatted else flow.write)(
                    node.replace("\N{SOFT HYPHEN}", "")
                )
        elif style := _compute_style(node, inherited):
            margin = _margin(node, inherited)
            flow.ensure_breaks(margin)
            yield _lay_out_element(node, style, flow)
            flow.ensure_breaks(margin)


def _lay_out_element(element: Element, style: _Style, flow: _Flow) -> _Layout[None]:
    tag, children = element.tag, element.children
    if tag == "br":
        flow.add_break()
    elif tag == "table":
        flow.write_lines((yield from _render_table(element, style)))
    elif tag in _LISTS:
        flow.numbers.append(_list_numbering(element))
        yield from _lay_out(children, style._replace(in_list=True), flow)
        flow.numbers.pop()
    elif tag == "li":
        flow.write_lines(
            (yield from _render_lines(children, style)), _next_marker(element, flow)
        )
    elif tag in ("blockquote", "dd"):
        flow.write_lines((yield from _render_lines(children, style)), "  ")
    elif tag == "details" and "open" not in element.attributes:
        yield from _lay_out(_child_elements(element, {"summary"})[:1], style, flow)
    elif tag in _PREFORMATTED and children and isinstance(children[0], str):
        yield from _lay_out(
            [children[0].removeprefix("\n"), *children[1:]], style, flow
        )
    else:
        yield from _lay_out(children, style, flow)


def _parse_inline_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return dict(_DECLARATION.findall(style.lower())) if style else {}


def _compute_style(element: Element, inherited: _Style) -> _Style | None:
    """Return the element's computed style, or None if it and all its descendants are hidden."""
    if element.tag in _HIDDEN_TAGS or (
        element.tag == "dialog" and "open" not in element.attributes
    ):
        return None
    inline_style = _parse_inline_style(element)
    if (
        inline_style.get("display", "none" if "hidden" in element.attributes else "")
        == "none"
    ):
        return None
    visible = inherited.visible
    preformatted = inherited.preformatted or element.tag in _PREFORMATTED
    if "visibility" in inline_style:
        visible = inline_style["visibility"] not in ("hidden", "collapse")
    if "white-space" in inline_style:
        preformatted = inline_style["white-space"].startswith("pre")
    return _Style(visible, preformatted, inherited.in_list)


def _margin(element: Element, inherited: _Style) -> int:
    """Return the number of line breaks around an element: 0, 1, or 2 for a blank line."""
    display = _parse_inline_style(element).get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in _MARGIN_TAGS and not (
        element.tag in _LISTS and inherited.in_list
    ):
        return 2
    return int(element.tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)


def _list_numbering(element: Element) -> tuple[int, int] | None:
    """Return ``(start, step)`` for an ordered list, or None for any other list."""
    if element.tag != "ol":
        return None
    if "reversed" in element.attributes:
        return _number(element, "start", len(_child_elements(element, {"li"}))), -1
    return _number(element, "start", 1), 1


def _next_marker(item: Element, flow: _Flow) -> str:
    if not flow.numbers[-1]:
        return "* "
    number, step = flow.numbers[-1]
    number = _number(item, "value", number)
    flow.numbers[-1] = (number + step, step)
    return f"{number}. "


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _child_elements(element: Element, tags: set[str]) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _render_table(table: Element, style: _Style) -> _Layout[list[_Line]]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    extras: list[tuple[list[Element | str], _Style]] = []

    def split_children(
        parent: Element, inherited: _Style, tags: set[str]
    ) -> list[tuple[Element, _Style]]:
        extras.append(
            (
                [
                    node
                    for node in parent.children
                    if isinstance(node, str) or node.tag not in tags
                ],
                inherited,
            )
        )
        return [
            (el, computed)
            for el in _child_elements(parent, tags)
            if (computed := _compute_style(el, inherited))
        ]

    rows: list[list[_Cell]] = []
    for group in sorted(
        split_children(table, style, ROW_GROUPS),
        key=lambda g: _ROW_GROUP_ORDER.index(g[0].tag),
    ):
        rows += yield from _assign_columns(
            [split_children(*row, CELLS) for row in split_children(*group, {"tr"})]
        )
    extra_lines: list[_Line] = []
    for nodes, inherited in extras:
        extra_lines += yield from _render_lines(nodes, inherited)
    offsets = _column_starts([cell for row in rows for cell in row])
    return extra_lines + [line for row in rows for line in _render_row(row, offsets)]


def _assign_columns(
    rows: list[list[tuple[Element, _Style]]],
) -> _Layout[list[list[_Cell]]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan from an earlier row."""
    next_free_row: dict[int, int] = {}
    grid: list[list[_Cell]] = []
    for row_idx, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell, style in row:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            end = min(
                column + max(_number(cell, "colspan", 1), 1), _MAX_ALIGNED_COLUMNS
            )
            next_free_row |= dict.fromkeys(
                range(column, end), row_idx + (_number(cell, "rowspan", 1) or len(rows))
            )
            grid[-1].append(
                _Cell(column, end, (yield from _render_lines(cell.children, style)))
            )
            column = end
    return grid


def _column_starts(cells: list[_Cell]) -> list[int]:
    """Compute column offsets, sizing the smallest colspans first. A spanning cell widens its last column if needed."""
    widths = [0] * _MAX_ALIGNED_COLUMNS
    for first, end, lines in sorted(
        cells, key=lambda cell: cell.end_column - cell.first_column
    ):
        if lines and first < end:
            width = (
                min(
                    max(indent + _display_width(text) for indent, text in lines),
                    _MAX_ALIGNED_WIDTH,
                )
                + _COLUMN_GAP
            )
            widths[end - 1] += max(0, width - sum(widths[first:end]))
    return [0, *accumulate(widths)]


def _render_row(row: list[_Cell], offsets: list[int]) -> list[_Line]:
    """Render the cells side by side, followed by the remaining lines of the tallest cell."""
    if not row:
        return []
    *shorter, tallest = sorted(row, key=lambda cell: len(cell.lines))
    n_shared = len(shorter[-1].lines) if shorter else 0
    parts: dict[int, list[str]] = defaultdict(list)
    line_widths: dict[int, int] = defaultdict(int)
    for cell in row:
        for i, line in enumerate(_indent_lines(cell.lines[:n_shared])):
            padding = max(
                offsets[cell.first_column] - line_widths[i],
                _COLUMN_GAP if line_widths[i] else 0,
            )
            parts[i].append(" " * padding + line)
            line_widths[i] += padding + _display_width(line)
    rest = [
        (offsets[tallest.first_column] + indent, text)
        for indent, text in tallest.lines[n_shared:]
    ]
    return [(0, "".join(line)) for line in parts.values()] + rest


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as 2 and combining characters as 0."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
