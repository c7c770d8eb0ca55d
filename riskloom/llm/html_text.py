"""Renders the visible text of web pages, with block spacing, list markers and aligned tables."""

import re
import string
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.frames import annotate, sanitize_text
from riskloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# These limit padding and never truncate text: a wider cell shifts the rest of its line right.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 64

_BLANK_LINE_TAGS = {
    *HEADING_TAGS,
    *LIST_TAGS,
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = {*BLOCK_TAGS, *CELL_TAGS, "caption", "option", "tr"}
_INDENTED_TAGS = {"blockquote", "dd"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_PRESERVE_SPACE_MODES = {"break-spaces", "pre", "pre-wrap"}
_PRESERVE_NEWLINE_MODES = {*_PRESERVE_SPACE_MODES, "pre-line"}
_BULLET = "* "
_GUTTER = 2
_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def _width(text: str) -> int:
    """Return the display width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(c) in ("W", "F")) for c in text if not combining(c)
    )


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per ``list_type``, falling back to decimal."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter = divmod(number - 1, 26)
            label = string.ascii_lowercase[letter] + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            repeats, number = divmod(number, value)
            label += numeral * repeats
    return (label.upper() if list_type.isupper() else label) or str(number)


class _ListMarkers:
    """Generates the bullets or numbers for one list's items."""

    def __init__(self, block: Element):
        self._kind = block.attributes.get("type", "1") if block.tag == "ol" else None
        self._step = -1 if "reversed" in block.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li" for child in block.children
        )
        self._next = _parse_int_attribute(
            block, "start", n_items if self._step < 0 else 1
        )

    def of(self, item: Element) -> str:
        """Return the marker for the next item, advancing the counter of an ordered list."""
        if self._kind is None:
            return _BULLET
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{_format_list_number(number, self._kind)}. "


class _TextLayout:
    """Lays out elements as lines of text, from top to bottom."""

    def __init__(self):
        self._lines, self._pieces = [], []
        self._is_gap_due = False
        # Prefixes for the next line and for later lines. They differ while a list marker is pending.
        self._lead = self._indent = ""
        self._open_lists: list[_ListMarkers] = []

    def lines_of(self, element: Element) -> list[str]:
        """Render an element's content as lines of text."""
        self._content(element, element.children)
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_line(self, line: str) -> None:
        if line.strip():
            if self._is_gap_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(self._lead + line.replace("\xa0", " ").rstrip())
            self._lead, self._is_gap_due = self._indent, False
        elif self._lines:
            self._lines.append("")

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._pieces or even_if_empty:
            self._add_line("".join(self._pieces))
            self._pieces = []

    def _text(self, text: str, white_space: str | None) -> None:
        *complete_lines, last_line = (
            text.split("\n") if white_space in _PRESERVE_NEWLINE_MODES else [text]
        )
        for line in complete_lines:
            self._extend_line(line, white_space)
            self._end_line(even_if_empty=True)
        self._extend_line(last_line, white_space)

    def _extend_line(self, text: str, white_space: str | None) -> None:
        if white_space not in _PRESERVE_SPACE_MODES:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def _content(self, parent: Element, children: list) -> None:
        for child in children:
            if isinstance(child, str):
                self._text(child, parent.white_space)
            elif child.tag == "br":
                self._end_line(even_if_empty=True)
            elif _is_block(child):
                self._block(child)
            else:
                self._content(child, child.children)

    def _marker(self, item: Element) -> str:
        return self._open_lists[-1].of(item) if self._open_lists else _BULLET

    def _block(self, block: Element) -> None:
        needs_blank_line = block.tag in _BLANK_LINE_TAGS and not (
            block.tag in LIST_TAGS and self._open_lists
        )
        self._end_line()
        self._is_gap_due |= needs_blank_line
        outer_indent = self._indent
        prefix = (
            self._marker(block)
            if block.tag == "li"
            else "  " * (block.tag in _INDENTED_TAGS)
        )
        self._lead, self._indent = self._lead + prefix, outer_indent + " " * len(prefix)
        if block.tag == "table":
            self._table(block)
        elif block.tag in LIST_TAGS:
            self._open_lists.append(_ListMarkers(block))
            self._content(block, block.children)
            self._open_lists.pop()
        else:
            self._content(block, block.children)
        self._end_line()
        self._lead, self._indent = self._lead[: len(outer_indent)], outer_indent
        self._is_gap_due |= needs_blank_line

    def _table(self, table: Element) -> None:
        """Render a table, with captions and other non-cell content above the rows as in a browser."""
        rows, non_cell_nodes = [], []
        _collect_rows(table, rows, non_cell_nodes)
        self._content(table, non_cell_nodes)
        self._end_line()
        for line in _render_table_lines(_place_cells(rows)):
            self._add_line(line)


def _is_block(element: Element) -> bool:
    display = element.style.get("display", "")
    is_inline = display.startswith("inline") and element.tag != "table"
    return (
        display in _BLOCK_DISPLAYS or element.tag in _LINE_BREAK_TAGS and not is_inline
    )


def _collect_rows(
    parent: Element, rows: list[list[Element]], non_cell_nodes: list
) -> None:
    for child in parent.children:
        tag = None if isinstance(child, str) else child.tag
        if tag == "tr":
            rows.append([])
        if tag == "tr" or tag in ROW_GROUP_TAGS:
            _collect_rows(child, rows, non_cell_nodes)
        else:
            (rows[-1] if tag in CELL_TAGS and rows else non_cell_nodes).append(child)


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    grid, next_free_row = [[] for _ in rows], {}
    for row_idx, row in enumerate(rows):
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            colspan = min(max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_SPAN)
            rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(rows)
            align = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            grid[row_idx].append(
                _Cell(column, colspan, _TextLayout().lines_of(cell), align)
            )
            next_free_row |= dict.fromkeys(
                range(column, column + colspan), row_idx + rowspan
            )
            column += colspan
    return grid


def _column_starts(cells: list[_Cell]) -> list[int]:
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines, _ in sorted(cells, key=lambda cell: cell.span):
        if lines:
            required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + _GUTTER
            widths[column + span - 1] += max(
                0, required_width - sum(widths[column : column + span])
            )
    return [min(start, MAX_TABLE_WIDTH) for start in accumulate(widths, initial=0)]


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    starts = _column_starts([cell for row in rows for cell in row])
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        fragments = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, span, lines, align in row:
            for line_idx, text in enumerate(lines):
                free_width = max(
                    0, starts[column + span] - starts[column] - _GUTTER - _width(text)
                )
                start = starts[column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(align, 0)
                padding = max(
                    start - line_widths[line_idx],
                    _GUTTER if line_widths[line_idx] else 0,
                )
                if text:
                    fragments[line_idx] += " " * padding, text
                    line_widths[line_idx] += padding + _width(text)
        yield from map("".join, fragments)


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_TextLayout().lines_of(parse(html)))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace the ``text`` column with the full visible text of each page.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a
    new line. Null or empty HTML yields an empty string, and malformed markup is repaired as in a
    browser. Rows are rendered independently, with no shuffle or deduplication. Empty input yields
    an empty DataFrame.
    """

    def render_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[list[str]]]:
        return ([list(map(render, chunk.to_pylist()))] for chunk in chunks)

    return annotate(pages, sanitize_text(html), render_chunks, "text string")
