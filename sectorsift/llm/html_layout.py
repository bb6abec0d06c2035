"""Plain-text rendering of the visible content of an HTML document tree."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

from sectorsift.llm.html_style import SelectorMatches, StyleSheet
from sectorsift.llm.html_tree import BLOCKS, CELLS, LISTS, PARAGRAPHS, Element, Page

_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script "
    "style template title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input option select textarea".split())
_BLOCK_DISPLAYS = frozenset(
    "-webkit-box block flex flow-root grid list-item table table-caption table-row".split()
)
_INLINE_DISPLAYS = frozenset(
    "contents inline inline-block inline-flex inline-grid".split()
)
_TABLE_ROLES = {
    "table": "table",
    "tr": "table-row",
    **dict.fromkeys(CELLS, "table-cell"),
}
_TEXT_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# (value, numeral) pairs in descending order.
_ROMAN_NUMERALS = tuple(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)

# The HTML spec clamps colspan to this value.
_MAX_SPAN = 1000
# Padding can grow quadratically on adversarial pages. Cap list indentation at the browser nesting
# limit, and skip column alignment if a table's padding would exceed this multiple of its text.
_MAX_INDENT = 1024
_MAX_PADDING = 200


class _Canvas:
    """A text buffer that defers line breaks, spaces and list markers until the next word."""

    def __init__(self):
        self._pieces: list[str] = []
        self._breaks, self._space = 0, False
        self.marker = ""

    def end_line(self, min_breaks: int = 1) -> None:
        """Request at least ``min_breaks`` line breaks; breaks from adjacent blocks collapse."""
        self._breaks = max(self._breaks, min_breaks)

    def add_break(self) -> None:
        self._breaks += 1

    def flow(self, text: str, indent: int) -> None:
        """Append text, collapsing whitespace."""
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.put(text.strip(" "), indent)
        self._space |= text.endswith(" ")

    def put(self, text: str, indent: int) -> None:
        """Append text, preserving whitespace."""
        for i, line in enumerate(text.split("\n")):
            self._breaks += i > 0
            if not line:
                continue
            if self._breaks or not self._pieces:
                prefix = "\n" * self._breaks * bool(self._pieces) + self.marker.rjust(
                    indent
                )
            else:
                prefix = " " * self._space
            self._pieces += [prefix, line]
            self._breaks, self._space, self.marker = 0, False, ""

    def text(self) -> str:
        return "".join(self._pieces)


@dataclass
class _Cell:
    columns: int
    rows: int
    is_header: bool
    canvas: _Canvas = field(default_factory=_Canvas)


class _ListNumbering:
    """Generates ordered list markers: digits, letters or Roman numerals, ascending or descending."""

    def __init__(self, element: Element):
        self._type = element.attributes.get("type")
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _parse_int_attribute(
            element, "start", n_items if self._step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next, label = number + self._step, ""
        if self._type in ("a", "A"):
            while number > 0:
                number, letter = divmod(number - 1, 26)
                label = chr(ord("a") + letter) + label
        elif self._type in ("i", "I") and 0 < number < 4000:
            for value, numeral in _ROMAN_NUMERALS:
                count, number = divmod(number, value)
                label += numeral * count
        return f"{(label.upper() if self._type in ('A', 'I') else label) or number}. "


@dataclass(frozen=True)
class _Context:
    """The layout state that an element inherits from its ancestors."""

    canvas: _Canvas
    indent: int = 0
    visible: bool = True
    white_space: str = "normal"
    numbering: _ListNumbering | None = None
    table: list[list[_Cell]] | None = None

    def write(self, text: str) -> None:
        """Append text according to the current ``white-space`` property."""
        if self.white_space in ("pre", "pre-wrap", "break-spaces"):
            self.canvas.put(text, self.indent)
        elif self.white_space == "pre-line":
            for i, line in enumerate(text.split("\n")):
                if i:
                    self.canvas.add_break()
                self.canvas.flow(line, self.indent)
        else:
            self.canvas.flow(text, self.indent)


def render(page: Page) -> str:
    """Return the visible text of a page."""
    sheet = StyleSheet(page.style_sheet)
    canvas = _Canvas()
    # Use an explicit stack of per-element generators so deep nesting cannot hit the recursion limit.
    stack = [_lay_out(page.root, _Context(canvas), SelectorMatches(), sheet)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(_lay_out(*child, sheet))
    return canvas.text()


def _lay_out(
    element: Element,
    parent_context: _Context,
    parent_matches: SelectorMatches,
    sheet: StyleSheet,
) -> Iterator[tuple[Element, _Context, SelectorMatches]]:
    tag, (style, matches) = element.tag, sheet.style(element, parent_matches)
    if tag in _NON_RENDERED_TAGS or style.get("display") == "none":
        return
    display = _resolve_display(tag, style)
    _add_separator(tag, display, parent_context)
    if tag == "br":
        parent_context.canvas.add_break()
    context = _enter_element(element, display, _inherit_style(style, parent_context))
    is_collapsed = tag == "details" and "open" not in element.attributes
    for child in _input_text(element) if tag == "input" else element.children:
        if isinstance(child, Element):
            if not is_collapsed or child.tag == "summary":
                yield child, context, matches
        elif context.visible and not is_collapsed:
            context.write(child)
    if display == "table":
        parent_context.canvas.end_line()
        parent_context.canvas.put(_render_table(context.table), parent_context.indent)
    elif tag == "li":
        parent_context.canvas.marker = ""
    _add_separator(tag, display, parent_context)


def _input_text(element: Element) -> list[str]:
    """Return the value or placeholder displayed by a text field or button."""
    attributes = element.attributes
    if (attributes.get("type") or "text").lower() not in _TEXT_INPUT_TYPES:
        return []
    return [attributes.get("value") or attributes.get("placeholder") or ""]


def _resolve_display(tag: str, style: dict[str, str]) -> str:
    """Return an element's ``display`` value, falling back to the tag's default if unsupported."""
    display = _TABLE_ROLES.get(tag) or style.get("display")
    if (
        display in _BLOCK_DISPLAYS
        or display in _INLINE_DISPLAYS
        or display == "table-cell"
    ):
        return display
    return "block" if tag in BLOCKS else "inline"


def _add_separator(tag: str, display: str, context: _Context) -> None:
    """Separate an element from its siblings with a blank line, line break or space as needed."""
    if display in _BLOCK_DISPLAYS or tag == "li":
        context.canvas.end_line(2 if tag in PARAGRAPHS and not context.indent else 1)
    elif tag in _FORM_CONTROL_TAGS or display == "table-cell":
        context.canvas.flow(" ", context.indent)


def _inherit_style(style: dict[str, str], context: _Context) -> _Context:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = replace(context, visible=style["visibility"] == "visible")
    if style.get("white-space", "inherit") != "inherit":
        context = replace(context, white_space=style["white-space"])
    return context


def _enter_element(element: Element, display: str, context: _Context) -> _Context:
    """Start a list, list item, table, row or cell, and return the context for its children."""
    tag = element.tag
    if display == "table":
        context = replace(context, table=[[]])
    elif display == "table-row" and context.table:
        context.table.append([])
    elif display == "table-cell" and context.table:
        colspan = min(max(_parse_int_attribute(element, "colspan"), 1), _MAX_SPAN)
        cell = _Cell(colspan, _parse_int_attribute(element, "rowspan"), tag == "th")
        context.table[-1].append(cell)
        context = replace(context, canvas=cell.canvas, indent=0, table=None)

    if tag in LISTS:
        return replace(
            context, numbering=_ListNumbering(element) if tag == "ol" else None
        )
    if tag == "li":
        marker = context.numbering.marker(element) if context.numbering else "- "
        context.canvas.marker = marker
        return replace(context, indent=min(context.indent + len(marker), _MAX_INDENT))
    return context


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    digits = re.match(
        r"\s*-?[0-9]{1,9}", element.attributes.get(attribute) or "", re.ASCII
    )
    return int(digits[0]) if digits else default


def _display_width(text: str) -> int:
    """Return the width of ``text`` in terminal columns."""
    if text.isascii():
        return len(text)
    n_wide = sum(unicodedata.east_asian_width(char) in ("W", "F") for char in text)
    return len(text) + n_wide - sum(unicodedata.combining(char) > 0 for char in text)


def _render_table(rows: list[list[_Cell]]) -> str:
    """Render a data table as aligned columns, or a layout table as consecutive paragraphs."""
    texts = [cell.canvas.text() for row in rows for cell in row]
    is_grid = sum(len(row) > 1 for row in rows) > 1
    is_data_table = is_grid or any(cell.is_header for row in rows for cell in row)
    if len(texts) == 1 or (not is_data_table and any("\n\n" in text for text in texts)):
        return "\n\n".join(filter(None, texts))

    grid, rowspan_ends, widths = [], {}, {}
    for row_idx, row in enumerate(rows):
        row_texts, column = {}, 0
        for cell in row:
            while rowspan_ends.get(column, 0) > row_idx:
                column += 1
            if text := re.sub("\n+", " ", cell.canvas.text()):
                row_texts[column] = text
                widths[column] = max(widths.get(column, 0), _display_width(text))
            if cell.rows > 1:
                spanned = range(column, column + cell.columns)
                rowspan_ends |= dict.fromkeys(spanned, row_idx + cell.rows)
            column += cell.columns
        if row_texts:
            grid.append(row_texts)

    columns, lines = sorted(widths), []
    if len(grid) * sum(widths[col] for col in columns[:-1]) > _MAX_PADDING * sum(
        map(len, texts)
    ):
        return "\n".join(" | ".join(row_texts.values()) for row_texts in grid)
    for row_texts in grid:
        last_col = max(row_texts)
        leading_cells = (
            (row_texts.get(col, ""), widths[col])
            for col in columns[: columns.index(last_col)]
        )
        padded = (
            text + " " * (width - _display_width(text)) for text, width in leading_cells
        )
        lines.append(" | ".join([*padded, row_texts[last_col]]))
    return "\n".join(lines)
