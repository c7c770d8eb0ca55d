"""Parses HTML into a tree of visible elements, inferring any omitted optional tags.

Accepts any string and runs in linear time. Visibility is determined by the elements, their
attributes and the page's own styles. No external resources are fetched and no scripts are run.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

from riskloom.llm.html_style import HIDDEN_VALUES_BY_PROPERTY, StyleSheet

# Deeper elements are flattened into their ancestor at this depth, as in browsers. No text is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard that affect text extraction.
VOID_TAGS = {
    *"area base br col embed frame hr img input link meta param source track wbr".split()
}
RAW_TEXT_TAGS = {
    *"iframe noembed noframes noscript script style textarea title xmp".split()
}
HIDDEN_TAGS = {
    *"""audio canvas datalist iframe noembed noframes noscript rp script style svg template title
    video""".split()
}
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *LIST_TAGS,
    *"""address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split(),
}

_TABLE_CONTAINER_TAGS = {"table", "tr", *ROW_GROUP_TAGS}
_TABLE_PART_TAGS = {"caption", "tr", *CELL_TAGS, *ROW_GROUP_TAGS}
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")
_IGNORED_TAGS = {"body", "colgroup", "head", "html"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    "dd": (("dd", "dt"), ("dl", *_SCOPE_TAGS)),
    "dt": (("dd", "dt"), ("dl", *_SCOPE_TAGS)),
    "option": (("option",), ("select", *_SCOPE_TAGS)),
    "rp": (("rp", "rt"), ("ruby", *_SCOPE_TAGS)),
    "rt": (("rp", "rt"), ("ruby", *_SCOPE_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I | re.ASCII) for tag in RAW_TEXT_TAGS
}
_LONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{8})")


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attrs)[::-1]
    }


class Element:
    """An HTML element with its attributes, style, and visible child elements and text nodes."""

    def __init__(
        self,
        tag: str,
        raw_attrs: str,
        sheet: StyleSheet,
        parent: "Element | None" = None,
    ):
        self.tag = tag
        self.children = []
        self.attributes = _parse_attributes(raw_attrs)
        self.style = sheet.style_of(tag, self.attributes)
        self.visibility = self.style.get("visibility", parent and parent.visibility)
        inherited = "pre" if tag in PREFORMATTED_TAGS else parent and parent.white_space
        self.white_space = self.style.get("white-space", inherited)

    def _is_displayed(self) -> bool:
        is_closed = self.tag == "dialog" and "open" not in self.attributes
        default = "none" if is_closed or "hidden" in self.attributes else ""
        return (
            self.tag not in HIDDEN_TAGS and self.style.get("display", default) != "none"
        )

    def shows(self, child: "Element | str") -> bool:
        """Return whether ``child`` is visible, assuming this element is displayed."""
        is_text = isinstance(child, str)
        if self.tag == "details" and "open" not in self.attributes:
            return not is_text and child.tag == "summary" and child._is_displayed()
        return (
            self.visibility not in HIDDEN_VALUES_BY_PROPERTY["visibility"]
            if is_text
            else child._is_displayed()
        )


class _TreeBuilder:
    """Builds the tree using a stack of (open element, target child list, nearest block depth)."""

    def __init__(self, sheet: StyleSheet):
        # Ignore styles on the body, since pages only hide it until a script has run.
        self.root = Element("body", "", StyleSheet())
        self._sheet = sheet
        self._open = [(self.root, self.root.children, 0)]
        self._depths = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0].tag].pop()

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if is_in_scope := depth > 0 and depth >= self._innermost(scope_tags):
            self._close_from(depth)
        return is_in_scope

    def _push(self, tag: str, raw_attrs: str = "") -> None:
        parent, siblings, block_depth = self._open[-1]
        element = Element(tag, raw_attrs, self._sheet, parent)
        depth = len(self._open)
        children = element.children
        if parent.shows(element):
            siblings.append(element)
            children = siblings if depth > MAX_DEPTH else children
        if tag not in VOID_TAGS:
            self._depths[tag].append(depth)
            is_block = tag in BLOCK_TAGS or tag in _TABLE_PART_TAGS
            self._open.append((element, children, depth if is_block else block_depth))

    def _start_table_part(self, tag: str, raw_attrs: str) -> None:
        if not self._innermost(["table"]):
            return
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._close_from(self._innermost(["table", "template", *parent_tags]) + 1)
        if tag in CELL_TAGS and self._open[-1][0].tag != "tr":
            self._push("tr")
        self._push(tag, raw_attrs)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        """Handle a start tag."""
        if tag in _TABLE_PART_TAGS:
            self._start_table_part(tag, raw_attrs)
        elif tag not in _IGNORED_TAGS:
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._close(["p"], _SCOPE_TAGS)
            current_tag = self._open[-1][0].tag
            if (
                {tag, current_tag} <= HEADING_TAGS
                or tag == "table"
                and current_tag in _TABLE_CONTAINER_TAGS
            ):
                self.end(tag)
            self._push(tag, raw_attrs)

    def end(self, tag: str) -> None:
        """Handle an end tag. An inline element's end tag never closes a block."""
        if tag == "br":
            self.start(tag)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close([tag], ["table", "template"])
        elif tag in HIDDEN_TAGS:
            self._close([tag], [])
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            scope_tags = _IMPLIED_END_TAGS[tag][1] if tag == "li" else _SCOPE_TAGS
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], scope_tags
                )
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif (depths := self._depths.get(tag)) and depths[-1] > self._open[-1][2]:
            self._close_from(depths[-1])

    def text(self, text: str) -> None:
        """Handle the text between two tags."""
        parent, children, _ = self._open[-1]
        if parent.shows(text):
            strip_newline = parent.tag in PREFORMATTED_TAGS and not children
            children.append(text.removeprefix("\n") if strip_newline else text)


def _resolve_references(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and Python
    # rejects integer strings with thousands of digits.
    return unescape(_LONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (name, is end tag, raw attributes, following text) for each tag.

    The start of the page and comments are emitted as tags with an empty name.
    """
    tag = ""
    is_end = False
    raw_attrs = ""
    position = 0
    while True:
        is_raw = tag in RAW_TEXT_TAGS and not is_end
        search_start = (
            _RAW_TEXT_END[tag].search(html, position).start() if is_raw else position
        )
        match = _MARKUP.search(html, search_start)
        text = html[position : match and match.start()]
        is_literal = is_raw and tag != "textarea"
        yield tag, is_end, raw_attrs, text if is_literal else _resolve_references(text)
        if not match:
            return
        position, (slash, tag, raw_attrs) = match.end(), match.groups("")
        tag, is_end = tag.lower(), bool(slash)


def _build_style_sheet(tokens: Iterable[tuple[str, bool, str, str]]) -> StyleSheet:
    """Merge all ``<style>`` elements outside templates. Each applies page-wide wherever it appears."""
    sheet, template_depth = StyleSheet(), 0
    for tag, is_end, raw_attrs, text in tokens:
        if tag == "template":
            template_depth = max(0, template_depth + (-1 if is_end else 1))
        elif tag == "style" and not is_end and not template_depth:
            media = _parse_attributes(raw_attrs).get("media", "").strip().lower()
            sheet.add(text, is_conditional=media not in ("", "all", "screen"))
    return sheet


def parse(html: str) -> Element:
    """Parse a page and return its body element with hidden content removed."""
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    tokens = list(_tokenize(html.replace("\r\n", "\n").replace("\r", "\n")))
    builder = _TreeBuilder(_build_style_sheet(tokens))
    for tag, is_end, raw_attrs, text in tokens:
        if is_end:
            builder.end(tag)
        elif tag and not (tag == "svg" and raw_attrs.endswith("/")):
            builder.start(tag, raw_attrs)
        if text:
            builder.text(text)
    return builder.root
