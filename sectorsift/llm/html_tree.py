"""Lenient HTML parser that builds a document tree, inferring omitted start and end tags."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
PARAGRAPHS = HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav section summary".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FOREIGN_TAGS = frozenset({"math", "svg"})
_ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
_TABLE_PARTS = CELLS | _ROW_GROUPS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = CELLS | _TABLE_SCOPE | {"caption", "object"}
_INLINE_SCOPE = _SCOPE | BLOCKS
# Non-block elements whose end tag also closes any blocks still open inside them.
_CONTAINERS = _FOREIGN_TAGS | frozenset(
    "audio button canvas iframe noscript object select video".split()
)
# Elements that close at their end tag even if a nested block is still open.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_MAX_MISNESTED_ELEMENTS = 32
# Elements whose content is not rendered, so style sheets inside them have no effect.
_INERT_TAGS = frozenset("iframe noembed noframes noscript template".split())
_SCREEN_MEDIA_QUERY = re.compile(
    r"(?:^|,)\s*(?:only\s+)?(?:all|screen)\s*(?:,|$)|^\s*$", re.IGNORECASE
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "tr": ({"tr", "caption", "colgroup"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}

# Python's int() rejects strings with thousands of digits. Eight already exceed the Unicode range.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and ordered children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page. ``title`` is None if the page has no title."""

    root: Element
    title: str | None
    style_sheet: str


def parse(html: str) -> Page:
    """Parse any string into a document tree. A truncated trailing tag or comment is dropped."""
    builder = _TreeBuilder()
    markup = (
        _LONG_NUMERIC_REFERENCE.sub(r"&#\1", html)
        .replace("\r\n", "\n")
        .replace("\0", "")
    )
    # The parser buffers text that may end in a character reference; a trailing "<" flushes it.
    builder.feed(markup.removeprefix("\ufeff") + "<")
    title = " ".join(_own_text(builder.titles[0]).split()) if builder.titles else None
    return Page(builder.root, title, "\n".join(map(_own_text, builder.styles)))


def _own_text(element: Element) -> str:
    return "".join(child for child in element.children if isinstance(child, str))


class _TreeBuilder(HTMLParser):
    """Builds a tree from ``HTMLParser`` events in time linear in the page size."""

    def __init__(self):
        super().__init__()
        self._body = Element("body")
        self.root = Element("html", children=[self._body])
        self.titles: list[Element] = []
        self.styles: list[Element] = []
        self._open = [self._body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "body"):
            for name, value in attributes:
                (self.root if tag == "html" else self._body).attributes.setdefault(
                    name, value
                )
        # Head content is never rendered, so it can safely go into the body.
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and "table" not in self._depths
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._end({"p"}, _SCOPE | _CONTAINERS)
        if tag in CELLS and self._depth({"tr"}) < self._depth({"table"}):
            self.handle_starttag("tr", [])
        if tag == "tr" and self._depth(_ROW_GROUPS) < self._depth({"table"}):
            self.handle_starttag("tbody", [])

        element = Element(tag, dict(reversed(attributes)))
        if tag == "style" and not self._depth(_INERT_TAGS):
            if _SCREEN_MEDIA_QUERY.search(element.attributes.get("media") or ""):
                self.styles.append(element)
        elif tag == "title" and not self._depth(_FOREIGN_TAGS):
            self.titles.append(element)
        self._begin(element)

    def handle_startendtag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in _VOID_TAGS | BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "template":
            scope = ()
        elif tag == "table" or tag in _TABLE_PARTS:
            scope = _TABLE_SCOPE
        else:
            scope = _SCOPE if tag in BLOCKS or tag in _CONTAINERS else _INLINE_SCOPE
        if self._end(HEADINGS if tag in HEADINGS else {tag}, scope):
            return
        if tag in ("br", "p"):
            self._open[-1].children.append(Element(tag))
        elif tag in _FORMATTING_TAGS and self._depth({tag}) > self._depth(_SCOPE):
            self._untangle(tag)

    def handle_data(self, text: str) -> None:
        self._open[-1].children.append(text)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a bogus comment, as browsers do, instead of raising an error."""
        return self.parse_bogus_comment(start, report)

    def _depth(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _begin(self, element: Element) -> None:
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._depths[element.tag].append(len(self._open))
            self._open.append(element)

    def _untangle(self, tag: str) -> None:
        """Close a misnested formatting element and reopen its unclosed blocks after it.

        Their existing content keeps the formatting. Very deeply nested blocks are closed without
        being reopened, which keeps parsing linear and still preserves all text.
        """
        depth = self._depth({tag})
        chain = self._open[depth : depth + _MAX_MISNESTED_ELEMENTS]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(chain)
            if child.tag in BLOCKS
        ]
        self._end({tag}, ())
        for block in blocks:
            block.children = [Element(tag, chain[0].attributes, block.children)]
            self._begin(block)

    def _end(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost element in ``tags``, unless a ``scope`` element is open inside it."""
        depth = self._depth(tags)
        if not depth or (depth < len(self._open) - 1 and depth < self._depth(scope)):
            return False
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        return True
