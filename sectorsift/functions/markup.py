"""Text and link extraction from real-world HTML, including unclosed, nested and truncated markup.

A single regex separates text from markup. Spark applies it to extract page text and links, and
Python only decodes character references, for which Spark has no built-in. Extracting the text of
specific elements depends on nesting, so there the regex runs in Python too. Nulls propagate.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sectorsift.functions.arrow import map_arrays, map_strings

# Elements whose text is included in the corpus, in concatenation order.
CONTENT_TAGS = ("p", "h", "li", "span", "td")

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# These patterns behave the same in Java and Python. An unclosed quote consumes the rest of the page.
_END_OF_INPUT = r"(?!.)"
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=|[^>=]++)*+"""
_ATTRIBUTE = r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""


def _step(tag_pattern: str) -> str:
    """Build a regex that matches a text fragment and the markup following it.

    The capture groups are the text, the name of a skipped element, the slash of an end tag and,
    for a tag whose name matches ``tag_pattern``, its name and attributes.
    """
    return (
        rf"(?is)((?:[^<]++|<(?![a-z/!?])|<(?!!--)[^>]*+{_END_OF_INPUT})*+)"
        rf"(?:<!--(?:-?>|.*?(?:-->|{_END_OF_INPUT}))"
        rf"|<(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2(?=[\s/>])[^>]*+>?|{_END_OF_INPUT})"
        rf"|<(/?)(?:({tag_pattern})({_ATTRIBUTES})|[a-z][^\s/>]*+{_ATTRIBUTES})>?"
        rf"|<[^>]*+>?|{_END_OF_INPUT})"
    )


_ANY_TAG_PATTERN = _step(r"[a-z][^\s/>]*+")
_LINK_TAG_PATTERN = _step(r"(?<!/)link(?=[\s/>])")

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_CHAR_REFERENCE = re.compile(r"&(#?[0-9A-Za-z]+)([;=]?)")
# Python's int parsing rejects thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def page_text(page: Column) -> Column:
    """Extract all readable text: the fragments between tags, trimmed and joined by spaces."""
    fragments = F.array_remove(
        F.regexp_extract_all(page, F.lit(_ANY_TAG_PATTERN), 1), ""
    )
    return map_arrays(fragments, _join_text_fragments, StringType())


def alternate_link(page: Column, language: str = "nl") -> Column:
    """Return the URL of the page's first alternate link whose ``hreflang`` is ``language``.

    As in a browser, ``&reg`` is a character reference in a URL but ``&region=`` is not.
    """

    def is_alternate(link: Column) -> Column:
        has_alternate_rel = F.array_contains(
            F.split(_extract_attribute(link, "rel"), r"(?U)\s+"), "alternate"
        )
        return (_extract_attribute(link, "hreflang") == language) & has_alternate_rel

    tags = F.regexp_extract_all(
        F.when(page.rlike("(?i)hreflang"), page), F.lit(_LINK_TAG_PATTERN), 5
    )
    links = F.filter(F.array_remove(tags, ""), is_alternate)
    href = F.get(F.transform(links, lambda link: _extract_attribute(link, "href")), 0)
    return map_arrays(
        href, partial(_decode_all, decode=_decode_attribute), StringType()
    )


def tag_text(page: Column, tags: Sequence[str] = CONTENT_TAGS) -> Column:
    """Concatenate the text of the elements in ``tags``, in tag order and then document order.

    An element ends at its own end tag, an ancestor's end tag, or the end of the page.
    Text nested in several selected elements is repeated for each.
    """
    return map_strings(
        page, partial(_extract_element_text, tags=[tag.lower() for tag in tags])
    )


def _extract_attribute(attributes: Column, name: str) -> Column:
    """Return the undecoded value of the last attribute called ``name``, or null if absent."""
    all_attributes = F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), 0)
    matches = F.filter(
        all_attributes, lambda attribute: attribute.rlike(rf"(?i)^{name}(?![^\s=])")
    )
    return F.regexp_replace(F.try_element_at(matches, F.lit(-1)), _ATTRIBUTE, "$2$3$4")


def _decode(text: str) -> str:
    return (
        html.unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _decode_attribute(value: str) -> str:
    def decode_reference(reference: re.Match) -> str:
        name, terminator = reference.groups()
        is_complete = name.startswith("#") or name + terminator in html5
        return _decode(reference[0]) if is_complete else reference[0]

    return _CHAR_REFERENCE.sub(decode_reference, value)


def _decode_all(strings: pa.Array, decode: Callable[[str], str] = _decode) -> pa.Array:
    """Decode character references, once per distinct string containing an ampersand."""
    encoded = strings.filter(pc.match_substring(strings, "&")).unique()
    decoded = pa.array(map(decode, encoded.to_pylist()), strings.type)
    return pc.coalesce(decoded.take(pc.index_in(strings, encoded)), strings)


def _join_text_fragments(pages: pa.ListArray) -> pa.Array:
    fragments = pc.utf8_trim(_decode_all(pages.flatten()), _WHITE_SPACE)
    has_text = pc.not_equal(fragments, "")
    page_indices = pc.list_parent_indices(pages).filter(has_text).to_numpy()
    offsets = pa.array(page_indices.searchsorted(np.arange(len(pages) + 1)), pa.int32())
    page_fragments = pa.ListArray.from_arrays(
        offsets, fragments.filter(has_text), mask=pages.is_null()
    )
    return pc.binary_join(page_fragments, " ")


def _extract_element_text(page: str, tags: Sequence[str]) -> str:
    fragments = []
    spans = {tag: [] for tag in tags}
    open_elements, open_tag_counts = [], Counter()
    for text, _, closing_slash, name, attributes in re.findall(
        _ANY_TAG_PATTERN, page, re.ASCII
    ):
        if text:
            fragments.append(_decode(text))
        name = name.lower()
        if closing_slash:
            while open_tag_counts[name]:
                closed_tag, span = open_elements.pop()
                open_tag_counts[closed_tag] -= 1
                span[1] = len(fragments)
                if closed_tag == name:
                    break
        elif name:
            span = [len(fragments), None]
            if name in spans:
                spans[name].append(span)
            if name in _VOID_TAGS or _is_self_closing(attributes):
                span[1] = len(fragments)
            else:
                open_elements.append((name, span))
                open_tag_counts[name] += 1
    return " ".join(
        "".join(fragments[start:end]) for tag in tags for start, end in spans[tag]
    )


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing tag like ``<p/>``; in ``<p title=a/>`` the slash is in the value."""
    if not attributes.endswith("/"):
        return False
    return re.sub(_ATTRIBUTE, " ", attributes, flags=re.ASCII).endswith("/")
