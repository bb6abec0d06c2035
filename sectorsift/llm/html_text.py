"""Layout-aware extraction of the visible text of web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.batches import Columns, with_computed_columns
from sectorsift.llm.html_layout import render
from sectorsift.llm.html_tree import parse


def render_pages(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from each page's ``html``.

    Paragraphs are separated by a blank line and other blocks by a line break. List items get a
    dash, number or letter and are indented by depth, table cells are aligned in columns, ``pre``
    preserves whitespace, and buttons and text fields show their value. Scripts, embedded content,
    closed dialogs and details, and anything hidden by CSS or the ``hidden`` attribute are excluded.

    Pages are processed independently and in full, without a shuffle, so other columns can have any
    type. Null ``html`` returns nulls, a page with no visible content returns empty text, and
    malformed markup never raises an error. Empty input returns an empty result.
    """
    return with_computed_columns(
        pages, F.col("html"), _render_all, "title string, text string"
    )


def _render_all(sources: pa.Array) -> Columns:
    titles, texts = [], []
    for html in sources.to_pylist():
        page = None if html is None else parse(html)
        titles.append(page and page.title)
        texts.append(page and render(page))
    return {"title": titles, "text": texts}
