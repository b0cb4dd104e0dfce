"""Extract all visible text from web pages, preserving its layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from footfall.llm.html_layout import render
from footfall.llm.html_sheets import apply_stylesheets
from footfall.llm.html_tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column rendered from each row's full ``html``. Requires no shuffle.

    Excludes scripts, styles, the title, comments and content unconditionally hidden by an attribute,
    inline style or embedded stylesheet. External stylesheets aren't fetched, and boilerplate isn't
    removed. Malformed markup is repaired and never raises, and nesting depth is unlimited.

    Null, empty and fully hidden pages produce an empty string. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_visible_text(html_batch: pa.Array) -> pa.Array:
        sources = (
            (html.as_py() or b"").decode(errors="replace")
            for html in html_batch.cast(pa.large_binary())
        )
        return pa.array(
            [render(apply_stylesheets(parse(html))) for html in sources], pa.string()
        )

    return pages.withColumn("text", extract_visible_text("html"))
