"""Titles and links from raw HTML records by pattern matching (not a full HTML parser)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of the first title element; tag names case-insensitive.
TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title>"
# href values, double- or single-quoted, of anchor tags in document order.
HREF = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*(["'])(.*?)\1"""


def extract_html_fields(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Per page: title (trimmed, entities kept; NULL without one), links and their count."""
    html = F.col(html_col)
    title = F.when(html.rlike(TITLE), F.regexp_replace(F.regexp_extract(html, TITLE, 1),
                                                       r"\A\s+|\s+\z", ""))
    links = F.coalesce(F.regexp_extract_all(html, F.lit(HREF), 2), F.array().cast("array<string>"))
    return pages.select("page_id", title.alias("title"), links.alias("links"),
                        F.size(links).cast("int").alias("n_links"))
