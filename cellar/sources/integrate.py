"""Landing several sources in one table tagged by origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integrate_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union of the sources by column name plus ``origin``; missing columns are NULL.

    No data moves between tasks: the union is a concatenation of scans.
    """
    out = None
    for origin, df in sources.items():
        tagged = df.select(F.lit(origin).alias("origin"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
