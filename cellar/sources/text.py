"""Line-oriented text input and tab-separated key/value output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Splittable line scan: one row per line with its file, ``value`` column.

    Lines split at LF, CR or CRLF; blank lines are kept; there is no header
    or quoting.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.text(paths)
            .withColumn("src_file", F.input_file_name()))


def lines_under(lines: DataFrame, prefix: str, path_col: str = "src_file") -> DataFrame:
    """Rows of a line table whose source file lies under ``prefix``.

    ``startswith`` is pushed down to the Parquet scan.
    """
    return lines.filter(F.col(path_col).startswith(prefix))


def _require_not_null(c: Column, what: str) -> Column:
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {what} cannot be written as text"))).otherwise(c)


def write_kv_text(df: DataFrame, path: str, key: str, value: str | None = None,
                  sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines, or bare keys, as text files.

    With ``sort`` the output is in key byte order across the part files in
    name order (range partitioned, then sorted). NULL keys or values fail the
    job instead of shifting fields. An existing ``path`` fails the job.
    """
    k = _require_not_null(F.col(key).cast("string"), "key")
    if value is None:
        out = df.select(k.alias("k"), k.alias("value"))
    else:
        v = _require_not_null(F.col(value).cast("string"), "value")
        out = df.select(k.alias("k"), F.concat_ws("\t", k, v).alias("value"))
    if sort:
        out = out.orderBy("k")
    out.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_kv_text(spark: SparkSession, path: str, key: str = "key",
                 value: str | None = "value") -> DataFrame:
    """Read lines written by :func:`write_kv_text` back into columns.

    Only LF ends a line, so a CR inside a key survives the round trip.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if value is None:
        return lines.select(F.col("value").alias(key))
    return lines.select(
        F.regexp_extract("value", r"\A([^\t]*)\t", 1).alias(key),
        F.regexp_extract("value", r"(?s)\t(.*)\z", 1).alias(value))
