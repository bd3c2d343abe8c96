"""Document collections: JSON exports without a fixed schema, and XML records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.functions.json import is_json_object_text
from cellar.operators.keyed import Split


def newest_versions(raw: DataFrame, id_col: str, time_col: str, body_col: str) -> DataFrame:
    """The row with the latest ``time_col`` per id (one map-side combined shuffle)."""
    return (raw.groupBy(id_col)
            .agg(F.max(time_col).alias(time_col), F.max_by(body_col, time_col).alias(body_col)))


def load_json_collection(raw: DataFrame, id_col: str = "doc_id", time_col: str = "updated",
                         body_col: str = "body") -> Split:
    """Parse the newest version of each document as VARIANT.

    A newest version whose body is not valid JSON holding an object is
    rejected (``reason`` ``invalid_json``) and the document is absent; an
    older valid version does not stand in. Field values and JSON types are
    kept as written.
    """
    newest = newest_versions(raw, id_col, time_col, body_col)
    ok = is_json_object_text(F.col(body_col))
    good = newest.filter(ok).select(id_col, time_col, F.parse_json(body_col).alias("doc"))
    bad = newest.filter(~ok).withColumn("reason", F.lit("invalid_json"))
    return Split(good=good, rejected=bad)


def read_json_docs(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON lines with no declared schema: ``line_no``-free ``doc VARIANT`` rows.

    Lines that are not JSON objects are dropped; use
    :func:`load_json_collection` to keep them as rejected rows.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.filter(is_json_object_text(F.col("value"))).select(F.parse_json("value").alias("doc"))


def read_xml_docs(spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None) -> DataFrame:
    """Read XML records with the given row tag as rows.

    Surrounding spaces in text are kept; attributes appear as ``_name``
    columns. Pass a schema of strings to keep text exactly as written.
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag)
              .option("ignoreSurroundingSpaces", "false").option("attributePrefix", "_"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
