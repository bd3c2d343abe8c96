"""A stored cell table: read-only base data plus appended mutation files.

Writes never rewrite data: each append lands in its own folder below the
table root, and a read is the union of the base paths and every appended
folder. Puts and delete markers are both just appended rows; reads resolve
them (see :mod:`cellar.operators.cells`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.cells import CELL_COLUMNS, stamp_missing_ts

CELL_SCHEMA = ("row_key string, family string, qualifier string, ts bigint, seq bigint, "
               "op string, value string")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class CellTable:
    """Cells stored as Parquet under ``root``, optionally over base paths."""

    def __init__(self, spark: SparkSession, root: str, base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = tuple(base_paths)

    def read(self) -> DataFrame:
        paths = list(self.base_paths)
        if _exists(self.spark, f"{self.root}/appends"):
            paths.append(f"{self.root}/appends/*")
        if not paths:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self.spark.read.schema(CELL_SCHEMA).parquet(*paths).select(*CELL_COLUMNS)

    def append(self, rows: DataFrame) -> str:
        """Append rows in their own folder; returns that folder."""
        path = f"{self.root}/appends/{uuid.uuid4().hex}"
        rows.select(*CELL_COLUMNS).write.mode("errorifexists").parquet(path)
        return path

    def next_seq(self) -> int:
        """One past the largest stored ``seq``."""
        top = self.read().agg(F.max("seq")).first()[0]
        return 0 if top is None else int(top) + 1


def append_mutations(table: CellTable, batch: DataFrame, now: int) -> DataFrame:
    """Append a batch of mutations, skipping any ``seq`` already stored.

    Replays repeat an earlier row exactly, so one row per ``seq`` is kept;
    puts without ``ts`` are stamped with ``now``. Running the same batch
    again appends nothing. Returns the rows appended.
    """
    fresh = stamp_missing_ts(batch.select(*CELL_COLUMNS), now).dropDuplicates(["seq"])
    stored = table.read().select("seq")
    new = fresh.join(stored, "seq", "left_anti").select(*CELL_COLUMNS)
    table.append(new)
    return new


def add_markers(table: CellTable, targets: DataFrame, op: str) -> None:
    """Append one ``op`` marker per target row (row_key, family, qualifier, ts).

    Marker ``seq`` values continue after the largest stored one.
    """
    base = table.next_seq()
    qualifier = F.lit(None).cast("string") if op == "del_family" else F.col("qualifier")
    markers = targets.select(
        "row_key", "family", qualifier.alias("qualifier"), F.col("ts").cast("bigint").alias("ts"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("seq"),
        F.lit(op).alias("op"), F.lit(None).cast("string").alias("value"))
    table.append(markers)
