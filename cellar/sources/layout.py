"""Physical layouts: key-clustered cell tables and compaction of small files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Folder column of a sorted table. Spark stores an empty folder value as NULL, so the names in it have a prefix.
FOLDER, PREFIX = "in_family", "f-"


def write_sorted_table(cells: DataFrame, path: str, n_files: int = 16,
                       family: str = "family", key: str = "row_key") -> None:
    """Write cells clustered by key range, one folder per family; read it with :func:`read_sorted_table`.

    Rows are range partitioned on ``(family, key)`` into about ``n_files``
    partitions per family, so every file holds a contiguous key range of one
    family, no key spans two files, and rows are sorted by key inside a file.
    Scans on key ranges then skip files by their min/max statistics, family
    filters skip folders, and lookups of single keys skip row groups whose
    Bloom filter lacks the key. The number of families is read first; it is
    a property of the table design and small.
    """
    n_families = max(1, cells.select(family).distinct().count())
    (cells.withColumn(FOLDER, F.concat(F.lit(PREFIX), family))
     .repartitionByRange(n_files * n_families, FOLDER, key)
     .sortWithinPartitions(FOLDER, key)
     .write.mode("errorifexists").partitionBy(FOLDER)
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


def read_sorted_table(spark: SparkSession, path: str, schema: StructType, families: Sequence[str] | None = None) -> DataFrame:
    """A table written by :func:`write_sorted_table`; with ``families`` only their folders are read."""
    table = spark.read.schema(StructType(schema.fields).add(FOLDER, "string")).parquet(path)
    if families is not None:
        table = table.where(F.col(FOLDER).isin(*[PREFIX + f for f in families]))
    return table.drop(FOLDER)


def dataset_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024,
                  fmt: str = "parquet") -> int:
    """Rewrite the dataset at ``src`` as about ``ceil(bytes / target)`` files at ``dst``.

    Partitions are merged without a shuffle (``coalesce``), rows unchanged;
    the source stays in place. Returns the number of output partitions.
    """
    n = max(1, math.ceil(dataset_bytes(spark, src) / target_bytes))
    spark.read.format(fmt).load(src).coalesce(n).write.mode("errorifexists").format(fmt).save(dst)
    return n
