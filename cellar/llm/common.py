"""Pieces the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint. Spark also knows the stored table's
    size, so it broadcasts it in joins only while it is small.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, train: Column, max_rows: int) -> DataFrame:
    """Texts with their 0/1 label (columns text, label), for fitting a classifier.

    ``train`` is a condition on ``doc_id``. About ``max_rows`` labelled
    documents are used, chosen by a hash of their id; fewer labels are all
    used. The chosen labels are at most a few MB, which makes their broadcast
    safe at any size of the corpus. Of repeated labels the largest holds.
    """
    wanted = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & train)
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, max_rows / max(1, wanted.count()))
    part = F.pmod(F.xxhash64(F.lit("label sample"), "doc_id"), F.lit(1_000_000))
    chosen = wanted.where(part < F.lit(int(share * 1_000_000)))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches sorted by integer ``keys`` anew, so that none splits a group of equal keys."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        starts = group_starts(table, keys)
        if starts[-1]:
            yield table.slice(0, starts[-1])
        held = table.slice(starts[-1]).combine_chunks()
    if held is not None:
        yield held


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new combination of ``keys`` begins."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def deal_groups(members: DataFrame, limit: int) -> DataFrame:
    """Bring members of a bucket together in groups of bounded size.

    ``members`` has ``bucket``, ``home`` (boolean) and ``id``. Each home row
    shares exactly one group (``bucket``, ``part``) with each other row that
    is not a home row. A bucket with more than ``limit`` rows of either kind
    is cut into a grid of parts, which spread over tasks. Rows arrive sorted
    by group.
    """
    hot = stored(members.groupBy("bucket").agg(F.count_if("home").alias("h"), F.count_if(~F.col("home")).alias("v"))
                 .where((F.col("h") > limit) | (F.col("v") > limit))
                 .select("bucket", F.greatest(F.ceil(F.col("h") / limit), F.lit(1)).cast("long").alias("h"),
                         F.greatest(F.ceil(F.col("v") / limit), F.lit(1)).cast("long").alias("v")), "hot-buckets")
    one = F.lit(1).cast("long")
    h, v = F.coalesce("h", one), F.coalesce("v", one)
    at = F.xxhash64(F.lit("part"), "id")
    row = F.pmod(at, h) * v
    parts = F.when(F.col("home"), F.sequence(row, row + v - one)).otherwise(
        F.sequence(F.pmod(at, v), F.pmod(at, v) + (h - one) * v, v))
    return (members.join(hot, "bucket", "left").withColumn("part", F.explode(parts)).drop("h", "v")
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))
