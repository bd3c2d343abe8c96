"""Turn raw documents into a training mix, one stage after the other.

Each stage is a function (spark, docs, data_dir) that returns documents with
the columns it was given. Stages are written as Parquet and read again, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import decontaminate, line_dedup, simhash_dedup, source_mix, toxic_segments
from cellar.llm.common import fold, stored
from cellar.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from four fifths of the labels."""
    model = toxic_segments.fit(docs, read_table(spark, data_dir, "labels"), fold(F.col("doc_id")) != 0)
    return toxic_segments.drop_toxic(docs, model)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that at least 10 documents share, but from the first of these; no document goes."""
    cut = line_dedup.drop_common_lines(docs, keep_first=True)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; adds ``taken``, the words to read of each document."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("simhash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
