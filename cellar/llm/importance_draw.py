"""Draw documents that resemble a target collection, by importance weights over hashed word runs.

Runs of words fall into buckets by the CRC-32 of their text. Few words make up
most of a text, so tasks carry the checksum states of frequent words and the
buckets of frequent pairs with them; the long tail of others is hashed where it
occurs. Both ways give the same bucket, so what is frequent settles speed only.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, stored

#: Lower-case letters, digits and all bytes beyond ASCII stay, A to Z become lower case, others part words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of a text that are split at once, and distinct features that a task counts before it hands them on.
BLOCK, DISTINCT = 1 << 20, 500_000


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in order, a block at a time."""
    clean, start = text.translate(WORD_BYTES), 0
    while start < len(clean):
        end = clean.find(b" ", start + BLOCK)
        end = end if end >= 0 else len(clean)
        yield clean[start:end].split()
        start = end


class _Words(dict):
    """CRC-32 state of each frequent word; others are computed."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _Pairs(dict):
    """CRC-32 of each frequent pair of words; others go on from the state of their first word."""

    def __init__(self, pairs: dict[tuple[bytes, bytes], int], words: _Words):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.words[pair[0]])


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words and pairs, and the buckets that all features fall into."""

    words: _Words
    pairs: _Pairs
    run: int
    buckets: int

    def features(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each block of a text, its number of words and the bucket of each feature."""
        last = []
        for words in word_lists(text):
            codes = [*map(self.words.__getitem__, words)]
            if self.run == 2:
                chain = last + words
                codes += map(self.pairs.__getitem__, zip(chain, chain[1:]))
                last = words[-1:] or last
            yield len(words), np.array(codes, np.int64) % self.buckets


def _counted(features: Callable[[bytes], Iterator[Iterator[bytes]]]):
    """Count features within a task; several rows may come for one, to be added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())],
                                                   ["feature", "n"])
        for batch in batches:
            for text in as_bytes(batch["text"]):
                for some in features(text):
                    counts.update(some)
                    if len(counts) > DISTINCT:
                        yield flush()
                        counts.clear()
        yield flush()
    return run


def _frequent(texts: DataFrame, features, most: int) -> list[bytes]:
    """Features that make up at least one in ``most`` of all, so no more than that many."""
    counted = stored(texts.mapInArrow(_counted(features), "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")),
                     "feature-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return [bytes(r.feature) for r in counted.where(F.col("n") * most >= total).select("feature").collect()]


def frequent_features(texts: DataFrame, run: int = 1, buckets: int = 10_000, max_words: int = 100_000,
                      max_pairs: int = 100_000) -> Vocabulary:
    """Frequent words and, for runs of two, frequent pairs of these, counted over all of ``texts``."""
    words = _Words((w, zlib.crc32(w)) for w in _frequent(texts, word_lists, max_words))
    pairs = _Pairs({}, words)
    if run == 2:
        known = frozenset(words)
        joined = lambda text: ([a + b" " + b for a, b in zip(some, some[1:]) if a in known and b in known]
                               for some in word_lists(text))
        pairs.update((tuple(p.split(b" ")), zlib.crc32(p)) for p in _frequent(texts, joined, max_pairs))
    return Vocabulary(words, pairs, run, buckets)


def bucket_totals(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Features of all ``texts`` in each bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary.buckets, np.int64)
        for batch in batches:
            for text in as_bytes(batch["text"]):
                for _, features in vocabulary.features(text):
                    np.add.at(found, features, 1)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["bucket", "n"])

    totals = np.zeros(vocabulary.buckets, np.int64)
    for bucket, n in texts.mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's share in the target to that in the corpus, one added to each, in floored thousandths."""
    over = (target + 1.0) * float(corpus.sum() + len(corpus))
    under = (corpus + 1.0) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(over / under)).astype(np.int64)


def text_weights(text: Column, vocabulary: Vocabulary, gains: np.ndarray) -> Column:
    """Struct of a text's words, features and mean gain, floored; a null or empty text has 0 of each."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            n_words = n = gain = 0
            for more, features in vocabulary.features(text):
                n_words, n, gain = n_words + more, n + len(features), gain + int(gains[features].sum())
            rows.append((n_words, n, gain // n if n else 0))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          ["n_words", "n_features", "weight"])
    return weigh(text)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run: int = 1,
                     buckets: int = 10_000, seed: int = 2024, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they resemble ``target``.

    Both inputs have a ``text``. Features are runs of 1 to ``run`` (1 or 2)
    words. Returns all documents with the columns in ``keep`` in a struct
    ``row``, n_features, weight, score and rank: 1 for the highest score, null
    for those not drawn. The score adds Gumbel noise from a hash of ``seed``
    and ``doc_id`` to the weight, so that the highest scores are a random draw
    in proportion to the weights' exponentials; reruns draw the same rows.

    Documents of fewer than ``min_words`` words are never drawn. Null texts
    have no words, a null doc_id is hashed as an empty one, and ties go to the
    smaller doc_id. Repeated rows are weighed and drawn each.
    """
    vocabulary = frequent_features(docs.select("text"), run, buckets)
    gains = bucket_gains(bucket_totals(docs.select("text"), vocabulary), bucket_totals(target.select("text"), vocabulary))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    weighed = docs.select("doc_id", F.struct(*keep).alias("row"), chance.alias("chance"),
                          text_weights(F.col("text"), vocabulary, gains).alias("w"))
    scored = stored(weighed.select("doc_id", "row", "w.*", (
        F.col("w.weight") + F.floor(-1000 * F.log(-F.log("chance")))).cast("long").alias("score")), "weights")
    return _ranked(scored, percent, min_words).select("row", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the highest scores. Scores are whole thousandths, so few differ, however many rows there are.

    Rows are counted per score; running totals over the scores give the lowest
    one drawn and each score's first rank. Only rows of one score are sorted.
    """
    able = F.col("n_words") >= min_words
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    wanted, above, starts = sum(r.n for r in counts) * percent // 100, 0, []
    for r in counts:
        if above >= wanted:
            break
        starts.append((r.score, above))
        above += r.n
    none = F.lit(None).cast("long")
    if not starts:
        return scored.withColumn("rank", none)
    first = scored.sparkSession.createDataFrame(starts, "score long, above long")
    drawn = able & (F.col("score") >= starts[-1][0])
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features", "weight")
    place = F.row_number().over(order) + F.col("above")
    high = scored.where(drawn).join(F.broadcast(first), "score").withColumn("rank", place.cast("long")).withColumn(
        "rank", F.when(F.col("rank") <= wanted, F.col("rank"))).drop("above")
    return scored.where(~drawn).withColumn("rank", none).unionByName(high)
