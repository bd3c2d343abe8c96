"""Text log-probabilities from bigram, word and uniform estimates mixed by deleted interpolation.

Counting one row for each bigram of a corpus would shuffle several times its
size. Here documents are read in chunks. A chunk sends each of its distinct
words and bigrams once, in sorted blocks of hashes with its own counts, to the
bucket that adds up that range of hashes, and gets the corpus counts back. So
a word that every document has reaches its bucket once per chunk.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellar.llm.common import as_bytes, stored

#: Bytes of text in a chunk, unless one document has more.
CHUNK_BYTES = 12_000_000
#: Hashes of the end of a text, which counts as a token, and of its start, which only precedes one.
END, START = (np.uint64(xxhash.xxh3_64_intdigest(mark)) for mark in (b"\n", b"\t"))


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk: its documents, their lengths in tokens, the hash of each word, and all tokens as numbers."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        sizes = np.cumsum([0, *map(len, texts)]) // CHUNK_BYTES
        for n in np.unique(sizes[:-1]):
            rows = np.flatnonzero(sizes[:-1] == n)
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            end = numbers[b"\n"]
            tokens, lengths = [], []
            for i in rows:
                words = texts[i].lower().split()
                tokens += [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)), [end]]
                lengths.append(len(words) + 1)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            part = batch.slice(rows[0], len(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), *(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), part[c]) for c in ("doc_id", "train")),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([hashes.tobytes()], pa.binary()),
                 pa.array([_pack(np.concatenate(tokens))], pa.binary())],
                ["chunk", "doc_id", "train", "lengths", "words", "tokens"])


class _Chunk:
    """The distinct words and bigrams of a chunk as sorted hashes, and where each token's are."""

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"])
        self.train = np.repeat(np.array(row["train"], dtype=bool), self.lengths)
        hashes = np.append(np.frombuffer(row["words"], dtype=np.uint64), START)
        self.tokens = _unpack(row["tokens"]).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        n = len(hashes)
        before = np.roll(self.tokens, 1)
        before[self.starts] = n - 1
        before *= n
        before += self.tokens
        pairs, at = np.unique(before, return_inverse=True)
        self.pair_at, self.tokens = at.astype(np.uint32), self.tokens.astype(np.uint32)
        del before, at
        self.first, self.second = pairs // n, pairs % n
        mixed = hashes[self.first] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.second]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        one = np.uint64(1)  # even for words, odd for bigrams
        keys = np.concatenate([hashes[:-1] & ~one, (mixed ^ (mixed >> np.uint64(32))) | one])
        self.order = keys.argsort()
        self.keys = keys[self.order]
        self.n_words = n - 1

    def counts(self) -> np.ndarray:
        """How often the chunk's training documents have each key."""
        words = np.bincount(self.tokens, weights=self.train, minlength=self.n_words)
        return np.concatenate([words, np.bincount(self.pair_at, weights=self.train)])[self.order]

    def with_totals(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct bigram: corpus counts of itself, of its first word and of its second word."""
        parts = sorted(answers.select(["bucket", "totals"]).to_pylist(), key=lambda a: a["bucket"])
        totals = np.empty(len(self.keys))
        totals[self.order] = np.concatenate([_unpack(a["totals"]) for a in parts])
        words = np.append(totals[:self.n_words], totals[0])  # as many starts as ends, and the end is word 0
        return totals[self.n_words:], words[self.first], words[self.second]


def _ask(bits: int):
    """Cut each chunk's keys by their first ``bits`` bits into blocks for the buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                counts = chunk.counts()
                buckets = (chunk.keys >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(buckets, prepend=-1))
                spans = list(zip(starts, np.append(starts[1:], len(buckets))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets[starts]), pa.array([row["chunk"]] * len(spans), pa.int64()),
                     pa.array([_pack(np.diff(chunk.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                     pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary())],
                    ["bucket", "chunk", "keys", "counts"])
    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up a bucket's counts and return them to each chunk; ``known`` on the first row is its number of words."""
    keys = [np.cumsum(_unpack(k)) for k in asked["keys"].to_pylist()]
    counts = np.concatenate([_unpack(c) for c in asked["counts"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts)
    known = int(((distinct & np.uint64(1) == 0) & (totals > 0)).sum())
    parts = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"],
                     "totals": pa.array([_pack(p) for p in parts], pa.binary()),
                     "known": pa.array([known] + [0] * (len(parts) - 1), pa.int64())})


@dataclass(frozen=True)
class Mixture:
    """Size of the training text, and by level of the context's frequency the weights of the three estimates."""

    n_tokens: int
    n_distinct: int
    weights: np.ndarray


#: Context frequencies share weights between powers of 2.
LEVELS = 48


def _level(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(count + 1)), LEVELS - 1).astype(np.int64)


def _estimates(pair: np.ndarray, first: np.ndarray, second: np.ndarray, n_tokens: int, n_distinct: int) -> np.ndarray:
    """Probability of the second word by bigram, by word and by the uniform estimate, one row for each."""
    return np.stack([pair / np.maximum(first, 1), second / max(n_tokens, 1), np.full(len(pair), 1 / (n_distinct + 1))])


def _deleted(n_tokens: int, n_distinct: int):
    """Count the training tokens by level and by the estimates' ratios, each estimate made without that token."""
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        tables = []
        for row in chunks.to_pylist():
            chunk = _Chunk(row)
            pair, first, second = chunk.with_totals(answers)
            times = np.bincount(chunk.pair_at, weights=chunk.train)
            own = np.flatnonzero(times)
            pair, first, second = pair[own] - 1, first[own] - 1, second[own] - 1
            odds = _estimates(pair, first, second, n_tokens - 1, n_distinct)
            with np.errstate(divide="ignore"):
                steps = np.clip(np.round(4 * np.log2(odds[:2] / odds[2])), -400, 400).astype(np.int64)
            cells, at = np.unique(np.stack([_level(first), *steps]), axis=1, return_inverse=True)
            n = np.bincount(at.ravel(), weights=times[own], minlength=cells.shape[1])
            tables.append(pa.table([*map(pa.array, cells), pa.array(n)], names=["level", "pair", "word", "n"]))
        return pa.concat_tables(tables)
    return run


def _fit_weights(cells: DataFrame, rounds: int = 200) -> np.ndarray:
    """Expectation-maximisation of the weights at each level, from the counted ratios."""
    found = cells.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    weights = np.tile([0.5, 0.4, 0.1], (LEVELS, 1))
    for level, part in found.groupby("level"):
        ratios = np.stack([2.0 ** (part["pair"] / 4), 2.0 ** (part["word"] / 4), np.ones(len(part))])
        ratios[:2][np.stack([part["pair"], part["word"]]) == -400] = 0
        n, w = part["n"].to_numpy(), weights[level]
        for _ in range(rounds):
            shares = w[:, None] * ratios
            w = (shares / shares.sum(axis=0)) @ n + 0.1
            w = w / w.sum()
        weights[level] = w
    return weights


def _score(model: Mixture, schema: pa.Schema):
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        tables = []
        for i, row in enumerate(chunks.to_pylist()):
            chunk = _Chunk(row)
            pair, first, second = chunk.with_totals(answers)
            mixed = (_estimates(pair, first, second, model.n_tokens, model.n_distinct) * model.weights[_level(first)].T).sum(axis=0)
            base = np.log10((second + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1)))
            sums = [np.add.reduceat(v[chunk.pair_at], chunk.starts) for v in (second > 0, base, np.log10(mixed))]
            tables.append(pa.Table.from_arrays(
                [chunks["doc_id"].combine_chunks()[i].values, pa.array(row["train"], pa.bool_()), pa.array(chunk.lengths),
                 *(pa.array(v).cast(t) for v, t in zip(sums, (pa.int64(), pa.float64(), pa.float64())))], schema=schema))
        return pa.concat_tables(tables)
    return run


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of each text: doc_id, trained, n_tokens, n_known, train_tokens, base_score, score.

    Words end at ASCII white space, A-Z count as a-z, and each text has one
    more token, its end. The model learns from all documents for which
    ``train``, a condition on the columns of ``docs``, holds. ``score`` mixes
    the share of a word after its predecessor, its share of all words, and a
    uniform estimate. The weights depend on how frequent the predecessor is
    and are learned by expectation-maximisation: each training token is held
    out once from the counts that predict it. ``base_score`` uses single words
    with half a count added to each. Null and empty texts have the end alone.
    With no training text the estimates are uniform.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"), "text").mapInArrow(
        _to_chunks, f"chunk long, doc_id array<{kind}>, train array<boolean>, lengths array<long>, words binary, tokens binary"),
        "chunks")
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    trained = F.aggregate(F.zip_with("lengths", "train", lambda n, t: F.when(t, n).otherwise(0)),
                          F.lit(0).cast("long"), lambda a, n: a + n)
    n_all, n_tokens = (v or 0 for v in chunks.agg(F.sum(tokens), F.sum(trained)).first())
    bits = max(1, math.ceil(math.log2(max(2, n_all / 2_000_000))))
    asked = chunks.mapInArrow(_ask(bits), "bucket long, chunk long, keys binary, counts binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, totals binary, known long"), "counts")
    n_distinct = answers.agg(F.sum("known")).first()[0] or 0
    served = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    weights = _fit_weights(served.applyInArrow(_deleted(n_tokens, n_distinct), "level long, pair long, word long, n double"))
    out = f"doc_id {kind}, trained boolean, n_tokens long, n_known long, base_score double, score double"
    schema = to_arrow_schema(StructType.fromDDL(out))
    return served.applyInArrow(_score(Mixture(n_tokens, n_distinct, weights), schema), out).withColumn(
        "train_tokens", F.lit(n_tokens).cast("long"))
