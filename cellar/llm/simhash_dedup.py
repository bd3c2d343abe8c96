"""Near-duplicate documents by SimHash fingerprints that meet at the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, deal_groups, group_starts, stored, whole_groups
from cellar.llm.components import connected_components

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Rows of either kind that meet in one group.
GROUP_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:min(at + BLOCK, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long; A-Z count as a-z, a null text as empty."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], pa.int64())
    return simhash(text)


def _anchor_masks() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: what to flip in a 32-bit half to reach its nearest anchor, and all anchors within 2 bits.

    Anchors are the codewords of the Hamming code over bits 1 to 31, with bit
    0 free. They cover every half within 1 bit.
    """
    near, within = np.zeros(32, dtype=np.uint32), np.zeros((32, 17), dtype=np.uint32)
    for s in range(32):
        near[s] = 1 << s if s else 0
        pairs = [1 << i | 1 << (i ^ s) for i in range(1, 32) if i < i ^ s] if s else []
        flips = [int(near[s]), int(near[s]) ^ 1, *pairs]
        within[s] = flips + flips[:1] * (17 - len(flips))
    return near, within


NEAREST, WITHIN = _anchor_masks()
#: Bits of a half whose position has the i-th binary digit set.
PARITY = [np.uint32(sum(1 << b for b in range(1, 32) if b >> i & 1)) for i in range(5)]


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each fingerprint to its anchors: for either half, the nearest one as home and all within 2 bits."""
    for batch in batches:
        prints = batch["id"].to_numpy().view(np.uint64)
        for side, half in enumerate(((prints >> 32).astype(np.uint32), prints.astype(np.uint32))):
            syndrome = sum((np.bitwise_count(half & mask) & 1).astype(np.int64) << i for i, mask in enumerate(PARITY))
            anchors = np.concatenate([half[:, None] ^ WITHIN[syndrome], (half ^ NEAREST[syndrome])[:, None]], axis=1)
            kept = np.ones(anchors.shape, dtype=bool)
            kept[syndrome == 0, 2:17] = False
            home = np.zeros(anchors.shape, dtype=bool)
            home[:, 17] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[kept].astype(np.int64) * 2 + side), pa.array(home[kept]),
                 pa.array(np.repeat(prints, kept.sum(axis=1)).view(np.int64))], ["bucket", "home", "id"])


def _grow(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a group as all its close pairs would, at most one for each fingerprint."""
    rest, front = prints[1:], [prints[0]]
    while len(rest) or front:
        if not front:
            front, rest = [rest[0]], rest[1:]
        one = front.pop()
        close = np.bitwise_count(rest ^ one) <= distance
        if close.any():
            yield np.full(close.sum(), one), rest[close]
            front.extend(rest[close])
            rest = rest[~close]


def _link(distance: int, small: int = 16):
    """Compare the fingerprints of each group: small groups all at once, pair by pair, larger ones one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "part"]):
            starts = group_starts(table, ["bucket", "part"])
            ends = np.append(starts[1:], table.num_rows)
            prints = table["id"].to_numpy().view(np.uint64)
            found = []
            last = np.repeat(ends, ends - starts)
            at = np.flatnonzero(np.repeat(ends - starts <= small, ends - starts))
            for step in range(1, small):
                at = at[at + step < last[at]]
                bits = np.bitwise_count(prints[at] ^ prints[at + step])
                close = at[(bits <= distance) & (bits > 0)]
                found.append((prints[close], prints[close + step]))
            for i in np.flatnonzero(ends - starts > small):
                found += _grow(np.unique(prints[starts[i]:ends[i]]), distance)
            a, b = (np.concatenate([f[i] for f in found]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def group_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Add ``component_id``, the smallest doc_id that a document reaches by links, itself included.

    ``prints`` has ``doc_id`` and ``fingerprint``. Fingerprints link when they
    differ in at most ``max_bits`` bits (up to 3). Then one half differs in at
    most 1 bit, so both meet at the anchor nearest to either: it lies within
    the covering radius plus the threshold, 2 bits, of the other. Copies count
    once, however many they are. A document without a doc_id links with
    nothing and has no component.
    """
    rooted, smallest = _components(prints, F.col("doc_id"), max_bits)
    ids = stored(rooted.join(smallest, "component").select("fingerprint", F.col("first").alias("component_id")), "groups")
    return prints.join(ids, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def _components(prints: DataFrame, order: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Component of each fingerprint of a document with an id, and the first document of each component by ``order``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits is 0 to 3: the anchors cover differences of 1 bit in a half")
    firsts = stored(prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    members = firsts.select(F.col("fingerprint").alias("id")).mapInArrow(
        _to_anchors, "bucket long, home boolean, id long")
    links = deal_groups(members, GROUP_ROWS).mapInArrow(_link(max_bits), "a long, b long")
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(parts, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    return rooted.drop("first"), rooted.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint (long), component_id.

    One row per input row, repeated rows included. Empty and null texts have
    fingerprint 0 and group like any other. An empty table gives no rows;
    other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    return group_fingerprints(prints, max_bits)


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, with all its columns.

    A repeated doc_id may stand on different texts, so rows are told apart by
    id and text; of equal ones one stays. Rows without a doc_id all stay.
    """
    text = F.xxhash64("text")
    prints = stored(docs.select("doc_id", text.alias("hash"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")),
                    "simhash")
    first = _components(prints, F.struct("doc_id", "hash"), max_bits)[1].select("first.*").toDF("_id", "_hash")
    rows = docs.select(F.col("doc_id").alias("_id"), text.alias("_hash"), F.struct("*").alias("_row"))
    kept = rows.join(first, ["_id", "_hash"], "left_semi").withColumn(
        "_n", F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))).where("_n = 1")
    return kept.select("_row.*").unionByName(rows.where("_id is null").select("_row.*"))
