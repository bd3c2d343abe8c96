"""Lines that many documents share, dropped by compressed bitmaps of the lines to keep."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, group_starts, stored

BLANK = b" \t\n\v\f\r"


def _hash_lines(min_chars: int):
    """A row for each different line key of a document: its 128-bit hash and the positions of its lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner, sizes, at = [], [], [], []
            for i, text in enumerate(as_bytes(batch["text"])):
                places: dict[bytes, list[int]] = {}
                for n, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip(BLANK)
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                        places.setdefault(key, []).append(n)
                for key, lines in places.items():
                    hashes.append(xxhash.xxh3_128_digest(key))
                    sizes.append(len(lines))
                    at += lines
                owner += [i] * len(places)
            halves = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
            rows = batch.select(["doc_id", "version"]).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *rows.columns,
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(at, pa.int32()))],
                ["h1", "h2", "doc_id", "version", "lines"])
    return run


def _common_lines(min_docs: int, keep_first: bool):
    """Stream lines sorted by hash and document; return those to drop and those left open.

    A hash with ``min_docs`` rows in a batch is common. The first and last hash
    of a batch may go on in the next batch or partition: of these, the lines
    that depend on it go out with ``docs``, the rows seen here on the first and
    0 on the others. For lines to drop at once ``docs`` is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = group_starts(batch, ["h1", "h2"])
            sizes = np.diff(np.append(starts, batch.num_rows))
            edge = np.zeros(len(starts), dtype=bool)
            edge[[0, -1]] = True
            first = np.zeros(batch.num_rows, dtype=bool)
            first[starts] = True
            common, edges = np.repeat(sizes >= min_docs, sizes), np.repeat(edge, sizes)
            left_open = edges & (first | ~common)
            drop = common & ~left_open & ~(first & keep_first)
            docs = np.where(first, np.repeat(sizes, sizes), 0)
            rows = np.flatnonzero(drop | left_open)
            if len(rows):
                yield batch.take(pa.array(rows)).append_column("docs", pa.array(docs[rows], mask=~left_open[rows]))
    return run


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose some: doc_id, version, bitmap.

    A line's key is the line without white space at its ends, in lower case
    (A-Z only). Keys of at least ``min_chars`` code points that ``min_docs``
    documents have are common: all their lines go, or with ``keep_first`` all
    but those of the first document by doc_id. Rows that repeat a doc_id and
    its text count as one document. Hashes are range partitioned together with
    the document, so a line that a third of all documents share still spreads
    over many tasks. ``version`` is a hash of the text; a bitmap is a
    zlib-compressed row of bits, and lines past its end stay.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = f"h1 long, h2 long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, lines array<int>"
    keys = ["h1", "h2", "doc_id", "version"]
    ordered = (lines.mapInArrow(_hash_lines(min_chars), schema).dropDuplicates(keys)
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
    hits = stored(ordered.mapInArrow(_common_lines(min_docs, keep_first), schema + ", docs long"), "common-lines")
    open_lines = hits.where("docs is not null")
    totals = open_lines.groupBy("h1", "h2").agg(
        F.sum("docs").alias("total"), F.min(F.struct("doc_id", "version")).alias("first")).where(
        F.col("total") >= min_docs)
    settled = open_lines.join(totals, ["h1", "h2"])
    if keep_first:
        settled = settled.where(~F.struct("doc_id", "version").eqNullSafe(F.col("first")))
    drops = hits.where("docs is null").select("doc_id", "version", "lines").unionByName(
        settled.select("doc_id", "version", "lines"))

    @F.arrow_udf("binary")
    def bitmap(dropped: pa.Array) -> pa.Array:
        out = []
        for lines in dropped:
            at = lines.values.to_numpy()
            keep = np.ones(at.max() // 8 * 8 + 8, dtype=np.uint8)
            keep[at] = 0
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return drops.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("lines")).alias("lines")).select(
        "doc_id", "version", bitmap("lines").alias("bitmap"))


def _apply(text: Column, bitmap: Column) -> Column:
    """Kept text (null where nothing goes), number of lines and of dropped lines."""
    @F.arrow_udf("struct<kept: string, n_lines: long, n_dropped: long>")
    def cut(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        kept, total, dropped = [], [], []
        for t, b in zip(as_bytes(texts), bitmaps.to_pylist()):
            total.append(t.count(b"\n") + 1)
            if b is None:
                kept.append(None)
                dropped.append(0)
                continue
            lines = t.split(b"\n")
            keep = np.ones(len(lines), dtype=bool)
            bits = np.unpackbits(np.frombuffer(zlib.decompress(b), dtype=np.uint8))
            known = min(len(bits), len(lines))
            keep[:known] = bits[:known] == 1
            kept.append(b"\n".join([line for line, k in zip(lines, keep) if k]))
            dropped.append(len(lines) - int(keep.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
            ["kept", "n_lines", "n_dropped"])
    return cut(text, bitmap)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Every document without its common lines: row, text, n_lines, n_dropped.

    ``row`` holds all columns of the input row, whatever their names, ``text``
    the lines that stay, joined by newlines, and ``n_lines`` their number
    before. A null or empty text is one empty line; a null text without a
    dropped line stays null. An empty table gives no rows.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, keep_first).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "bitmap")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_version"))
    cut = rows.join(bitmaps, same, "left").select("row", _apply(F.col("row.text"), F.col("bitmap")).alias("cut"))
    return cut.select("row", F.coalesce("cut.kept", "row.text").alias("text"), "cut.n_lines", "cut.n_dropped")
