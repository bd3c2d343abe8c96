"""Benchmark passages in documents, found by an Aho-Corasick automaton over word windows.

One automaton holds all windows of a benchmark of usual size, and a text is
scanned once. A larger benchmark is cut into parts of bounded size. Each part
has an automaton of its own, and what they find in a text is united.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, stored

#: A-Z to a-z, digits and all bytes of other scripts as they are, the rest to a space: lengths stay equal.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
#: Words in one part of a benchmark; its automaton takes up to about 1 GB.
PART_WORDS = 1_000_000
#: Bytes of text in one part, which every task holds.
PART_BYTES = 50_000_000
#: Longer items are cut into pieces of so many windows, so that parts get equal shares.
PIECE_WINDOWS = 10_000

_SPANS = "array<struct<first: long, last: long, start: long, end: long>>"
_SPANS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))


def _pieces(window: int, size: int):
    """Normal form of each item, in pieces that overlap by a window less one word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["item"].to_pylist(), as_bytes(batch["text"])):
                words = text.translate(NORMAL).split()
                parts = [words[at:at + size + window - 1]
                         for at in range(0, max(1, len(words) - window + 1) if words else 0, size)]
                if parts:
                    yield pa.RecordBatch.from_pydict({"item": [name] * len(parts), "n_words": [*map(len, parts)],
                                                      "words": [b" ".join(p) for p in parts]})
    return run


def _windows(pieces: list[bytes], size: int) -> Iterator[tuple[int, list[bytes]]]:
    for i, piece in enumerate(pieces):
        words = piece.split()
        for at in range(max(1, len(words) - size + 1)):
            yield i, words[at:at + size]


class _Scanner:
    """Automaton over the windows of some items, each word one symbol."""

    def __init__(self, windows: Iterator[tuple[int, list[bytes]]]):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple, list[int]] = {}
        for item, words in windows:
            found.setdefault(tuple([self.ids.setdefault(w, len(self.ids) + 1) for w in words]), []).append(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in found.items():
            self.automaton.add_word(key, (len(key), owners))
        if found:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and items of each window that occurs, by end."""
        get = self.ids.get
        if len(self.automaton):
            for last, (n, owners) in self.automaton.iter(tuple([get(w, 0) for w in words])):
                yield last - n + 1, last + 1, owners


#: The scanner that this Python worker used last, by the id of its part.
_latest: dict[str, _Scanner] = {}


def _scanner_of(part: str, pieces: list[bytes], size: int) -> _Scanner:
    if part not in _latest:
        _latest.clear()
        _latest[part] = _Scanner(_windows(pieces, size))
    return _latest[part]


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _located(text: bytes, spans: list[list[int]]) -> list[dict]:
    """Spans of words with their code point offsets in the original text."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))] if spans else []
    out, at, points = [], 0, 0
    for first, last in spans:
        start = points + len(text[at:words[first][0]].decode())
        at = words[last - 1][1]
        points = start + len(text[words[first][0]:at].decode())
        out.append({"first": first, "last": last, "start": start, "end": points})
    return out


def _scan(text: Column, pieces: DataFrame, window: int) -> Column:
    """Struct of n_words, spans and items for a text column, by the automaton of one part."""
    rows = pieces.select("item", "words").orderBy("item", "words").collect()
    shared = pieces.sparkSession.sparkContext.broadcast(([r.item for r in rows], [bytes(r.words) for r in rows]))
    part = uuid.uuid4().hex

    @F.arrow_udf(f"struct<n_words: long, spans: {_SPANS}, items: array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        names, targets = shared.value
        scanner, out = _scanner_of(part, targets, window), []
        for text in as_bytes(texts):
            words, spans, hit = text.translate(NORMAL).split(), [], set()
            for start, end, owners in scanner.scan(words):
                spans.append((start, end))
                hit.update(owners)
            out.append({"n_words": len(words), "spans": _located(text, _merged(spans)), "items": sorted({names[i] for i in hit})})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", _SPANS_ARROW), ("items", pa.list_(pa.string()))]))
    return scan(text)


def _united(found: pa.Array) -> pa.Array:
    """Spans of several parts, each word in one span only."""
    out = []
    for spans in found.to_pylist():
        joined: list[dict] = []
        for span in sorted(spans, key=lambda s: s["first"]):
            if joined and span["first"] <= joined[-1]["last"]:
                if span["last"] > joined[-1]["last"]:
                    joined[-1].update(last=span["last"], end=span["end"])
            else:
                joined.append(span)
        out.append(joined)
    return pa.array(out, _SPANS_ARROW)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in each document: row, n_words, n_hit, items, passages.

    ``row`` holds the columns of ``docs``, ``items`` the sorted item_ids as
    strings, ``passages`` their places as code points (start, end). Words are
    runs of letters and digits; A-Z count as a-z. An item's windows are its
    runs of ``window`` words, or the whole item if shorter. A word in any
    occurrence of a window is hit. Null and empty texts have no words; items
    without words or without an id, and repeated ones, add nothing.

    The benchmark may have any size. Each ``PART_WORDS`` words of it cost one
    more pass over the texts, which hands on only those with a passage.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    pieces = stored(items.distinct().mapInArrow(_pieces(window, PIECE_WINDOWS), "item string, n_words long, words binary"), "benchmark")
    words, size = (v or 0 for v in pieces.agg(F.sum("n_words"), F.sum(F.octet_length("words"))).first())
    parts = max(1, math.ceil(words / PART_WORDS), math.ceil(size / PART_BYTES))
    rows = docs.select(F.struct("*").alias("row"))
    if parts == 1:
        found = rows.withColumn("hits", _scan(F.col("row.text"), pieces, window)).select("row", "hits.*")
    else:
        rows = rows.withColumn("digest", F.sha2("row.text", 256))
        texts = docs.select("text", F.sha2("text", 256).alias("digest"))
        number = F.pmod(F.xxhash64("item", "words"), F.lit(parts))
        passes = [stored(texts.select("digest", _scan(F.col("text"), pieces.where(number == n), window).alias("hits"))
                         .where("size(hits.items) > 0").dropDuplicates(["digest"]), "passages") for n in range(parts)]
        hits = reduce(DataFrame.unionAll, passes).groupBy("digest").agg(
            F.arrow_udf(_united, _SPANS)(F.flatten(F.collect_list("hits.spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits.items")))).alias("items"))
        n_words = F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
        found = rows.join(hits, "digest", "left").select("row", n_words.alias("n_words"), *(
            F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("spans", _SPANS), ("items", "array<string>"))))
    return found.select("row", F.col("n_words").cast("long").alias("n_words"),
                        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]).alias("n_hit"), "items",
                        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("passages"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents without any benchmark passage, with all their columns."""
    return benchmark_hits(docs, benchmark, window).where("n_hit = 0").select("row.*")
