"""A search index over texts: for every word, the documents that hold it and its places in them."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cellar.session import stored


class _Letters(dict):
    """Translation table that keeps letters, marks and numbers and turns all else into blanks."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LMN" else 32
        return self[code]


#: Characters of text whose words a Python worker holds at once, unless one text is longer.
HELD_CHARS = 1_000_000


def word_places(docs: DataFrame) -> DataFrame:
    """One row per word and document that holds it: word, doc_id, positions (counted from 1).

    The text is composed (NFC) and lower-cased first; a word is a run of
    letters, combining marks and digits. A NULL text has no words.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _Letters()
        for batch in batches:
            ids, texts = batch.columns
            words, rows, positions, held = [], [], [], 0
            for row in range(len(texts)):
                text, places = texts[row].as_py() or "", defaultdict(list)
                for place, word in enumerate(unicodedata.normalize("NFC", text).lower().translate(letters).split(), 1):
                    places[word].append(place)
                words += places.keys()
                positions += places.values()
                rows += [row] * len(places)
                held += len(text)
                if held >= HELD_CHARS or row == len(texts) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words, pa.string()), ids.take(pa.array(rows, pa.int64())), pa.array(positions, pa.list_(pa.int64()))],
                        ["word", "doc_id", "positions"])
                    words, rows, positions, held = [], [], [], 0

    schema = StructType().add("word", StringType()).add("doc_id", docs.schema["doc_id"].dataType).add("positions", ArrayType(LongType()))
    return docs.select("doc_id", "text").mapInArrow(split, schema)


def search_index(docs: DataFrame) -> DataFrame:
    """One row per word and document that holds it: word, doc_id, positions, docs (documents with the word).

    The rows are shuffled once, by word, and joined to the counts there, so
    they can be stored as they lie. The counts are stored first: Spark splits
    a partition over tasks, such as that of a word most documents hold, only
    if both sides of a join come straight from a shuffle.
    """
    found = stored(word_places(docs), "word-places")
    counts = stored(found.groupBy("word").agg(F.count(F.lit(1)).alias("docs")), "word-counts")
    return found.join(counts.hint("shuffle_hash"), "word").select("word", "doc_id", "positions", "docs")


def write_search_index(index: DataFrame, path: str) -> None:
    """Store an index, partitioned by word as :func:`search_index` returns it, with each file sorted by word.

    Looking up one word reads few pages: Bloom filters rule out files without
    it. They are much smaller than a dictionary of words, which would be read first.
    """
    (index.sortWithinPartitions("word", "doc_id").write
     .options(**{"parquet.bloom.filter.enabled#word": "true", "parquet.bloom.filter.adaptive.enabled": "true",
                 "parquet.enable.dictionary#word": "false"}).parquet(path))
