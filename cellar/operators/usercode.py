"""User-defined map, combine and reduce steps run on Spark.

``flat_map`` runs a Python mapper over Arrow batches (``mapInPandas``),
optionally combining each batch's pairs with a user combiner before they
leave the Python worker. ``reduce_groups`` is the reduce side of a classic
job: rows are hash partitioned on the key and sorted within each partition,
then one Python pass per partition walks the keys in order and hands each key
with a lazy iterator over its values to the reducer. A key with millions of
values streams through the reducer batch by batch, and there is no
per-group call overhead for many small keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Mapper = Callable[[Any], Iterable[tuple]]
Reducer = Callable[[Any, Iterator[Any]], Iterable[tuple]]

#: Mapper output rows that a Python worker holds at once.
HELD_ROWS = 200_000


def _schema(spark, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def _records(batch: pd.DataFrame, input_col: str | None) -> Iterable:
    if input_col:
        return batch[input_col].tolist()
    return batch.itertuples(index=False, name=None)


def _combine(pairs: Iterable[tuple], combiner: Reducer) -> list[tuple]:
    grouped: dict[Any, list] = {}
    for k, v in pairs:
        grouped.setdefault(k, []).append(v)
    return [out for k, vs in grouped.items() for out in combiner(k, iter(vs))]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cores).

    Python steps are CPU-bound, so when an input arrives in fewer partitions
    than there are cores (one large file or row group) its rows are dealt out
    round-robin first. An input already split more finely, as any large
    table is, is returned unchanged and gains no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def flat_map(df: DataFrame, fn: Mapper, schema: StructType | str,
             input_col: str | None = None, combiner: Reducer | None = None,
             min_partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to every record; each call yields any number of output rows.

    ``fn`` receives the value of ``input_col`` when given, else a tuple of all
    columns. Output tuples must match ``schema``. With a ``combiner`` (for
    two-column ``(key, value)`` output) each Arrow batch's pairs are combined
    per key before they are returned, as a map-side combiner would. At most
    about ``HELD_ROWS`` rows are held at once, so a batch's pairs may be
    combined in several steps. Inputs in fewer partitions than
    ``min_partitions`` are spread first (``spread``).
    """
    out_schema = _schema(df.sparkSession, schema)
    names = out_schema.fieldNames()
    source = spread(df.select(input_col) if input_col else df, min_partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mapped = itertools.chain.from_iterable(map(fn, _records(batch, input_col)))
            rows: list[tuple] = []
            while more := list(itertools.islice(mapped, HELD_ROWS)):
                rows = more if combiner is None else _combine(itertools.chain(rows, more), combiner)
                if combiner is None or len(rows) >= HELD_ROWS:
                    yield pd.DataFrame.from_records(rows, columns=names)
                    rows = []
            if rows:
                yield pd.DataFrame.from_records(rows, columns=names)

    return source.mapInPandas(run, out_schema)


def reduce_groups(df: DataFrame, key: str, value: str, fn: Reducer,
                  schema: StructType | str, partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, values)`` once per key; it yields rows of ``schema``.

    ``values`` is a lazy iterator, fed in sorted key order across Arrow
    batches, as a classic reducer iterates its merged input; memory does not
    grow with the group.
    """
    out_schema = _schema(df.sparkSession, schema)
    names = out_schema.fieldNames()
    pairs = df.select(key, value)
    pairs = (pairs.repartition(partitions, key) if partitions else pairs.repartition(key))
    pairs = pairs.sortWithinPartitions(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(batch[key].tolist(), batch[value].tolist())

        out: list[tuple] = []
        for k, group in itertools.groupby(rows(), key=lambda kv: kv[0]):
            out.extend(fn(k, (v for _, v in group)))
            if len(out) >= 10_000:
                yield pd.DataFrame.from_records(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame.from_records(out, columns=names)

    return pairs.mapInPandas(run, out_schema)


def map_reduce(df: DataFrame, mapper: Mapper, reducer: Reducer,
               pair_schema: StructType | str, out_schema: StructType | str,
               combiner: Reducer | None = None, input_col: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """A whole user job: map, optional combine, shuffle on the key, reduce.

    ``pair_schema`` has two fields, the key and the value. The combiner takes
    and yields ``(key, value)`` pairs and may run any number of times (here
    once per map batch), so it must not change the result; it is what keeps
    a hot key from flooding one reducer.
    """
    pairs_schema = _schema(df.sparkSession, pair_schema)
    key, value = pairs_schema.fieldNames()
    pairs = flat_map(df, mapper, pairs_schema, input_col, combiner)
    return reduce_groups(pairs, key, value, reducer, out_schema, partitions)
