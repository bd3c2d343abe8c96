"""Carrying values forward along a total order that no single task holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import stored


def _same(a: str, b: str, columns: Sequence[str]) -> Column:
    """Whether two structs agree in all ``columns``; NULLs equal each other."""
    match = F.lit(True)
    for c in columns:
        match = match & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return match


def carry_forward(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Replace each NULL in ``value`` by the last one before it in its group; NULLs come first in the order.

    Rows are range partitioned by group and order, so a group of any size
    spreads over tasks. A window fills each part; what a part begins with comes
    from the last value of the parts before it, one row per part. The
    partitioned rows are stored, since both steps must see the same parts.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(rows.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()), "in-order")
    so_far = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = parts.withColumn("_here", F.last(value, ignorenulls=True).over(so_far))
    key = F.struct(F.lit(0).alias("_"), *group)
    ends = parts.where(F.col(value).isNotNull()).groupBy("_part").agg(
        F.max_by(F.struct(key.alias("key"), F.col(value).alias("value")), F.struct(*group, *order)).alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.sparkSession.range(n).select(F.col("id").cast("int").alias("_part")).join(ends, "_part", "left").select(
        "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    joined = filled.withColumn("_group", key).join(F.broadcast(before), "_part")
    carried = F.when(_same("_group", "_before.key", group), F.col("_before.value"))
    return joined.withColumn(value, F.coalesce("_here", carried)).select(*rows.columns)


def as_of_join(asked: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, time: str) -> DataFrame:
    """Each row of ``asked`` with the newest of ``facts`` for its keys at or before its instant ``at``.

    Adds ``found``, a struct of the fact's columns other than the keys, NULL
    where there is none yet. Keys may be NULL and then equal each other. Both
    sides are merged in time order, so neither is repeated per row of the
    other, and a hot key spreads over tasks. Of facts with the same keys and
    time any may be taken.
    """
    rest = [c for c in facts.columns if c not in keys]
    own = [F.col(k) for k in keys]
    merged = (facts.select(*own, F.col(time).alias("_t"), F.lit(0).alias("_asks"), F.struct(*rest).alias("found"))
              .unionByName(asked.select(*own, F.col(at).alias("_t"), F.lit(1).alias("_asks"), F.struct("*").alias("_row")),
                           allowMissingColumns=True))
    return carry_forward(merged, keys, ["_t", "_asks"], "found").where("_asks = 1").select("_row.*", "found")
