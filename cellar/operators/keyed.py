"""Keyed aggregation over delimited lines: counts, integer means, de-duplication.

Every aggregate here is a built-in Spark aggregate, so Spark combines
partially on the map side before the shuffle (the combiner of a classic
job): a key that holds a large share of the rows costs one row per map task
in the exchange, not one row per input line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.text import (
    field, first_token, int_reject_reason, parse_int32, split_fields,
)
from cellar.session import stored


@dataclass(frozen=True)
class Split:
    """Rows that passed a check and rows set aside with a reason."""

    good: DataFrame
    rejected: DataFrame


def keyed_by_first_token(lines: DataFrame, line_col: str = "line") -> Split:
    """Key each line by its first run of non-TAB characters.

    Lines with no such run (empty, tabs only) are rejected with reason
    ``no_token``.
    """
    tagged = lines.withColumn("key", first_token(line_col))
    return Split(
        good=tagged.filter(F.col("key").isNotNull()),
        rejected=tagged.filter(F.col("key").isNull()).drop("key")
        .withColumn("reason", F.lit("no_token")),
    )


def second_field(lines: DataFrame, line_col: str = "line", out: str = "value") -> Split:
    """Field 1 of each TAB-split line; lines with fewer than two fields are rejected."""
    tagged = lines.withColumn(out, field(split_fields(line_col), 1))
    return Split(
        good=tagged.filter(F.col(out).isNotNull()),
        rejected=tagged.filter(F.col(out).isNull()).drop(out)
        .withColumn("reason", F.lit("missing_field")),
    )


def keyed_int_values(lines: DataFrame, line_col: str = "line") -> Split:
    """Parse ``key<TAB>int`` lines into ``key`` and 32-bit ``value``.

    Field 0 is the key (possibly empty), field 1 must be an optional sign and
    ASCII digits within the 32-bit range; further fields are ignored. Rejected
    rows keep their columns and carry ``reason``: ``missing_field``,
    ``bad_integer`` or ``out_of_range``.
    """
    fields = split_fields(line_col)
    tagged = (lines.withColumn("_f", fields)
              .withColumn("reason", int_reject_reason(F.col("_f")))
              .withColumn("key", F.col("_f")[0])
              .withColumn("value", parse_int32(F.col("_f")[1]))
              .drop("_f"))
    return Split(
        good=tagged.filter(F.col("reason").isNull()).drop("reason"),
        rejected=tagged.filter(F.col("reason").isNotNull()).drop("key", "value"),
    )


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows per key: ``(key, n BIGINT)``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def int_mean_by_key(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Exact 64-bit sum over count per key, truncated toward zero.

    This is integer division of a long sum, not ``avg`` (a double) and not
    ``floor``: ``-7 / 2`` is ``-3``.
    """
    return (df.groupBy(key)
            .agg(F.sum(F.col(value).cast("bigint")).alias("_s"), F.count(F.lit(1)).alias("_c"))
            .select(key, F.expr("_s div _c").cast("bigint").alias("mean")))


def sum_by_key(df: DataFrame, key: str = "key", value: str = "value",
               out: str = "total") -> DataFrame:
    """Exact 64-bit total per key; independent of partitioning and pre-combining."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def collect_by_key(df: DataFrame, key: str = "key", value: str = "value",
                   out: str = "values") -> DataFrame:
    """Every value of a key in one ascending list, duplicates kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` once (map-side de-duplicated before the shuffle)."""
    return df.select(column).distinct()


def sort_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Total order by key in UTF-8 byte order (range partitioned sort)."""
    return df.orderBy(key)


def partition_sorted(df: DataFrame, key: str, n: int) -> DataFrame:
    """``n`` partitions, each key in exactly one, keys sorted inside each.

    Hash partitioning on the key, then a per-partition sort: no global sort
    and no single-task merge.
    """
    return df.repartition(n, key).sortWithinPartitions(key)


class RejectBudgetExceeded(RuntimeError):
    """Raised when the share of rejected rows is above the allowed budget."""


def check_reject_budget(total: DataFrame, rejected_flag: str, max_bad_ratio: float) -> tuple[int, int]:
    """Count rows and rejected rows in one pass; fail above ``max_bad_ratio``.

    Returns ``(rows, rejected)``.
    """
    row = total.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(rejected_flag)).alias("bad")).first()
    n, bad = int(row["n"]), int(row["bad"] or 0)
    if n and bad > max_bad_ratio * n:
        raise RejectBudgetExceeded(
            f"{bad} of {n} rows rejected, above the budget of {max_bad_ratio:.2%}")
    return n, bad


def related_items(pairs: DataFrame, owner: str, item: str, n: int = 10, min_common: int = 2, bulk: int = 1000) -> DataFrame:
    """For each item the ``n`` others whose owners overlap most: item, place, related, common, similarity.

    ``similarity`` is the share of owners of either item that own both.
    Repeated pairs count once. Items with fewer than ``min_common`` owners
    cannot add a row and go first.

    Owners of more than ``bulk`` items are not expanded into pairs of items.
    Each item keeps the list of them instead, and the lists of two items tell
    how many they share. So only pairs that share a smaller owner are built,
    and for items that share bulk owners alone the best ones
    (:func:`_bulk_partners`).
    """
    owned = pairs.select(F.col(owner).alias("_o"), F.col(item).alias("_i")).dropna().distinct()
    sizes = owned.groupBy("_i").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common)
    kept = stored(owned.join(sizes, "_i"), "owned-items")
    large = stored(kept.groupBy("_o").agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") > bulk).select("_o"), "bulk-owners")
    listed = stored(kept.join(large, "_o").groupBy("_i", "_n").agg(F.sort_array(F.collect_list("_o")).alias("_h")), "bulk-owned")
    small = kept.join(large, "_o", "left_anti").join(listed.select("_i", "_h"), "_i", "left")
    one, other = (small.select("_o", *[F.col(c).alias(c + side) for c in ("_i", "_n", "_h")]) for side in "ab")
    sharing = one.join(other, "_o").where("_ia < _ib").drop("_o").withColumn("_shared", F.lit(1))
    both_bulk = F.coalesce(F.size(F.array_intersect("_ha", "_hb")), F.lit(0))
    common = (sharing.unionByName(_bulk_partners(listed, n, min_common).withColumn("_shared", F.lit(0)))
              .groupBy("_ia", "_ib", "_na", "_nb", "_ha", "_hb").agg(F.sum("_shared").alias("_shared"))
              .withColumn("common", F.col("_shared") + both_bulk).where(F.col("common") >= min_common))
    both = common.withColumn("_pair", F.explode(F.array(F.struct(F.col("_ia").alias("item"), F.col("_ib").alias("related")),
                                                        F.struct(F.col("_ib").alias("item"), F.col("_ia").alias("related")))))
    ranked = both.select("_pair.*", "common", (F.col("common") / (F.col("_na") + F.col("_nb") - F.col("common"))).alias("similarity"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "related")
    return ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select(
        F.col("item").alias(item), "place", "related", "common", "similarity")


def _bulk_partners(listed: DataFrame, n: int, min_common: int) -> DataFrame:
    """Pairs of items that hold, for each item, its ``n`` best partners by shared bulk owners.

    Items with the same bulk owners and number of owners are equally similar
    to any other item by these. So the first ``n + 1`` of each such class in
    item order stand for it (one may be the item itself), and classes are
    compared instead of items.
    """
    several = listed.where(F.size("_h") >= min_common)
    first = several.withColumn("_k", F.row_number().over(Window.partitionBy("_h", "_n").orderBy("_i"))).where(F.col("_k") <= n + 1)
    asking = first.where("_k = 1").select(F.col("_h").alias("_h1"), F.col("_n").alias("_n1"), F.explode("_h").alias("_o"))
    found = (asking.join(first.select("_i", "_n", "_h", F.explode("_h").alias("_o")), "_o")
             .groupBy("_h1", "_n1", "_i", "_n", "_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_common))
    order = Window.partitionBy("_h1", "_n1").orderBy(F.desc(F.col("_c") / (F.col("_n1") + F.col("_n") - F.col("_c"))), "_i")
    best = found.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= n + 1)
    own = several.select(F.col("_i").alias("_i1"), F.col("_n").alias("_n1"), F.col("_h").alias("_h1"))
    ends = [F.struct(*[F.col(c).alias(c) for c in ("_i", "_n", "_h")]),
            F.struct(*[F.col(c + "1").alias(c) for c in ("_i", "_n", "_h")])]
    return best.join(own, ["_h1", "_n1"]).where("_i <> _i1").select(F.least(*ends).alias("_a"), F.greatest(*ends).alias("_b")).select(
        *[F.col(f"_{side}.{c}").alias(c + side) for side in "ab" for c in ("_i", "_n", "_h")])
