"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach, as (node, component).

    ``links`` has two columns of node numbers. Nodes that are the smallest of
    their component, or have no link, are left out: they are their own
    component. Large-star and small-star steps alternate until nothing
    changes, a number of rounds that grows with the logarithm of the longest
    chain. Minima combine before the shuffle and are joined as stored tables,
    so a node with very many links does not end in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "links")
    seen = None
    while (now := _state(stars)) != seen:
        seen = now
        stars = _small_star(_large_star(stars))
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Move each link from its smaller node to that node's smallest neighbour."""
    least = stored(stars.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least")), "least")
    moved = stars.join(least, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo"))
    return stored(moved.distinct(), "links")


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and itself, to the smallest of them."""
    least = stored(stars.groupBy("hi").agg(F.min("lo").alias("least")), "least")
    others = stars.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), "least")
    return stored(least.unionByName(others).select("hi", F.col("least").alias("lo")).distinct(), "links")
