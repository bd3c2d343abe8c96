"""Near-duplicate vectors by an inverted multi-index: codebooks for both halves span a grid of cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import deal_groups, group_starts, stored, whole_groups
from cellar.llm.components import connected_components

#: Rows of either kind that meet in one group, and home rows compared at once.
GROUP_ROWS, BLOCK = 4096, 512
#: Cells that an index has at most: two codebooks of 256 centroids.
CELLS = 256 * 256


def _units(vectors: pa.Array, dim: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and second half of a vector, and how far a search goes beyond the nearest cell."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def costs(self, half: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid, and for each centroid the squared distance to the border of its region."""
        book = self.books[side]
        far = ((half ** 2).sum(axis=1)[:, None] - 2 * half @ book.T + (book ** 2).sum(axis=1))
        near = far.argmin(axis=1)
        gap = np.sqrt(((book[:, None] - book[None]) ** 2).sum(axis=2))[near]
        border = (far - far[np.arange(len(far)), near][:, None]) / np.maximum(2 * gap, 1e-12)
        border[np.arange(len(far)), near] = 0
        return near, border ** 2

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and the cells that a search for its neighbours visits.

        Both halves' centroids are taken in order of cost. For each centroid
        of the first half the second sequence is followed until the sum of
        both costs passes the reach.
        """
        split, k = self.books[0].shape[1], len(self.books[1])
        (a, cost_a), (b, cost_b) = self.costs(units[:, :split], 0), self.costs(units[:, split:], 1)
        order_a, order_b = cost_a.argsort(axis=1), cost_b.argsort(axis=1)
        visits = []
        for i in range(len(units)):
            first, second = cost_a[i, order_a[i]], cost_b[i, order_b[i]]
            first = first[first <= self.reach]
            ends = np.searchsorted(second, self.reach - first, side="right")
            rows = np.repeat(order_a[i, :len(first)], ends)
            columns = np.concatenate([order_b[i, :e] for e in ends])
            visits.append(rows * k + columns)
        return a * k + b, visits


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    book = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        near = ((book ** 2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        sums, counts = np.zeros_like(book), np.bincount(near, minlength=k)
        np.add.at(sums, near, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return np.unique(book, axis=0)


def fit_index(units: np.ndarray, n_vectors: int, similarity: float, recall: float, seed: int = 5) -> MultiIndex:
    """Fit both codebooks to sample vectors and set the reach for the target recall.

    The codebooks grow with the fourth root of the number of vectors. For the
    reach, each sample vector is turned in a random direction by the widest
    angle that still links; ``recall`` of these neighbours must lie in cells
    that a search visits.
    """
    rng, split = np.random.default_rng(seed), units.shape[1] // 2
    k = max(1, min(len(units), 256, round(n_vectors ** 0.25)))
    index = MultiIndex((_centroids(units[:, :split], k, rng), _centroids(units[:, split:], k, rng)), 0.0)
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1)[:, None] * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = similarity * units + np.sqrt(max(0.0, 1 - similarity ** 2)) * aside
    cost = np.zeros(len(units))
    for side, part in enumerate((slice(None, split), slice(split, None))):
        cost += index.costs(units[:, part], side)[1][np.arange(len(units)), index.costs(turned[:, part], side)[0]]
    return MultiIndex(index.books, float(np.quantile(cost, recall)) + 1e-9)


def _place(indexes: dict[int, MultiIndex]):
    """Find the cells of each vector in the index for its length; cells of different lengths have different numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for dim in lengths.unique().to_pylist():
                some, first = batch.filter(pc.equal(lengths, dim)), dim * CELLS
                whole = MultiIndex((np.zeros((1, dim // 2)), np.zeros((1, dim - dim // 2))), 0.0)
                home, visits = indexes.get(dim, whole).cells(_units(some["vector"], dim))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(home + first, pa.int64()), pa.array([v + first for v in visits], pa.list_(pa.int64()))],
                    [*some.schema.names, "cell", "visits"])
    return run


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all pairs (a, b) do, one for each id but the smallest."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        new = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            far = label != np.arange(len(ids))
            return ids[far], ids[label[far]]
        label = new


def _verify(similarity: float):
    """Compare home vectors with visitors of their cell by cosine; return links (n null) and counts of links (b null).

    A pair may meet in the home cells of both vectors. It counts where the
    cell's number is smaller, and in a shared home cell once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "part"]):
            starts = group_starts(table, ["bucket", "part"])
            ids, weights, cells, is_home = (table[c].to_numpy() for c in ("id", "weight", "cell", "home"))
            vectors = table["vector"].combine_chunks()
            visits = table["visits"].combine_chunks()
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
            for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
                homes, guests = (start + np.flatnonzero(m) for m in (is_home[start:end], ~is_home[start:end]))
                here = table["bucket"][start].as_py()
                units = _units(vectors.slice(start, end - start), here // CELLS)
                for at in range(0, len(homes), BLOCK):
                    part = homes[at:at + BLOCK]
                    i, j = np.nonzero(units[part - start] @ units[guests - start].T >= similarity)
                    x, y = part[i], guests[j]
                    other = ids[x] != ids[y]
                    x, y = x[other], y[other]
                    if not len(x):
                        continue
                    out.append((*_forest(ids[x], ids[y]), np.zeros(0), True))
                    back = np.zeros(len(x), dtype=bool)
                    for one in np.unique(x):
                        mine = x == one
                        back[mine] = np.isin(cells[y[mine]], visits[one].values.to_numpy())
                    counts = np.where(cells[y] == here, ids[x] < ids[y], ~(back & (cells[y] < here)))
                    x, y = x[counts], y[counts]
                    nodes, where = np.unique(np.concatenate([ids[x], ids[y]]), return_inverse=True)
                    n = np.bincount(where, weights=np.concatenate([weights[y], weights[x]]), minlength=len(nodes))
                    out.append((nodes, nodes, n, False))
            for a, b, n, is_link in out:
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b) if is_link else none, none if is_link else pa.array(n.astype(np.int64))],
                    ["a", "b", "n"])
    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99,
                           max_fit: int = 20_000) -> DataFrame:
    """Links and groups of near-duplicate vectors: vec_id, n_links, component_id, kept.

    ``vectors`` has ``vec_id`` and ``embedding``; labels and other columns are
    ignored. Vectors link when their cosine in double precision is at least
    ``similarity``. Equal vectors are compared once and count as often as they
    occur. The codebooks are fitted to about ``max_fit`` vectors; every vector
    is indexed and searched for. ``component_id`` is the smallest vec_id that
    links reach, ``kept`` marks the row that has it.

    Vectors of different lengths never link. Each length has an index of its
    own, or a single cell if the sample holds no two vectors of that length.
    Vectors that are null, zero, or hold null or non-finite components link
    with nothing, nor do rows without a vec_id, which have no component and
    are kept.
    """
    rows = vectors.select("vec_id", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"),
                          F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    classes = stored(rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")), "vectors")
    n, kind = classes.count(), vectors.schema["embedding"].dataType.simpleString()
    if not n:
        found = classes.select("id", F.lit(0).cast("long").alias("found"), F.col("id").alias("component"))
    else:
        share = F.pmod(F.xxhash64(F.lit("fit"), "k1"), F.lit(10**15)) < F.lit(10**15 * max_fit // n)
        sample = classes.where(share).select("vector").toArrow()["vector"].combine_chunks()
        lengths = pc.list_value_length(sample)
        indexes = {dim: fit_index(_units(some, dim), n * len(some) // len(sample), similarity, recall)
                   for dim in lengths.unique().to_pylist() if dim > 1 and len(some := sample.filter(pc.equal(lengths, dim))) > 1}
        placed = stored(classes.select("id", "weight", "vector").mapInArrow(
            _place(indexes), f"id long, weight long, vector {kind}, cell long, visits array<long>"), "cells")
        own = placed.select(F.col("cell").alias("bucket"), F.lit(True).alias("home"), "*")
        guests = placed.select(F.explode("visits").alias("bucket"), F.lit(False).alias("home"), "id", "weight", "vector",
                               "cell", F.array().cast("array<long>").alias("visits"))
        pairs = stored(deal_groups(own.unionByName(guests), GROUP_ROWS).mapInArrow(
            _verify(similarity), "a long, b long, n long"), "vector-links")
        counts = pairs.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("found"))
        parts = connected_components(pairs.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
        found = classes.select("id").distinct().join(counts, "id", "left").join(parts, "id", "left").select(
            "id", F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("component", "id").alias("component"))
    by_class = classes.select("k1", "k2", "id", "weight").join(found, "id").select("k1", "k2", "weight", "found", "component")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.drop("vector").join(by_class, ["k1", "k2"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull() | F.col("weight").isNull(), 0).otherwise(
            F.col("found") + F.col("weight") - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
