"""Centroid clustering of integer vectors stored as bit planes.

A vector of 64 components becomes one 64-bit word per binary digit. The number
of common bits of two such words, weighted by the digits' places, adds up to
the exact dot product, and so to exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored

DIM = 64
#: Components reach this at most in size; 64 squares of their differences then fit into 64 bits.
LARGEST = 2 ** 27


def _places(planes: int) -> list[int]:
    """Value of each binary digit in two's complement, the lowest first."""
    return [1 << p for p in range(planes - 1)] + [-(1 << planes - 1)]


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of integer vectors: an (n, planes) array of unsigned 64-bit words."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot product of each packed vector of ``a`` with each of ``b``."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, place_a in enumerate(_places(a.shape[1])):
        for j, place_b in enumerate(_places(b.shape[1])):
            total += place_a * place_b * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return total


def _squares(packed: np.ndarray) -> np.ndarray:
    places = _places(packed.shape[1])
    return sum(a * b * np.bitwise_count(packed[:, i] & packed[:, j]).astype(np.int64)
               for i, a in enumerate(places) for j, b in enumerate(places))


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller of equally near ones, and the squared distance to it."""
    far = _squares(packed)[:, None] + _squares(centroids)[None] - 2 * dot_products(packed, centroids)
    near = far.argmin(axis=1)
    return near, far[np.arange(len(far)), near]


def _planes(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch["planes"].flatten().to_numpy().astype(np.uint64).reshape(-1, planes)


def _pack_rows(scale: float, planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(-1, DIM)
            words = pack(np.floor(scale * values).astype(np.int64), planes).astype(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, words.size + 1, planes, dtype=np.int32), pa.array(words.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists], ["vec_id", "planes"])
    return run


def _sum_clusters(centroids: np.ndarray, planes: int):
    """Add up the vectors nearest to each centroid, one row per centroid and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), DIM), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            words = _planes(batch, planes)
            near, _ = nearest(words, centroids)
            member = (near == np.arange(len(centroids))[:, None]).astype(np.float64)
            counts += member.sum(axis=1).astype(np.int64)
            for p, place in enumerate(_places(planes)):
                bits = np.unpackbits(np.ascontiguousarray(words[:, p, None]).view(np.uint8), axis=1, bitorder="little")
                sums += place * (member @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts),
                                          pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assign(centroids: np.ndarray, planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, far = nearest(_planes(batch, planes), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(near, pa.int32()), pa.array(far)],
                                             ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: float = 64, seed: int = 1) -> DataFrame:
    """Cluster vectors of 64 components: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Each component x of ``embedding`` becomes the integer floor(scale * x), and
    all sums and distances are exact. The first centroids are the ``k`` vectors
    whose ids have the smallest hashes with ``seed``; in each round every
    vector goes to its nearest centroid, and every centroid with vectors moves
    to the floor of their mean. ``distance`` is the squared distance to the
    final centroid, ``inertia`` its sum over all rows. Fewer than ``k`` vectors
    make as many clusters as there are.

    Vectors that are null, of another length, or hold null, non-finite or
    huge components (2 ** 27 or more once scaled) have no row. Repeated vec_ids
    count each; a null vec_id is kept and hashed as an empty one. An inertia
    beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") == DIM) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) * scale < LARGEST))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & usable)
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    reach = int(max(np.floor(scale * (high or 0)), -np.floor(scale * (low or 0)) - 1, 0))
    planes = reach.bit_length() + 1
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    packed = stored(rows.mapInArrow(_pack_rows(scale, planes), f"vec_id {id_type}, planes array<long>"), "bit-planes")
    first = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256),
                           "planes").limit(k).collect()
    places = np.array(_places(planes))
    words = np.array([r.planes for r in first], np.int64).reshape(-1, planes)
    centroids = ((words[:, :, None] >> np.arange(DIM)) & 1).transpose(0, 2, 1) @ places
    for _ in range(rounds if len(centroids) else 0):
        parts = packed.mapInArrow(_sum_clusters(pack(centroids, planes), planes), "cluster int, n long, sums array<long>")
        sums = parts.select("cluster", "n", F.posexplode("sums").alias("at", "total")).groupBy("cluster", "at").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect()
        for cell in sums:
            centroids[cell.cluster, cell.at] = cell.total // cell.n
    assigned = stored(packed.mapInArrow(_assign(pack(centroids, planes), planes), f"vec_id {id_type}, cluster int, distance long"),
                      "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: n if n < 2 ** 63 else None
    found = spark.createDataFrame([(i, fits(n), fits(sum(inertia.values())), centroids[i].tolist()) for i, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
