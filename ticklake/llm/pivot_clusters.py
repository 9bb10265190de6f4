"""Centroid clustering of vectors in whole numbers, with distances to fixed pivots.

Every vector's distances to a few fixed pivots are stored once. By the triangle
inequality, a vector is at least as far from a centroid as their distances to any pivot
differ. So in each round most centroids are ruled out by those stored numbers, and only
the others are compared component by component. All sums and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Share by which stored distances may be off through rounding; real errors are below 1e-15.
ROUNDING = 1e-12


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each vector (row) to each pivot (column)."""
    return np.stack([np.sqrt(_squared(vectors, p)) for p in pivots], axis=1)


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray, centroid_far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; of equally near ones, the smallest number.

    ``far`` and ``centroid_far`` are their distances to the pivots.
    """
    both = far[:, None, :], centroid_far[None, :, :]
    least = np.maximum(np.abs(both[0] - both[1]) - ROUNDING * (both[0] + both[1]), 0).max(axis=2) ** 2
    at = least.argmin(axis=1)  # likely the nearest, so that it rules out many others
    first, best = at.copy(), _squared(vectors, centroids[at])
    for c in range(len(centroids)):
        rows = np.flatnonzero((least[:, c] <= best) & (first != c))
        distance = _squared(vectors[rows], centroids[c])
        closer = (distance < best[rows]) | (distance == best[rows]) & (c < at[rows])
        best[rows[closer]], at[rows[closer]] = distance[closer], c
    return at, best


def _matrix(column: pa.Array, dtype: type, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(rows, -1)


def centroid_clusters(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids that are moved ``rounds`` times.

    Components x count as floor(``scale`` * x). The first centroids, which are also the
    pivots, are the vectors with the smallest SHA-256 of seed and key (repeated keys: the
    smaller vector). In each round every centroid moves to the floor of its vectors' mean;
    one without vectors stays. Returns the key, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Left out are vectors that are null, have another number of components, or a component
    that is null, not finite or so large that squared distances exceed 64 bits (beyond
    131,072 for 64 components at scale 1024). Repeated rows count each; fewer vectors than
    clusters give fewer clusters, an empty table none. A null key counts as empty text.
    Sums of distances beyond 64 bits are null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    largest = int((2**62 / dimensions) ** 0.5) // 2
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == dimensions) & ~F.exists(scaled, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > largest))
    kept = vectors.filter(usable).select(F.col(key).alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = kept.select("vector", order.alias("order")).orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in starts], dtype=np.int64).reshape(len(starts), dimensions)
    pivots = centroids

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far = to_pivots(_matrix(b.column("vector"), np.int64, b.num_rows), pivots)
            offsets = pa.array(np.arange(b.num_rows + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(offsets, far.ravel())], [*b.schema.names, "far"])

    def assigned(b: pa.RecordBatch, centroids: np.ndarray, centroid_far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(b.column("vector"), np.int64, b.num_rows)
        return rows, *nearest(rows, _matrix(b.column("far"), np.float64, b.num_rows), centroids, centroid_far)

    def summed(centroids: np.ndarray):
        centroid_far = to_pivots(centroids, pivots)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for b in batches:
                rows, at, _ = assigned(b, centroids, centroid_far)
                n += np.bincount(at, minlength=len(centroids))
                for c in np.unique(at):
                    total[c] += rows[at == c].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n)), pa.int32()), pa.array(n), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        return run

    table = stored(kept.mapInArrow(measured, "id {}, vector array<int>, far array<double>".format(kept.schema["id"].dataType.simpleString())), "pivot-distances") if len(starts) else kept
    for _ in range(rounds if len(starts) else 0):
        parts = table.mapInArrow(summed(centroids), "cluster int, n long, total array<long>")
        sums = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(dimensions)]
        moved = centroids.copy()
        for c, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():  # one row for each cluster
            if n:
                moved[c] = np.array(total, dtype=np.int64) // n
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    final_far = to_pivots(centroids, pivots) if len(starts) else None

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, at, distance = assigned(b, centroids, final_far)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(at.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    places = stored(table.mapInArrow(placed, "id {}, cluster int, distance long".format(kept.schema["id"].dataType.simpleString())), "clusters")
    inertia = {r["cluster"]: int(r["d"]) for r in places.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("d")).collect()}
    fits = lambda x: x if x < 2**63 else None
    rows = [(c, fits(d), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, d in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return places.join(F.broadcast(about), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
