"""Clusters of vectors around centroids, in exact integers, with distances to fixed pivots that rule most centroids out."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 8
SEED = 2
# Squared distances of vectors with components below this still fit 64 bits.
LARGEST = 1 << 27
# More than the rounding errors of distances taken in floating point, relative to the distances.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to its own point."""
    apart = vectors - points
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to all pivots, one column each."""
    return np.sqrt(np.stack([squared_distances(vectors, p[None]) for p in pivots], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the exact squared distance to it; ties go to the smaller number.

    By the triangle inequality a centroid is at least as far away as its distance and the vector's distance to a pivot
    differ. Centroids are tried in the order of that bound, until it exceeds the best distance found.
    """
    from_pivots = pivot_distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for mine, theirs in zip(to_pivots.T, from_pivots.T):
        np.maximum(bound, np.abs(mine[:, None] - theirs[None]), out=bound)
    bound -= SLACK * (1 + to_pivots.max(axis=1, initial=0)[:, None] + from_pivots.max(initial=0))
    order = np.argsort(bound, axis=1)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(centroids))
    open_rows = np.arange(len(vectors))
    for place in range(len(centroids)):
        tried = order[open_rows, place]
        near = bound[open_rows, tried] <= np.sqrt(best[open_rows].astype(np.float64))
        open_rows, tried = open_rows[near], tried[near]
        if not len(open_rows):
            break
        distance = squared_distances(vectors[open_rows], centroids[tried])
        better = (distance < best[open_rows]) | (distance == best[open_rows]) & (tried < found[open_rows])
        best[open_rows[better]], found[open_rows[better]] = distance[better], tried[better]
    return found, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the usable vectors, with components as integers."""
    vector = F.col(vector_column).cast("array<double>")
    limit = F.lit(float(LARGEST))
    scaled = F.transform(vector, lambda x: F.floor(x * SCALE))
    usable = (F.size(vector) == DIMENSIONS) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall(vector, lambda x: F.abs(x * SCALE) < limit)
    return rows.filter(usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.when(fits, scaled).otherwise(F.raise_error(F.lit("vector component too large for exact distances"))).alias("vector"),
    )


def centroid_clusters(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, list[list[int]]]:
    """Each usable vector with its cluster and squared distance (id, cluster, distance), and the final centroids.

    Usable vectors have DIMENSIONS components, none null or non-finite; each component becomes floor(SCALE * x). The
    first centroids are the vectors whose ids hash lowest. In each round vectors go to their nearest centroid, and
    centroids move to the floor of their vectors' mean; one without vectors stays. All of this is exact, so reruns agree.
    Fewer vectors than clusters leave the other clusters out. Rows of equal id count each for itself. Components of
    LARGEST / SCALE or more stop the job.

    The driver holds only the centroids, and for each round one sum per cluster and dimension.
    """
    vectors = whole_vectors(rows, id_column, vector_column)
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = [r.vector for r in vectors.orderBy(draw, "vector").limit(clusters).collect()]
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    pivots = np.unique(np.array(first, np.int64), axis=0)[:PIVOTS]
    width = len(pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pivot_distances(matrix(batch.column(1), DIMENSIONS), pivots)
            values = pa.ListArray.from_arrays(np.arange(0, table.size + 1, width, dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], ["id", "vector", "pivots"])

    table = stored(vectors.mapInArrow(measured, "id long, vector array<long>, pivots array<double>"))

    def assigned(centroids: np.ndarray, body: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = matrix(batch.column(1), DIMENSIONS)
                    yield body(batch, own, *nearest(own, matrix(batch.column(2), width), centroids, pivots))

        return run

    def sums(_: pa.RecordBatch, own: np.ndarray, cluster: np.ndarray, __: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(cluster, kind="stable")
        held, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
        totals = np.column_stack([sizes, np.add.reduceat(own[order], starts, axis=0)])
        columns = [np.repeat(held, totals.shape[1]), np.tile(np.arange(totals.shape[1]), len(held)), totals.ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "part", "total"])

    def members(batch: pa.RecordBatch, _: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        parts = table.mapInArrow(assigned(centroids, sums), "cluster long, part long, total long")
        totals = parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        summed = {(r.cluster, r.part): int(r.total) for r in totals}
        moved = centroids.copy()
        for cluster, part in summed:
            if part:
                moved[cluster, part - 1] = summed[cluster, part] // summed[cluster, 0]
        centroids = moved
    return table.mapInArrow(assigned(centroids, members), "id long, cluster int, distance long"), centroids.tolist()


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, how tight the clusters are, and a fingerprint of each centroid."""
    found, centroids = centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = stored(found)
    totals = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r.cluster: int(r.total) for r in totals}
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(c, total, sum(inertia.values()), prints[c]) for c, total in inertia.items()]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
