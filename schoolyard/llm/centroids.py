"""Clusters of embedding vectors around centroids, in exact whole numbers.

Components are scaled and floored to integers, so sums, distances and ties do not depend
on how Spark splits the rows. Start centroids are chosen by a hash of the vector's id.
A round assigns every vector to its nearest centroid and moves each centroid to the
floored mean of its vectors; a centroid without vectors stays.

The nearest centroid is found by an equal-average equal-variance search. Centroids are
sorted by the sum of their components. A vector looks outward from its own sum. With d
components, the squared distance of x and c is at least ``(sum x - sum c)^2 / d`` plus
``(|x - mean x| - |c - mean c|)^2``. Once the first part alone exceeds the best distance
found, no centroid further out can win; where both together do, the distance isn't computed.
The bounds are only used with a margin for rounding; whatever they let pass is compared
in whole numbers, and of equal distances the smaller centroid number wins.

Only centroids pass through the driver: ``k`` rows a round, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
# Scaled components beyond this are set to it, so that a squared distance fits 64 bits.
LARGEST = 1 << 26

# Vectors are compared in blocks of about so many, to bound the arrays' memory.
BLOCK_ROWS = 4096


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors as integers."""
    column = column.cast(pa.large_list(pa.float64()))
    length = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    full = np.flatnonzero(length == dimensions)
    values = pc.list_flatten(column.take(pa.array(full)))
    values = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(full), dimensions)
    usable = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[usable] * scale)
    return full[usable], np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each vector's distance from the vector that has its mean in every component."""
    return np.sqrt(((vectors - sums[:, None] / vectors.shape[1]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the squared distance to it."""
    n, dimensions = vectors.shape
    sums, centre_sums = vectors.sum(axis=1), centroids.sum(axis=1)
    spread, centre_spread = _spread(vectors, sums), _spread(centroids, centre_sums)
    order = np.argsort(centre_sums, kind="stable")
    ranked = centre_sums[order]
    # The next centroid to look at on either side of the vector's own sum.
    right = np.searchsorted(ranked, sums)
    left = right - 1
    best = np.full(n, np.iinfo(np.int64).max)
    number = np.full(n, len(centroids))
    active = np.arange(n)
    while len(active):
        l, r, own = left[active], right[active], sums[active]
        below = np.where(l >= 0, own - ranked[np.maximum(l, 0)], np.inf)
        above = np.where(r < len(ranked), ranked[np.minimum(r, len(ranked) - 1)] - own, np.inf)
        go_left = below <= above
        gap = np.where(go_left, below, above)
        by_mean = gap ** 2 / dimensions
        limit = best[active] * (1 + 1e-9) + 1
        open_ = np.isfinite(gap) & (by_mean <= limit)
        active, go_left, by_mean, limit = active[open_], go_left[open_], by_mean[open_], limit[open_]
        centre = order[np.where(go_left, left[active], right[active])]
        left[active] -= go_left
        right[active] += ~go_left
        close = by_mean + (spread[active] - centre_spread[centre]) ** 2 <= limit
        rows, centre = active[close], centre[close]
        distance = ((vectors[rows] - centroids[centre]) ** 2).sum(axis=1)
        wins = (distance < best[rows]) | ((distance == best[rows]) & (centre < number[rows]))
        best[rows[wins]], number[rows[wins]] = distance[wins], centre[wins]
    return number, best


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            rows, vectors = whole_vectors(part.column("vector"), dimensions, scale)
            if len(rows):
                yield part, rows, vectors


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The floored means of the vectors nearest to each centroid."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, _, block in _blocks(batches, dimensions, scale):
            cluster, _ = nearest(block, centroids)
            by_cluster = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[by_cluster], return_index=True)
            sums[found] += np.add.reduceat(block[by_cluster], first)
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():
        moved[cluster] = np.array(sums) // n
    return moved


def cluster(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
            rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """The cluster of every vector.

    Returns one row per usable vector: the id under its own name, ``cluster``, ``distance``
    (squared, to the final centroid), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all) and ``centroid``, the final centroid's components.

    Rows whose vector is NULL, has another length than ``dimensions`` or holds a NULL, NaN or
    infinite component are left out. Start centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``; a NULL id counts as an empty text, and rows that repeat an id are ordered by
    their components. With fewer vectors than ``clusters`` each one starts a centroid; without any the
    result is empty. Repeated rows are all returned. Scaled components beyond ``LARGEST`` count as
    ``LARGEST``. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    start_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = (rows.filter((F.size("vector") == dimensions) & finite)
             .orderBy(start_hash, F.col("vector")).limit(clusters).select("vector").toArrow())
    id_type = rows.schema["id"].dataType.simpleString()
    _, centroids = whole_vectors(first.column("vector").combine_chunks(), dimensions, scale)
    schema = f"`{id_column}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    for _ in range(rounds):
        centroids = _moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, used, block in _blocks(batches, dimensions, scale):
            number, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(used)), pa.array(number, pa.int32()), pa.array(distance)],
                names=["id", "cluster", "distance"])

    assigned = store(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    inertia = {c: total for c, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    final = spark.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(final), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
