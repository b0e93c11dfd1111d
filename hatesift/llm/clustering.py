"""Grouping embeddings around centroids, with exact integer arithmetic.

Each vector is stored with its dot product with every centroid. When the
centroids move, only the components in which they changed are multiplied again;
the squared distance is then |x|^2 - 2 x.c + |c|^2. All numbers are integers,
so neither the order of the rows nor a repeated task changes any result.

Per centroid, a round brings one row of sums to the driver: their number and
width are parameters, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.session import new_run_dir

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
# Larger components could take a squared distance beyond 64 bits.
LARGEST = 1 << 27

_STATE = "vec_id long, x array<int>, dots array<long>, cluster int, distance long"


def to_integers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x) of the vectors with ``DIMENSIONS`` finite components, each scaled and rounded down."""
    scaled = lambda v: F.floor(v.cast("double") * SCALE)
    fits = lambda v: F.when(F.abs(scaled(v)) <= LARGEST, scaled(v)).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances")))
    bad = F.exists(column, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.filter((F.size(column) == DIMENSIONS) & ~bad)
            .select("vec_id", F.transform(column, lambda v: fits(v).cast("int")).alias("x")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; fewer than ``k`` if there are no more."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "x").limit(k).collect()
    return np.array([r["x"] for r in rows], np.int64).reshape(-1, DIMENSIONS)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), kind))


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Bring dot products from centroids ``before`` to ``after`` and assign each vector to the nearest (first if tied)."""
    change, norms = after - before, (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch.column("x"), DIMENSIONS), _matrix(batch.column("dots"), len(after))
            for c, delta in enumerate(change):
                parts = np.flatnonzero(delta)
                if len(parts):
                    dots[:, c] += x[:, parts] @ delta[parts]
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), _lists(dots, pa.int64()), pa.array(nearest, pa.int32()),
                 pa.array(distances[np.arange(len(x)), nearest], pa.int64())],
                names=["vec_id", "x", "dots", "cluster", "distance"])

    return state.select("vec_id", "x", "dots").mapInArrow(update, _STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.get("x", F.lit(j)).cast("long")) for j in range(DIMENSIONS)]
    new = centroids.copy()
    for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect():
        new[r["cluster"]] = [total // r["n"] for total in r["sums"]]
    return new


def cluster_vectors(vectors: DataFrame, column: str = "embedding", k: int = CENTROIDS, rounds: int = ROUNDS,
                    seed: int = 1) -> DataFrame:
    """Nearest of ``k`` centroids for each vector after ``rounds`` rounds of moving them.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (summed over the cluster and over all) and centroid_sha256 (of its
    components, joined by commas). Vectors that are null, of another length or
    not finite in some component are left out. With fewer than ``k`` vectors
    each starts a cluster. Repeated rows count each time; rows with a null id
    are assigned but start a cluster only when the others are too few. An empty
    table gives an empty result. Other columns are ignored. Components beyond
    ``LARGEST`` once scaled stop the job with an error instead of a wrong sum.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    state = to_integers(vectors, column)
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    state = state.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    before, after = np.zeros_like(centroids), centroids
    for number in range(rounds + 1):
        moved(state, before, after).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            before, after = after, means(state, after)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in after.tolist()]
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r["cluster_inertia"] for r in inertia)
    clusters = spark.createDataFrame(
        [(r["cluster"], r["cluster_inertia"], total, names[r["cluster"]]) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
