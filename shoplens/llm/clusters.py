"""Centroid clustering in exact integers, with most centroids ruled out by rotated coordinates.

Vectors are rotated into their principal axes. Of each, the leading coordinates and the norm
of the rest are kept: their distance to a centroid's is never larger than the true distance,
so a centroid whose bound exceeds the distance to a likely one can't be nearest. The centroids
that are left are compared in integers, which alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_dir

WIDTH = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
LEADING = 16
TRAINING_VECTORS = 5_000
# Components are held within these bounds, so that squared distances fit 64 bits.
MOST = 1 << 27
ROWS_AT_ONCE = 4096


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes (columns) of a bounded sample, those with most variance first."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1]


def rotated(vectors: np.ndarray, axes: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """Leading coordinates of each vector along the axes, and behind them the norm of all others."""
    turned = vectors @ axes
    return np.concatenate([turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1, keepdims=True))], axis=1)


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each integer vector (ties: the first) and the squared distance to it.

    `short` holds the rotated vectors.
    """
    own = rotated(centroids, axes, short.shape[1] - 1)
    bounds = (short * short).sum(axis=1)[:, None] - 2 * short @ own.T + (own * own).sum(axis=1)
    likely = bounds.argmin(axis=1)
    limit = ((vectors - centroids[likely]) ** 2).sum(axis=1)
    # Room for rounding in the bounds, which are sums of numbers as large as the squared norms.
    slack = 1e-9 * ((short * short).sum(axis=1) + (own * own).sum(axis=1).max()) + 1
    rows, left = np.nonzero(bounds <= (limit + slack)[:, None])
    exact = ((vectors[rows] - centroids[left]) ** 2).sum(axis=1)
    order = np.lexsort((left, exact, rows))
    first = order[np.searchsorted(rows, np.arange(len(vectors)))]
    return left[first], exact[first]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for part in (batch.slice(k, ROWS_AT_ONCE) for k in range(0, batch.num_rows, ROWS_AT_ONCE)):
        vectors, short = (np.frombuffer(b"".join(part.column(name).to_pylist()), kind).reshape(part.num_rows, -1) for name, kind in (("components", "<i4"), ("short", "<f8")))
        vectors = vectors.astype(np.int64)
        yield part, vectors, *nearest(vectors, short, centroids, axes)


def _moved(points: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors; those without any stay."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Components below 2^27 leave room for 2^36 rows in a task.
        total, counts = np.zeros((len(centroids), width), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, vectors, cluster, _ in _assigned(batch, centroids, axes):
                order = np.argsort(cluster, kind="stable")
                seen, starts = np.unique(cluster[order], return_index=True)
                total[seen] += np.add.reduceat(vectors[order], starts, axis=0)
                counts += np.bincount(cluster, minlength=len(centroids))
        hit = np.flatnonzero(counts)
        columns = np.repeat(hit, width), np.tile(np.arange(width), len(hit)), np.repeat(counts[hit], width), total[hit].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "n", "total"])

    partial = points.mapInArrow(sums, "cluster long, component long, n long, total long")
    moved = centroids.copy()
    for cluster, component, n, total in partial.groupBy("cluster", "component").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        moved[cluster, component] = int(total) // n
    return moved


def cluster_vectors(vectors: DataFrame, width: int = WIDTH, centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster rows of vec_id and embedding; returns (vec_id, cluster, distance) and (cluster, components).

    Kept are vectors with exactly `width` components, none null or non-finite; each component
    x counts as floor(scale * x), within 2^27 of zero. Centroids start as the vectors with the
    smallest SHA-256 of "seed:vec_id" (fewer vectors give fewer centroids), move for some rounds
    to the floor of the mean of the vectors nearest to them, and then all vectors are assigned
    once more. Ties go to the smaller centroid number; `distance` is the squared Euclidean one.
    Repeated rows count each. Only the axes are fitted on a sample (5,000 vectors); they never
    change a result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    sound = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(F.greatest(F.lit(-2.0 * MOST), F.least(F.lit(2.0 * MOST), x.cast("double") * scale))))).cast("int"))
    kept = vectors.where(sound).select("vec_id", whole.alias("components"))
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id", "components").limit(TRAINING_VECTORS).select("components").toPandas()["components"]
    if not len(sample):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], "cluster int, components array<int>")
    axes = principal_axes(np.stack(sample.to_list()).astype(np.float64))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("components").flatten().to_numpy().reshape(-1, width)
            short = rotated(rows.astype(np.float64), axes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *(pa.array([row.tobytes() for row in part], pa.binary()) for part in (rows.astype("<i4"), short))], names=["vec_id", "components", "short"])

    points = kept.mapInArrow(prepare, "vec_id long, components binary, short binary").checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "vec_id", "components").limit(centroids).select("components").collect()
    middle = np.array([row["components"] for row in first], np.int64)
    for _ in range(rounds):
        middle = _moved(points, middle, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in _assigned(batch, middle, axes):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long"), spark.createDataFrame(list(enumerate(middle.tolist())), "cluster int, components array<int>")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = found.checkpoint()
    # One row for each centroid: sums of the clusters' distances, and over them the sum of all.
    of_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    of_all = of_cluster.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.concat_ws(",", F.col("components").cast("array<string>")), 256).alias("centroid_sha256")
    facts = of_cluster.crossJoin(of_all).join(centroids.select("cluster", digest), "cluster")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
