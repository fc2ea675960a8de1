"""Clusters of embeddings around centroids, with exact integer arithmetic.

Coordinates are cut to integers, so sums, centroids and distances are the same whatever the
order in which tasks finish. Each round sends a new tree of the centroids to all tasks, which
assign their vectors and return one sum per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.centroid_trees import LARGEST, CentroidTree
from shopflow.llm.staging import stage

ROWS_PER_BATCH = 10_000


def _points(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _sums(tree: CentroidTree):
    """Count and coordinate sums of each cluster, once per task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(tree.centroids.shape, dtype=np.int64)
        counts = np.zeros(len(sums), dtype=np.int64)
        for batch in batches:
            points = _points(batch["point"])
            cluster, _ = tree.nearest(points)
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=len(sums))
        yield pd.DataFrame({"cluster": np.arange(len(sums)), "n": counts, "sums": list(sums)})[counts > 0]
    return run


def _assigned(tree: CentroidTree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster, distance = tree.nearest(_points(batch["point"]))
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "cluster": cluster, "distance": distance})
    return run


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    sums = (points.mapInPandas(_sums(CentroidTree(centroids)), "cluster int, n long, sums array<long>")
            .select("cluster", "n", F.posexplode("sums").alias("i", "own"))
            .groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum(F.col("own").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid and coordinate
        moved[row.cluster, row.i] = int(row.total) // row.n
    return moved


def _fitting(total: int) -> int | None:
    return total if total < 1 << 63 else None


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign ``embeddings`` (vec_id, embedding) to the nearest of ``clusters`` centroids after
    ``rounds`` rounds of moving each to the mean of its vectors.

    Only vectors of ``size`` components take part, none of them null, non-finite or beyond
    ``LARGEST`` after scaling; a component x counts as floor(``scale`` * x). Centroids start at
    the vectors with the smallest SHA-256 of ``seed:vec_id``; fewer vectors make fewer
    clusters. Ties go to the smaller cluster. Returns per vector: vec_id, cluster (from 0),
    distance (squared), cluster_inertia and inertia (distances summed over the cluster and
    over all; null beyond 64 bits) and centroid (its coordinates). Repeated rows count each time. Vectors without a
    vec_id are assigned, but none is a first centroid.
    """
    x = F.transform(F.col("embedding").cast("array<double>"), lambda v: v * F.lit(float(scale)))
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    points = stage(embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v).cast("int")).alias("point")), "points")
    first = (points.where("vec_id IS NOT NULL")
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "point").limit(clusters))
    rows = first.collect()  # at most one row per cluster
    centroids = np.array([row.point for row in rows], dtype=np.int64).reshape(len(rows), size)
    schema = "vec_id long, cluster int, distance long"
    if not rows:
        assigned = embeddings.sparkSession.createDataFrame([], schema)
    else:
        for _ in range(rounds):
            centroids = _moved(points, centroids)
        assigned = stage(points.mapInPandas(_assigned(CentroidTree(centroids)), schema), "clusters", ROWS_PER_BATCH)
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    own, total = {row.cluster: int(row.inertia) for row in sums}, sum(int(row.inertia) for row in sums)
    known = embeddings.sparkSession.createDataFrame(
        [(i, _fitting(own.get(i, 0)), _fitting(total), point) for i, point in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
