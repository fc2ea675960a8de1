"""Clusters of vectors against a comparison with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shopflow.llm.centroid_trees import LARGEST, CentroidTree
from shopflow.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, point int"


@pytest.mark.parametrize("largest", [3, 50, LARGEST])
def test_trees_find_the_nearest_centroid_and_the_first_of_equals(largest):
    draw = np.random.default_rng(largest)
    for clusters in (1, 2, 5, 17, 60):
        centroids = draw.integers(-largest + 1, largest, (clusters, 3))
        points = np.concatenate([draw.integers(-largest + 1, largest, (300, 3)), centroids])
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = CentroidTree(centroids).nearest(points)
        assert (cluster == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


def expected_clusters(rows, clusters, rounds, size, scale):
    points = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(point)[1] for i, point in points.items()}
        members = [[points[i] for i in points if own[i] == k] for k in range(len(centroids))]
        centroids = [[sum(xs) // len(m) for xs in zip(*m, strict=True)] if m else c
                     for m, c in zip(members, centroids, strict=True)]
    return {i: (*nearest(point)[::-1], centroids[nearest(point)[1]]) for i, point in points.items()}


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_match_all_distances(spark, clusters):
    draw = np.random.default_rng(1)
    vectors = [*draw.integers(-3, 4, (150, 4)).astype(float).tolist(), *draw.standard_normal((50, 4)).tolist()]
    vectors += [None, [], [1.0], [0.0] * 4, [1.0, None, 2.0, 3.0], [math.nan] * 4, [math.inf] * 4]
    rows = [(i, vector, "clash", 1) for i, vector in enumerate(vectors)]
    expected = expected_clusters(rows, clusters, 3, 4, 10)
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters, rounds=3, size=4, scale=10).collect()
    assert {row.vec_id: (row.cluster, row.distance, row.centroid) for row in found} == expected
    for row in found:
        assert row.inertia == sum(distance for _, distance, _ in expected.values())
        assert row.cluster_inertia == sum(d for c, d, _ in expected.values() if c == row.cluster)


def test_repeated_rows_count_each_time(spark):
    rows = [(1, [0.0], "", 0)] * 3 + [(2, [8.0], "", 0), (None, [1.0], "", 0)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 1, rounds=1, size=1, scale=1).collect()
    assert sorted(row.distance for row in found) == [0, 1, 1, 1, 49]  # around floor(9 / 5)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
