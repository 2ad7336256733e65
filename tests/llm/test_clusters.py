"""Clusters against a plain version in numpy, with odd vectors among them."""

from __future__ import annotations

import hashlib

import numpy as np

from shelfscope.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(kept: dict[int, list[float]], k: int, rounds: int) -> tuple[set, dict]:
    points = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in kept.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]
    for last in range(rounds + 1):
        found = {i: min((int(((p - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, p in points.items()}
        if last < rounds:
            members = [[points[i] for i, (_, n) in found.items() if n == c] for c in range(len(centroids))]
            centroids = [sum(m) // len(m) if m else c for m, c in zip(members, centroids, strict=True)]
    return {(i, n, d) for i, (d, n) in found.items()}, {n: c.tolist() for n, c in enumerate(centroids)}


def test_clusters_are_those_of_the_whole_vectors(spark, monkeypatch):
    draw = np.random.default_rng(5)
    kept = {i: [float(x) for x in draw.normal(size=20)] for i in range(300)}
    kept |= {i: [1.5] * 20 for i in range(300, 400)}
    odd = [(900, None), (901, [1.0] * 19), (902, [None] + [1.0] * 19), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in [*kept.items(), *odd]], SCHEMA).repartition(3)
    monkeypatch.setattr(clusters, "HELD", 7 * 50)
    rows = clusters.cluster(vectors, k=7, size=20).collect()
    expected, centroids = plain_clusters(kept, 7, 3)
    assert {(x.vec_id, x.cluster, x.distance) for x in rows} == expected and len(rows) == 400
    assert all(x.centroid == centroids[x.cluster] for x in rows)
    assert {x.inertia for x in rows} == {sum(d for _, _, d in expected)}
    assert all(x.cluster_inertia == sum(d for _, n, d in expected if n == x.cluster) for x in rows)


def test_few_large_and_repeated_vectors(spark):
    vectors = spark.createDataFrame([(1, [3e38, 0.0], "x"), (2, [-3e38, 0.0], "x"), (2, [-3e38, 0.0], "x"), (None, [0.0, 0.0], "x")], SCHEMA)
    found = clusters.cluster(vectors, k=16, size=2).collect()
    assert len(found) == 4 and all(x.distance == 0 for x in found)
    assert clusters.cluster(vectors.limit(0), size=2).count() == 0
