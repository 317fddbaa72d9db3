"""Clusters of vectors against a plain computation over every vector and centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from aevigil.llm.centroids import Simplex, cluster_vectors, embedding_clusters, nearest
from tests.conftest import data_root


def plain(rows, dimension, clusters=8, rounds=10):
    """{(key, position): (cluster, distance)} and the centroids, by comparing everything."""
    sound = [(k, v) for k, v in rows if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    ints = [(k, [math.floor(1024 * x) for x in v]) for k, v in sound]
    first = sorted(ints, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        chosen = [min(range(len(centroids)), key=lambda c: distance(v, centroids[c])) for _, v in ints]
        if last:
            return sorted((k, c, distance(v, centroids[c])) for (k, v), c in zip(ints, chosen)), centroids
        for c in range(len(centroids)):
            mine = [v for (_, v), own in zip(ints, chosen) if own == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]


# Made-up rows: clear groups, many equal vectors, and rows that take no part.
def made_rows(kind):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 3))
    rows = [(i, (centres[i % 5] + 0.1 * rng.normal(size=3)).tolist()) for i in range(200)]
    if kind == "equal":
        rows = [(i, [0.25, -0.5, 1.0]) for i in range(30)] + [(7, [1.0, 2.0, 3.0])] * 3
    if kind == "few":
        rows = rows[:3]
    odd = [None, [], [1.0], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0]]
    return rows + [(900 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("kind", ["groups", "equal", "few"])
def test_clusters_equal_a_full_comparison(spark, kind):
    rows = made_rows(kind)
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "key long, v array<double>, cluster string")
    found, centroids = cluster_vectors(df.repartition(4), "key", "v", dimension=3)
    expected, last = plain(rows, 3)
    assert sorted(tuple(r) for r in found.collect()) == expected and centroids.tolist() == last


def test_no_sound_vectors_give_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, [1.0])], "key long, v array<double>")
    found, centroids = cluster_vectors(df, "key", "v", dimension=3)
    assert found.collect() == [] and len(centroids) == 0


def test_bounds_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-900, 900, (8, 64))
    vectors = centroids[rng.integers(0, 8, 5000)] + rng.integers(-90, 90, (5000, 64))
    over = Simplex.of(centroids + rng.integers(-5, 5, centroids.shape))
    chosen, compared = nearest(vectors, over.apexes(vectors), centroids, over.apexes(centroids))
    assert (chosen == ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)).all()
    assert compared.sum() < 0.1 * 8 * len(vectors)


def test_embedding_clusters_on_odd_rows(spark):
    base = f"{data_root()}/odd"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    expected, centroids = plain(rows, 64)
    found = embedding_clusters(spark, base).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    total = sum(d for _, _, d in expected)
    for r in found:
        assert r.inertia == total and r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
