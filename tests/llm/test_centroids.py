"""Vector clusters against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ladderflow.llm.centroids import VantagePointTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows: list[tuple], k: int, rounds: int, size: int) -> dict[int, tuple]:
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centres = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (*nearest(v)[::-1], centres[nearest(v)[1]]) for i, v in kept.items()}


def _rows(size: int) -> list[tuple]:
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)], "its own column") for i in range(300)]
    rows += [(i, rows[7][1], None) for i in range(300, 340)]  # ties
    odd = [None, [], [0.5] * (size - 1), [None] + [0.5] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.0] * size]
    return rows + [(i, v, None) for i, v in enumerate(odd, 1000)]


def test_clusters_equal_a_plain_version(spark):
    rows = _rows(6)
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=7, rounds=6, size=6).collect()
    want = _plain(rows, 7, 6, 6)
    assert {row.vec_id: (row.cluster, row.distance, row.centroid) for row in got} == want
    assert {row.inertia for row in got} == {sum(distance for _, distance, _ in want.values())}
    for row in got:
        assert row.cluster_inertia == sum(distance for cluster, distance, _ in want.values() if cluster == row.cluster)


def test_tree_search_equals_a_full_search_with_equal_distances():
    rng = np.random.default_rng(4)
    for k in (1, 2, 3, 40):
        centroids = rng.integers(-3, 4, (k, 3))  # many at equal distances, some equal
        vectors = rng.integers(-4, 5, (500, 3))
        squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = VantagePointTree(centroids).nearest(vectors)
        assert (number == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_few_repeated_and_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), size=2).collect() == []
    rows = spark.createDataFrame([(1, [1.0, 0.0], None)] * 3 + [(None, [0.0, 1e30], None)], SCHEMA)
    got = cluster_vectors(rows, size=2).collect()
    assert sorted((row.vec_id or 0, row.distance) for row in got) == [(0, 0), (1, 0), (1, 0), (1, 0)]
