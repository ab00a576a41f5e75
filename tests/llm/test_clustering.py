"""Clustering with bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from coverlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    ok = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(ok, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in ok]
        for i in set(own):
            members = [v for (_, v), o in zip(ok, own) if o == i]
            centres[i] = [sum(column) // len(members) for column in zip(*members)]
    final = [(i, *reversed(nearest(v))) for i, v in ok]
    sums = {c: sum(d for _, o, d in final if o == c) for _, c, _ in final}
    return sorted((i, c, d, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, c, d in final)


def rows(n: int, size: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    middles = [[rng.uniform(-2, 2) for _ in range(size)] for _ in range(9)]
    out = [(i, [m + rng.gauss(0, 0.3) for m in middles[i % 9]], "x", "y") for i in range(n)]
    same = out[3][1]
    return out + [(n + i, same, None, None) for i in range(40)] + [
        (n + 50, None, None, None), (n + 51, [1.0] * (size - 1), None, None), (n + 52, [math.nan] * size, None, None),
        (n + 53, [None] * size, None, None), (n + 54, [math.inf] * size, None, None), out[5], out[5],
    ]


def test_against_all_distances(spark):
    for seed, size in ((1, 6), (2, 2)):
        data = rows(400, size, seed)
        table = spark.createDataFrame(data, SCHEMA).repartition(7)
        got = clustering.cluster_vectors(table, k=8, rounds=4, size=size)
        assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
        assert sorted(tuple(r) for r in got.collect()) == plain(data, 8, 4, size)


def test_fewer_vectors_than_centroids_and_none(spark):
    data = [(1, [0.5, 1.0], None, None), (2, [3.0, -1.0], None, None), (3, [1e30, 0.0], None, None)]
    table = spark.createDataFrame(data, SCHEMA)
    assert sorted(tuple(r) for r in clustering.cluster_vectors(table, size=2).collect()) == plain(data[:2], 16, 3, 2)
    nothing = clustering.cluster_vectors(table.limit(0), size=2)
    assert nothing.collect() == [] and nothing.schema == clustering.cluster_vectors(table, size=2).schema


def test_bounds_hold_and_save_comparisons():
    """No point of a sphere comes closer to a moved centroid than ``approach`` says, which is less than the full way."""
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(50):
        old = rng.normal(0, 10, (5, 3))
        new, radius = old + rng.normal(0, 2, (5, 3)), rng.uniform(0, 8, 5)
        limit = clustering.approach(old, new, radius)
        for i in range(5):
            turn = rng.normal(size=(2000, 3))
            points = old[i] + radius[i] * turn / np.linalg.norm(turn, axis=1, keepdims=True) * rng.uniform(0, 1, (2000, 1)) ** 0.2
            others = np.arange(5) != i
            closer = np.linalg.norm(points[:, None] - old[None, others], axis=2) - np.linalg.norm(points[:, None] - new[None, others], axis=2)
            assert closer.max() <= limit[i] + 1e-9
            saved += limit[i] < 0.95 * np.linalg.norm(new - old, axis=1)[others].max()
    assert saved > 50
