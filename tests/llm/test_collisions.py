"""Nearest neighbours by counted collisions against sorting all inner products."""

from __future__ import annotations

import math
import random

import numpy as np

from coverlens.llm import collisions

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows: list[tuple], k: int, every: int) -> dict:
    ok = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, a in ok:
        if q % every == 0:
            out[q] = sorted((-float((a * b).sum()), i) for i, b in ok if i != q and len(a) == len(b))[:k]
    return {q: x for q, x in out.items() if x}


def search(docs, **settings) -> dict:
    found: dict = {}
    for r in sorted(collisions.nearest(docs, **settings).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert len(found[r["query_id"]]) == r["rank"]
    return found


def test_recall_and_exact_scores(spark):
    rng = random.Random(4)
    middles = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(6)]
    # Vectors of different lengths, a third of them equal.
    vectors = [[(m + rng.gauss(0, 1)) * (1 + i % 3) for m in middles[i % 6]] for i in range(1800)]
    rows = [(i, vectors[0] if i % 3 == 0 else v, None) for i, v in enumerate(vectors)]
    want, docs = plain(rows, 10, 20), spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = search(docs, is_query="id % 20 = 0", k=10, block=37, held=400)
    assert got.keys() == want.keys()
    products = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _ in rows}
    assert all(abs(-s - float((products[q] * products[i]).sum())) < 1e-9 and i != q for q, found in got.items() for s, i in found)
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want]
    assert sum(hits) >= 0.9 * sum(map(len, want.values()))


def test_odd_rows_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [2.0, 0.0], None), (2, [2.0, 0.0], None), (3, [-1.0, 5.0], None), (3, [-1.0, 5.0], None), (4, [0.0, 0.0], None), (5, None, None),
            (6, [math.nan, 1.0], None), (7, [None, 1.0], None), (8, [math.inf, 1.0], None), (None, [1.0, 1.0], None), (9, [], None), (20, [1.0, 2.0, 3.0], None), (21, [1.0] * 3, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert search(docs, is_query="id % 20 = 0", k=20) == {0: [(-2.0, 1), (-2.0, 2), (1.0, 3), (1.0, 3)], 20: [(-6.0, 21)]}
    assert search(docs, is_query="id = 77") == {} and search(docs.limit(0), is_query="id % 20 = 0") == {}


def test_candidates_are_those_of_the_first_window_that_holds_enough(monkeypatch):
    rng = np.random.default_rng(7)
    vectors = np.concatenate([rng.standard_normal((500, 12)), np.ones((100, 12)), rng.standard_normal((100, 12)) * 0.01 + 2])
    queries, settings = vectors[::7], collisions.Windows(lines=32)
    index = collisions.SortedLines(vectors, np.linalg.norm(vectors, axis=1).max(), settings)
    places = np.empty_like(index.places)
    np.put_along_axis(places, index.order, index.places, axis=1)
    centres, want, steps = index.lines[:, :-1] @ (queries / np.linalg.norm(queries, axis=1, keepdims=True)).T, [], 0
    for centre in centres.T:
        for width in index.widths:
            steps += 1
            found = np.flatnonzero(((places >= centre[:, None] - width) & (places < centre[:, None] + width)).sum(axis=0) >= 0.8 * 32)
            if len(found) >= 0.2 * 700 // 1 + 30:
                break
        want.append(found.tolist())
    counted, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **k: counted.append(1) or bincount(*a, **k))
    assert [found.tolist() for found in index.candidates(queries, 3)] == want
    # Windows are not widened from the first one again for every query.
    assert len(counted) < 0.75 * steps
