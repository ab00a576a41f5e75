"""Top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

from coverlens.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows: list[tuple], k: int) -> dict:
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, a in ok:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q and len(a) == len(b))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return {q: x for q, x in out.items() if x}


def test_against_sorting(spark):
    rng = random.Random(6)
    vector = lambda n=8: [rng.randint(-64, 64) / 64 for _ in range(n)]
    same = vector()
    rows = [(i, same if i % 3 == 0 else vector(), "x") for i in range(300)]
    rows += [(300, None, None), (310, [1.0, None], None), (320, [math.nan] * 8, None), (330, [math.inf] * 8, None), (340, vector(3), None), (341, vector(3), None), (None, same, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for block in (1024, 7):
        found: dict = {}
        for r in sorted(topk.top_k(docs, "id % 10 = 0", k=5, block=block).collect(), key=lambda r: (r["query_id"], r["rank"])):
            found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert found == plain(rows, 5)


def test_no_queries_and_few_candidates(spark):
    docs = spark.createDataFrame([(10, [1.0], None), (11, [2.0], None)], SCHEMA)
    assert [tuple(r) for r in topk.top_k(docs, "id = 10").collect()] == [(10, 1, 11, 1024 * 2048)]
    assert topk.top_k(docs, "id = 5").collect() == []
    assert topk.top_k(docs.limit(0), "id = 10").collect() == []


def test_large_components_stay_exact(spark):
    """Scores beyond 2^53 are whole numbers too; vectors whose scores may not fit into 64 bits are left out."""
    rows = [(10, [1e6, 1.0], None), (11, [1e6, 3.0], None), (12, [1e6, 2.0], None), (13, [1e30, 0.0], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    big = 1024 * 1_000_000
    want = [(10, 1, 11, big * big + 3 * 1024**2), (10, 2, 12, big * big + 2 * 1024**2)]
    assert [tuple(r) for r in topk.top_k(docs, "id = 10").orderBy("rank").collect()] == want
