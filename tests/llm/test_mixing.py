"""The mix against targets computed step by step, and the repeats it hands out."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from coverlens.llm.mixing import measured, mix_documents, mix_plan
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Hand out all words by weight; sources above their limit stop and the others share the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in stopped)
        share = {s: left * weight[s] / sum(weight[x] for x in order if x not in stopped) for s in order if s not in stopped}
        above = {s for s in share if share[s] >= most * sizes[s]}
        if not above:
            return share | {s: most * sizes[s] for s in stopped}
        stopped |= above


def test_targets_and_taken_words(spark):
    rows = documents(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    plan = {r["source"]: r for r in mix_plan(measured(docs)).collect()}
    want = expected_targets(sizes)
    assert {s: p["source_size"] for s, p in plan.items()} == dict(sizes)
    assert all(abs(plan[s]["target"] - want[s]) < 1e-6 for s in want)
    mixed = [tuple(r) for r in mix_documents(docs).collect()]
    taken, copies = Counter(), Counter(mixed)
    for r in mixed:
        taken[r[3]] += len(WORD.findall(r[1] or ""))
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    repeats = Counter(rows)
    assert set(copies) <= set(repeats) and all(n <= 3 * repeats[r] for r, n in copies.items())
    assert Counter(tuple(r) for r in mix_documents(docs.repartition(5)).collect()) == copies


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame(documents(20), SCHEMA)
    assert mix_documents(docs.limit(0)).collect() == []
    wordless = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert mix_documents(wordless).count() == 0
