"""The shuffle keeps every row, fills shards evenly and mixes partitions as chance would."""

from __future__ import annotations

from collections import Counter

import numpy as np

from coverlens.llm.sharding import _draw, matrix_row, shard_documents
from tests.llm.rows import SCHEMA, documents


def test_rows_shards_and_slots(spark):
    rows = documents(500)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for block in (50_000, 13):
        found = shard_documents(docs, shards=6, rows_per_block=block).collect()
        back = [(*tuple(r)[:6], None) for r in found]
        assert Counter(back) == Counter((*r[:6], None) for r in rows)
        sizes = Counter(r["shard"] for r in found)
        assert set(sizes) == set(range(6)) and max(sizes.values()) - min(sizes.values()) <= 1
        for shard, n in sizes.items():
            assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame(documents(20)[:2], SCHEMA)
    assert {r["slot"] for r in shard_documents(docs, shards=5).collect()} == {0}
    assert shard_documents(docs.limit(0)).collect() == []


def test_matrix_margins_and_mean():
    ends, room = np.cumsum([50, 0, 30, 20]), np.array([40, 40, 20])
    totals = np.zeros((4, 3))
    for seed in range(400):
        rows = np.stack([matrix_row(ends, room, p, seed) for p in range(4)])
        assert rows.sum(axis=1).tolist() == [50, 0, 30, 20] and rows.sum(axis=0).tolist() == room.tolist()
        totals += rows
    assert np.abs(totals / 400 - np.outer([50, 0, 30, 20], room) / 100).max() < 0.6


def test_draws_from_large_populations():
    rng = np.random.default_rng(1)
    draws = np.array([_draw(rng, 2 * 10**9, 3 * 10**9, 10**6) for _ in range(300)])
    assert abs(draws.mean() - 400_000) < 4 * 490 / np.sqrt(300) and 400 < draws.std() < 580
