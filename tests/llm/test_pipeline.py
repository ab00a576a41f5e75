"""The pipeline's stages keep clean documents, also those with odd ids, and its run ends in gapless shards."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import SCHEMA, documents, sentence


def test_near_duplicates_leave_one_of_each_group(spark):
    # Texts made up for the test.
    a, b, c, d, e = (sentence(random.Random(i), "en", 80) for i in range(5))
    rows = [(3, a), (1, a), (None, a), (None, b), (None, b), (None, c), (7, d), (7, d), (7, e), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, row string")
    got = pipeline.one_per_near_duplicate(spark, docs, "")
    assert got.columns == docs.columns
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(((r[0], r[1]) for r in got.collect()), key=key) == sorted([(1, a), (None, b), (None, c), (7, d), (7, e), (8, "")], key=key)


def test_run_over_odd_documents(spark, scratch):
    rows = documents(150, words=80)
    passage = " ".join(rows[20][1].split()[:12])
    leaked = (900, f"{sentence(random.Random(8), 'en', 40)} {passage} {sentence(random.Random(9), 'en', 40)}", "en", "s1", 1, "x", "y")
    spark.createDataFrame([*rows, leaked], SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([("i1", passage), (None, "no id"), ("i2", None)], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet")
    )
    found = pipeline.run(spark, scratch).collect()
    ids = {r["doc_id"] for r in found}
    assert 900 not in ids and ids <= {r[0] for r in rows}
    assert not any(r["text"] is None or not any(map(str.isalpha, r["text"])) for r in found)
    for shard in range(24):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r["shard"] == s for r in found) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in documents(30)], SCHEMA)
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    with_letters = [r for r in documents(30) if r[1] and any(map(str.isalpha, r[1]))]
    assert kept.count() == len(with_letters) > 30


def test_named_run_goes_on_after_the_last_finished_stage(spark, scratch, monkeypatch):
    spark.createDataFrame(documents(20), SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    calls = []

    def stage(number, fail=False):
        def apply(spark, docs, sf_dir):
            calls.append(number)
            if fail:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id <> {number}")
        return apply

    name = os.path.basename(scratch)
    monkeypatch.setattr(pipeline, "STAGES", [("a", stage(0)), ("b", stage(1)), ("c", stage(2, fail=True))])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, scratch, name)
    monkeypatch.setattr(pipeline, "STAGES", [("a", stage(0)), ("b", stage(1)), ("c", stage(2))])
    for _ in range(2):
        assert min(r["doc_id"] for r in pipeline.run(spark, scratch, name).collect()) == 3
    assert calls == [0, 1, 2, 2]
