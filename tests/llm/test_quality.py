"""Quality scores: accuracy on texts not learned from, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from coverlens.llm.quality import isotonic, score_quality, train_quality_model, with_statistics
from tests.llm.rows import sentence

SCHEMA = "doc_id long, text string, label int, score string"


def made_up(n: int, seed: int) -> list[tuple]:
    """Half ordinary sentences, half invented junk: one word over and over, or symbols after each word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = sentence(rng, rng.choice(["en", "de"]), rng.randint(20, 80))
        if i % 2:
            text = " ".join([text.split()[0]] * 40) if i % 4 == 1 else text.replace(" ", "### ")
        rows.append((i, text, 1 - i % 2, "x"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    train = with_statistics(spark.createDataFrame(made_up(400, 1), SCHEMA), ["doc_id", "label"])
    model = train_quality_model(train)
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "word " * 400_000, None, None), (1002, "word", 1, None)]
    rows = with_statistics(spark.createDataFrame(made_up(200, 2) + odd, SCHEMA), ["doc_id", "label", "score"])
    found = score_quality(rows, model).collect()
    assert len(found) == 204 and all(0 <= r["score"] <= 1 for r in found)
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in found if r["doc_id"] < 1000]) > 0.95


def test_without_labels(spark):
    rows = with_statistics(spark.createDataFrame([(1, "a b", None, None)], SCHEMA), ["doc_id", "label"])
    assert train_quality_model(rows) is None
    assert [r["score"] for r in score_quality(rows, None).collect()] == [0.5]
    assert score_quality(rows.limit(0), None).collect() == []


def test_isotonic_pools_falling_neighbours():
    chances = isotonic(np.array([10, 10, 10, 10]), np.array([1, 5, 3, 9]))
    assert chances.tolist() == [0.1, 0.4, 0.4, 0.9]
