"""Learned estimates judged on rows held out from training.

The headcount model must beat the trivial forecast (the training median) on roster rows
whose number is a multiple of 5; the completion-risk model must rank the held-out
schools (codes ending in 0) with an area under the ROC curve of at least 0.6.
"""

from __future__ import annotations

import os
import statistics

import pytest

from coverlens.plans.models import headcount_imputation_model, school_completion_risk_model
from coverlens.sources.workbooks import school_headcount_ingest
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "sf0.1") if os.path.isdir(data_dir(s))] if "TEST_DATA_DIR" in os.environ else []


def roc_auc(scored: list[tuple[float, int]]) -> float:
    """Probability that a random positive outranks a random negative (ties count half)."""
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", SCALES)
def test_headcount_model_beats_median(spark, scale):
    base = data_dir(scale)
    rows = headcount_imputation_model(spark, base).collect()
    assert all(r["predicted"] is not None and r["predicted"] >= 0 for r in rows)
    keys = [(r["book"], r["row_num"]) for r in rows]
    assert len(keys) == len(set(keys))
    codes = {r["code"].strip() for r in spark.read.parquet(os.path.join(base, "entity.parquet")).select("code").collect()
             if r["code"] is not None}
    located = [r for r in school_headcount_ingest(spark, base).collect()
               if r["school_code"] is not None and r["school_code"].strip() in codes]
    assert sorted(keys) == sorted((r["book"], r["row_num"]) for r in located)
    known = [r for r in rows if r["headcount"] is not None]
    train = [r["headcount"] for r in known if r["row_num"] % 5 != 0]
    held = [r for r in known if r["row_num"] % 5 == 0]
    assert held
    median = statistics.median(train)
    model_mae = sum(abs(r["predicted"] - r["headcount"]) for r in held) / len(held)
    base_mae = sum(abs(median - r["headcount"]) for r in held) / len(held)
    assert model_mae < base_mae, (model_mae, base_mae)


@pytest.mark.parametrize("scale", SCALES)
def test_risk_model_ranks_held_out_schools(spark, scale):
    base = data_dir(scale)
    rows = school_completion_risk_model(spark, base).collect()
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    codes = [r["school_code"] for r in rows]
    assert len(codes) == len(set(codes))
    held = [(r["risk"], r["label"]) for r in rows if r["school_code"].endswith("0")]
    assert {y for _, y in held} == {0, 1}
    assert roc_auc(held) >= 0.6
