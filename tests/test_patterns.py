"""Score sheets, fair ranks and breaks in series against plain calculations."""

from __future__ import annotations

import itertools
import math
import os
import time
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from coverlens.plans import score_sheets
from coverlens.plans.completion import national_school_summary
from coverlens.plans.submissions import weekly_submission_trend
from coverlens.sources import schemas
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unusual_sheets_within_the_error(spark, scale):
    base = data_dir(scale)
    sheets = {r["id"]: r for r in spark.read.parquet(f"{base}/score_sheets.parquet").collect() if any(s is not None for s in r["scores"] or [])}
    courses = defaultdict(list)
    for r in sheets.values():
        courses[r["course_id"], r["term_id"]] += [s for s in r["scores"] if s is not None]
    for scores in courses.values():
        scores.sort()
    got = score_sheets.unusual_score_sheets(spark, base).collect()
    assert {r["id"] for r in got} == set(sheets) and len(got) == len(sheets)
    for r in got:
        own, all_ = sorted(s for s in sheets[r["id"]]["scores"] if s is not None), courses[r["course_id"], r["term_id"]]
        exact = max(abs(find(own, x) / len(own) - find(all_, x) / len(all_)) for x in all_ for find in (bisect_left, bisect_right))
        assert abs(r["distance"] - exact) <= 0.02
        assert r["scores"] == len(own) and math.isclose(r["weight"], r["distance"] * math.sqrt(len(own)))
    assert [r["position"] for r in sorted(got, key=lambda r: (-r["weight"], r["id"]))] == list(range(1, len(got) + 1))


def test_odd_score_sheet_ranks_first(spark, scratch):
    """Scores made up for the test: one class has only the highest marks, and one course has a single sheet."""
    rng = np.random.default_rng(5)
    rows = [(i, i, 1, 1, None, [float(x) for x in rng.integers(30, 70, 30)]) for i in range(40)]
    rows += [(40, 40, 1, 1, None, [90.0] * 30), (41, 41, 2, 1, None, [50.0, 50.0, 80.0]), (42, 42, 1, 1, None, [None]), (43, 43, 1, 1, None, None)]
    spark.createDataFrame(rows, schemas.SCORE_SHEETS).write.parquet(os.path.join(scratch, "score_sheets.parquet"))
    got = {r["id"]: r for r in score_sheets.unusual_score_sheets(spark, scratch).collect()}
    assert got[40]["position"] == 1 and got[41]["distance"] <= 0.02 and set(got) == set(range(42))


def test_a_long_score_sheet_takes_no_longer_than_its_scores(spark, scratch):
    """Scores made up for the test: two sheets of 6,000 pupils, one with only lower scores than the other."""
    rows = [(1, 1, 1, 1, None, [float(i % 50) for i in range(6000)]), (2, 2, 1, 1, None, [50.0 + i % 50 for i in range(6000)])]
    spark.createDataFrame(rows, schemas.SCORE_SHEETS).write.parquet(os.path.join(scratch, "score_sheets.parquet"))
    began = time.monotonic()
    got = score_sheets.unusual_score_sheets(spark, scratch).collect()
    assert time.monotonic() - began < 60
    assert len(got) == 2 and all(abs(r["distance"] - 0.5) <= 0.02 for r in got)


def plain_cuts(values: list[float]) -> tuple[float, int]:
    """Lowest cost of all ways to cut, and the fewest cuts that reach it."""
    n = len(values)
    price = 2 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2 if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            found.append((round(sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + k * price, 6), k))
    return min(found)
