"""Term-over-term school completion and the inspection queue, against the reports they are built from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coverlens import config
from coverlens.plans import completion, registration, submissions
from tests.conftest import assert_same_rows, data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))] if "TEST_DATA_DIR" in os.environ else []
TERM_A, TERM_B = config.DEFAULT_TERM_PAIR


@pytest.mark.parametrize("scale", SCALES)
def test_per_term_cross_tab_matches_one_term_report(spark, scale):
    base = data_dir(scale)
    ids = [r["id"] for r in spark.read.parquet(os.path.join(base, "periods.parquet")).where(F.col("name") == TERM_A).collect()]
    both = submissions.submissions_by_class_course_per_term(spark, base, [TERM_A, TERM_B])
    got = both.where(F.col("academicTermId").isin(ids)).drop("academicTermId").collect()
    want = submissions.submissions_by_class_course(spark, base, TERM_A).collect()
    assert_same_rows(got, want, f"class-course rows of {TERM_A} at {scale}")


@pytest.mark.parametrize("scale", SCALES)
def test_change_matches_two_national_summaries(spark, scale):
    base = data_dir(scale)
    keys = list(completion.SCHOOL_KEYS)
    a = {tuple(r[k] for k in keys): r for r in completion.national_school_summary(spark, base, TERM_A).collect()}
    b = {tuple(r[k] for k in keys): r for r in completion.national_school_summary(spark, base, TERM_B).collect()}
    assert a.keys() == b.keys()
    want = []
    for key, ra in a.items():
        rb = b[key]
        assert ra["expected"] == rb["expected"]
        exp = ra["expected"]
        ca = ra["submitted"] / exp if exp else None
        cb = rb["submitted"] / exp if exp else None
        change = cb - ca if exp else None
        want.append((*key, exp, ra["submitted"], rb["submitted"], ca, cb, change))
    df = completion.school_completion_change(spark, base, TERM_A, TERM_B)
    assert df.columns == [
        *keys, "expected", "term_a_submitted", "term_b_submitted", "term_a_completion", "term_b_completion", "change",
    ]
    assert_same_rows(df.collect(), want, f"school completion change at {scale}")


def test_same_term_twice_has_no_change(spark):
    base = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    rows = completion.school_completion_change(spark, base, TERM_A, TERM_A).collect()
    assert rows
    for r in rows:
        assert r["term_a_submitted"] == r["term_b_submitted"]
        assert r["change"] is None if not r["expected"] else r["change"] == 0.0


def _queue_key(r):
    # coverage and completion ascending with unknowns last, headcount descending with unknowns last
    return (
        r["coverage"] is None, r["coverage"] or 0.0,
        r["completion"] is None, r["completion"] or 0.0,
        r["headcount"] is None, -(r["headcount"] or 0),
        r["school_code"], r["book"], r["row_num"],
    )


@pytest.mark.parametrize("scale", SCALES)
def test_inspection_queue_matches_sorted_roster(spark, scale):
    base = data_dir(scale)
    sums: dict = {}
    for r in completion.national_school_summary(spark, base).collect():
        e, s = sums.get(r["school_code"], (0, 0))
        sums[r["school_code"]] = (e + r["expected"], s + r["submitted"])
    by_district: dict = {}
    for r in registration.school_registration_rows(spark, base).collect():
        if r["district"] is None or r["school_code"] is None:
            continue
        exp, sub = sums.get(r["school_code"], (None, None))
        row = r.asDict() | {"expected": exp, "submitted": sub, "completion": sub / exp if exp else None}
        by_district.setdefault(r["district"], []).append(row)
    want = []
    for district, rows in by_district.items():
        for pos, r in enumerate(sorted(rows, key=_queue_key), start=1):
            want.append((district, pos, r["school_code"], r["school_name"], r["sector"], r["headcount"], r["registered"],
                         r["coverage"], r["band"], r["expected"], r["submitted"], r["completion"]))
    got = completion.district_inspection_queue(spark, base).collect()
    assert_same_rows(got, want, f"inspection queue at {scale}")
