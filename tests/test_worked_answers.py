"""Reports over a few made-up records, compared with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from coverlens.functions.columns import band, ratio
from coverlens.plans import completion, data_entry, registration, submissions
from coverlens.sources import schemas, tables
from coverlens.sources.files import in_pieces
from coverlens.streaming.submissions import DAILY_SCHEMA, read_target, start_daily_submissions
from tests.conftest import assert_same_rows

DAY = dt.datetime(2022, 11, 1, 8, 0)


def at(day: int, minute: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, minutes=minute)


def mark(i, cls, course=1, kind=1, operator=1, created=DAY, approved=None, status=None, term=2):
    return (i, cls, course, None, None, 1, term, kind, 5.0, operator, created, None, approved, status)


# Classes: 1 and 2 are well described, 3 has no stream, 4 is of a level without subjects. There is no class 9.
TABLES = {
    "locations": [
        (1, "North", "1", None, "PROVINCE", None), (2, "Hill", "11", 1, "DISTRICT", None), (3, "Top", "1101", 2, "SECTOR", None),
        (4, "Mid", "110101", 3, "CELL", None), (5, "Low", "11010101", 4, "VILLAGE", None),
    ],
    "entity": [(1, "110101", "Hill School", 5, "PUBLIC", None), (2, "110102", "Lost School", 77, "PUBLIC", None)],
    "levels": [(1, "Primary", "PR"), (2, "Pre-primary", "PPR")],
    "grades": [(1, "Primary 1", "P1", 1), (2, "Nursery 1", "N1", 2)],
    "courses": [(1, "Maths", 1), (2, None, 1)],
    "periods": [(1, "2022/23", None, None, None), (2, "Term 1/2022/23", 1, None, None), (3, "Term 2/2022/23", 1, None, None)],
    "class_group": [(i, 2 if i == 4 else 1, 2 if i == 5 else 1, None if i == 3 else "A", 30, 1, None, None, None) for i in range(1, 6)],
    "staff": [(1, "A Teacher", "F", None)],
    "staff_registration": [(1, 1, 1, "TEACHER", "ACTIVE", None), (2, 8, 1, "TEACHER", "ACTIVE", None)],
    "users": [(1, 1, 2, "TEACHER", None, None, None), (2, 1, 1, "TEACHER", None, None, None), (3, 7, 1, "TEACHER", None, None, None)],
    "marks": [
        mark(1, 1), mark(1, 1), mark(2, 1, kind=6, created=at(0, 30)), mark(3, 1, created=at(0, 61), approved=at(2)),
        mark(4, 1, course=2, created=at(1), status="REJECTED"), mark(5, 1, kind=7, created=at(1, 5), approved=at(0)),
        mark(6, 3, operator=2, created=at(1)), mark(7, 9, operator=None, created=at(3)), mark(8, 5, created=at(3)), mark(9, 2, term=3, created=at(3)),
    ],
    "registration_snapshots": [
        (dt.date(2023, 1, 1), "North", "Hill", 2, None), (dt.date(2023, 1, 1), "north ", "HILL", 3, 10),
        (dt.date(2023, 2, 1), "North", " hill", 4, 0), (dt.date(2023, 4, 1), "North", "Hill", 12, 10),
    ],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *cols) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_band_edges_and_ratios(spark):
    shares = [-0.01, 0.0, 0.1, 0.1000001, 0.3, 0.5, 0.7, 0.7000001, 100.0, 100.1, None, float("nan")]
    got = spark.createDataFrame([(i, x) for i, x in enumerate(shares)], "i int, x double").orderBy("i").select(band("x")).collect()
    assert [r[0] for r in got] == [
        None, "below 10%", "below 10%", "11%-30%", "11%-30%", "31%-50%", "51%-70%", "above 70%", "above 70%", None, None, None,
    ]
    pairs = spark.createDataFrame([(0, 0), (3, 0), (3, None), (None, 3), (3, 2)], "a long, b long")
    assert [r[0] for r in pairs.select(ratio("a", "b")).collect()] == [None, None, None, None, 1.5]


def test_completion_and_lost_marks(spark, base):
    assert rows(completion.class_completion(spark, base), "class_group_id", "submitted", "expected", "completion") == [
        (1, 3, 18, 3 / 18), (2, 0, 18, 0.0), (3, 0, 18, 0.0), (4, 0, 0, None), (5, 0, 18, 0.0),
    ]
    assert rows(data_entry.classes_losing_submissions(spark, base), "class_group_id", "school_code", "marks", "lost", "reasons") == [
        (1, "110101", 5, 2, ["course", "type"]), (3, "110101", 1, 1, ["stream", "teacher"]),
        (5, "110102", 1, 1, ["place"]), (9, None, 1, 1, ["class", "teacher"]),
    ]


def test_sittings_and_backlog(spark, base):
    assert rows(data_entry.submission_sessions(spark, base), "operator", "started_at", "ended_at", "marks", "classes", "schools") == sorted([
        (1, at(0), at(0, 30), 2, 1, 1), (1, at(0, 61), at(0, 61), 1, 1, 1), (1, at(1), at(1, 5), 2, 1, 1),
        (1, at(3), at(3), 2, 2, 2), (2, at(1), at(1), 1, 1, 1),
    ], key=str)
    day = DAY.date()
    assert rows(data_entry.approval_backlog_by_day(spark, base), "district", (F.date_diff("day", F.lit(day))).alias("n"), "created", "approved", "waiting") == sorted([
        ("Hill", 0, 3, 1, 3), ("Hill", 1, 2, 0, 4), ("Hill", 2, 0, 1, 3), ("Hill", 3, 1, 0, 4), (None, 3, 2, 0, 2),
    ], key=str)


def test_sittings_put_minutes_in_order_not_marks(spark, base):
    plan = data_entry.submission_sessions(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Window ["):].splitlines()
    keys = next(line for line in below if "Aggregate [" in line).split("]")[0]
    assert "operator#" in keys and "minute#" in keys and "classGroupId#" not in keys


def test_accounts_elsewhere_and_coverage_history(spark, base):
    assert rows(registration.account_school_mismatch(spark, base), "*") == [(1, 1, 2, None, [1])]
    first, second, third = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 4, 1)
    assert rows(registration.district_coverage_history(spark, base), "*") == sorted([
        (first, "north", "hill", 5, 10, 0.5, None, None, None), (second, "north", "hill", 4, 0, None, first, -1, None),
        (third, "north", "hill", 12, 10, 1.2, second, 8, None),
    ], key=str)


def test_daily_stream_over_several_files_and_a_restart(spark, base, scratch):
    """Files that arrive after a stop are added; mark ids seen before the stop do not count again."""
    for name in ("locations", "entity", "grades", "class_group"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    marks = os.path.join(scratch, "marks.parquet")

    def arrive(*records):
        spark.createDataFrame(records, schemas.MARKS).coalesce(1).write.mode("append").parquet(marks)

    def run():
        target = os.path.join(scratch, "target")
        start_daily_submissions(spark, scratch, target, os.path.join(scratch, "progress"), max_files_per_trigger=1).awaitTermination()
        return read_target(spark, target, DAILY_SCHEMA)

    arrive(mark(1, 1), mark(2, 1))
    arrive(mark(2, 1), mark(3, 1, created=at(1)))
    day = DAY.date()
    assert rows(run(), "district", "day", "submissions") == [("Hill", day, 2), ("Hill", day + dt.timedelta(1), 1)]
    arrive(mark(1, 1), mark(4, 1), mark(5, 9))
    want = sorted([("Hill", day, 3), ("Hill", day + dt.timedelta(1), 1), (None, day, 1)], key=str)
    assert rows(run(), "district", "day", "submissions") == want
    assert rows(submissions.daily_submissions_by_district(spark, scratch), "district", "day", "submissions") == want


@pytest.mark.parametrize("report", [submissions.submissions_by_class_course, data_entry.approval_backlog_by_day, data_entry.submission_sessions])
def test_large_exports_are_grouped_in_pieces(spark, base, monkeypatch, report):
    """Marks are dealt out twice, by id to drop copies and then by what they are grouped by; the answer stays."""
    want = report(spark, base).collect()
    monkeypatch.setattr(tables, "in_pieces", lambda df, path, most=0, by=(): in_pieces(df, path, 512, by))
    got = report(spark, base)
    plan = re.sub(r"#\d+L?", "", got._jdf.queryExecution().executedPlan().toString())
    assert len(set(re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plan))) >= 2
    assert want
    assert_same_rows(got.collect(), want)


def test_class_names_join_marks_last(spark, base):
    """The joins before sort and move marks without the many names of their class."""
    plan = submissions.submission_facts(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "classGroupId" in joins[0]
