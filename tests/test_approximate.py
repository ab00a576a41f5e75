"""Approximate reports checked against exact answers computed by DuckDB over the same tables.

Each sketch-based report promises a bound on its error (rank error for quantiles, count
error for top-k and distinct counts); the tests compute the exact values and check that
every returned row lies inside its bound.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from coverlens.plans.completion import class_submission_quantiles_approx
from coverlens.plans.submissions import (
    approval_turnaround_quantiles,
    approx_top_courses,
    distinct_teachers_submitting_approx,
)
from tests.conftest import data_dir

TABLES = ("marks", "entity", "class_group", "locations", "grades", "levels", "courses", "periods")

# District of each class: class -> school -> village -> cell -> sector -> district.
CLASS_DISTRICT = """
class_district AS (
  SELECT cg.id AS class_group_id, cg.grade_id, d.name AS district
  FROM class_group cg
  LEFT JOIN entity e ON e.id = cg.school_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'VILLAGE') v ON v.id = e.location_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'CELL') c ON c.id = v.parent_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'SECTOR') s ON s.id = c.parent_id
  LEFT JOIN (SELECT * FROM locations WHERE location_type = 'DISTRICT') d ON d.id = s.parent_id
)
"""

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))] if "TEST_DATA_DIR" in os.environ else []


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def within_rank(sorted_values: list, value, q: float, tol: float = 1e-9) -> bool:
    """True when ``value`` equals the value at some rank r (1..n) with |r - q*n| <= 0.01*n.

    The window is widened to the nearest whole ranks on either side: for small groups
    (n < 50) it would otherwise hold no integer rank unless q*n is itself whole.
    """
    n = len(sorted_values)
    lo = max(1, math.floor(q * n - 0.01 * n))
    hi = min(n, math.ceil(q * n + 0.01 * n))
    return any(abs(sorted_values[r - 1] - value) <= tol for r in range(lo, hi + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_approval_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    got = {r["district"]: r for r in approval_turnaround_quantiles(spark, base).collect()}
    exact = duck(base).execute(
        f"""WITH {CLASS_DISTRICT}, dm AS (SELECT DISTINCT * FROM marks)
        SELECT cd.district,
               list((epoch_us(dm.approved_at) - epoch_us(dm.created_at)) / 3600000000.0
                    ORDER BY (epoch_us(dm.approved_at) - epoch_us(dm.created_at)))
        FROM dm JOIN class_district cd ON cd.class_group_id = dm.classGroupId
        WHERE dm.approved_at IS NOT NULL AND cd.district IS NOT NULL GROUP BY cd.district"""
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for district, hours in exact:
        row = got[district]
        assert row["approved"] == len(hours)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank(hours, row[col], q, tol=1e-6), (district, col, row[col])


@pytest.mark.parametrize("scale", SCALES)
def test_class_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    term = "Term 1/2022/23"
    got = {r["level"]: r for r in class_submission_quantiles_approx(spark, base, term).collect()}
    exact = duck(base).execute(
        """WITH per_class AS (
             SELECT m.classGroupId AS cid, count(DISTINCT m.id) AS n FROM marks m
             JOIN periods p ON p.id = m.academicTermId WHERE p.name = ? GROUP BY m.classGroupId)
           SELECT l.title, list(coalesce(pc.n, 0) ORDER BY coalesce(pc.n, 0))
           FROM class_group cg JOIN grades g ON g.id = cg.grade_id JOIN levels l ON l.id = g.level_id
           LEFT JOIN per_class pc ON pc.cid = cg.id GROUP BY l.title""",
        [term],
    ).fetchall()
    assert set(got) == {lvl for lvl, _ in exact}
    for level, counts in exact:
        row = got[level]
        assert row["classes"] == len(counts)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank(counts, row[col], q), (level, col, row[col])


@pytest.mark.parametrize("scale", SCALES)
def test_top_courses_within_count_error(spark, scale):
    base = data_dir(scale)
    got = approx_top_courses(spark, base).collect()
    con = duck(base)
    exact = {
        (lvl, cid): n
        for lvl, cid, n in con.execute(
            """SELECT l.title, m.courseId, count(DISTINCT m.id) FROM marks m
               JOIN class_group cg ON cg.id = m.classGroupId JOIN grades g ON g.id = cg.grade_id
               JOIN levels l ON l.id = g.level_id WHERE m.courseId IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }
    level_marks = {
        lvl: n
        for lvl, n in con.execute(
            """SELECT l.title, count(DISTINCT m.id) FROM marks m
               JOIN class_group cg ON cg.id = m.classGroupId JOIN grades g ON g.id = cg.grade_id
               JOIN levels l ON l.id = g.level_id WHERE m.courseId IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }
    names = dict(con.execute("SELECT id, name FROM courses").fetchall())
    by_level: dict[str, list[int]] = {}
    for (lvl, _), n in exact.items():
        by_level.setdefault(lvl, []).append(n)
    assert {r["level"] for r in got} == set(by_level)
    for lvl, counts in by_level.items():
        rows = sorted((r for r in got if r["level"] == lvl), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(counts)) + 1))
        fifth = sorted(counts, reverse=True)[min(5, len(counts)) - 1]
        slack = 0.01 * level_marks[lvl]
        for r in rows:
            true = exact[(lvl, r["course_id"])]
            assert true >= fifth - slack, (lvl, r["course_id"], true, fifth)
            assert abs(r["submissions"] - true) <= slack, (lvl, r["course_id"], r["submissions"], true)
            assert r["course"] == names.get(r["course_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_operators_within_relative_error(spark, scale):
    base = data_dir(scale)
    got = {(r["district"], r["academic_term"]): r["operators"] for r in distinct_teachers_submitting_approx(spark, base).collect()}
    exact = dict(
        ((d, t), n)
        for d, t, n in duck(base).execute(
            f"""WITH {CLASS_DISTRICT}
            SELECT cd.district, p.name, count(DISTINCT m.operator) FROM marks m
            JOIN class_district cd ON cd.class_group_id = m.classGroupId JOIN periods p ON p.id = m.academicTermId
            WHERE m.operator IS NOT NULL AND cd.district IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
