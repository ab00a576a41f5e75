"""Audit sampling and staff identity clusters, checked against brute-force answers.

The sample is checked for its stratum sizes, membership and reproducibility (same seed
and any file split give the same draw); the clusters against a union-find computed in
Python over the same rows, and against a small hand-built table with awkward names.
"""

from __future__ import annotations

import os
import re
import unicodedata

import duckdb
import pytest

from coverlens.plans.staff import staff_identity_clusters
from coverlens.plans.submissions import audit_sample_marks
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))] if "TEST_DATA_DIR" in os.environ else []

MARK_DISTRICT = """
SELECT DISTINCT m.id AS mark_id, d.name AS district
FROM read_parquet('{base}/marks.parquet') m
LEFT JOIN read_parquet('{base}/class_group.parquet') cg ON cg.id = m.classGroupId
LEFT JOIN read_parquet('{base}/entity.parquet') e ON e.id = cg.school_id
LEFT JOIN (SELECT * FROM read_parquet('{base}/locations.parquet') WHERE location_type = 'VILLAGE') v ON v.id = e.location_id
LEFT JOIN (SELECT * FROM read_parquet('{base}/locations.parquet') WHERE location_type = 'CELL') c ON c.id = v.parent_id
LEFT JOIN (SELECT * FROM read_parquet('{base}/locations.parquet') WHERE location_type = 'SECTOR') s ON s.id = c.parent_id
LEFT JOIN (SELECT * FROM read_parquet('{base}/locations.parquet') WHERE location_type = 'DISTRICT') d ON d.id = s.parent_id
"""


@pytest.mark.parametrize("scale", SCALES)
def test_audit_sample_strata(spark, scale):
    base = data_dir(scale)
    population = dict(duckdb.sql(MARK_DISTRICT.format(base=base)).fetchall())
    sizes: dict = {}
    for district in population.values():
        sizes[district] = sizes.get(district, 0) + 1
    rows = audit_sample_marks(spark, base, per_district=50, seed=11).collect()
    ids = [r["mark_id"] for r in rows]
    assert len(ids) == len(set(ids))
    drawn: dict = {}
    for r in rows:
        assert population[r["mark_id"]] == r["district"]
        drawn[r["district"]] = drawn.get(r["district"], 0) + 1
    assert drawn == {d: min(50, n) for d, n in sizes.items()}


def test_audit_sample_reproducible_across_splits(spark, scratch):
    base = data_dir("sf0.01")
    # Same tables, but marks cut into many files in a shuffled order.
    for entry in os.listdir(base):
        if entry != "marks.parquet":
            os.symlink(os.path.join(base, entry), os.path.join(scratch, entry))
    spark.read.parquet(os.path.join(base, "marks.parquet")).repartition(7).write.parquet(
        os.path.join(scratch, "marks.parquet")
    )
    one = {tuple(r) for r in audit_sample_marks(spark, base, per_district=20, seed=3).collect()}
    split = {tuple(r) for r in audit_sample_marks(spark, scratch, per_district=20, seed=3).collect()}
    other = {tuple(r) for r in audit_sample_marks(spark, base, per_district=20, seed=4).collect()}
    assert one == split
    assert one != other


def name_key(name):
    if name is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).strip()).lower()


def brute_clusters(staff_rows, post_rows) -> set[tuple[int, int, int]]:
    """Union-find over every pair of staff sharing a name key and a school."""
    key = {sid: name_key(n) for sid, n in staff_rows}
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups: dict = {}
    for sid, school in set(post_rows):
        if school is None or key.get(sid) is None:
            continue
        groups.setdefault((key[sid], school), []).append(sid)
    for members in groups.values():
        for a in members:
            for b in members:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps: dict[int, list[int]] = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {(m, min(ms), len(ms)) for ms in comps.values() if len(ms) >= 2 for m in ms}


@pytest.mark.parametrize("scale", SCALES)
def test_staff_clusters_match_union_find(spark, scale):
    base = data_dir(scale)
    staff_rows = duckdb.sql(f"SELECT id, names FROM read_parquet('{base}/staff.parquet')").fetchall()
    posts = duckdb.sql(f"SELECT staff_id, school_id FROM read_parquet('{base}/staff_registration.parquet')").fetchall()
    got = {tuple(r) for r in staff_identity_clusters(spark, base).collect()}
    assert got == brute_clusters(staff_rows, posts)


def test_staff_clusters_on_awkward_names(spark, scratch):
    # Made-up staff records for the test: spacing, case and accent encodings vary.
    staff = [
        (1, "Jean  Claude"),
        (2, " jean claude\t"),
        (3, "JEAN CLAUDE"),
        (4, "Ange\u0301lique"),  # e + combining acute accent
        (5, "Ang\u00e9lique"),  # precomposed e-acute
        (6, None),
        (7, None),
        (8, "Solo Person"),
        (9, "Solo Person"),
    ]
    posts = [
        (1, 100), (2, 100),  # same name, same school: linked
        (2, 200), (3, 200),  # 3 links to 2 through another school: one cluster of three
        (3, 200),  # repeated posting
        (4, 300), (5, 300),  # equal after NFC
        (6, 400), (7, 400),  # null names never link
        (8, 500), (9, 600),  # same name, different schools: not linked
        (1, None),
    ]
    spark.createDataFrame(staff, "id bigint, names string").write.parquet(os.path.join(scratch, "staff.parquet"))
    spark.createDataFrame(posts, "staff_id bigint, school_id bigint").write.parquet(
        os.path.join(scratch, "staff_registration.parquet")
    )
    got = {tuple(r) for r in staff_identity_clusters(spark, scratch).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)}
    assert got == brute_clusters(staff, posts)
