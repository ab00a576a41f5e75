"""Registration reports, the class-course table and the dispatch manifest over made-up records, with answers worked out by hand."""

from __future__ import annotations

import os

import pytest

from coverlens.plans import dispatch, registration, submissions
from coverlens.sources import schemas
from tests.test_worked_answers import TABLES as MARKED

HEAD = ("school_headcount_000.xlsx", "Teachers per school")
ROSTER = [
    ["school_code", "school_name", "numberofstaff"], ["1101000001", "One", "10"], ["1101000001 ", "One again", "3"], ["1101000002", "Two", "0"],
    ["1101999999", "Unknown", "0"], ["9999000000", "Nowhere", "n/a"], ["1101000002", "Two again", "2"],
]
# Schools one and two share a code prefix but lie in different sectors; school three has no place.
TABLES = MARKED | {
    "locations": [
        *MARKED["locations"], (13, "Side", "1102", 2, "SECTOR", None), (14, "Edge", "110201", 13, "CELL", None), (15, "Bay", "11020101", 14, "VILLAGE", None),
    ],
    "entity": [(1, "1101000001", "Hill School", 5, "PUBLIC", None), (2, "1101000002", "Bay School", 15, "PUBLIC", None), (3, "1201000001", "Lost School", None, None, None)],
    # Person 1 has two accounts, of which the first one counts.
    "users": [
        (1, 1, 1, "TEACHER", "x", None, None), (2, 2, 1, "TEACHER", None, "x", None), (3, 3, 1, "TEACHER", "x", "x", None),
        (4, 4, 2, "TEACHER", None, None, None), (5, 5, 3, "TEACHER", None, None, None), (6, 1, 2, "TEACHER", None, None, None),
    ],
    "sheet_rows": [
        *[(*HEAD, i, cells) for i, cells in enumerate(ROSTER, 1)],
        *[("district_headcount.xlsx", "District totals", i, cells) for i, cells in enumerate([["District_code", "Number of teachers"], ["11", "8"], ["11", "2"], ["99", "5"]], 1)],
        *[("inspector_contacts.xlsx", "Sheet1", i, cells) for i, cells in enumerate([["District", "EMAIL ADRRESS"], [" HILL", "a@example.org"], ["Lake", "b@example.org"], ["Hill", None]], 1)],
    ],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("registration"))
    for name in schemas.TABLES:
        spark.createDataFrame(TABLES.get(name, []), schemas.TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *cols) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_districts_and_schools(spark, base):
    assert rows(registration.district_registration(spark, base), "*") == [("North", "Hill", 4, 10, 0.4, 6)]
    assert rows(registration.school_channel_counts(spark, base), "school_code", "village", "registered", "ussd", "web") == [
        ("1101000001", "Low", 3, 2, 2), ("1101000002", "Bay", 1, 0, 0),
    ]
    # Both sectors have one school of the prefix; the first by name stands for it.
    assert rows(registration.school_geography_by_prefix(spark, base), "*") == [("1101", "Side", "Hill", 2, 2)]


def test_school_rows_bands_and_order(spark, base):
    found = registration.school_registration(spark, base)
    columns = ("row_num", "district", "sector", "village", "headcount", "registered", "shortfall", "coverage", "band", "position")
    assert rows(found, *columns) == [
        (2, "Hill", "Top", "Low", 10, 3, 7, 0.3, "11%-30%", 2),
        (3, "Hill", "Top", "Low", 3, 3, 0, 1.0, "above 70%", 4),
        (4, "Hill", "Side", "Bay", 0, 1, -1, None, None, 5),
        (5, "Hill", "Side", None, 0, 0, 0, 0.0, "below 10%", 1),
        (6, None, None, None, None, 0, None, 0.0, "below 10%", 1),
        (7, "Hill", "Side", "Bay", 2, 1, 1, 0.5, "31%-50%", 3),
    ]
    counts = {("Hill", 1): 1, ("Hill", 2): 1, ("Hill", 3): 1, ("Hill", 5): 1, (None, 1): 1}
    bands = rows(registration.registration_bands(spark, base), "district", "band_order", "schools")
    assert bands == sorted([(d, i, counts.get((d, i), 0)) for d in ("Hill", None) for i in range(1, 6)], key=str)


def test_class_course_table_and_manifest(spark, base):
    first = ("North", "Hill", "11", "Hill School", "Primary 1", "A", 1, "A Teacher", "Maths", 2, 0, 0, 0, 0, 1, 3)
    last = ("North", "Hill", "11", "Bay School", "Primary 1", "A", 5, "A Teacher", "Maths", 1, 0, 0, 0, 0, 0, 1)
    assert rows(submissions.submissions_by_class_course(spark, base), "*") == sorted([first, last], key=str)
    sent = dispatch.dispatch_manifest(spark, base, "2024-03-05").collect()
    assert [r["email"] for r in sent] == ["a@example.org"] and "2024-03-05" in sent[0]["subject"]
    reports = ("level_completion", "registration_bands", "school_completion", "school_registration")
    assert sent[0]["attachments"] == [f"Hill {report}_05_Mar.csv" for report in reports]
