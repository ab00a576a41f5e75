"""Headcount returns against comparing every return with every school."""

from __future__ import annotations

import os
import unicodedata

import pytest

from coverlens.plans.returns import headcount_returns_matching
from coverlens.sources import schemas
from tests.conftest import data_dir


def apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(returns, schools) -> list[tuple]:
    name = lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split())
    out = []
    for i, code, typed in returns:
        found = []
        for school, known, full in schools:
            if None not in (code, typed, known, full):
                by_code = apart(code.strip(), known.strip())
                if by_code <= 2 and (by_name := apart(name(typed), name(full))) <= 3:
                    found.append((by_code + by_name, school))
        best = [s for d, s in found if d == min(found)[0]]
        out.append((i, "unmatched" if not best else "matched" if len(best) == 1 else "ambiguous", best[0] if len(best) == 1 else None, min(found)[0] if found else None))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_all_pairs(spark, scale):
    base = data_dir(scale)
    returns = [tuple(r) for r in spark.read.parquet(f"{base}/headcount_returns.parquet").select("id", "school_code", "school_name").collect()]
    schools = [tuple(r) for r in spark.read.parquet(f"{base}/entity.parquet").select("id", "code", "full_name").collect()]
    assert sorted(tuple(r) for r in headcount_returns_matching(spark, base).collect()) == plain(returns, schools)


def test_typing_errors_ties_and_odd_lengths(spark, scratch):
    # Schools and returns made up for the test.
    schools = [(1, "1102000001", "École Hill"), (2, "1102000002", "Ecole Hill"), (3, "12", "A"), (4, "", "B"), (5, None, "École Hill"), (6, "1102000019", "École Hill")]
    returns = [(1, "1102000001", "école  HILL "), (2, "110200000", "école hill"), (3, "1120000001", "École Hil"), (4, "21", "a"), (5, "", "b"), (6, "1", "b"),
               (7, None, "x"), (8, "99", "x"), (9, "11020000011", "École Hill top"), (10, " 1102000001\t", "École Hillxyz"), (11, "0211020000", "École Hill")]
    spark.createDataFrame([(i, c, n, None, None, None) for i, c, n in schools], schemas.ENTITY).write.parquet(os.path.join(scratch, "entity.parquet"))
    rows = [(i, None, c, n, None, None, None) for i, c, n in returns]
    spark.createDataFrame(rows, schemas.HEADCOUNT_RETURNS).write.parquet(os.path.join(scratch, "headcount_returns.parquet"))
    got = sorted(tuple(r) for r in headcount_returns_matching(spark, scratch).collect())
    assert got == plain(returns, schools)
    assert {r[1] for r in got} == {"matched", "ambiguous", "unmatched"}
