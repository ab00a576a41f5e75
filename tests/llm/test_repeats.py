"""Removed bytes against a dictionary of all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from coverlens.llm.repeats import remove_repeats
from tests.llm.rows import SCHEMA, documents


def plain(texts: list[str | None], length: int) -> list[tuple[int, list, bytes]]:
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(r) + 1) if (i > 0 and gone[i - 1]) != (i < len(r) and gone[i])]
        out.append((len(r), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [20, 33])
def test_against_all_strings(spark, length):
    rng = random.Random(length)
    rows = documents(60)
    passage = rows[2][1] + rows[3][1]
    # Invented texts that repeat parts of one passage, periods of several lengths, and themselves.
    for i in range(60):
        a = rng.randint(0, 150)
        rows.append((500 + i, rows[i][1][:30] + passage[a:a + rng.randint(5, 90)] + rows[i][1][40:90], "en", "s", 1, "x", "y"))
    rows += [(600 + n, "ab"[: n % 2 + 1] * (length // (n % 2 + 1)) + "a" * n, "en", "s", 1, "x", "y") for n in range(4)]
    rows += [(700, "xyzw" * 300, "en", "s", 1, None, None), (701, "q" * (length + 1), "en", "s", 1, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    got = Counter((r["doc_id"], r["n_bytes"], tuple((s["start"], s["end"]) for s in r["spans"]), bytes(r["kept"])) for r in found)
    want = Counter((row[0], n, tuple(s), k) for row, (n, s, k) in zip(rows, plain([r[1] for r in rows], length)))
    assert got == want


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
