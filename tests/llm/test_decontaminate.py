"""Benchmark passages found by the index, against a search of every word of every document."""

from __future__ import annotations

import random
import re

import pytest

from coverlens.llm.decontaminate import benchmark_parts, benchmark_passages, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_against_plain_search(spark):
    # Invented texts of few different words, so that passages and their parts recur.
    rng = random.Random(4)
    pool = ["The", "cat", "sat", "é1", "on", "a", "mat", "ü"]
    text = lambda n: "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 5, 8, 14]))) for i in range(25)] + [(25, None), (26, " .. "), (None, "cat"), (3, text(6))]
    docs = [(i, text(rng.randint(0, 120)), "x") for i in range(80)]
    docs += [(80, None, None), (81, "", None), (82, items[3][1] + "zzz " + items[7][1], "x"), docs[0]]
    window = 6
    passages = benchmark_passages(spark.createDataFrame(items, "item_id long, text string"), window=window)
    rows = find_passages(spark.createDataFrame(docs, "doc_id long, text string, items string"), passages, ["doc_id", "text"]).collect()
    assert len(rows) == len(docs)
    for r in rows:
        have, hit, seen = words(r["text"]), set(), set()
        for item, t in items:
            want = words(t)
            n = min(window, len(want))
            for s in range(len(want) - n + 1 if want and item is not None else 0):
                for p in range(len(have) - n + 1):
                    if have[p:p + n] == want[s:s + n]:
                        hit |= set(range(p, p + n))
                        seen.add(str(item))
        assert r["n_words"] == len(have) and r["items"] == sorted(seen)
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == hit


def test_words_slightly_out_of_place(spark):
    passages = benchmark_passages(spark.createDataFrame([(1, "one two three four")], "item_id long, text string"))
    docs = spark.createDataFrame([(1, "x one two and three four"), (2, "one two"), (3, "three four one two three")], "doc_id long, text string")
    near = {r["doc_id"]: r["items"] for r in find_passages(docs, passages, ["doc_id"], slop=1).collect()}
    exact = {r["doc_id"]: r["items"] for r in find_passages(docs, passages, ["doc_id"]).collect()}
    assert near == {1: ["1"], 2: [], 3: []} and exact == {1: [], 2: [], 3: []}


def test_empty_tables_and_size_limit(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert find_passages(items, benchmark_passages(items.limit(0)), ["item_id"]).first()["items"] == []
    assert find_passages(items.limit(0), benchmark_passages(items), ["item_id"]).collect() == []
    with pytest.raises(ValueError):
        benchmark_passages(items, max_bytes=3)


def test_a_large_benchmark_is_searched_in_parts(spark):
    # Invented texts of few different words; a part holds fewer runs than the longest item.
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["the", "cat", "sat", "É", "on", "a", "mat"]) for _ in range(n))
    items = spark.createDataFrame([(i, text(rng.choice([3, 9, 40]))) for i in range(12)], "item_id long, text string")
    rows = [(i, text(rng.randint(0, 150)), "x") for i in range(60)] + [(60, None, "x"), (61, " --", "x"), (None, "the", None)]
    docs = spark.createDataFrame([*rows, rows[0], (62, rows[1][1], "y")], "doc_id long, text string, items string")
    parts = list(benchmark_parts(items, window=4, max_runs=30))
    assert len(parts) > 3 and all(sum(len(names) for _, _, names in p.groups) <= 30 for p in parts)
    whole = find_passages(docs, benchmark_passages(items, window=4), ["doc_id", "text"]).collect()
    assert sorted(map(str, find_passages(docs, parts, ["doc_id", "text"]).collect())) == sorted(map(str, whole))
    assert any(len(r[4]) > 1 for r in whole)
