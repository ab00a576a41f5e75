"""Differences between sources against a plain count over the same documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from coverlens.llm import divergence, queries
from tests.llm.rows import SCHEMA, documents


def plain(rows: list[tuple], least_docs: int, top: int) -> list[tuple]:
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for l, s in groups if l == lang]

        def chance(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: chance(groups[lang, s]) for s in sources}
        q = chance(sum((groups[lang, s] for s in sources), Counter()))
        far = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, far(p[s][t], q[t])) for t in kept if groups[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(out)


# Texts made up for the test: mixed case, digits and signs between letters, letters beyond ASCII, no terms at all.
ODD = [(9000 + i, t, "en", "s1", 0, "x", "y") for i, t in enumerate(("Über-uns ABC abc", "a1b ÀÀ àà", "über uns", "ABC a b", "Abc a b uns"))]
ODD += [(9100, "1 2 3", "zz", "only", 0, "x", "y"), (9101, None, "zz", None, 0, "x", "y")]


@pytest.mark.parametrize("bits", [64, 6])
def test_against_a_plain_count(spark, monkeypatch, bits):
    """With digests of 6 bits nearly all terms share theirs; small limits split sources and terms over tasks."""
    if bits == 6:
        for name, value in (("TILE", 2), ("TERMS_PER_TASK", 50), ("PIECE", 500)):
            monkeypatch.setattr(divergence, name, value)
    rows = documents(90, words=40) + ODD
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = divergence.source_divergence(docs, least_docs=3, top=7, bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 3, 7)


def test_query_over_stored_documents_and_empty_table(spark, scratch):
    rows = documents(60, words=30)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in queries.source_vocabulary(spark, scratch).collect()) == plain(rows, 3, 200)
    assert divergence.source_divergence(docs.limit(0)).collect() == []
