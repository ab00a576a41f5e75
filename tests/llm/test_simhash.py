"""Fingerprints and groups against plain comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from coverlens.llm.simhash import fingerprint, near_duplicate_groups, with_fingerprints
from coverlens.llm.words import word_lists
from tests.llm.rows import SCHEMA, documents


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints(spark):
    rows = documents(60)
    found = with_fingerprints(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    assert all(r["fingerprint"] % (1 << 64) == plain_fingerprint(r["text"]) for r in found)
    long = " ".join(str(i * 7919) for i in range(300_000))
    assert [w for part in word_lists(long.encode(), 1000) for w in part] == long.encode().split()
    assert fingerprint("Ab cD") == plain_fingerprint("aB Cd")


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    prints = {}
    for i in range(250):
        near = rng.random() < 0.6 and prints
        value = rng.choice(list(prints.values())) if near else rng.getrandbits(64)
        for _ in range(rng.randint(0, 4) if near else 0):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    signed = [(k, int(np.uint64(v).astype(np.int64)), "x") for k, v in prints.items()]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long, first string")
    want = plain_groups(prints)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table).collect()} == want


def test_tree_of_many_leaves(spark):
    from coverlens.llm.simhash import fingerprint_links
    from coverlens.operators.graph import connected_components

    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 1500)
    near = base[:700] ^ (1 << rng.integers(0, 63, 700)) ^ (1 << rng.integers(0, 63, 700))
    values = np.unique(np.concatenate([base, near]))
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = fingerprint_links(table, bits=3, leaf_size=64)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    pairs = [(int(values[i]), int(values[j])) for i, j in zip(*np.nonzero(np.triu(close, 1)))]
    assert len(pairs) >= 600 and all(found[a] == found[b] for a, b in pairs)
    assert set(found) == {v for p in pairs for v in p}


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, fingerprint long")
    assert near_duplicate_groups(table).collect() == []
