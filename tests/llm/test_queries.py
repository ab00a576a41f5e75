"""The corpus jobs over a small folder of tables, compared with plain answers for every column."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from coverlens.llm import queries
from tests.llm import test_clustering, test_collisions, test_mixing, test_repeats, test_simhash, test_topk
from tests.llm.rows import documents, sentence
from tests.llm.test_decontaminate import words

ITEMS = [("b1", 3), ("b2", 8), ("b3", 15)]


def made_up() -> list[tuple]:
    """Documents with unique ids: odd ones, near copies, passages of the benchmark, and junk of two kinds."""
    rng = random.Random(11)
    rows = {r[0]: r[:4] for r in documents(220, words=90) if r[0] is not None}
    longest = max((r[1] or "" for r in rows.values()), key=len)
    rows[300] = (300, longest + " end", "en", "s1")
    for i, (_, source) in enumerate(ITEMS):
        rows[310 + i] = (310 + i, f"{sentence(rng, 'en', 20)} {rows[source][1].upper()} {sentence(rng, 'fr', 9)}", "en", "s2")
    for i in range(400, 520):
        junk = " ".join(["buy"] * rng.randint(20, 60)) if i % 2 else sentence(rng, "en", 40).replace(" ", " ### ")
        rows[i] = (i, junk, "en", "s3")
    return list(rows.values())


ROWS = made_up()
TEXTS = {r[0]: r[1] for r in ROWS}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    save(ROWS, "doc_id long, text string, lang string, source string", "documents")
    save([(i, int(i < 400), 0) for i in TEXTS if i % 5], "doc_id long, quality int, toxic int", "labels")
    save([(item, TEXTS[source]) for item, source in ITEMS] + [("b4", "no such words here"), ("b5", None)], "item_id string, text string", "benchmark")
    rng = random.Random(3)
    save([(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(420)] + [(500, None), (600, [0.0] * 64)], "vec_id long, embedding array<float>", "embeddings")
    return folder


def found(df, columns: list[str]) -> dict:
    """Rows by document; the columns are those listed, in this order, and perhaps more."""
    assert df.columns[:len(columns)] == columns
    rows = df.collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(by_id) and by_id.keys() == TEXTS.keys()
    return by_id


def held_out(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages(spark, base):
    got = found(queries.document_languages(spark, base), ["doc_id", "held_out", "lang_pred", "score"])
    assert all(r["held_out"] == held_out(i, 4, 2) and 0 <= r["score"] <= 1 for i, r in got.items())
    lettered = lambda t: any(map(str.isalpha, t or ""))
    assert all((r["lang_pred"] == "und") == (not lettered(TEXTS[i])) for i, r in got.items())
    judged = [r["lang_pred"] == lang for i, text, lang, _ in ROWS if i < 220 and len(text or "") > 60 for r in [got[i]] if r["held_out"]]
    assert len(judged) > 30 and np.mean(judged) >= 0.95


def test_removed_repeats(spark, base):
    got = found(queries.documents_without_repeats(spark, base), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    for i, (n, spans, kept) in zip(TEXTS, test_repeats.plain(list(TEXTS.values()), 200)):
        assert tuple(got[i])[1:5] == (n, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
    assert got[300]["n_removed"] > 0


def test_mix(spark, base):
    got = found(queries.source_mix(spark, base), ["doc_id", "size", "source_size", "target", "taken"])
    sizes, taken = {}, {}
    for i, text, _, source in ROWS:
        size = len(test_mixing.WORD.findall(text or ""))
        assert got[i]["size"] == size and got[i]["taken"] <= 3 * size and (not size or got[i]["taken"] % size == 0)
        sizes[source], taken[source] = sizes.get(source, 0) + size, taken.get(source, 0) + got[i]["taken"]
    want = test_mixing.expected_targets(sizes)
    assert all(got[i]["source_size"] == sizes[s] and abs(got[i]["target"] - want[s]) < 1e-6 for i, _, _, s in ROWS)
    assert all(abs(taken[s] - want[s]) <= 90 for s in sizes)


def test_shards(spark, base):
    got = found(queries.document_shards(spark, base), ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    raw = {i: (t or "").encode() for i, t in TEXTS.items()}
    assert all((r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw[i]) + 8, zlib.crc32(raw[i]), "rows", None) for i, r in got.items())
    shards = [sorted(r["slot"] for r in got.values() if r["shard"] == s) for s in range(24)]
    assert all(s == list(range(len(s))) for s in shards) and max(map(len, shards)) - min(map(len, shards)) <= 1


def test_quality(spark, base):
    got = found(queries.document_quality(spark, base), ["doc_id", "held_out", "score", "predicted"])
    assert all(r["held_out"] == held_out(i, 3, 1) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for i, r in got.items())
    judged = [r["predicted"] == int(i < 400) for i, r in got.items() if r["held_out"] and len(TEXTS[i] or "") > 60]
    assert len(judged) > 60 and np.mean(judged) >= 0.95


def test_near_duplicates(spark, base):
    got = found(queries.near_duplicate_documents(spark, base), ["doc_id", "fingerprint", "component_id"])
    prints = {i: test_simhash.plain_fingerprint(t) for i, t in TEXTS.items()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == test_simhash.plain_groups(prints)


def test_contamination(spark, base):
    got = found(queries.benchmark_contamination(spark, base), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    items = {item: words(TEXTS[source]) for item, source in ITEMS} | {"b4": ["no", "such", "words", "here"]}
    for i, text in TEXTS.items():
        have, hit, seen = words(text), set(), set()
        for item, want in items.items():
            n = min(10, len(want))
            windows = {tuple(want[s:s + n]) for s in range(len(want) - n + 1)}
            at = [p for p in range(len(have) - n + 1) if tuple(have[p:p + n]) in windows]
            hit.update(*(range(p, p + n) for p in at))
            seen |= {item} if at else set()
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        assert tuple(got[i])[1:6] == (len(have), len(hit), len(seen), digest, bool(hit))
    assert got[310]["contaminated"]


def test_tokens(spark, base):
    got = found(queries.document_tokens(spark, base), ["doc_id", "start", "n_tokens", "ids_crc32"])
    plain, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for i in sorted(TEXTS):
        ids = np.array([*plain.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(got[i])[1:4] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_vectors(spark, base):
    rows = [(r["vec_id"], r["embedding"], None) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    exact: dict = {}
    for r in queries.nearest_vectors(spark, base).orderBy("query_id", "rank").collect():
        exact.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {q: v for q, v in test_topk.plain(rows, 10).items() if q % 100 == 0}
    assert exact == want
    assert sorted(tuple(r) for r in queries.vector_clusters(spark, base).collect()) == test_clustering.plain(rows, 16, 3, 64)
    near, hits = test_collisions.plain(rows, 20, 20), 0
    similar = queries.similar_vectors(spark, base).collect()
    for r in similar:
        hits += r["vec_id"] in {i for _, i in near[r["query_id"]]}
    assert len(similar) == sum(map(len, near.values())) and hits >= 0.9 * len(similar)
