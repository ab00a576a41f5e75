"""Language identification: accuracy on texts not learned from, and odd rows."""

from __future__ import annotations

import random

from coverlens.llm.language_id import identify_language, train_language_model
from tests.llm.rows import SCHEMA, documents, sentence


def test_held_out_accuracy_and_rejection(spark):
    model = train_language_model(spark.createDataFrame(documents(200), SCHEMA))
    rng = random.Random(9)
    unseen = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    unseen += [(100, "кошка сидит на окне и смотрит", "ru"), (101, None, None), (102, "", None), (103, "77 -- 3.", None), (104, "x" * 3_000_000, None)]
    rows = {r["doc_id"]: r for r in identify_language(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model, ["doc_id", "lang"]).collect()}
    assert len(rows) == len(unseen)
    assert sum(r["lang_pred"] == r["lang"] for r in rows.values() if r["doc_id"] < 60) >= 58
    assert not any(r["rejected"] for r in rows.values() if r["doc_id"] < 60)
    assert rows[100]["rejected"]
    assert all((rows[i]["lang_pred"], rows[i]["score"], rows[i]["rejected"]) == ("und", 0.0, True) for i in (101, 102, 103))
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = identify_language(docs, train_language_model(docs), ["doc_id"]).first()
    assert (row["lang_pred"], row["rejected"]) == ("und", False)
    assert identify_language(docs.limit(0), train_language_model(docs.limit(0)), ["doc_id"]).collect() == []


def test_a_language_of_copies_is_learned_once(spark):
    # Made-up texts: four languages that each consist of copies of one text.
    rng = random.Random(3)
    texts = {f"{lang}-{i}": sentence(rng, lang, 40) for lang in ("en", "de") for i in range(2)}
    docs = spark.createDataFrame([(text, lang) for lang, text in texts.items() for _ in range(100)], "text string, lang string")
    assert train_language_model(docs, texts_per_language=10).languages == tuple(sorted(texts))
