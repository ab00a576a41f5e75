"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams of its lower-cased letters, weighted by
TF-IDF and scaled to length one. Each language has a few centroids, found by clustering
its training texts by cosine. A text takes the language of its nearest centroid, or is
rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.llm.arrow import map_texts, sum_over_partitions

BUCKETS = 1 << 13
PIECE = 1 << 20
UNDETERMINED = "und"

# Letters stay, other ASCII characters become a space, bytes of longer characters stay.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``idf`` per bucket; ``centroids`` (one row each, length one) with their ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed letter trigrams; runs of other characters count as one space."""
    total = np.zeros(BUCKETS, dtype=np.float32)
    for start in range(0, max(len(text), 1), PIECE):
        raw = _LETTERS[np.frombuffer(f" {text[start:start + PIECE + 2].lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
        kept = np.ones(len(raw), dtype=bool)
        kept[1:] = (raw[1:] != 32) | (raw[:-1] != 32)
        codes = raw[kept].astype(np.uint32)
        if len(codes) > 2:
            grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
            total += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return total


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    rows = np.stack([trigram_counts(t) for t in texts])
    np.sqrt(rows, out=rows)
    rows *= idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster_by_cosine(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` unit centroids of unit ``rows``, started from mutually distant rows."""
    picked = [0]
    nearest = rows @ rows[0]
    while len(picked) < min(k, len(rows)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[picked[-1]])
    centres = rows[picked]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[own == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres.astype(np.float32)


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         clusters: int = 3, texts_per_language: int = 400) -> LanguageModel:
    """Learn from the rows of ``labelled`` whose text and language are both set.

    Document frequencies cover every such row. The centroids of a language are clustered
    from a sample of about ``texts_per_language`` different whole texts, chosen by hash; a
    language with fewer uses all of them. Copies of a text count once there.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS + 1)
        for batch in batches:
            for value in batch.column(0):
                total[:BUCKETS] += trigram_counts(value.as_py()) > 0
                total[BUCKETS] += 1
        return total

    seen = sum_over_partitions(rows.select("text"), frequencies, BUCKETS + 1)
    idf = np.log((1 + seen[BUCKETS]) / (1 + seen[:BUCKETS])).astype(np.float32) + np.float32(0.05)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found = cluster_by_cosine(_vectors(list(group["text"]), idf), clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in found]})

    hashed = rows.withColumn("hash", F.xxhash64("text"))
    share = hashed.select("lang", "hash").distinct().groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod("hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    fractions = {r["lang"]: min(1.0, r["share"]) for r in share.collect()}
    if not fractions:
        return LanguageModel(idf, np.zeros((0, BUCKETS), np.float32), ())
    chances = F.create_map(*[F.lit(x) for pair in fractions.items() for x in pair])
    sample = hashed.where(draw < chances[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("text", "lang")
    fitted = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary").orderBy("lang", "centroid").collect()
    matrix = np.stack([np.frombuffer(bytes(r["centroid"]), np.float32) for r in fitted]) if fitted else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel(idf, matrix, tuple(r["lang"] for r in fitted))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[Column | str], text: str = "text",
                      max_distance: float = 0.99) -> DataFrame:
    """The columns ``keep`` of every document plus ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine with the nearest centroid, from 0 to 1; ``rejected`` marks texts
    farther than ``max_distance`` (one minus the cosine) from every centroid. A null text and one
    without a letter get ``und``, 0 and rejected. When no language was learned, texts with letters
    get ``und`` and 0 too, but nothing says that they are too far from a language: they are not rejected.
    Equal distances go to the language that sorts first. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> list[pa.Array]:
        m = shared.value
        usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        lang, score, far = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        far[usable] = False
        if usable and m.languages:
            near = _vectors([texts[i] for i in usable], m.idf) @ m.centroids.T
            for i, best, cosine in zip(usable, near.argmax(axis=1), near.max(axis=1)):
                lang[i], score[i] = m.languages[best], min(1.0, max(0.0, float(cosine)))
                far[i] = 1 - score[i] > max_distance
        return [pa.array(lang, pa.string()), pa.array(score), pa.array(far)]

    return map_texts(docs, keep, text, "lang_pred string, score double, rejected boolean", predict)
