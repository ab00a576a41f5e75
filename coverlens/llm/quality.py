"""Quality scores from document statistics: kernel ridge regression with random features.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each text,
so the fit needs only sums of fixed size: every partition adds up its share of the normal
equations. Isotonic regression on held-out predictions turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.llm.arrow import extended, map_texts, sum_over_partitions
from coverlens.llm.words import encoded, word_lists

FEATURES, FOLDS, BINS = 192, 4, 1000
STATISTICS = 16

_ASCII = np.arange(256)
# Byte classes whose shares describe a text: upper and lower case, digits, line breaks, everyday
# punctuation, other symbols, and bytes of longer characters.
_CLASS = np.select(
    [(_ASCII >= 65) & (_ASCII <= 90), (_ASCII >= 97) & (_ASCII <= 122), (_ASCII >= 48) & (_ASCII <= 57), _ASCII == 10,
     np.isin(_ASCII, list(b".,;:?'\"-()")), (_ASCII > 32) & (_ASCII < 127), _ASCII >= 128],
    [0, 1, 2, 3, 4, 5, 6], 7,
)


def text_statistics(text: str | None) -> np.ndarray:
    """Length, shares of byte classes, and how varied and how repetitive the words and lines are.

    All bytes and words count. Distinct words are counted per megabyte of text. Null is like empty.
    """
    raw = encoded(text)
    shares = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=8)[:7]
    words = distinct = top = echoes = 0
    for part in word_lists(raw):
        if part:
            counts = Counter(part)
            words, distinct, top = words + len(part), distinct + len(counts), top + max(counts.values())
            echoes += sum(map(bytes.__eq__, part, part[1:]))
    lines = raw.split(b"\n") if raw else []
    size, n = max(len(raw), 1), max(words, 1)
    return np.array([
        np.log1p(len(raw)), *(shares / size), np.log1p(len(raw) / n), distinct / n, np.log1p(distinct), top / n, echoes / n,
        len(set(lines)) / max(len(lines), 1), np.log1p(len(raw) / max(len(lines), 1)), np.sqrt((shares[5] + shares[2]) / n),
    ])


def with_statistics(docs: DataFrame, keep: list[Column | str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its ``statistics``."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))]

    return map_texts(docs, keep, text, "statistics array<double>", run)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` over random features of the scaled statistics; ``knots`` map raw scores to chances."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]


def _random_features(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray, seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS / 2)
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / spread, -6, 6)
    return np.concatenate([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases), np.ones((len(rows), 1))], axis=1)


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, STATISTICS)


def isotonic(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Rising chances closest to ``positive / total`` in each bin, pooling neighbours that fall."""
    pools: list[list[float]] = []
    for n, p in zip(total, positive):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + n, pools[-1][2] + width]
    return np.concatenate([np.full(int(width), p / n) for p, n, width in pools])


def train_quality_model(labelled: DataFrame, ridge: float = 1e-3) -> QualityModel | None:
    """Fit on all rows of ``key`` (any column), ``statistics`` and ``label`` (0 or 1).

    Rows fall into a few folds by a hash of their statistics. The sums of each fold are kept
    apart, so a model without that fold can score it, and calibration only sees predictions
    for rows the model did not learn from. Returns None if no row has a label.
    """
    rows = labelled.where("label is not null").select(
        "statistics", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold")
    )

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * STATISTICS + 1)
        for batch in batches:
            x = _matrix(batch, 0)
            total += np.concatenate([x.sum(axis=0), (x**2).sum(axis=0), [len(x)]])
        return total

    sums = sum_over_partitions(rows, moments, 2 * STATISTICS + 1)
    if not sums[-1]:
        return None
    mean = sums[:STATISTICS] / sums[-1]
    spread = np.sqrt(np.maximum(sums[STATISTICS:-1] / sums[-1] - mean**2, 1e-6))
    side = FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FOLDS, side, side + 1))
        for batch in batches:
            z, y, fold = _random_features(_matrix(batch, 0), mean, spread), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for f in range(FOLDS):
                own = z[fold == f]
                total[f] += own.T @ np.column_stack([own, y[fold == f]])
        return total.ravel()

    folds = sum_over_partitions(rows, equations, FOLDS * side * (side + 1)).reshape(FOLDS, side, side + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) / FEATURES * np.eye(side), total[:, -1])

    without = np.stack([solve(folds.sum(axis=0) - f) for f in folds])

    def calibration(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, BINS))
        for batch in batches:
            raw = (_random_features(_matrix(batch, 0), mean, spread) * without[batch.column(2).to_numpy()]).sum(axis=1)
            place = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            total += [np.bincount(place, minlength=BINS), np.bincount(place, weights=batch.column(1).to_numpy(), minlength=BINS)]
        return total.ravel()

    counts, positive = sum_over_partitions(rows, calibration, 2 * BINS).reshape(2, BINS)
    used = np.flatnonzero(counts)
    chances = isotonic(counts[used], positive[used])
    # One knot in the middle of each level: between levels the chance rises steadily.
    level = np.unique(chances, return_inverse=True)[1]
    middles = np.bincount(level, weights=(used + 0.5) / BINS * 2 - 0.5) / np.bincount(level)
    return QualityModel(mean, spread, solve(folds.sum(axis=0)), (middles, np.unique(chances)))


def score_quality(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the chance of label 1, to rows with ``statistics``, which are dropped.

    Every row gets a score, empty texts too. Without a model, which happens when there was no
    label to learn from, all scores are 0.5.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = rows.drop("statistics", "score")
    ordered = rows.select(*kept.columns, "statistics")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            score = np.full(batch.num_rows, 0.5)
            if m is not None:
                raw = _random_features(_matrix(batch, batch.num_columns - 1), m.mean, m.spread) @ m.weights
                # A slight slope keeps the order of scores within a level.
                score = np.clip(0.999 * np.interp(raw, *m.knots) + 0.001 / (1 + np.exp(-4 * (raw - 0.5))), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    return ordered.mapInArrow(run, extended(kept, "score double"))
