"""Approximate nearest neighbours by counting collisions on many random lines.

Vectors are projected on random lines, and each task keeps the projections of its vectors sorted,
one array per line. A query opens a window around its own projection on every line and widens all
windows step by step; no buckets are fixed beforehand. A vector inside the query's window on
enough of the lines is a candidate, and only candidates are compared with the query exactly.
The windows stop growing once enough candidates were compared, or when they hold everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage, own_folder

_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Windows:
    """``lines`` random lines; a vector is a candidate once ``share`` of them see it in the query's window.

    For vectors of length one, windows reach ``width`` to either side at first and grow by the factor
    ``growth``. A query is done with a task's vectors when it was compared with the share ``compared``
    of them and ``spare`` times as many as it wants.
    """

    lines: int = 64
    share: float = 0.8
    width: float = 0.3
    growth: float = 1.25
    compared: float = 0.2
    spare: int = 10


class SortedLines:
    """The projections of some vectors on random lines, sorted per line.

    A further component makes all vectors as long as the longest, so that the nearest vector is
    the one with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, longest: float, settings: Windows):
        self.vectors, self.settings = vectors, settings
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((settings.lines, vectors.shape[1] + 1))
        missing = np.sqrt(np.maximum(0.0, 1 - ((vectors / longest) ** 2).sum(axis=1)))
        places = self.lines[:, :-1] @ (vectors.T / longest) + self.lines[:, -1:] * missing
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        # The last window holds every vector, wherever the query's own projection lies.
        farthest = np.abs(places).max() + np.abs(self.lines).sum(axis=1).max()
        steps = max(1, int(np.ceil(np.log(farthest / settings.width) / np.log(settings.growth))))
        self.widths = settings.width * settings.growth ** np.arange(steps + 1)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the vectors to compare it with."""
        s, n = self.settings, len(self.vectors)
        enough, needed = int(np.ceil(s.share * s.lines)), min(n, int(s.compared * n) + s.spare * wanted)
        centres = self.lines[:, :-1] @ (queries / np.linalg.norm(queries, axis=1, keepdims=True)).T
        reach = np.concatenate([-self.widths[::-1], self.widths])
        # Per query and line, where each window begins (from the widest to the first) and ends.
        edges = np.stack([np.searchsorted(p, c[:, None] + reach) for p, c in zip(self.places, centres)], axis=1)
        last, step = len(self.widths) - 1, 0

        def in_window(edge: list[list[int]], step: int) -> np.ndarray:
            """On how many lines each vector is in the window of ``step``, counted from those inside or outside, whichever are fewer."""
            places = list(zip(self.order, edge[last - step], edge[last + 1 + step]))
            if 2 * sum(end - begin for _, begin, end in places) <= s.lines * n:
                return np.bincount(np.concatenate([order[begin:end] for order, begin, end in places]), minlength=n)
            outside = [part for order, begin, end in places for part in (order[:begin], order[end:])]
            return s.lines - np.bincount(np.concatenate(outside), minlength=n)

        def gained(edge: list[list[int]], step: int) -> np.ndarray:
            """On how many lines each vector is in the window of ``step`` but not in the one before."""
            rings = zip(self.order, edge[last - step], edge[last - step + 1], edge[last + step], edge[last + 1 + step])
            return np.bincount(np.concatenate([part for order, a, b, c, d in rings for part in (order[a:b], order[c:d])]), minlength=n)

        for edge in edges.transpose(0, 2, 1).tolist():
            # Windows only gain vectors, so the first one that holds enough candidates is found from any step. Queries often stop at the same.
            seen = in_window(edge, step)
            if np.count_nonzero(seen >= enough) >= needed:
                while step and np.count_nonzero((fewer := seen - gained(edge, step)) >= enough) >= needed:
                    seen, step = fewer, step - 1
            else:
                while step < last and np.count_nonzero(seen >= enough) < needed:
                    step += 1
                    seen += gained(edge, step)
            yield np.flatnonzero(seen >= enough)


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and inner products of the k best vectors; equal vectors get equal products and are ordered by id."""
    rough = vectors @ query
    rough[ids == own] = -np.inf
    near = np.flatnonzero(ids != own)
    if len(near) > k:
        last = np.partition(rough, -k)[-k]
        near = np.flatnonzero((ids != own) & (rough >= last - 1e-9 * np.abs(rough[near]).max()))
    score = (vectors[near] * query).sum(axis=1)
    best = np.lexsort((ids[near], -score))[:k]
    return ids[near][best], score[best]


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int, settings: Windows, held: int) -> DataFrame:
    """Each task's best vectors for every query; a task indexes up to ``held`` vectors at a time."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, held):
                part = batch.slice(start, held)
                if rows + part.num_rows > held:
                    yield tuple(map(np.concatenate, zip(*waiting)))
                    waiting, rows = [], 0
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                waiting.append((part.column(0).to_numpy(), values))
                rows += part.num_rows
        if waiting:
            yield tuple(map(np.concatenate, zip(*waiting)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries = shared.value
        for own, values in slices(batches):
            index = SortedLines(values, longest, settings)
            for start in range(0, len(asked), 256):
                part = queries[start:start + 256]
                found = [_best(values[c], own[c], q, i, k) for c, q, i in zip(index.candidates(part, k + 1), part, asked[start:start + 256])]
                columns = [np.repeat(asked[start:start + 256], [len(f[0]) for f in found]), *map(np.concatenate, zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, _FOUND)


def nearest(rows: DataFrame, is_query: str, k: int = 20, settings: Windows = Windows(), key: str = "vec_id", vector: str = "embedding",
            block: int = 4096, held: int = 1 << 16) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k other rows with the largest inner product found.

    ``is_query`` is a condition on ``id``. Every row is indexed and every query meets every part of
    the index, ``block`` queries at a time. Rows take no part if their id or vector is null or the
    vector is zero, empty or holds a null or non-finite component. Only vectors of equal length are compared. Ties
    go to the smaller id; a query with fewer than k candidates gets all. A repeated id is never its
    own partner; its rows count as separate candidates and ask once.
    """
    spark = rows.sparkSession
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = rows.select(F.col(key).alias("id"), values.alias("vector")).where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    parts = max(spark.sparkContext.defaultParallelism, rows.count() // held + 1)
    stored = cut_lineage(usable.select("*", length.alias("length"), F.size("vector").alias("size")).where("length > 0").repartition(parts, "id", "vector"))
    asked = stored.where(is_query).groupBy("size", "id").agg(F.min("vector").alias("vector"))
    with own_folder(spark, "neighbours") as folder:
        spark.createDataFrame([], _FOUND).write.parquet(folder)
        for size, longest in stored.groupBy("size").agg(F.max("length")).collect():
            vectors = stored.where(F.col("size") == size).select("id", "vector")
            for part in batched(asked.where(F.col("size") == size).select("id", "vector").toLocalIterator(), block):
                ids, queries = np.array([r["id"] for r in part], dtype=np.int64), np.array([r["vector"] for r in part])
                _search(vectors, ids, queries, longest, k, settings, held).write.mode("append").parquet(folder)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found = spark.read.schema(_FOUND).parquet(folder).withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
        return cut_lineage(found.select("query_id", "rank", "vec_id", "score"))
