"""Exact top-k search by inner product, with thresholds found from score histograms.

Every query is scored against every candidate, but scores are not collected or sorted. A
histogram of all scores shows in which range a query's k-th highest score lies; the next one
divides only that range, until it is a single value. A last pass returns the scores above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.llm.arrow import sum_over_partitions
from coverlens.operators.lineage import cut_lineage

BINS = 256


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """``id``, ``vector`` with each component as floor(scale * x), and ``size``, its length.

    Rows whose vector is null or holds a null, infinite or undefined component are left out, as are
    those with a component so large that a score may not fit into 64 bits.
    """
    largest = F.lit(float(1 << 31)) / F.sqrt(F.greatest(F.size(vector), F.lit(1)))
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    return rows.where(F.col(vector).isNotNull()).select(F.col(key).alias("id"), values.alias("v"), largest.alias("largest")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < F.col("largest")))
    ).select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("vector"), F.size("v").alias("size"))


def _scores(batch: pa.RecordBatch, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, scores (queries by candidates) and which of them are other rows, in blocks.

    Scores are exact: ``queries`` come as doubles only if these hold every score.
    """
    for start in range(0, batch.num_rows, 1024):
        part = batch.slice(start, 1024)
        own = part.column(0).to_numpy(zero_copy_only=False)
        vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(own), queries.shape[1])
        yield own, queries @ vectors.T.astype(queries.dtype), ids[:, None] != own[None, :]


def _search_block(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The top k of a block of queries among candidates of the same vector length."""
    context = candidates.sparkSession.sparkContext
    reach = candidates.select(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x)))).first()[0] or 0.0
    bound = int(reach * np.abs(queries).max(initial=0)) + 1
    if bound >= 1 << 53:
        queries = queries.astype(np.int64)
    # Scores lie in [low, low + width); wanted counts how many of them are still to be found there.
    low, width = np.full(len(ids), -bound, dtype=np.int64), BINS
    while width < 2 * bound + 1:
        width *= BINS
    wanted = np.full(len(ids), k, dtype=np.int64)
    while width > 1:
        step = width // BINS
        state = context.broadcast((ids, queries, low, width, step))

        def histogram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            ids, queries, low, width, step = state.value
            total = np.zeros(len(ids) * BINS)
            for batch in batches:
                for _, scores, others in _scores(batch, ids, queries):
                    place = scores - low[:, None]
                    inside = others & (place >= 0) & (place < width)
                    query, _ = np.nonzero(inside)
                    total += np.bincount(query * BINS + (place[inside] // step).astype(np.int64), minlength=len(total))
            return total

        counts = sum_over_partitions(candidates, histogram, len(ids) * BINS).reshape(len(ids), BINS).astype(np.int64)
        from_top = np.cumsum(counts[:, ::-1], axis=1)
        reached = from_top >= wanted[:, None]
        # With fewer than k candidates in all, the lowest range stays and everything is returned.
        place = np.where(reached.any(axis=1), reached.argmax(axis=1), BINS - 1)
        above = np.take_along_axis(from_top - counts[:, ::-1], place[:, None], axis=1)[:, 0]
        low, wanted, width = low + (BINS - 1 - place) * step, wanted - above, step
    state = context.broadcast((ids, queries, low))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores at or above each threshold; of more than k in this task only its own first k can count."""
        ids, queries, low = state.value
        found = [np.zeros((0, 3), dtype=np.int64)]
        for batch in batches:
            for own, scores, others in _scores(batch, ids, queries):
                query, row = np.nonzero(others & (scores >= low[:, None]))
                found.append(np.stack([ids[query], own[row], scores[query, row].astype(np.int64)], axis=1))
            rows = np.concatenate(found)
            rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1)) if len(rows) else np.zeros(0, dtype=np.int64)
            place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
            found = [rows[place < k]]
        rows = found[0]
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["query_id", "vec_id", "score"])

    return cut_lineage(candidates.mapInArrow(best, "query_id long, vec_id long, score long"))


def top_k(rows: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          block: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best other rows.

    ``is_query`` is a condition on ``id``. Ties go to the smaller id; a query with fewer than k
    candidates gets all. Queries are handled in blocks of ``block``, against all rows each.
    Only vectors of equal length are compared. A repeated id is never its own partner; its rows
    count as separate candidates and ask once. Without queries the result is empty.
    """
    stored = cut_lineage(whole_vectors(rows, key, vector).where("id is not null"))
    asked = stored.where(is_query).groupBy("id", "size").agg(F.min("vector").alias("vector"))
    spark, results = rows.sparkSession, []
    for size, count in sorted(asked.groupBy("size").count().collect()):
        candidates = stored.where(F.col("size") == size).select("id", "vector")
        low = None
        for _ in range(0, count, block):
            rest = asked.where((F.col("size") == size) & (F.lit(True) if low is None else F.col("id") > low))
            part = rest.orderBy("id").limit(block).collect()
            low = part[-1]["id"]
            ids = np.array([r["id"] for r in part], dtype=np.int64)
            queries = np.array([r["vector"] for r in part], dtype=np.float64).reshape(len(ids), size)
            results.append(_search_block(candidates, ids, queries, k))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
