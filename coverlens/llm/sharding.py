"""Uniform shuffle of documents into shards of equal row counts.

How many rows go from each partition to each shard is drawn exactly as a uniform shuffle
would have it: the rows of the communication matrix follow the multivariate hypergeometric
law. Each partition then deals its rows at random according to its row of the matrix, the
rows are exchanged, and each shard puts what it received in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.llm.arrow import extended
from coverlens.operators.lineage import cut_lineage

# The generator's own hypergeometric draws are limited to populations below this size.
DIRECT_POPULATION = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are among the ``good`` ones."""
    if good + bad < DIRECT_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    low, high = max(0, drawn - bad), min(drawn, good)
    mean = drawn * good / (good + bad)
    spread = np.sqrt(mean * bad / (good + bad) * (1 - drawn / (good + bad)) + 1)
    first = int(max(low, mean - 12 * spread))
    x = np.arange(first, int(min(high, mean + 12 * spread)) + 1, dtype=np.float64)
    # Ratio of each probability to the one before it, summed as logarithms.
    ratio = np.log((good - x[:-1]) * (drawn - x[:-1])) - np.log((x[:-1] + 1) * (bad - drawn + x[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(ratio)])
    chances = np.cumsum(np.exp(log_p - log_p.max()))
    return first + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def draw_counts(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """Deal ``rows`` rows at random to blocks with ``room`` places each, without replacement."""
    out, left = np.zeros_like(room), int(room.sum())
    for i, places in enumerate(room):
        if not rows:
            break
        left -= int(places)
        out[i] = _draw(rng, int(places), left, rows)
        rows -= int(out[i])
    return out


def matrix_row(ends: np.ndarray, room: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Row ``partition`` of the communication matrix, for partitions ending at ``ends``.

    The partitions are halved again and again, and each half's share of every block is drawn
    with a generator seeded by the half. So every task finds its own row in a few steps, all
    tasks agree, and nobody holds the whole matrix.
    """
    low, high, room = 0, len(ends), room.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rows = int(ends[middle - 1] - (ends[low - 1] if low else 0))
        first = draw_counts(np.random.default_rng([seed, low, high]), room, rows)
        low, high, room = (low, middle, first) if partition < middle else (middle, high, room - first)
    return room


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 42, rows_per_block: int = 50_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the gapless place within the shard.

    Every order of all rows is equally likely, and shard sizes differ by one row at most.
    Large shards are shuffled in blocks of about ``rows_per_block`` rows, each with its own
    range of slots, so no task holds a shard. Columns already named ``shard`` or ``slot`` are
    replaced. Nulls, equal rows and empty texts are rows like any other; an empty table stays
    empty. The rows are stored first, so that a repeated task deals the same rows again.
    """
    kept = cut_lineage(docs.drop("shard", "slot"))
    counts = dict(kept.groupBy(F.spark_partition_id().alias("p")).count().collect())
    ends = np.cumsum([counts.get(p, 0) for p in range(max(counts, default=-1) + 1)], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = [(s, n // k + (i < n % k)) for s, n in enumerate(sizes) for k in [max(1, -(-n // rows_per_block))] for i in range(k)]
    block_shard = np.array([s for s, _ in blocks], dtype=np.int32)
    room = np.array([n for _, n in blocks], dtype=np.int64)
    shard_start = np.concatenate([[0], np.cumsum(sizes)])
    first_slot = np.cumsum(room) - room - shard_start[block_shard]
    plan = kept.sparkSession.sparkContext.broadcast((ends, room))
    schema = extended(kept, "__block int, __order long")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, done = TaskContext.get().partitionId(), 0
        rng, mine = np.random.default_rng([seed, 1, partition]), None
        for batch in batches:
            if mine is None:
                row = matrix_row(*plan.value, partition, seed)
                mine = rng.permutation(np.repeat(np.arange(len(row), dtype=np.int32), row))
            n = batch.num_rows
            order = rng.integers(0, 1 << 62, n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(mine[done:done + n]), pa.array(order)], [*batch.schema.names, "__block", "__order"]
            )
            done += n

    spark = kept.sparkSession
    starts = spark.createDataFrame(
        [(b, int(block_shard[b]), int(first_slot[b])) for b in range(len(blocks))], "__b int, shard int, __first long"
    )
    place = F.row_number().over(Window.partitionBy("__block").orderBy("__order")) - 1
    dealt = kept.mapInArrow(deal, schema).withColumn("__place", place)
    return dealt.join(F.broadcast(starts), F.col("__block") == F.col("__b")).select(
        *[F.col(f"`{c}`") for c in kept.columns], "shard", (F.col("__first") + F.col("__place")).alias("slot")
    )
