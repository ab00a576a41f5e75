"""Exact removal of long repeated strings from texts, within and across documents.

A string of ``length`` bytes repeats if it starts in two places. Suffixes are not sorted one by
one. Each text is cut into runs of neighbouring start positions that share a sample, the
smallest hashed substring near them; equal strings share their sample. Names are then refined
from level to level, each level looking only at what repeated on the one before: first the
samples, then whole runs, and only where a run itself is unique its single strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.llm.arrow import extended
from coverlens.llm.words import encoded
from coverlens.operators.lineage import cut_lineage

_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
_SPREAD, _STIR, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
PIECE = 1 << 20


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of two parts that cover them."""
    out = left * _SPREAD
    out += right
    out ^= out >> _HALF
    out *= _STIR
    return out


def _widen(values: np.ndarray, have: int, want: int, combine: Callable) -> np.ndarray:
    """Combine each ``want`` neighbouring values, given values that already stand for ``have``."""
    while have * 2 <= want:
        values, have = combine(values[:-have], values[have:]), have * 2
    return combine(values[:have - want], values[want - have:]) if have < want else values


def text_runs(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of start positions: first, end after the last, sample, the sample's count, and the hash
    of each string of ``length`` bytes.

    The count is how often the sample occurs in the text, given with its first run. Runs have at
    most ``length`` starts, so that the first and last string cover all bytes of a run.
    """
    part = length // 2
    parts = _widen(_BYTES[np.frombuffer(raw, np.uint8)], 1, part, _join)
    strings = _join(parts[:len(parts) - length + part], parts[length - part:])
    lowest = _widen(parts, 1, length - part + 1, np.minimum)
    padded = np.concatenate([np.zeros(length - part, np.uint64), lowest, np.zeros(length - part, np.uint64)])
    samples, counts = np.unique(parts[_widen(padded, 1, length - part + 1, np.maximum) == parts], return_counts=True)
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    end = np.append(first[1:], len(lowest))
    if (end - first).max() > length:
        cuts = [np.arange(a, b, length) for a, b in zip(first, end)]
        first = np.concatenate(cuts)
        end = np.append(first[1:], len(lowest))
    sample = lowest[first]
    seen, where = np.unique(sample, return_index=True)
    count = np.zeros(len(first), dtype=np.int64)
    count[where] = counts[np.searchsorted(samples, seen)]
    return first, end, sample, count, strings


def _per_text(rows: DataFrame, added: str, make: Callable[[bytes, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Rows made from each text of ``row``, ``text`` and ``found``, a list of values known about it."""
    names = extended(rows.select("row"), added).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row, text, found in zip(*(c for c in batch.columns)):
                made = make(encoded(text.as_py()), found.values.to_numpy(zero_copy_only=False) if found.is_valid else np.zeros(0, np.int64))
                out.append([np.full(len(made[0]), row.as_py(), dtype=np.int64), *(m.view(np.int64) for m in made)])
                size += len(made[0])
                if size > PIECE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)

    return rows.select("row", "text", "found").mapInArrow(run, extended(rows.select("row"), added))


def _with_found(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts with the list of their ``value``s; the texts stay where they are."""
    lists = found.groupBy(F.col("row").alias("__row")).agg(F.collect_list("value").alias("found"))
    return texts.join(lists.hint("shuffle_hash"), F.col("row") == F.col("__row"), how).drop("__row")


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``row`` and ``value``, a run of starts of repeated strings packed as first * 2^16 + count.

    ``texts`` has ``row``, a number that names the row, and ``text``.
    """
    wide = 1 << 16

    def samples(raw: bytes, _: np.ndarray) -> list[np.ndarray]:
        if len(raw) < length:
            return [np.zeros(0, np.int64)] * 3
        first, end, sample, count, _ = text_runs(raw, length)
        return [first * wide + end - first, sample, count]

    runs = _per_text(texts.withColumn("found", F.lit(None).cast("array<long>")), "value long, sample long, count long", samples)
    repeated = runs.groupBy(F.col("sample").alias("s")).agg(F.sum("count").alias("n")).where("n > 1").select("s")
    candidates = runs.select("row", "value", "sample").join(repeated, F.col("sample") == F.col("s"), "left_semi")

    def whole_runs(raw: bytes, found: np.ndarray) -> list[np.ndarray]:
        first, end, sample, _, strings = text_runs(raw, length)
        mine = np.isin(first, found // wide)
        first, end = first[mine], end[mine]
        return [first * wide + end - first, sample[mine], _join(_join(strings[first], strings[end - 1]), (end - first).astype(np.uint64))]

    named = cut_lineage(_per_text(_with_found(texts, candidates, "inner"), "value long, sample long, name long", whole_runs))
    kinds = cut_lineage(named.groupBy("sample", "name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "value")).alias("one")))
    whole = named.join(kinds.where("n > 1").select(F.col("sample").alias("s"), F.col("name").alias("m")), (F.col("sample") == F.col("s")) & (F.col("name") == F.col("m")), "left_semi")
    # Unique runs are compared string by string with one run of each kind that shares their sample.
    unsettled = kinds.where("n = 1").select(F.col("sample").alias("s")).distinct()
    compared = kinds.join(unsettled, F.col("sample") == F.col("s"), "left_semi").select(
        "one.row", (F.col("one.value") * 2 + (F.col("n") == 1).cast("long")).alias("value")
    )

    def single_strings(raw: bytes, found: np.ndarray) -> list[np.ndarray]:
        strings = text_runs(raw, length)[-1]
        first, count, unique = found // 2 // wide, found // 2 % wide, found % 2
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return [at * wide + 1, strings[at], np.repeat(unique, count)]

    strings = _per_text(_with_found(texts, compared, "inner"), "value long, name long, unique long", single_strings)
    twice = strings.groupBy(F.col("name").alias("m")).count().where("count > 1").select("m")
    single = strings.where("unique = 1").select("row", "value", "name").join(twice, F.col("name") == F.col("m"), "left_semi")
    return whole.select("row", "value").unionByName(single.select("row", "value"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each document's text as bytes without those covered by a repeated string of ``length`` bytes.

    Returns ``key``, ``n_bytes``, ``spans`` (start, end of the maximal removed runs) and ``kept``,
    the remaining bytes; ``kept`` may cut a character in two. A string counts as repeated if it
    starts anywhere else, in the same document too, judged on the texts as given. Null texts are
    empty; texts shorter than ``length`` stay whole; equal rows are copies of each other. Strings
    are told apart by 64-bit hashes. Texts are shuffled once and kept on the executors.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.repartition(parts, "row").persist(StorageLevel.MEMORY_AND_DISK)
    names = [key, "n_bytes", "spans", "kept"]
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch, out = whole.slice(start, 256), []
                for value, found in zip(batch.column(1), batch.column(2)):
                    raw, spans = encoded(value.as_py()), []
                    if found.is_valid:
                        packed = np.unique(found.values.to_numpy(zero_copy_only=False))
                        cover = np.zeros(len(raw) + 1, dtype=np.int64)
                        np.add.at(cover, packed >> 16, 1)
                        np.add.at(cover, (packed >> 16) + (packed & 0xFFFF) + length - 1, -1)
                        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
                        spans = edges.reshape(-1, 2).tolist()
                    ends = [0, *[x for s in spans for x in s], len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
                    out.append((len(raw), [{"start": a, "end": b} for a, b in spans], kept))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names)

    starts = _with_found(texts, repeated_starts(texts.select("row", "text"), length), "left")
    added = "n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return starts.select(F.col("id").alias(key), "text", "found").mapInArrow(cut, extended(docs.select(key), added))
