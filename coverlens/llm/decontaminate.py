"""Finding benchmark passages in training documents with a positional inverted index.

Each task indexes a slice of the documents: for every benchmark word, the sorted list of
positions at which it occurs. A passage is looked up from its rarest word in the slice: that
word's positions, shifted by its place in the passage, are intersected with the shifted
positions of the next rarest word, and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.llm.arrow import map_texts
from coverlens.llm.words import encoded, word_lists

# A-Z become lower case; other ASCII characters than letters and digits separate words.
_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# The same words as a pattern for Spark.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES, CANDIDATES, BLOCK = 8 << 20, 1 << 21, 1 << 16
FOUND = "spans array<struct<start:long,end:long>>, items array<string>"
SPANS, ITEMS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())


@dataclass(frozen=True)
class Passages:
    """Distinct passages by length, and for each the items it comes from.

    ``groups`` holds (word numbers, one row per passage; end of each passage's items; items).
    """

    words: dict[bytes, int]
    groups: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]


def benchmark_parts(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = 10,
                    max_runs: int = 1 << 20) -> Iterator[Passages]:
    """All runs of ``window`` consecutive words of a benchmark of any size; a shorter item is one run.

    Items without an id or a word have none. Every part holds at most ``max_runs`` runs, so that
    it can be sent to every task; a long item may be spread over several parts. There is always
    at least one part.
    """
    items = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    words: dict[bytes, int] = {}
    runs: dict[int, list[tuple[str, np.ndarray]]] = {}
    room, parts = max_runs, 0
    for row in items.toLocalIterator():
        tokens = [w for part in word_lists(encoded(row["text"]).translate(_WORDS)) for w in part]
        length = min(window, len(tokens))
        start, end = 0, len(tokens) - length + 1 if tokens else 0
        while start < end:
            if not room:
                yield _passages(words, runs)
                words, runs, room, parts = {}, {}, max_runs, parts + 1
            taken = min(end - start, room)
            ids = np.array([words.setdefault(w, len(words)) for w in tokens[start:start + taken + length - 1]], dtype=np.int32)
            runs.setdefault(length, []).append((row["item"], np.lib.stride_tricks.sliding_window_view(ids, length)))
            start, room = start + taken, room - taken
    if runs or not parts:
        yield _passages(words, runs)


def _passages(words: dict[bytes, int], runs: dict[int, list[tuple[str, np.ndarray]]]) -> Passages:
    """Bring equal runs of words together, with the items they come from."""
    groups = []
    for found in runs.values():
        distinct, number = np.unique(np.concatenate([x for _, x in found]), axis=0, return_inverse=True)
        number = number.ravel()
        items = np.repeat(np.array([i for i, _ in found], dtype=object), [len(x) for _, x in found])
        groups.append((distinct, np.cumsum(np.bincount(number)), items[np.argsort(number, kind="stable")]))
    return Passages(words, tuple(groups))


def benchmark_passages(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = 10,
                       max_bytes: int = 16 << 20) -> Passages:
    """The runs of a small benchmark in one part; see ``benchmark_parts`` for one of any size.

    Raises if the benchmark has more than ``max_bytes`` of text.
    """
    size = benchmark.where(F.col(item).isNotNull()).agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {max_bytes} fit into one part")
    return next(benchmark_parts(benchmark, item, text, window, max_runs=max_bytes))


class PositionalIndex:
    """Positions of the numbered words of a slice of documents, in lists sorted by word and position.

    Words that are in no passage have number -1. Documents are laid end to end with a gap of
    one position, so that no passage can cross from one into the next.
    """

    def __init__(self, documents: list[np.ndarray]):
        gap = np.array([-1], dtype=np.int64)
        tokens = np.concatenate([x for d in documents for x in (d, gap)]) if documents else gap
        self.ends = np.cumsum([len(d) + 1 for d in documents])
        at = np.flatnonzero(tokens >= 0)
        self.size = len(tokens)
        self.postings = np.sort(tokens[at] * self.size + at)

    def find(self, passages: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the passages that occur and the positions where they start.

        With ``slop`` every word may stand up to that many positions from its exact place.
        """
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        lists = np.searchsorted(self.postings, np.arange(passages.max(initial=0) + 2, dtype=np.int64) * self.size)
        for begin in range(0, len(passages), BLOCK):
            out += [(begin + p, s) for p, s in self._find(passages[begin:begin + BLOCK].astype(np.int64), lists, slop)]
        return np.concatenate([p for p, _ in out]), np.concatenate([s for _, s in out])

    def _find(self, passages: np.ndarray, lists: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Matches of a block of passages; ``lists`` has where each word's positions begin."""
        first = lists[passages]
        counts = lists[passages + 1] - first
        rarest = np.argsort(counts, axis=1, kind="stable")
        least = np.take_along_axis(counts, rarest[:, :1], axis=1)[:, 0]
        present = np.flatnonzero(least)
        for part in np.split(present, np.flatnonzero(np.diff(np.cumsum(least[present]) // CANDIDATES)) + 1):
            if not len(part):
                continue
            passage = np.repeat(part, least[part])
            offset = rarest[passage, 0]
            step = np.arange(len(passage)) - np.repeat(np.cumsum(least[part]) - least[part], least[part])
            start = self.postings[first[passage, offset] + step] % self.size - offset
            for j in range(1, passages.shape[1]):
                offset = rarest[passage, j]
                word, wanted = passages[passage, offset] * self.size, start + offset
                place = np.searchsorted(self.postings, word + np.maximum(wanted - slop, 0))
                got = self.postings[np.minimum(place, len(self.postings) - 1)]
                ok = (start >= 0) & (place < len(self.postings)) & (got >= word) & (got <= word + np.minimum(wanted + slop, self.size - 1))
                passage, start = passage[ok], start[ok]
            yield passage[start >= 0], start[start >= 0]


def _search(documents: list[np.ndarray], passages: Passages, slop: int) -> list[tuple[list[dict], list[str]]]:
    """Per document the maximal runs of words that passages cover, and the items found."""
    index = PositionalIndex(documents)
    cover = np.zeros(index.size + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in documents]
    for group, ends, names in passages.groups:
        passage, start = index.find(group, slop)
        document = np.searchsorted(index.ends, start, side="right")
        # With slop a match may not reach over the end of its document.
        np.add.at(cover, start, 1)
        np.add.at(cover, np.minimum(start + group.shape[1], index.ends[document] - 1) if len(start) else start, -1)
        for d, p in np.unique(np.stack([document, passage], axis=1), axis=0) if len(start) else ():
            items[d].update(names[ends[p - 1] if p else 0:ends[p]])
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
    runs = edges.reshape(-1, 2)
    owner = np.searchsorted(index.ends, runs[:, 0], side="right")
    spans: list[list[dict]] = [[] for _ in documents]
    for d, (low, high) in zip(owner, runs):
        begin = index.ends[d] - len(documents[d]) - 1
        spans[d].append({"start": int(low - begin), "end": int(high - begin)})
    return [(s, sorted(i)) for s, i in zip(spans, items)]


def find_passages(docs: DataFrame, passages: Passages | Iterable[Passages], keep: list[Column | str], text: str = "text", slop: int = 0) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``spans`` and ``items``.

    ``spans`` are the maximal runs of words (start, end after the last) covered by any passage,
    ``items`` the sorted ids of the benchmark items found. ``slop`` 0 finds exact phrases; more
    also finds passages whose words stand up to that many places off. Null and wordless texts
    have no words and no matches; each repeated row gets its result.

    Passages may come in several parts (see ``benchmark_parts``). Each part is searched for in a
    pass of its own, so a task holds one part at a time, and what the parts find in a text is merged.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(part) for part in ([passages] if isinstance(passages, Passages) else passages)]
    if len(shared) == 1:
        return _find_part(docs, shared[0], keep, text, slop)
    # Matches depend on the text alone, so equal texts share them.
    same_text = F.sha2(F.col(text).cast("binary"), 256).alias("__text_key")
    hits = [
        _find_part(docs, part, [same_text], text, slop).where(F.size("items") > 0).select("__text_key", F.struct("spans", "items").alias("hit"))
        for part in shared
    ]
    merged = reduce(DataFrame.union, hits).groupBy("__text_key").agg(F.collect_set("hit").alias("hits")).mapInArrow(
        _merge_hits, f"__text_key string, {FOUND}"
    )
    counted = docs.select(F.struct(*keep).alias("__keep"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"), same_text)
    return counted.join(merged, "__text_key", "left").select(
        "__keep.*", "n_words", *[F.coalesce(c, F.array().cast(merged.schema[c].dataType)).alias(c) for c in ("spans", "items")]
    )


def _merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One list of spans and one of items from those of all parts; spans that touch become one."""
    for batch in batches:
        spans, items = [], []
        for hits in batch.column(1).to_pylist():
            runs: list[dict] = []
            for span in sorted((s for h in hits for s in h["spans"]), key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            spans.append(runs)
            items.append(sorted({i for h in hits for i in h["items"]}))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS), pa.array(items, ITEMS)], ["__text_key", "spans", "items"])


def _find_part(docs: DataFrame, shared: Broadcast[Passages], keep: list[Column | str], text: str, slop: int) -> DataFrame:
    """Search all documents for one part of the passages."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        number = shared.value.words.get
        found, waiting, size = [], [], 0
        for i, value in enumerate(texts):
            raw = encoded(value).translate(_WORDS)
            parts = [np.array([number(w, -1) for w in part], dtype=np.int64) for part in word_lists(raw)]
            waiting.append(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64))
            size += len(raw)
            if size > SLICE_BYTES or i == len(texts) - 1:
                found += [(len(w), *x) for w, x in zip(waiting, _search(waiting, shared.value, slop))]
                waiting, size = [], 0
        return [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), SPANS, ITEMS))]

    return map_texts(docs, keep, text, f"n_words long, {FOUND}", run, rows=10_000)
