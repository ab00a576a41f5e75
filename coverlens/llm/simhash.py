"""Near-duplicate documents by SimHash fingerprints, matched with a vantage-point tree.

Fingerprints are split again and again by their Hamming distance from a vantage point. By
the triangle inequality, a fingerprint can only have partners across a boundary if its own
distance from the vantage point is within the allowed bits of it; only such fingerprints are
also sent to the other side. Each leaf then compares its fingerprints exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.llm.arrow import map_texts
from coverlens.llm.words import encoded, word_lists
from coverlens.operators.graph import connected_components
from coverlens.operators.lineage import cut_lineage


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the XXH64 hashes of all word shingles, repeats included.

    A text of fewer words is one shingle; null and wordless texts have fingerprint 0.
    """
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for words in word_lists(encoded(text).lower()):
        words = tail + words
        if len(words) >= shingle:
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*[words[i:] for i in range(shingle)])], dtype="<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
            total += len(hashes)
        tail = words[-(shingle - 1):] if shingle > 1 else []
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0]) if total else 0


def with_fingerprints(docs: DataFrame, keep: list[Column | str], text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns ``keep`` of every document and its ``fingerprint`` as a signed 64-bit number."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))]

    return map_texts(docs, keep, text, "fingerprint long", run)


@dataclass
class VantageTree:
    """Inner node i sends distances up to ``radius[i]`` to ``near[i]``, others to ``far[i]``; ~leaf marks leaves."""

    vantage: list[int]
    radius: list[int]
    near: list[int]
    far: list[int]
    leaves: int = 0


def build_tree(points: np.ndarray, leaf_points: int, bits: int) -> VantageTree:
    """Split sampled fingerprints at their median distance until ``leaf_points`` are left.

    A node also stays whole where splitting it would not save comparisons, because nearly all
    of its points lie near the boundary.
    """
    tree = VantageTree([], [], [], [])

    def grow(part: np.ndarray) -> int:
        if len(part) > leaf_points:
            tries = part[:: max(1, len(part) // 8)][:8]
            distances = np.bitwise_count(part[None, :] ^ tries[:, None]).astype(np.int16)
            best = int(distances.std(axis=1).argmax())
            away = distances[best]
            radius = int(np.median(away))
            inner = away <= radius
            if inner.all():
                radius -= 1
                inner = away <= radius
            n_in, guests = int(inner.sum()), int(((away > radius) & (away <= radius + bits)).sum())
            if n_in * (n_in + guests) + (len(part) - n_in) ** 2 < 0.9 * len(part) ** 2:
                node = len(tree.vantage)
                for column, value in ((tree.vantage, int(tries[best])), (tree.radius, radius), (tree.near, 0), (tree.far, 0)):
                    column.append(value)
                tree.near[node], tree.far[node] = grow(part[inner]), grow(part[~inner])
                return node
        tree.leaves += 1
        return ~(tree.leaves - 1)

    grow(points)
    return tree


def route(tree: VantageTree, points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that ``points`` belong to or must be compared in: leaf, indexes, and which are at home there."""
    waiting = [(0 if tree.vantage else -1, np.arange(len(points)), np.ones(len(points), dtype=bool))]
    while waiting:
        node, index, home = waiting.pop()
        if not len(index):
            continue
        if node < 0:
            yield ~node, index, home
            continue
        away = np.bitwise_count(points[index] ^ np.uint64(tree.vantage[node])).astype(np.int16)
        inside = away <= tree.radius[node]
        # A pair at home on both sides is compared on the near side, where its far half is a guest.
        near = inside | (away <= tree.radius[node] + bits)
        far = ~inside | (~home & (away > tree.radius[node] - bits))
        waiting.append((tree.near[node], index[near], home[near] & inside[near]))
        waiting.append((tree.far[node], index[far], home[far] & ~inside[far]))


def leaf_groups(points: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """For each point the index of a representative it is linked to, directly or through others.

    Every pair of which one point is at home in the leaf is compared, a block of rows at a time.
    """
    root = np.arange(len(points))
    members = np.flatnonzero(home)
    block = max(1, (1 << 21) // max(1, len(points)))
    for start in range(0, len(members), block):
        rows = members[start:start + block]
        i, j = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[None, :]) <= bits)
        i = rows[i]
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprint_links(prints: DataFrame, bits: int = 3, leaf_size: int = 1 << 14, sample_size: int = 1 << 17) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct ``fingerprint`` values within ``bits`` bits.

    The tree is built from about ``sample_size`` fingerprints, or all if there are fewer; all
    fingerprints are then routed and compared. Within a leaf, linked fingerprints are
    joined to one representative each, so a large group does not list its pairs.
    """
    spark = prints.sparkSession
    count = prints.count()
    draw = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(min(1.0, sample_size / max(count, 1)) * (1 << 30))
    sample = np.array([r[0] for r in prints.where(draw).toLocalIterator()], dtype=np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(build_tree(sample, max(16, leaf_size * len(sample) // max(count, 1)), bits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, index, home in route(tree.value, points, bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(index), leaf, dtype=np.int32)), pa.array(points[index].view(np.int64)), pa.array(home)], ["leaf", "fingerprint", "home"]
                )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        signed = group["fingerprint"].to_numpy()
        root = leaf_groups(signed.view(np.uint64), group["home"].to_numpy(), bits)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"src": signed[joined], "dst": signed[root[joined]]})

    sent = prints.select("fingerprint").mapInArrow(send, "leaf int, fingerprint long, home boolean")
    return sent.groupBy("leaf").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(prints: DataFrame, key: str = "doc_id", bits: int = 3) -> DataFrame:
    """Add ``component_id`` to rows of ``key`` and ``fingerprint``: the smallest key reachable by links.

    Documents of equal fingerprint are linked, so only distinct fingerprints are compared. A
    null key never names a group unless all keys in it are null.
    """
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    groups = connected_components(cut_lineage(fingerprint_links(distinct.select("fingerprint"), bits)))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    named = cut_lineage(labelled.join(smallest, "group").select(F.col("fingerprint").alias("__print"), "component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("__print")).drop("__print")
