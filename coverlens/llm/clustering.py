"""Clustering of whole-number vectors around centroids, with distance bounds that save most comparisons.

Every vector keeps a lower bound of its distance to all centroids but its own. When centroids
move, the bound has to be loosened. All vectors of a cluster lie in a sphere around its old
centroid, and plane geometry says how much closer another centroid can have come to any point
of that sphere: usually much less than it moved. A vector that is nearer to its own centroid
than its bound stays where it is; only the others are compared with all centroids again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage

#: Components beyond this would give squared distances that 64-bit numbers cannot hold.
LARGEST = 1 << 27
_STATE = "id long, vector array<long>, cluster int, distance long, bound double"


def whole_number_vectors(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component as floor(scale * x), of vectors with ``size`` finite components.

    Other rows are left out, as are vectors with a component beyond ``LARGEST``.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    kept = rows.where(F.size(vector) == size).select(F.col(key).alias("id"), scaled.alias("v"))
    return kept.where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))).select("id", F.transform("v", lambda x: F.floor(x)).alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances; doubles hold them where components are small, and are faster."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    a, b = (x.astype(np.float64 if small else np.int64) for x in (vectors, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]).astype(np.int64)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to a vector of it.

    ``radius`` is that of the sphere around the old centroid that holds the cluster's vectors.
    Seen from the middle of a centroid's way, points at an angle of t to its direction come
    closer by cos(t) times the way at most; the sphere's points lie within asin(radius / distance)
    of its centre's angle. Spheres that hold the middle count with the full way.
    """
    way = np.linalg.norm(new - old, axis=1)
    aside = old[:, None, :] - ((old + new) / 2)[None, :, :]
    away = np.linalg.norm(aside, axis=2)
    cosine = np.einsum("ijk,jk->ij", aside, new - old) / np.maximum(away * way[None, :], 1e-300)
    reach = np.arcsin(np.minimum(1.0, radius[:, None] / np.maximum(away, 1e-300)))
    angle = np.maximum(0.0, np.arccos(np.clip(cosine, -1.0, 1.0)) - reach)
    closer = np.where(radius[:, None] >= away, 1.0, np.maximum(0.0, np.cos(angle))) * way[None, :]
    np.fill_diagonal(closer, 0.0)
    return closer.max(axis=1)


def reassigned(vectors: np.ndarray, own: np.ndarray, bound: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance to it and new lower bound of each vector; ties go to the smaller number.

    Vectors whose bound decides are not compared with other centroids. A margin covers rounding of the bounds.
    """
    gap = vectors - centroids[own]
    distance = np.einsum("ij,ij->i", gap, gap)
    near = np.sqrt(distance.astype(np.float64))
    open_ = np.flatnonzero(near * (1 + 1e-9) + 1e-6 >= bound)
    own, bound = own.copy(), bound.copy()
    if len(open_):
        all_ = squared_distances(vectors[open_], centroids)
        own[open_] = all_.argmin(axis=1)
        at = np.arange(len(open_))
        distance[open_] = all_[at, own[open_]]
        rest = all_.astype(np.float64)
        rest[at, own[open_]] = np.inf
        bound[open_] = np.sqrt(rest.min(axis=1))
    return own, distance, bound


def _assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """The next state; ``loosened`` is how much each cluster's bounds shrink first (None: no vector has a bound yet)."""
    shared = state.sparkSession.sparkContext.broadcast((centroids, loosened))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, loosened = shared.value
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, centroids.shape[1])
            if loosened is None:
                own, bound = np.zeros(len(vectors), dtype=np.int32), np.full(len(vectors), -np.inf)
            else:
                own = batch.column(2).to_numpy()
                bound = batch.column(4).to_numpy() * (1 - 1e-12) - loosened[own]
            own, distance, bound = reassigned(vectors, own, bound, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(own, pa.int32()), pa.array(distance), pa.array(bound)], ["id", "vector", "cluster", "distance", "bound"]
            )

    return state.mapInArrow(run, _STATE)


def _summed(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids moved to the exact floor of their vectors' mean, and the radius around the present ones.

    Each task adds up its vectors per cluster, so only that many rows are shuffled.
    """
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            own = batch.column(0).to_numpy()
            found = np.unique(own)
            sums = [vectors[own == i].sum(axis=0) for i in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array([int((own == i).sum()) for i in found], pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "n", "sums"]
            )

    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]
    sums = state.select("cluster", "vector").mapInArrow(run, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums"))
    moved, radius = centroids.copy(), np.zeros(len(centroids))
    for row in sums.collect():
        moved[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    for row in state.groupBy("cluster").agg(F.max("distance").alias("d")).collect():
        radius[row["cluster"]] = np.sqrt(float(row["d"])) * (1 + 1e-9)
    return moved, radius


def cluster_vectors(rows: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Move ``k`` centroids ``rounds`` times and return each vector's cluster.

    Vectors are compared as whole numbers, floor(scale * x). Those that are null, hold a null or
    non-finite component, have another number of components than ``size``, or have one too large for
    64-bit distances, are left out. The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256, so they do not depend on how the table is split; rows without an id come last. With
    fewer than ``k`` vectors there are as many centroids as vectors. Repeated rows count each.
    Returns ``vec_id`` (the key), ``cluster``, ``distance`` (squared, to its centroid), the sums of it
    over the cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid_sha256``, the
    digest of the centroid's components joined by commas.
    """
    spark = rows.sparkSession
    vectors = whole_number_vectors(rows, key, vector, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.select(F.col("id").alias(key), *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in ("cluster int", "distance long", *columns.split(", ")[1:])])
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    none = [F.lit(None).cast(t).alias(n) for n, t in (("cluster", "int"), ("distance", "long"), ("bound", "double"))]
    state = _assign(vectors.select("id", "vector", *none), centroids, None).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        moved, radius = _summed(state, centroids)
        following = _assign(state, moved, approach(centroids.astype(float), moved.astype(float), radius)).persist(StorageLevel.MEMORY_AND_DISK)
        following.count()
        state.unpersist()
        state, centroids = following, moved
    found = cut_lineage(state.select("id", "cluster", "distance"))
    state.unpersist()
    inertia = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(i, n, sum(inertia.values()), digest[i]) for i, n in inertia.items()], columns)
    return found.join(totals, "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
