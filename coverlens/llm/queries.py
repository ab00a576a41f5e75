"""Corpus jobs over the tables of one folder: each reads its table and returns one row per document."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm import clustering, collisions, decontaminate, divergence, language_id, mixing, quality, repeats, sharding, simhash, token_files, topk
from coverlens.operators.lineage import cut_lineage, shared_dir
from coverlens.sources.tables import table_path


def _held_out(parts: int, part: int) -> Column:
    """Rows that models may not learn from, fixed by the CRC-32 of the document id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected``.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    model = language_id.train_language_model(docs.where(~_held_out(4, 2)))
    found = language_id.identify_language(docs, model, ["doc_id", _held_out(4, 2).alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are cut out."""
    found = repeats.remove_repeats(spark.read.parquet(table_path(base, "documents")), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of weights 5, 2, 1 takes, as large as all documents."""
    sizes = mixing.measured(spark.read.parquet(table_path(base, "documents")))
    plan = mixing.mix_plan(sizes).select(F.struct("*").alias("mix"))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("mix.source"))).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * mixing.copies_taken(F.col("random"), "mix")).alias("taken")
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """A uniform shuffle of all documents over 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_documents(rows, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The chance that a reader would label each document as good, learned from two thirds of the labels."""
    docs = spark.read.parquet(table_path(base, "documents"))
    rows = cut_lineage(quality.with_statistics(docs, ["doc_id", _held_out(3, 1).alias("held_out")]))
    labels = spark.read.parquet(table_path(base, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality_model(rows.where("not held_out").join(labels, "doc_id"))
    return quality.score_quality(rows, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group of near copies."""
    docs = spark.read.parquet(table_path(base, "documents"))
    prints = cut_lineage(simhash.with_fingerprints(docs, ["doc_id"], shingle=3))
    return simhash.near_duplicate_groups(prints, bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of ten words from the benchmark, and the items they come from."""
    passages = decontaminate.benchmark_parts(spark.read.parquet(table_path(base, "benchmark")), window=10)
    found = decontaminate.find_passages(spark.read.parquet(table_path(base, "documents")), passages, ["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into ORC files in the shared folder and describe what the files hold.

    Returns each document's ``start`` among all ids, ``n_tokens`` with the end id, and the
    CRC-32 of its ids as little-endian 32-bit integers. The files stay for training jobs.
    """
    path = os.path.join(shared_dir(spark), "token-files", uuid.uuid4().hex)
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(spark.read.parquet(table_path(base, "documents")), path, tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(2)
            ends, values = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"]
            )

    stored = token_files.read_token_files(spark, path).select("file", "doc_id", "tokens")
    counts = cut_lineage(stored.mapInArrow(digest, "file string, doc_id long, n_tokens long, ids_crc32 long"))
    return token_files.token_starts(counts).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return topk.top_k(spark.read.parquet(table_path(base, "embeddings")), "id % 100 = 0", k=10)


def source_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """How far the vocabulary of each source lies from its language's other sources, and the terms it favours."""
    return divergence.source_divergence(spark.read.parquet(table_path(base, "documents")), least_docs=3, top=200)


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of 64 components after three rounds, with the sums of distances."""
    return clustering.cluster_vectors(spark.read.parquet(table_path(base, "embeddings")), k=16, rounds=3, size=64, scale=64)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest neighbours by inner product of every twentieth vector, found by counting collisions."""
    return collisions.nearest(spark.read.parquet(table_path(base, "embeddings")), "id % 20 = 0", k=20)
