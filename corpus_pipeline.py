"""From raw documents to shuffled training shards, one stored table per stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm import decontaminate, language_id, mixing, sharding, simhash
from coverlens.operators.lineage import cut_lineage, remove_own, shared_dir
from coverlens.sources.files import path_exists
from coverlens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or far from every language.

    If no document says its language, none can be learned, and all documents with letters stay.
    """
    model = language_id.train_language_model(docs)
    return language_id.identify_language(docs, model, [F.struct("*").alias("doc")]).where("not rejected").select("doc.*")


def one_per_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies; of equal rows one stays.

    Rows are told apart by id and text, so a null or repeated id costs no document of another
    group. A document without an id only stays if no other of its group has one.
    """
    row = F.xxhash64("doc_id", "text")
    prints = cut_lineage(simhash.with_fingerprints(docs, ["doc_id", row.alias("row")], shingle=3))
    groups = simhash.near_duplicate_groups(prints, key="row", bits=3)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("__first"))
    kept = docs.withColumn("__row", row).join(first, F.col("__row") == F.col("__first"), "left_semi")
    return kept.dropDuplicates(["__row"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    passages = decontaminate.benchmark_parts(spark.read.parquet(table_path(sf_dir, "benchmark")), window=10)
    return decontaminate.find_passages(docs, passages, [F.struct("*").alias("doc")]).where(F.size("items") == 0).select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources by weights 5, 2, 1 asks for."""
    return mixing.mix_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards, adding ``shard`` and ``slot``."""
    return sharding.shard_documents(docs, shards=24)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_per_near_duplicate),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again.

    A run with a ``name`` that was stopped goes on after its last finished stage when started
    again with that name; a finished one returns its result. Without a name every run starts anew.
    Stored results of earlier stages are removed at the end, if this call made them.
    """
    folder = os.path.join(shared_dir(spark), "corpus", name or uuid.uuid4().hex)
    paths = [os.path.join(folder, f"stage-{number}") for number in range(len(STAGES))]
    finished = max((n for n, path in enumerate(paths) if path_exists(spark, os.path.join(path, "_SUCCESS"))), default=-1)
    docs = spark.read.parquet(paths[finished] if finished >= 0 else table_path(sf_dir, "documents"))
    for number in range(finished + 1, len(STAGES)):
        STAGES[number][1](spark, docs, sf_dir).write.mode("overwrite").parquet(paths[number])
        docs = spark.read.parquet(paths[number])
    for path in paths[finished + 1:-1]:
        remove_own(spark, path)
    return docs
