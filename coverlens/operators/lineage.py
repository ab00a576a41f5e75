"""Cutting the lineage of iterative jobs so a lost executor does not replay every iteration."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when none is configured: a machine-local folder would not survive the loss
    of the machine, so the library never invents one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared, fault-tolerant folder")
    sc.setCheckpointDir(configured)
    return configured


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` itself (not the per-application
    sub-folder Spark creates in it), for outputs that must outlive one application."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared, fault-tolerant folder")
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint computes the rows in one job and writes them in another; the
    rows are kept in the executors' block stores in between, so the second job reads
    them instead of computing them again. They are released once written.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


@contextmanager
def in_one_part(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df`` in one partition, in their order, for writing them as a single file.

    They are computed and kept by as many tasks as the plan has, so the one that writes only reads
    them. After a mere ``coalesce(1)`` it would also do the last sorts, joins and counts of all others.
    """
    kept_before = df.storageLevel != StorageLevel.NONE
    kept = df if kept_before else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.count()
        yield kept.coalesce(1)
    finally:
        if not kept_before:
            kept.unpersist()


@contextmanager
def own_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that only this block needs, in the shared folder; removed with them at its end.

    Parquet tables take less space there than checkpoints and are read by column. Results that
    outlive the block must be stored elsewhere before it ends.
    """
    path = os.path.join(shared_dir(spark), "coverlens-work", f"{name}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        remove_own(spark, path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
