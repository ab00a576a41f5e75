"""Reading the exports stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.sources import schemas
from coverlens.sources.files import csv_scan, file_version, in_pieces, path_exists


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet`` (file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one export with its declared schema.

    Columns are selected by name and cast to the declared type, so an export with extra
    columns or a wider integer type still reads the same. Column pruning and filters
    reach the Parquet scan because this is a plain projection over it. Where the folder has
    no Parquet table of that name, the CSV export ``<name>.csv`` is read instead, in UTF-8
    unless the setting ``coverlens.csv.encoding.<name>`` names another encoding.
    """
    schema = schemas.TABLES[name]
    export = os.path.join(base, f"{name}.csv")
    if not path_exists(spark, table_path(base, name)) and path_exists(spark, export):
        encoding = spark.conf.get(f"coverlens.csv.encoding.{name}", "UTF-8")
        multi_line = spark.conf.get("coverlens.csv.multiline", "true") == "true"
        return csv_scan(spark, export, schema, encoding, multi_line)
    df = spark.read.parquet(table_path(base, name))
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def dim(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a dimension whose size is set by the domain, such as levels or periods.

    Whether it is broadcast is the planner's choice by its measured size.
    """
    if name not in schemas.FIXED_SIZE_TABLES:
        raise ValueError(f"{name} grows with the data")
    return read_table(spark, base, name)


def marks_in_pieces(marks: DataFrame, base: str, *by: str) -> DataFrame:
    """Marks dealt out by the columns ``by``, in pieces of about 8 stored MB however large the table is.

    Marks take little space in files and much more in memory, where they are sorted or grouped.
    """
    stored = table_path(base, "marks")
    path = stored if path_exists(marks.sparkSession, stored) else os.path.join(base, "marks.csv")
    return in_pieces(marks, path, 8 << 20, by)


def distinct_marks(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Marks with repeated export lines removed: one row per mark id.

    Rows that share an id are exact copies, so any copy may stand for the mark. Only the
    requested columns are read and shuffled (by id), in pieces that do not grow with the table.
    """
    keep = ["id", *[c for c in cols if c != "id"]]
    return marks_in_pieces(read_table(spark, base, "marks").select(*keep), base, "id").dropDuplicates(["id"])


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an export as a stream of arriving files, with its declared schema.

    A table stored as a folder is streamed file by file; a table stored as one file is
    picked out of its parent folder by name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_version(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
