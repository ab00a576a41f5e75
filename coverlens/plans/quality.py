"""Data quality reports over the exports: profiles, dangling references and duplicates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens.sources import schemas
from coverlens.sources.files import in_pieces, path_exists
from coverlens.sources.tables import read_table, table_path

PROFILED_TABLES = (
    "marks", "users", "staff", "staff_registration", "entity", "class_group", "locations", "grades", "levels",
    "courses", "periods", "sheet_rows",
)

# Foreign keys between the exports: (child table, child column, parent table).
RELATIONS = (
    ("marks", "classGroupId", "class_group"),
    ("marks", "courseId", "courses"),
    ("marks", "academicTermId", "periods"),
    ("marks", "academicYearId", "periods"),
    ("marks", "operator", "staff_registration"),
    ("marks", "approved_by", "users"),
    ("class_group", "school_id", "entity"),
    ("users", "school_id", "entity"),
    ("staff_registration", "school_id", "entity"),
    ("class_group", "grade_id", "grades"),
    ("users", "staff_id", "staff"),
    ("staff_registration", "staff_id", "staff"),
    ("entity", "location_id", "locations"),
    ("grades", "level_id", "levels"),
)


def _as_text(field: T.StructField):
    """A column's values as text that keeps distinct values distinct (arrays as JSON)."""
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(F.col(field.name).isNotNull(), F.to_json(F.col(field.name)))
    return F.col(field.name).cast("string")


def _profile(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of one table.

    The table is unpivoted to (column, value) and reduced to distinct pairs with a
    partial aggregation before the shuffle, so distinct counts for all columns cost one
    pass and one shuffle of already de-duplicated pairs. As a row gives a pair for each
    column, tasks get small pieces of a large table.
    """
    stored = table_path(base, name)
    df = in_pieces(read_table(spark, base, name), stored if path_exists(spark, stored) else os.path.join(base, f"{name}.csv"))
    fields = schemas.TABLES[name].fields
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("c"), _as_text(f).alias("v")) for f in fields])).alias("p")
    ).select("p.c", "p.v")
    per_value = pairs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("c").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("v").alias("distinct_count"),
    )
    return per_column.select(
        F.lit(name).alias("table_name"), F.col("c").alias("column_name"), "row_count", "null_count", "distinct_count"
    )


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls and distinct non-null values for every column of every export.

    Floating NaN counts as a value, not a null; arrays are compared as whole values. A
    table with no rows still lists its columns with zero counts.
    """
    out = None
    for name in PROFILED_TABLES:
        prof = _profile(spark, base, name)
        cols = spark.createDataFrame([(f.name,) for f in schemas.TABLES[name].fields], "column_name string")
        full = cols.join(prof.drop("table_name"), "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")],
        )
        out = full if out is None else out.unionByName(full)
    return out


def reference_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per foreign key: child rows with a value, rows whose value names no parent, and such values.

    Child values are first counted per distinct value (partial aggregation), so the
    anti-match against parent ids runs on distinct values, not on every child row.
    """
    out = None
    for child, column, parent in RELATIONS:
        values = (
            read_table(spark, base, child).where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        )
        parents = read_table(spark, base, parent).select(F.col("id").alias("__pid")).distinct()
        t = values.join(parents, F.col("v") == F.col("__pid"), "left")
        orphan = F.col("__pid").isNull()
        agg = t.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{column}").alias("relation"), "checked_rows", "orphan_rows", "orphan_keys")
        out = agg if out is None else out.unionByName(agg)
    return out


def marks_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Mark ids exported more than once, with their number of copies."""
    marks = read_table(spark, base, "marks").select("id")
    return marks.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
