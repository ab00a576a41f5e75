"""CSV readers and writers, dated and per-district report folders, and the report catalog.

Report layout: ``<root>/<report>/run_date=<yyyy-MM-dd>/`` holds one run's output; per-district
reports add ``district_key=<district>/`` below it with exactly one CSV file per district.
A rerun of a date overwrites only that date's folder, so other dates stay untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import config
from coverlens.functions.columns import strip_ws
from coverlens.operators.lineage import in_one_part, shared_dir

# Cell texts read as missing from CSV exports (compared exactly).
CSV_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")
# Text is cast to these types as it is, since the cast ignores surrounding white space. Removing it first costs more than the rest of the scan.
_CAST_WITH_SPACES = (T.NumericType, T.BooleanType, T.TimestampNTZType)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Read a CSV export with a header row into ``schema``.

    Declared columns are taken by name, so their order in the file does not matter. A cell
    that is empty or one of ``CSV_NULL_TOKENS`` is missing; other text stays as it is, with
    leading zeros and outer spaces. ``encoding`` covers Latin-1 hand-offs. Without
    ``multi_line``, for exports whose values hold no line breaks, a large file is split over tasks.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("encoding", encoding).option("inferSchema", False).csv(path)
    )
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        clean = F.when(text.isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(text)
        if field.dataType != T.StringType():
            clean = (clean if isinstance(field.dataType, _CAST_WITH_SPACES) else strip_ws(clean)).try_cast(field.dataType)
        cols.append(clean.alias(field.name))
    return raw.select(*cols)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing ``path``.

    Values keep their surrounding spaces and an empty string stays distinguishable from null.
    """
    with in_one_part(df) if single_file else nullcontext(df) as out:
        (
            out.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        )


def run_date_value(run_date: dt.date | str | None) -> dt.date:
    """The run date as a date; today when not given."""
    if run_date is None:
        return dt.date.today()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def dated_path(root: str, report: str, run_date: dt.date) -> str:
    return os.path.join(root, report, f"run_date={run_date.isoformat()}")


def dated_csv_sink(df: DataFrame, root: str, report: str, run_date: dt.date) -> str:
    """Write a national report as one CSV file for the run date; a rerun replaces only that date."""
    path = dated_path(root, report, run_date)
    csv_sink(df, path, single_file=True)
    return path


def district_key(c: Column) -> Column:
    """Folder value for a district; rows without a district are filed under ``_unassigned``."""
    return F.coalesce(c, F.lit(config.UNASSIGNED_DISTRICT))


def partitioned_csv_sink(
    df: DataFrame,
    root: str,
    report: str,
    run_date: dt.date,
    by: str = "district",
    order_by: Sequence[Column] = (),
) -> str:
    """Write one sorted CSV file per district for the run date, replacing only that date.

    The district column stays in the file; a copy of it names the folder. Rows are hash
    partitioned on the district so each district lands in exactly one task and file.
    """
    path = dated_path(root, report, run_date)
    keyed = df.withColumn("district_key", district_key(F.col(by)))
    ordered = keyed.repartition("district_key").sortWithinPartitions("district_key", *order_by)
    (
        ordered.write.mode("overwrite").partitionBy("district_key").option("header", True).option("escape", '"')
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def written_row_counts(spark: SparkSession, path: str, report: str, per_district: bool) -> DataFrame:
    """Rows per written file of a report folder: report, district (null for a national file), row_count."""
    if per_district:
        schema = T.StructType([T.StructField("__line", T.StringType()), T.StructField("district_key", T.StringType())])
        df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        return df.groupBy(F.col("district_key").alias("district")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(report).alias("report"), "district", "row_count"
        )
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), F.lit(None).cast("string").alias("district"), "row_count"
    )


def report_catalog(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The day's district report files found under ``root``, with their logical names.

    Lists files (not their content) with the binary file source, keeping the path only,
    and derives ``'<district> <report>_<dd_MMM>.csv'`` from the folder names.
    """
    pattern = os.path.join(root, "*", f"run_date={run_date.isoformat()}", "district_key=*", "*.csv")
    fs, places = _file_system(spark, pattern)
    if not fs.globStatus(places):
        return spark.createDataFrame([], "path string, report string, district string, file string")
    files = spark.read.format("binaryFile").load(pattern).select("path")
    parts = F.split(F.col("path"), "/")
    report = F.element_at(parts, -4)
    # Folder names escape special characters as %XX; a plus sign stands for itself.
    folder = F.replace(F.substring(F.element_at(parts, -2), 14, 1 << 20), F.lit("+"), F.lit("%2B"))
    district = F.url_decode(folder)
    stamp = F.date_format(F.lit(run_date).cast("date"), "dd_MMM")
    return files.select(
        "path", report.alias("report"), district.alias("district"),
        F.concat(district, F.lit(" "), report, F.lit("_"), stamp, F.lit(".csv")).alias("file"),
    )


def output_root(spark: SparkSession, base: str, out: str | None = None) -> str:
    """Where jobs write when no output folder is given.

    ``coverlens.output.dir`` if set, else a ``coverlens-reports`` folder in the cluster's
    shared checkpoint folder; a sub-folder per input folder keeps runs over different
    inputs apart.
    """
    if out:
        return out
    root = spark.conf.get("coverlens.output.dir", None) or os.path.join(shared_dir(spark), "coverlens-reports")
    tag = hashlib.sha1(qualified(spark, base).encode("utf-8")).hexdigest()[:12]
    return os.path.join(root, tag)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, the same from every working folder."""
    fs, p = _file_system(spark, path)
    return fs.makeQualified(p).toString()


def file_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a single file, by its time and size; empty for a folder."""
    fs, p = _file_system(spark, path)
    status = fs.getFileStatus(p)
    return "" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def in_pieces(df: DataFrame, path: str, most: int = 32 << 20, by: str | Sequence[str] = ()) -> DataFrame:
    """The rows of a table stored at ``path``, dealt out so that a task gets about ``most`` stored bytes of it.

    For steps that keep much more than a row in memory for every row they read. Rows that are equal in the
    columns ``by`` stay together, if any are given. Small tables stay as they are.
    """
    fs, p = _file_system(df.sparkSession, path)
    pieces = -(-fs.getContentSummary(p).getLength() // most)
    if pieces <= 1:
        return df
    keys = [by] if isinstance(by, str) else list(by) or [F.xxhash64(*df.columns)]
    return df.repartition(max(pieces, df.sparkSession.sparkContext.defaultParallelism), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system the path belongs to."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))
