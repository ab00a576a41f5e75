"""Whole jobs: compute the reports, write them dated and split by district, and say what was written.

Each job returns one row per written file (``report``, ``district`` — null for a national
file — and ``row_count``), counted from the files themselves after the write. Folders
are laid out as described in ``coverlens.sources.files``; a rerun for a date replaces
that date's folders only. Nothing is mailed: dispatch writes a manifest.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import config
from coverlens.operators.lineage import cut_lineage, in_one_part
from coverlens.plans import completion, dispatch, places, registration, submissions
from coverlens.sources.files import (
    dated_csv_sink,
    dated_path,
    output_root,
    partitioned_csv_sink,
    path_exists,
    report_catalog,
    run_date_value,
    written_row_counts,
)
from coverlens.sources.tables import distinct_marks, read_table

RUN_SCHEMA = "report string, district string, row_count bigint"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StringType())),
])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def registration_reports_run(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                             out: str | None = None) -> DataFrame:
    """Registration job: the national district file, and school and band files per district.

    Schools with no district are filed under ``_unassigned``. Account secrets are dropped
    when accounts are read, so no written file can hold them.
    """
    day = run_date_value(run_date)
    root = output_root(spark, base, out)
    district_path = dated_csv_sink(
        registration.district_registration(spark, base).orderBy("province", "district"), root, "district_registration", day
    )
    schools = registration.school_registration(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    school_path = partitioned_csv_sink(schools, root, "school_registration", day, order_by=[F.col("position")])
    bands = registration.registration_bands_from(schools)
    band_path = partitioned_csv_sink(bands, root, "registration_bands", day, order_by=[F.col("band_order")])
    schools.unpersist()
    return _union([
        written_row_counts(spark, district_path, "district_registration", per_district=False),
        written_row_counts(spark, school_path, "school_registration", per_district=True),
        written_row_counts(spark, band_path, "registration_bands", per_district=True),
    ])


def _parquet_rows(spark: SparkSession, path: str, report: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), F.lit(None).cast("string").alias("district"), "row_count"
    )


def submissions_output(root: str, run_date: dt.date | None, name: str) -> str:
    """Folder of one output of the submissions job (dated when a run date is given)."""
    if run_date is None:
        return os.path.join(root, "submissions", name)
    return os.path.join(root, "submissions", f"run_date={run_date.isoformat()}", name)


def submissions_reports_run(spark: SparkSession, base: str, out: str | None = None,
                            run_date: dt.date | str | None = None, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Submissions job: the flattened place table, the enriched marks and the term's class-course cross-tab.

    Outputs are Parquet so later jobs read them with their types; the enriched marks stay
    split over many files. A rerun replaces the outputs.
    """
    day = run_date_value(run_date) if run_date is not None else None
    root = output_root(spark, base, out)
    outputs = {
        "location_dim": places.location_dim(spark, base),
        "submission_facts": submissions.submission_facts(spark, base),
        "submissions_by_class_course": submissions.submissions_by_class_course(spark, base, term),
    }
    rows = []
    for name, df in outputs.items():
        path = submissions_output(root, day, name)
        df.write.mode("overwrite").parquet(path)
        rows.append(_parquet_rows(spark, path, name))
    return _union(rows)


def completion_reports_run(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                           term: str = config.DEFAULT_TERM, out: str | None = None,
                           class_course_path: str | None = None) -> DataFrame:
    """Completion job: level and school files per district and the national school summary.

    Rows without a district are not written. ``class_course_path`` points at the
    submissions job's cross-tab to reuse it instead of recomputing it from the marks.
    """
    day = run_date_value(run_date)
    root = output_root(spark, base, out)
    class_course = spark.read.parquet(class_course_path) if class_course_path else None
    rows = completion.class_completion(spark, base, term, class_course).persist(StorageLevel.MEMORY_AND_DISK)
    level = completion.level_report(rows).where(F.col("district").isNotNull())
    sums = completion.school_sums(rows).persist(StorageLevel.MEMORY_AND_DISK)
    school = completion.school_report(sums)
    level_path = partitioned_csv_sink(level, root, "level_completion", day, order_by=[F.col("level")])
    school_path = partitioned_csv_sink(
        school, root, "school_completion", day, order_by=[F.col(k) for k in completion.SCHOOL_KEYS]
    )
    national_path = dated_csv_sink(sums.orderBy(*completion.SCHOOL_KEYS), root, "national_school_summary", day)
    rows.unpersist()
    sums.unpersist()
    return _union([
        written_row_counts(spark, level_path, "level_completion", per_district=True),
        written_row_counts(spark, school_path, "school_completion", per_district=True),
        written_row_counts(spark, national_path, "national_school_summary", per_district=False),
    ])


def report_dispatch_run(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                        out: str | None = None, term: str = config.DEFAULT_TERM,
                        reports_root: str | None = None) -> DataFrame:
    """Dispatch job: write the day's manifest of who receives which district files; send nothing.

    With ``reports_root`` the files are those found on disk for the run date (the report
    catalog); otherwise they are derived from the reports. A rerun replaces the manifest.
    """
    day = run_date_value(run_date)
    root = output_root(spark, base, out)
    if reports_root:
        from coverlens.functions.columns import normalise_key

        files = report_catalog(spark, reports_root, day).where(
            F.col("report").isin(*config.DISTRICT_REPORTS) & (F.col("district") != config.UNASSIGNED_DISTRICT)
        )
        contacts = dispatch.inspector_contacts_ingest(spark, base)
        matched = contacts.join(files.select(normalise_key("district").alias("__key"), "file"),
                                F.col("district_key") == F.col("__key"))
        subject, body = dispatch._message(day)
        manifest = matched.groupBy("row_num", "district", "email").agg(
            F.array_sort(F.collect_set("file")).alias("attachments")
        ).select("district", "email", subject.alias("subject"), body.alias("body"), "attachments")
    else:
        manifest = dispatch.dispatch_manifest(spark, base, day, term).drop("row_num")
    path = dated_path(root, "dispatch_manifest", day)
    with in_one_part(manifest) as single:
        single.write.mode("overwrite").json(path)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


INSPECTOR_FILE_SCHEMA = (
    "district string, sector string, village string, cell string, school_code string, school_name string, total_teachers string, "
    "registered bigint, not_registered bigint, coverage double, band string, position int"
)


def school_registration_files(spark: SparkSession, base: str, run_date: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """Write each district's school registration as the CSV file its inspector opens; return the rows read back.

    ``total_teachers`` says ``school not found`` where the rosters give no headcount. Files are in
    the order of ``position``. A rerun replaces the files of its run date only.
    """
    rows = registration.school_registration(spark, base).select(
        "district", "sector", "village", "cell", "school_code", "school_name",
        F.coalesce(F.col("headcount").cast("string"), F.lit("school not found")).alias("total_teachers"), "registered",
        F.coalesce("shortfall", F.lit(0)).alias("not_registered"), "coverage", "band", "position",
    )
    path = partitioned_csv_sink(
        rows, output_root(spark, base, out), "inspector_school_registration", run_date_value(run_date), order_by=[F.col("position")]
    )
    written = spark.read.schema(INSPECTOR_FILE_SCHEMA).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return written.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in written.drop("district_key").dtypes])


STAGES = ("registration", "submissions", "completion", "dispatch")


def nightly_reporting_run(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                          out: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Run registration, submissions, completion and dispatch for one run date, resumably.

    Each finished stage records the rows it returned under
    ``<root>/_nightly/run_date=<date>/<stage>``; a restart with the same run date skips
    recorded stages and reuses their rows, so output is never duplicated. Completion reads
    the submissions stage's cross-tab, and dispatch reads the report files on disk.
    ``stop_after`` ends the run after that stage (to resume later).
    """
    day = run_date_value(run_date)
    root = output_root(spark, base, out)
    ledger = os.path.join(root, "_nightly", f"run_date={day.isoformat()}")
    results = []
    for stage in STAGES:
        done = os.path.join(ledger, stage)
        if not path_exists(spark, os.path.join(done, "_SUCCESS")):
            if stage == "registration":
                rows = registration_reports_run(spark, base, day, root)
            elif stage == "submissions":
                rows = submissions_reports_run(spark, base, root, day)
            elif stage == "completion":
                cc = submissions_output(root, day, "submissions_by_class_course")
                rows = completion_reports_run(spark, base, day, config.DEFAULT_TERM, root, class_course_path=cc)
            else:
                manifest = report_dispatch_run(spark, base, day, root, reports_root=root)
                rows = manifest.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit("dispatch_manifest").alias("report"), F.lit(None).cast("string").alias("district"), "row_count"
                )
            rows.coalesce(1).write.mode("overwrite").parquet(done)
        results.append(spark.read.schema(RUN_SCHEMA).parquet(done))
        if stop_after == stage:
            break
    return _union(results)


def access_reports_run(spark: SparkSession, base: str, run_date: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """Access job: how many people with web, USSD or both kinds of access submit marks, per sector and month.

    Each month with a mark has a row, and ``all`` stands for the whole history, also where nobody
    submitted; ``busiest`` marks the months with most active people. Marks that lead to no person with an account are
    written to ``<root>/access_unusable_marks`` with the reason, and the report as one CSV file per district.
    """
    day, root = run_date_value(run_date), output_root(spark, base, out)
    postings = read_table(spark, base, "staff_registration").select(F.col("id").alias("operator"), F.col("staff_id").alias("person"), F.lit(True).alias("posted"))
    people = registration.registered_staff(spark, base).where(F.col("staff_id").isNotNull()).select("staff_id", "district", "sector", "web", "ussd")
    people = people.persist(StorageLevel.MEMORY_AND_DISK)
    marks = distinct_marks(spark, base, "operator", "created_at").join(postings, "operator", "left")
    marks = marks.join(people.select("staff_id"), F.col("person") == F.col("staff_id"), "left").persist(StorageLevel.MEMORY_AND_DISK)
    reason = F.when(F.col("operator").isNull(), "no_operator").when(F.col("posted").isNull(), "unknown_operator").when(F.col("person").isNull(), "no_person").otherwise("no_account")
    unusable = marks.where(F.col("staff_id").isNull()).select("id", "operator", reason.alias("reason"))
    unusable.write.mode("overwrite").parquet(dated_path(root, "access_unusable_marks", day))
    monthly = marks.where(F.col("staff_id").isNotNull()).groupBy("staff_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    whole = people.select("staff_id", F.lit("all").alias("month"), F.lit(0).cast("long").alias("n")).unionByName(monthly.withColumn("month", F.lit("all")))
    each = monthly.unionByName(whole.groupBy("staff_id", "month").agg(F.sum("n").alias("n"))).join(people, "staff_id")
    web, ussd, active = F.col("web") == 1, F.col("ussd") == 1, F.col("n") > 0
    counts = each.groupBy("month", "district", "sector").agg(
        F.sum("n").alias("marks"), F.count_if(active).alias("active"), F.count_if(active & web & ~ussd).alias("web_only"), F.count_if(active & ussd & ~web).alias("ussd_only"),
        F.count_if(active & web & ussd).alias("both"), F.count_if(active & ~web & ~ussd).alias("neither"), F.count(F.lit(1)).alias("everyone"),
    )
    sector = Window.partitionBy("district", "sector")
    report = counts.withColumns({
        "people": F.max(F.when(F.col("month") == "all", F.col("everyone"))).over(sector), "most": F.max(F.when(F.col("month") != "all", F.col("active"))).over(sector),
    }).select(
        "month", "district", "sector", "marks", "active", "web_only", "ussd_only", "both", "neither", "people", (F.col("active") / F.col("people")).alias("share"),
        F.when(F.col("month") != "all", F.col("active") == F.col("most")).alias("busiest"),
    )
    report = cut_lineage(report)
    marks.unpersist()
    people.unpersist()
    partitioned_csv_sink(report, root, "access", day, order_by=[F.col("sector"), F.col("month")])
    return report
