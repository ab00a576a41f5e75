"""Routing the day's district reports to district inspectors, without sending anything.

A report file is named ``'<district> <report>_<dd_MMM>.csv'``. The manifest pairs each
recipient of the contact workbook with the files of their district; it is a table that a
mail service (or a person) can act on, and it is written instead of mail being sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import date_stamp, normalise_key
from coverlens.plans.completion import SCHOOL_KEYS, class_expectations
from coverlens.plans.registration import school_registration_rows
from coverlens.sources.workbooks import inspector_contacts_ingest


def _run_date(run_date: dt.date | str | None) -> Column:
    if run_date is None:
        return F.current_date()
    return F.lit(run_date).cast("date")


def report_districts(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """(district, report) for each district report that has at least one row for the district.

    Registration bands have a row for every district of the school registration report,
    so both registration reports share one set of districts. The completion reports have
    one row per class target whatever was submitted, so whether a district has rows in
    them follows from the class targets alone (the same for every ``term``): the level
    report needs a class with a level, the school report a class with every school key.
    No marks are read.
    """
    reg = school_registration_rows(spark, base).select("district").distinct()
    has_school = F.lit(True)
    for k in SCHOOL_KEYS:
        has_school = has_school & F.col(k).isNotNull()
    flags = (
        class_expectations(spark, base).where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.max(F.col("level").isNotNull()).alias("__level"), F.max(has_school).alias("__school"))
    )
    registration = F.array(F.lit("school_registration"), F.lit("registration_bands"))
    completion = F.array_compact(F.array(F.when(F.col("__level"), F.lit("level_completion")), F.when(F.col("__school"), F.lit("school_completion"))))
    return reg.where(F.col("district").isNotNull()).select("district", F.explode(registration).alias("report")).unionByName(
        flags.select("district", F.explode(completion).alias("report"))
    )


def report_files(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                 term: str = config.DEFAULT_TERM) -> DataFrame:
    """Logical file names of the day's district reports: district, report and file name."""
    stamp = date_stamp(_run_date(run_date))
    return report_districts(spark, base, term).select(
        "district", "report", F.concat(F.col("district"), F.lit(" "), F.col("report"), F.lit("_"), stamp, F.lit(".csv")).alias("file")
    )


def _message(run_date: dt.date | str | None) -> tuple[Column, Column]:
    stamp = F.date_format(_run_date(run_date), "yyyy-MM-dd")
    subj_pre, subj_post = config.DISPATCH_SUBJECT.split("{date}")
    body_pre, body_post = config.DISPATCH_BODY.split("{date}")
    subject = F.concat(F.lit(subj_pre), stamp, F.lit(subj_post))
    body = F.concat(F.lit(body_pre), stamp, F.lit(body_post))
    return subject, body


def dispatch_manifest(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                      term: str = config.DEFAULT_TERM) -> DataFrame:
    """One row per recipient with at least one file of their district for the run date.

    A recipient matches a district when the district's name, trimmed and lower-cased,
    equals the recipient's district key; attachments are sorted and free of repeats.
    """
    files = report_files(spark, base, run_date, term).select(normalise_key("district").alias("__key"), "file")
    contacts = inspector_contacts_ingest(spark, base)
    matched = contacts.join(files, F.col("district_key") == F.col("__key"))
    grouped = matched.groupBy("row_num", "district", "email").agg(F.array_sort(F.collect_set("file")).alias("attachments"))
    subject, body = _message(run_date)
    return grouped.select("row_num", "district", "email", subject.alias("subject"), body.alias("body"), "attachments")


def dispatch_manifest_legacy(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                             term: str = config.DEFAULT_TERM) -> DataFrame:
    """Routing as the legacy dispatch did it: by substring of the file name.

    A recipient gets every file whose name contains their district as typed (trimmed,
    case-sensitive) and the run date stamp; ``misrouted`` counts files of other
    districts. The file list has at most four files per district, so the substring match stays small.
    """
    stamp = date_stamp(_run_date(run_date))
    files = report_files(spark, base, run_date, term).select(F.col("district").alias("file_district"), "file")
    contacts = inspector_contacts_ingest(spark, base)
    cond = F.col("file").contains(F.col("district")) & F.col("file").contains(stamp)
    matched = contacts.join(files, cond)
    return matched.groupBy("row_num", "district", "email").agg(
        F.array_sort(F.collect_list("file")).alias("attachments"),
        F.count_if(F.col("file_district") != F.col("district")).alias("misrouted"),
    )
