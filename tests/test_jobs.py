"""Whole jobs: what they write, what they return, reruns and resuming after a stop.

Each job's returned rows are compared with counts taken from the report queries
themselves; reruns must replace only their own date; the nightly run stopped after a
stage and started again must end with the same files and rows as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from coverlens import config
from coverlens.plans import completion, dispatch, jobs, places, registration, submissions
from tests.conftest import assert_same_rows, data_dir

DAY = dt.date(2024, 3, 5)
OTHER_DAY = dt.date(2024, 3, 4)

pytestmark = pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs TEST_DATA_DIR")


def per_district_counts(df, report: str, keep_null: bool):
    district = F.coalesce("district", F.lit(config.UNASSIGNED_DISTRICT)) if keep_null else F.col("district")
    src = df if keep_null else df.where(F.col("district").isNotNull())
    return [(report, r[0], r[1]) for r in src.groupBy(district).count().collect()]


def file_contents(root: str, report: str, day: dt.date) -> dict[str, list[str]]:
    """Sorted lines of every CSV under a report's dated folder, keyed by its district folder."""
    out = {}
    for path in glob.glob(os.path.join(root, report, f"run_date={day.isoformat()}", "**", "*.csv"), recursive=True):
        with open(path, encoding="utf-8") as fh:
            out.setdefault(os.path.basename(os.path.dirname(path)), []).extend(fh.read().splitlines())
    return {k: sorted(v) for k, v in out.items()}


def test_registration_job(spark, scratch):
    base = data_dir("sf0.01")
    got = jobs.registration_reports_run(spark, base, DAY, scratch).collect()
    want = [("district_registration", None, registration.district_registration(spark, base).count())]
    want += per_district_counts(registration.school_registration(spark, base), "school_registration", True)
    want += per_district_counts(registration.registration_bands(spark, base), "registration_bands", True)
    assert_same_rows(got, want, "registration job")
    for path in glob.glob(os.path.join(scratch, "**", "*.csv"), recursive=True):
        with open(path, encoding="utf-8") as fh:
            header = fh.readline().lower()
        assert "password" not in header and "ussd_pin" not in header
    # Another date, then a rerun of the first: the other date's files stay as they were.
    jobs.registration_reports_run(spark, base, OTHER_DAY, scratch)
    before = file_contents(scratch, "school_registration", OTHER_DAY)
    again = jobs.registration_reports_run(spark, base, DAY, scratch).collect()
    assert_same_rows(again, want, "registration rerun")
    assert file_contents(scratch, "school_registration", OTHER_DAY) == before


def test_completion_job(spark, scratch):
    base = data_dir("sf0.01")
    got = jobs.completion_reports_run(spark, base, DAY, out=scratch).collect()
    want = per_district_counts(completion.level_completion(spark, base), "level_completion", False)
    want += per_district_counts(completion.school_completion(spark, base), "school_completion", False)
    want.append(("national_school_summary", None, completion.national_school_summary(spark, base).count()))
    assert_same_rows(got, want, "completion job")
    assert_same_rows(jobs.completion_reports_run(spark, base, DAY, out=scratch).collect(), want, "completion rerun")


def test_submissions_job(spark, scratch):
    base = data_dir("sf0.01")
    got = jobs.submissions_reports_run(spark, base, scratch, DAY).collect()
    want = [
        ("location_dim", None, places.location_dim(spark, base).count()),
        ("submission_facts", None, submissions.submission_facts(spark, base).count()),
        ("submissions_by_class_course", None, submissions.submissions_by_class_course(spark, base).count()),
    ]
    assert_same_rows(got, want, "submissions job")
    facts = spark.read.parquet(jobs.submissions_output(scratch, DAY, "submission_facts"))
    assert facts.schema == submissions.submission_facts(spark, base).schema
    assert_same_rows(jobs.submissions_reports_run(spark, base, scratch, DAY).collect(), want, "submissions rerun")


def test_dispatch_job(spark, scratch):
    base = data_dir("sf0.01")
    got = jobs.report_dispatch_run(spark, base, DAY, scratch).collect()
    want = dispatch.dispatch_manifest(spark, base, DAY).drop("row_num").collect()
    assert got
    assert_same_rows(got, want, "dispatch job")
    assert glob.glob(os.path.join(scratch, "dispatch_manifest", f"run_date={DAY.isoformat()}", "*.json"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_resume_equals_uninterrupted(spark, tmp_path, scale):
    base = data_dir(scale)
    whole, resumed = str(tmp_path / "whole"), str(tmp_path / "resumed")
    full = jobs.nightly_reporting_run(spark, base, DAY, whole).collect()
    partial = jobs.nightly_reporting_run(spark, base, DAY, resumed, stop_after="submissions").collect()
    assert {r["report"] for r in partial} <= {"district_registration", "school_registration", "registration_bands",
                                             "location_dim", "submission_facts", "submissions_by_class_course"}
    # Finished stages are not redone: their files keep their modification times.
    marker = os.path.join(resumed, "_nightly", f"run_date={DAY.isoformat()}", "registration", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    rest = jobs.nightly_reporting_run(spark, base, DAY, resumed).collect()
    assert os.path.getmtime(marker) == stamp
    assert_same_rows(rest, full, "resumed nightly run")
    for report in ("district_registration", "school_registration", "registration_bands", "level_completion",
                   "school_completion", "national_school_summary"):
        assert file_contents(resumed, report, DAY) == file_contents(whole, report, DAY), report
    manifest_rows = [r for r in full if r["report"] == "dispatch_manifest"]
    assert len(manifest_rows) == 1
    assert manifest_rows[0]["row_count"] == dispatch.dispatch_manifest(spark, base, DAY).count()
