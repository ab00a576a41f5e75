"""Who enters marks: teachers active over a month, postings left behind, and waiting times for approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens.operators.asof import as_of_join
from coverlens.operators.running import SortedSlices
from coverlens.plans.submissions import class_dim
from coverlens.sources.tables import distinct_marks, read_table


def _class_districts(spark: SparkSession, base: str) -> DataFrame:
    return class_dim(spark, base).where(F.col("district").isNotNull()).select(F.col("class_group_id").alias("classGroupId"), "district")


def marks_after_transfer(spark: SparkSession, base: str) -> DataFrame:
    """Marks entered under an old posting for another school than the one their author was registered at by then.

    An author's registrations are their postings and accounts with a school, whatever their
    status. In force is the latest one not after the mark; at equal times an account goes before a
    posting, then the higher id. A mark is listed if that is neither the posting it was entered
    under nor a registration at the school of its class.
    """
    postings = read_table(spark, base, "staff_registration").where(F.col("staff_id").isNotNull())
    columns = [F.col("id").alias("registration_id"), F.col("school_id").alias("serving_school_id"), F.col("created_at").alias("since"), "staff_id"]
    accounts = read_table(spark, base, "users").select(F.lit("account").alias("source"), *columns)
    registrations = postings.select(F.lit("posting").alias("source"), *columns).unionByName(accounts).where(F.col("serving_school_id").isNotNull())
    classes = read_table(spark, base, "class_group").where(F.col("school_id").isNotNull()).select(F.col("id").alias("classGroupId"), F.col("school_id").alias("class_school_id"))
    marks = distinct_marks(spark, base, "operator", "created_at", "classGroupId").where(F.col("operator").isNotNull())
    authored = marks.join(postings.select(F.col("id").alias("operator"), "staff_id"), "operator").join(classes, "classGroupId")
    served = as_of_join(authored, registrations, "staff_id", "created_at", "since", [F.col("source").asc(), F.col("registration_id").desc()], spread="id")
    same = (F.col("source") == "posting") & (F.col("registration_id") == F.col("operator"))
    return served.where(~same & (F.col("serving_school_id") != F.col("class_school_id"))).select(
        F.col("id").alias("mark_id"), "staff_id", "created_at", "class_school_id", "source", "registration_id", "serving_school_id", "since"
    )


def active_teachers_30_days(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Different teachers with a mark on each day, and in the ``days`` days up to it, per district.

    A teacher counts from a day with a mark until ``days`` days later; overlapping stretches are
    one. So each teacher adds one at the start of a stretch and takes one away after it, and the
    running sum over a district's days is the exact number of different teachers.
    """
    postings = read_table(spark, base, "staff_registration").where(F.col("staff_id").isNotNull()).select(F.col("id").alias("operator"), "staff_id")
    marks = read_table(spark, base, "marks").where(F.col("operator").isNotNull()).select("operator", "classGroupId", F.to_date("created_at").alias("day")).distinct()
    active = marks.join(postings, "operator").join(_class_districts(spark, base), "classGroupId").select("district", "staff_id", "day").distinct()
    of_teacher = Window.partitionBy("district", "staff_id").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(of_teacher)) > days, F.lit(True))
    ends = F.coalesce(F.date_diff(F.lead("day").over(of_teacher), "day") > days, F.lit(True))
    stretches = active.select("district", "day", begins.alias("begins"), ends.alias("ends"))
    change = lambda day, n, today: F.struct(day.alias("day"), F.lit(n).alias("change"), F.lit(today).alias("today"))
    changes = F.array_compact(F.array(
        change(F.col("day"), 0, 1), F.when(F.col("begins"), change(F.col("day"), 1, 0)), F.when(F.col("ends"), change(F.date_add("day", days), -1, 0))
    ))
    daily = stretches.select("district", F.inline(changes)).groupBy("district", "day").agg(F.sum("change").alias("change"), F.sum("today").alias("today"))
    last = active.agg(F.max("day")).scalar()
    calendar = active.groupBy("district").agg(F.min("day").alias("first")).select("district", F.explode(F.sequence("first", last)).alias("day"))
    every = calendar.join(daily, ["district", "day"], "left")
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("district").orderBy("day"))
    return every.select("district", "day", F.coalesce("today", F.lit(0)).alias("today"), total.alias("active"))


def approval_waiting_curve(spark: SparkSession, base: str) -> DataFrame:
    """The share of marks still waiting for approval after a day, a week and a month, and the median wait, per district.

    Marks not yet approved count as waiting until the end of the export (the Kaplan-Meier estimate),
    so that a backlog does not look like quick approval. Marks approved before they were created and
    rejected ones without a time of approval are left out.
    """
    end = read_table(spark, base, "marks").agg(F.max(F.greatest("created_at", "approved_at"))).scalar()
    marks = distinct_marks(spark, base, "classGroupId", "created_at", "approved_at", "status")
    usable = marks.where(F.when(F.col("approved_at").isNull(), ~F.col("status").eqNullSafe("REJECTED")).otherwise(F.col("approved_at") >= F.col("created_at")))
    time = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.coalesce("approved_at", end))
    approved = F.col("approved_at").isNotNull().cast("long")
    times = usable.join(_class_districts(spark, base), "classGroupId").select("district", time.alias("time"), approved.alias("approved"))
    counts = times.groupBy("district", "time").agg(F.sum("approved").alias("approved"), F.count(F.lit(1)).alias("marks"))
    slices = SortedSlices(counts, ["district"], ["time"])
    slices.add_total(F.col("marks"), "done")
    totals = slices.rows.groupBy("district").agg(F.sum("marks").alias("all"), F.sum("approved").alias("all_approved"))
    slices.rows = slices.rows.join(totals, "district")
    # Marks with this time or a longer one; if all of them were approved now, nothing is left.
    at_risk = F.col("all") - F.col("done") + F.col("marks")
    left = F.when(F.col("approved") < at_risk, F.log1p(-F.col("approved") / at_risk)).otherwise(float("-inf"))
    slices.add_total(left, "log_share")
    curve = slices.rows.withColumn("share", F.exp("log_share"))
    hour = 3_600_000_000
    after = [F.coalesce(F.min(F.when(F.col("time") <= h * hour, F.col("share"))), F.lit(1.0)).alias(name) for name, h in (("after_1_day", 24), ("after_7_days", 168), ("after_30_days", 720))]
    median = F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("time"))) / hour
    return curve.groupBy("district").agg(F.first("all").alias("marks"), (F.first("all") - F.first("all_approved")).alias("waiting"), *after, median.alias("median_hours"))
