"""How marks are entered and processed: sittings, approvals that are waiting, and marks that reports lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens import config
from coverlens.plans.submissions import class_dim, submission_facts
from coverlens.sources.tables import distinct_marks, marks_in_pieces, read_table


def submission_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Sittings in which each posting entered marks, to tell steady entry from bulk uploads.

    A new one starts when more than ``gap_minutes`` have passed since the posting's previous
    mark. Marks without a posting are left out. Marks of one minute belong to one sitting, so
    only the minutes of a posting are put in order, however many marks it entered in them.
    """
    marks = distinct_marks(spark, base, "operator", "created_at", "classGroupId").where(F.col("operator").isNotNull())
    schools = read_table(spark, base, "class_group").select(F.col("id").alias("__cid"), "school_id")
    minute = F.unix_date(F.to_date("created_at")) * 1440 + F.hour("created_at") * 60 + F.minute("created_at")
    # A gap of less than a minute could lie within one. Marks without a time come first.
    if gap_minutes >= 1:
        moment = F.coalesce(minute, F.lit(-(1 << 31)))
    else:
        moment = F.coalesce("created_at", F.lit("0001-01-01").cast("timestamp_ntz"))
    marks = marks_in_pieces(marks.select("operator", "created_at", "classGroupId", moment.alias("minute")), base, "operator", "minute")
    first, last = F.min("created_at").alias("first"), F.max("created_at").alias("last")
    entered = marks.groupBy("operator", "minute", "classGroupId").agg(first, last, F.count(F.lit(1)).alias("marks"))
    minutes = entered.groupBy("operator", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("operator").orderBy("minute")
    starts = F.col("first") > F.lag("last").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = minutes.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int")).select(
        F.col("operator").alias("__operator"), F.col("minute").alias("__minute"), F.sum("starts").over(by_time).alias("session")
    )
    return (
        entered.join(numbered, (F.col("operator") == F.col("__operator")) & (F.col("minute") == F.col("__minute")))
        .join(schools, F.col("classGroupId") == F.col("__cid"), "left")
        .groupBy("operator", "session")
        .agg(
            F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("marks").alias("marks"),
            F.size(F.collect_set("classGroupId")).cast("bigint").alias("classes"),
            F.size(F.collect_set("school_id")).cast("bigint").alias("schools"),
        )
        .drop("session")
    )


def approval_backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Marks created, approved and still waiting for approval per district at the end of each day.

    A mark waits from the day it was created until the day it was approved; rejected marks wait
    for nothing. Marks are first counted per class and day, and running sums see one row per
    district and day. Days without a created or approved mark have no row.
    """
    marks = distinct_marks(spark, base, "classGroupId", "created_at", "approved_at", "status").where(
        F.coalesce(F.col("status") != "REJECTED", F.lit(True))
    )
    created, approved = F.to_date("created_at"), F.to_date("approved_at")
    done = F.when(created.isNotNull() & approved.isNotNull(), F.greatest(created, approved))

    def event(day, is_created: int, is_approved: int, waiting: int):
        return F.struct(day.alias("day"), F.lit(is_created).alias("created"), F.lit(is_approved).alias("approved"), F.lit(waiting).alias("change"))

    marks = marks_in_pieces(marks.select("classGroupId", created.alias("created"), approved.alias("approved"), done.alias("done")), base, "classGroupId")
    events = marks.select("classGroupId", F.inline(F.array(event(F.col("created"), 1, 0, 1), event(F.col("approved"), 0, 1, 0), event(F.col("done"), 0, 0, -1))))
    sums = [F.sum(c).alias(c) for c in ("created", "approved", "change")]
    per_class = events.where(F.col("day").isNotNull()).groupBy("classGroupId", "day").agg(*sums)
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "district")
    daily = per_class.join(classes, F.col("classGroupId") == F.col("__cid"), "left").groupBy("district", "day").agg(*sums)
    waiting = F.sum("change").over(Window.partitionBy("district").orderBy("day"))
    return daily.select("district", "day", "created", "approved", waiting.alias("waiting"))


def classes_losing_submissions(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Classes with marks of a term that the completion reports leave out, and what those marks lack.

    ``reasons`` names the missing lookups: class, stream, grade, school, place, teacher, course
    or type. A mark without a class lists nothing about the class; one without a school no place.
    """
    known = read_table(spark, base, "class_group").select(F.col("id").alias("__cid")).distinct()
    facts = submission_facts(spark, base, [term])
    facts = facts.join(known, F.col("class_group_id") == F.col("__cid"), "left")
    in_class, in_school = F.col("__cid").isNotNull(), F.col("school_name").isNotNull()
    no_place = F.col("province").isNull() | F.col("district").isNull() | F.col("district_code").isNull()
    lacks = {
        "class": ~in_class,
        "course": F.col("course").isNull(),
        "grade": in_class & F.col("grade").isNull(),
        "place": in_class & in_school & no_place,
        "school": in_class & ~in_school,
        "stream": in_class & F.col("stream").isNull(),
        "teacher": F.col("teacher").isNull(),
        "type": F.col("assessment_type").isNull(),
    }
    lost = F.lit(False)
    for missing in lacks.values():
        lost = lost | missing
    found = F.array_compact(F.array(*[F.when(F.max(missing), F.lit(name)) for name, missing in lacks.items()]))
    return facts.groupBy("class_group_id").agg(
        F.max("school_code").alias("school_code"), F.count(F.lit(1)).alias("marks"), F.count_if(lost).alias("lost"), found.alias("reasons")
    ).where("lost > 0")
