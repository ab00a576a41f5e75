"""Submission reports over the marks export.

``marks`` is the one table that grows fastest, so every report here reduces it first:
repeated export lines are removed by id, and counts are pre-aggregated on the ids the
report needs (class, posting, course, term, type) before any join with a dimension. The
joins then run on per-class or per-posting rows instead of per-mark rows. Copies of a
mark (same id) are identical, so any copy stands for the mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import ratio
from coverlens.operators.aggregates import row_sum
from coverlens.operators.ranking import top_k_per_group
from coverlens.plans.places import school_places
from coverlens.sources.tables import dim, distinct_marks, marks_in_pieces, read_table

_TYPE_VALUES = [(code, name) for code, _, name in config.ASSESSMENT_TYPES]


def class_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per class with its stream, grade names, level, school and place names."""
    classes = read_table(spark, base, "class_group").select(
        F.col("id").alias("class_group_id"), F.col("tag_name").alias("stream"), "grade_id", "school_id"
    )
    grades = dim(spark, base, "grades").select(
        F.col("id").alias("__gid"), F.col("name").alias("grade"), F.col("short_name").alias("grade_short"), "level_id"
    )
    schools = school_places(spark, base)
    return (
        classes.join(grades, F.col("grade_id") == F.col("__gid"), "left")
        .drop("__gid")
        .join(schools, "school_id", "left")
    )


def operator_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per posting (the ``operator`` of a mark) with the person and their name."""
    posts = read_table(spark, base, "staff_registration").select(F.col("id").alias("operator"), "staff_id")
    staff = read_table(spark, base, "staff").select(F.col("id").alias("__sid"), F.col("names").alias("teacher"))
    return posts.join(staff, F.col("staff_id") == F.col("__sid"), "left").drop("__sid")


def term_ids(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Ids of the periods with one of these names (exact), as a broadcastable one-column table."""
    return dim(spark, base, "periods").where(F.col("name").isin(*names)).select(F.col("id").alias("__term"))


def term_marks(spark: SparkSession, base: str, names: Sequence[str], *cols: str) -> DataFrame:
    """Distinct marks whose term is a period with one of ``names``; only ``cols`` are kept.

    The term filter is a broadcast semi-join placed before the id shuffle, so only the
    marks of those terms are moved.
    """
    keep = ["id", *[c for c in cols if c != "id"]]
    marks = read_table(spark, base, "marks").select(*sorted(set(keep) | {"academicTermId"}))
    marks = marks.join(term_ids(spark, base, names), F.col("academicTermId") == F.col("__term"), "left_semi")
    return marks_in_pieces(marks.select(*keep), base, "id").dropDuplicates(["id"])


def submission_facts(spark: SparkSession, base: str, terms: Sequence[str] | None = None) -> DataFrame:
    """Every distinct mark enriched with class, grade, course, year, term, type, school, place and teacher.

    Lookups that find nothing give nulls; an assessment type outside 1..6 has no title. With
    ``terms``, only marks of the terms so named are read on.
    """
    columns = ("operator", "created_at", "classGroupId", "courseId", "academicYearId", "academicTermId", "assessmentType")
    marks = distinct_marks(spark, base, *columns) if terms is None else term_marks(spark, base, terms, *columns)
    classes = class_dim(spark, base).select(
        F.col("class_group_id").alias("__cid"), "stream", "grade", "school_code", "school_name", "location_id",
        "village", "cell", "sector", "district", "district_code", "province",
    )
    periods = dim(spark, base, "periods").select("id", "name")
    courses = dim(spark, base, "courses").select(F.col("id").alias("__course"), F.col("name").alias("course"))
    types = F.create_map(*[x for code, title, _ in config.ASSESSMENT_TYPES for x in (F.lit(code), F.lit(title))])
    ops = operator_dim(spark, base).select(F.col("operator").alias("__op"), "staff_id", "teacher")
    # Marks without an operator match nobody; their own ids as second key spread them over the tasks.
    # The other side's second key is a product, as the planner drops a constant one.
    spread = F.when(F.col("operator").isNull(), F.col("id")).otherwise(0)
    # Classes come last: their many names would make the rows that the other joins sort several times as large.
    t = (
        marks.join(ops, (F.col("operator") == F.col("__op")) & (spread == F.col("__op") * 0), "left")
        .join(courses, F.col("courseId") == F.col("__course"), "left")
        .join(periods.select(F.col("id").alias("__year"), F.col("name").alias("academic_year")),
              F.col("academicYearId") == F.col("__year"), "left")
        .join(periods.select(F.col("id").alias("__tid"), F.col("name").alias("academic_term")),
              F.col("academicTermId") == F.col("__tid"), "left")
        .join(classes, F.col("classGroupId") == F.col("__cid"), "left")
    )
    return t.select(
        F.col("id").alias("mark_id"), "operator", "created_at", F.col("classGroupId").alias("class_group_id"),
        "stream", "grade", "course", "academic_year", "academic_term",
        F.try_element_at(types, F.col("assessmentType")).alias("assessment_type"),
        "school_code", "school_name", "location_id", "village", "cell", "sector", "district", "district_code",
        "province", "staff_id", "teacher",
    )


def _per_class_type(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Distinct marks of the terms counted per class and assessment type (types 1..6 only)."""
    marks = term_marks(spark, base, names, "classGroupId", "assessmentType")
    listed = [code for code, _ in _TYPE_VALUES]
    return (
        marks.where(F.col("assessmentType").isin(listed))
        .groupBy("classGroupId", "assessmentType")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _pivot_sums(df: DataFrame, keys: Sequence[str], fill_zero: bool) -> DataFrame:
    """Sum pre-aggregated counts ``n`` into one column per assessment type."""
    aggs = []
    for code, name in _TYPE_VALUES:
        s = F.sum(F.when(F.col("assessmentType") == code, F.col("n")))
        aggs.append((F.coalesce(s, F.lit(0)) if fill_zero else s).cast("bigint").alias(name))
    return df.groupBy(*keys).agg(*aggs)


def submissions_by_grade(spark: SparkSession, base: str, terms: Sequence[str] = config.DEFAULT_TERMS) -> DataFrame:
    """Marks per grade by assessment type for the given terms; a cell with no marks is null."""
    counts = _per_class_type(spark, base, terms)
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "grade")
    t = counts.join(classes, F.col("classGroupId") == F.col("__cid")).where(F.col("grade").isNotNull())
    return _pivot_sums(t, ["grade"], fill_zero=False)


def submissions_by_district(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Marks per province and district by assessment type for one term; empty cells are null."""
    counts = _per_class_type(spark, base, [term])
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "province", "district")
    t = counts.join(classes, F.col("classGroupId") == F.col("__cid")).where(
        F.col("province").isNotNull() & F.col("district").isNotNull()
    )
    return _pivot_sums(t, ["province", "district"], fill_zero=False)


def submissions_by_class(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Marks per class by assessment type for one term, with a total.

    Only marks by a posting with a named teacher and in a known course count.
    """
    marks = term_marks(spark, base, [term], "classGroupId", "operator", "courseId", "assessmentType")
    counts = marks.where(F.col("assessmentType").isin([code for code, _ in _TYPE_VALUES])).groupBy(
        "classGroupId", "operator", "courseId", "assessmentType"
    ).agg(F.count(F.lit(1)).alias("n"))
    courses = dim(spark, base, "courses").where(F.col("name").isNotNull()).select(F.col("id").alias("__course"))
    named = operator_dim(spark, base).where(F.col("teacher").isNotNull()).select(F.col("operator").alias("__op"))
    known = counts.join(courses, F.col("courseId") == F.col("__course"), "left_semi").join(
        named, F.col("operator") == F.col("__op"), "left_semi"
    )
    table = _pivot_sums(known.withColumnRenamed("classGroupId", "class_group_id"), ["class_group_id"], fill_zero=True)
    return table.withColumn("submitted", sum((F.col(c) for c in config.TYPE_COLUMNS), F.lit(0)))


CLASS_COURSE_KEYS = (
    "province", "district", "district_code", "school_name", "grade", "stream", "class_group_id", "teacher", "course",
)


def submissions_by_class_course(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Marks per class, teacher and course by assessment type for one term, with a total.

    Rows missing any of the nine keys are dropped; empty cells are 0. Marks are first
    counted per (class, posting, course, type), so the joins with classes, postings and
    courses see one row per combination rather than one per mark.
    """
    return _class_course_table(spark, base, [term], [])


def submissions_by_class_course_per_term(spark: SparkSession, base: str, terms: Sequence[str]) -> DataFrame:
    """``submissions_by_class_course`` for several terms in one pass over the marks, keyed
    also by ``academicTermId``: a term's rows are those the one-term report gives."""
    return _class_course_table(spark, base, terms, ["academicTermId"])


def _class_course_table(spark: SparkSession, base: str, terms: Sequence[str], extra_keys: Sequence[str]) -> DataFrame:
    marks = term_marks(spark, base, terms, "classGroupId", "operator", "courseId", "assessmentType", *extra_keys)
    marks = marks_in_pieces(marks, base, "classGroupId")
    listed = [code for code, _ in _TYPE_VALUES]
    counts = (
        marks.where(F.col("assessmentType").isin(listed))
        .groupBy("classGroupId", "operator", "courseId", "assessmentType", *extra_keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    classes = class_dim(spark, base).select(
        F.col("class_group_id").alias("__cid"), "province", "district", "district_code", "school_name", "grade", "stream"
    )
    courses = dim(spark, base, "courses").select(F.col("id").alias("__course"), F.col("name").alias("course"))
    ops = operator_dim(spark, base).select(F.col("operator").alias("__op"), "teacher")
    # Classes come last, so only the tasks that sum up the counts of a few classes hold their many names.
    taught = counts.join(ops, F.col("operator") == F.col("__op")).join(courses, F.col("courseId") == F.col("__course"))
    t = (
        marks_in_pieces(taught.drop("operator", "__op", "courseId", "__course"), base, "classGroupId")
        .join(classes, F.col("classGroupId") == F.col("__cid"))
        .withColumn("class_group_id", F.col("classGroupId"))
    )
    for k in CLASS_COURSE_KEYS:
        t = t.where(F.col(k).isNotNull())
    out = _pivot_sums(t, [*CLASS_COURSE_KEYS, *extra_keys], fill_zero=True)
    return out.withColumn("submitted", row_sum(config.TYPE_COLUMNS))


def _district_of_marks(spark: SparkSession, base: str, marks: DataFrame, counts_by: Sequence[str]) -> DataFrame:
    """Count ``marks`` per (class, *counts_by), then attach the class's province, district and sector."""
    per_class = marks.groupBy("classGroupId", *counts_by).agg(F.count(F.lit(1)).alias("n"))
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "province", "district", "sector")
    return per_class.join(classes, F.col("classGroupId") == F.col("__cid"), "left").drop("__cid")


def daily_submissions_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Distinct marks per district and calendar day of submission; a null district is its own group."""
    marks = distinct_marks(spark, base, "classGroupId", "created_at").select(
        "classGroupId", F.to_date("created_at").alias("day")
    )
    t = _district_of_marks(spark, base, marks, ["day"])
    return t.groupBy("district", "day").agg(F.sum("n").cast("bigint").alias("submissions"))


def weekly_submission_trend(spark: SparkSession, base: str) -> DataFrame:
    """Distinct marks per district and week (weeks start on Monday) with last week's count and the change."""
    marks = distinct_marks(spark, base, "classGroupId", "created_at").select(
        "classGroupId", F.to_date(F.date_trunc("week", "created_at")).alias("week_start")
    )
    t = _district_of_marks(spark, base, marks, ["week_start"]).where(F.col("district").isNotNull())
    weekly = t.groupBy("district", "week_start").agg(F.sum("n").cast("bigint").alias("submissions"))
    prev = weekly.select(
        F.col("district").alias("__d"), F.date_add("week_start", 7).alias("__w"), F.col("submissions").alias("__prev")
    )
    out = weekly.join(prev, (F.col("district") == F.col("__d")) & (F.col("week_start") == F.col("__w")), "left")
    previous = F.coalesce("__prev", F.lit(0)).cast("bigint")
    return out.select("district", "week_start", "submissions", previous.alias("previous_week"),
                      (F.col("submissions") - previous).alias("change"))


def district_term_comparison(
    spark: SparkSession, base: str, term_a: str = config.DEFAULT_TERM_PAIR[0], term_b: str = config.DEFAULT_TERM_PAIR[1]
) -> DataFrame:
    """Distinct marks per province and district in two terms side by side, with change and ratio."""
    marks = term_marks(spark, base, [term_a, term_b], "classGroupId", "academicTermId")
    periods = dim(spark, base, "periods").select(F.col("id").alias("__tid"), F.col("name").alias("__term"))
    t = _district_of_marks(spark, base, marks, ["academicTermId"]).join(
        periods, F.col("academicTermId") == F.col("__tid")
    ).where(F.col("province").isNotNull() & F.col("district").isNotNull())
    out = t.groupBy("province", "district").agg(
        F.coalesce(F.sum(F.when(F.col("__term") == term_a, F.col("n"))), F.lit(0)).cast("bigint").alias("term_a_count"),
        F.coalesce(F.sum(F.when(F.col("__term") == term_b, F.col("n"))), F.lit(0)).cast("bigint").alias("term_b_count"),
    )
    return out.select(
        "province", "district", "term_a_count", "term_b_count",
        (F.col("term_b_count") - F.col("term_a_count")).alias("change"),
        ratio("term_b_count", "term_a_count").alias("ratio"),
    )


def submissions_rollup(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Distinct marks of a term by province, district and sector with subtotals and a grand total."""
    marks = term_marks(spark, base, [term], "classGroupId")
    t = _district_of_marks(spark, base, marks, []).where(
        F.col("province").isNotNull() & F.col("district").isNotNull() & F.col("sector").isNotNull()
    )
    out = t.rollup("province", "district", "sector").agg(
        F.sum("n").cast("bigint").alias("submissions"), F.grouping_id().alias("__gid")
    )
    label = (
        F.when(F.col("__gid") == 0, F.lit("sector"))
        .when(F.col("__gid") == 1, F.lit("district"))
        .when(F.col("__gid") == 3, F.lit("province"))
        .otherwise(F.lit("all"))
    )
    return out.select(label.alias("grouping"), "province", "district", "sector", "submissions")


def teacher_course_load(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Per posting that submitted in a term: distinct classes, class-course pairs and marks."""
    marks = term_marks(spark, base, [term], "operator", "classGroupId", "courseId").where(F.col("operator").isNotNull())
    pairs = marks.groupBy("operator", "classGroupId", "courseId").agg(F.count(F.lit(1)).alias("n"))
    per_class = pairs.groupBy("operator", "classGroupId").agg(
        F.sum("n").alias("n"), F.count_if(F.col("courseId").isNotNull()).alias("pairs")
    )
    per_op = per_class.groupBy("operator").agg(
        F.count("classGroupId").alias("classes"), F.sum("pairs").cast("bigint").alias("pairs"),
        F.sum("n").cast("bigint").alias("submissions"),
    )
    ops = operator_dim(spark, base).select(F.col("operator").alias("__op"), "teacher")
    return per_op.join(ops, F.col("operator") == F.col("__op"), "left").select(
        "operator", "teacher", "classes", "pairs", "submissions"
    )


def teacher_submission_ranking(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, top: int = 10) -> DataFrame:
    """The ``top`` postings with most marks per district in a term (ties by posting id)."""
    marks = term_marks(spark, base, [term], "classGroupId", "operator").where(F.col("operator").isNotNull())
    t = _district_of_marks(spark, base, marks, ["operator"]).where(F.col("district").isNotNull())
    per_op = t.groupBy("district", "operator").agg(F.sum("n").cast("bigint").alias("submissions"))
    ranked = top_k_per_group(
        per_op, ["district"], [F.col("submissions").desc(), F.col("operator").asc()], top, salt_col="operator"
    )
    ops = operator_dim(spark, base).select(F.col("operator").alias("__op"), "teacher")
    return ranked.join(ops, F.col("operator") == F.col("__op"), "left").select(
        "district", "operator", "teacher", "submissions", "rank"
    )


def teachers_without_submissions(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Active teacher postings that are the operator of no mark in the term."""
    posts = read_table(spark, base, "staff_registration").where(
        (F.col("status") == "ACTIVE") & (F.col("position") == "TEACHER")
    )
    marks = read_table(spark, base, "marks").select("operator", "academicTermId").join(
        term_ids(spark, base, [term]), F.col("academicTermId") == F.col("__term"), "left_semi"
    ).where(F.col("operator").isNotNull()).select("operator").distinct()
    idle = posts.join(marks, F.col("id") == F.col("operator"), "left_anti")
    staff = read_table(spark, base, "staff").select(F.col("id").alias("__sid"), F.col("names").alias("teacher"))
    schools = read_table(spark, base, "entity").select(F.col("id").alias("__eid"), F.col("code").alias("school_code"))
    return (
        idle.join(staff, F.col("staff_id") == F.col("__sid"), "left")
        .join(schools, F.col("school_id") == F.col("__eid"), "left")
        .select(F.col("id").alias("registration_id"), "staff_id", "teacher", "school_id", "school_code")
    )


def operator_concentration(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` postings by number of distinct marks, with their share of all marks with a posting."""
    marks = distinct_marks(spark, base, "operator").where(F.col("operator").isNotNull())
    per_op = marks.groupBy("operator").agg(F.count(F.lit(1)).alias("submissions"))
    # All marks with a posting, as a scalar subquery over the per-posting counts.
    total = per_op.agg(F.sum("submissions")).scalar()
    # take-ordered keeps only each partition's top rows before merging them
    leaders = per_op.orderBy(F.col("submissions").desc(), F.col("operator").asc()).limit(top)
    w = Window.orderBy(F.col("submissions").desc(), F.col("operator").asc())
    return leaders.select(
        "operator", "submissions", (F.col("submissions") / total).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def marks_by_status_term(spark: SparkSession, base: str) -> DataFrame:
    """Distinct marks per term name and approval status with the share within the term."""
    marks = distinct_marks(spark, base, "academicTermId", "status")
    per = marks.groupBy("academicTermId", "status").agg(F.count(F.lit(1)).alias("marks"))
    periods = dim(spark, base, "periods").select(F.col("id").alias("__tid"), F.col("name").alias("term"))
    t = per.join(periods, F.col("academicTermId") == F.col("__tid"), "left").groupBy("term", "status").agg(
        F.sum("marks").cast("bigint").alias("marks")
    )
    w = Window.partitionBy("term")
    return t.select("term", "status", "marks", (F.col("marks") / F.sum("marks").over(w)).alias("share"))


def term_assignment_check(spark: SparkSession, base: str) -> DataFrame:
    """Marks whose term is missing, or whose year or submission date disagrees with the term."""
    marks = distinct_marks(spark, base, "academicTermId", "academicYearId", "created_at")
    terms = dim(spark, base, "periods").where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("__tid"), "parent_id", "start_date", "end_date"
    )
    t = marks.join(terms, F.col("academicTermId") == F.col("__tid"), "left")
    day = F.to_date("created_at")
    missing = F.col("__tid").isNull()
    problems = F.when(missing, F.array(F.lit("term_missing"))).otherwise(
        F.array(
            F.when(F.col("academicYearId").isNull() | (F.col("academicYearId") != F.col("parent_id")), F.lit("year_mismatch")),
            F.when(day < F.col("start_date"), F.lit("before_start")),
            F.when(day > F.col("end_date"), F.lit("after_end")),
        )
    )
    return t.select("id", F.explode(problems).alias("problem"), "academicTermId", "created_at").where(
        F.col("problem").isNotNull()
    ).select("id", "problem", "academicTermId", "created_at")


def late_submissions_by_school(spark: SparkSession, base: str) -> DataFrame:
    """Per school, term marks and how many were submitted after their term ended."""
    marks = distinct_marks(spark, base, "classGroupId", "academicTermId", "created_at")
    terms = dim(spark, base, "periods").where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("__tid"), "end_date"
    )
    t = marks.join(terms, F.col("academicTermId") == F.col("__tid"))
    per_class = t.groupBy("classGroupId").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(F.to_date("created_at") > F.col("end_date")).alias("late")
    )
    classes = read_table(spark, base, "class_group").select(F.col("id").alias("__cid"), "school_id")
    schools = school_places(spark, base).select("school_id", "school_code", "district")
    per_school = (
        per_class.join(classes, F.col("classGroupId") == F.col("__cid"))
        .join(schools, "school_id")
        .groupBy("school_id", "school_code", "district")
        .agg(F.sum("marks").cast("bigint").alias("marks"), F.sum("late").cast("bigint").alias("late"))
    )
    return per_school.select("school_id", "school_code", "district", "marks", "late",
                             (F.col("late") / F.col("marks")).alias("late_share"))


def _approval_hours(spark: SparkSession, base: str) -> DataFrame:
    marks = distinct_marks(spark, base, "classGroupId", "created_at", "approved_at").where(F.col("approved_at").isNotNull())
    hours = F.expr("timestampdiff(MICROSECOND, created_at, approved_at)") / F.lit(3.6e9)
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "district")
    return marks.join(classes, F.col("classGroupId") == F.col("__cid")).where(F.col("district").isNotNull()).select(
        "district", hours.alias("hours")
    )


def approval_turnaround_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Approved marks per district with mean, shortest and longest wait for approval in hours."""
    return _approval_hours(spark, base).groupBy("district").agg(
        F.count(F.lit(1)).alias("approved"), F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
    )


def approval_turnaround_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approval wait per district.

    ``percentile_approx`` keeps a bounded summary per district (rank error at most
    1/accuracy of the count), merged across tasks, so it never sorts a district's marks.
    """
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    out = _approval_hours(spark, base).groupBy("district").agg(F.count(F.lit(1)).alias("approved"), q.alias("q"))
    return out.select("district", "approved", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_courses(spark: SparkSession, base: str, top: int = 5, lg_size: int = 17) -> DataFrame:
    """Approximately the ``top`` courses with most marks per education level.

    Distinct marks are counted with one sketch per (level, course) and task, so the marks are
    not shuffled by id. A sketch has up to 2**``lg_size`` registers, which gives a standard
    error of about 0.3% of a count; with few marks it is small and exact.
    """
    marks = read_table(spark, base, "marks").where(F.col("courseId").isNotNull()).select("id", "classGroupId", "courseId")
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "level_id")
    levels = dim(spark, base, "levels").select(F.col("id").alias("__lid"), F.col("title").alias("level"))
    t = marks.join(classes, F.col("classGroupId") == F.col("__cid")).join(levels, F.col("level_id") == F.col("__lid"))
    per = t.groupBy("level", "courseId").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_size)).alias("submissions"))
    ranked = top_k_per_group(per, ["level"], [F.col("submissions").desc(), F.col("courseId").asc()], top)
    courses = dim(spark, base, "courses").select(F.col("id").alias("__course"), F.col("name").alias("course"))
    return ranked.join(courses, F.col("courseId") == F.col("__course"), "left").select(
        "level", F.col("courseId").alias("course_id"), "course", "submissions", "rank"
    )


def distinct_teachers_submitting_approx(spark: SparkSession, base: str, lg_size: int = 14) -> DataFrame:
    """Approximate distinct submitting postings per district and term.

    Copies of a mark share its posting, so no de-duplication by id is needed here. Sketches of
    2**``lg_size`` registers have a standard error of about 0.8% of a count.
    """
    marks = read_table(spark, base, "marks").where(F.col("operator").isNotNull()).select(
        "classGroupId", "academicTermId", "operator"
    )
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "district")
    periods = dim(spark, base, "periods").select(F.col("id").alias("__tid"), F.col("name").alias("academic_term"))
    t = (
        marks.join(classes, F.col("classGroupId") == F.col("__cid"))
        .join(periods, F.col("academicTermId") == F.col("__tid"))
        .where(F.col("district").isNotNull())
    )
    return t.groupBy("district", "academic_term").agg(F.hll_sketch_estimate(F.hll_sketch_agg("operator", lg_size)).alias("operators"))


def distinct_classes_submitting(spark: SparkSession, base: str) -> DataFrame:
    """Per district and term, the classes with at least one mark and their share of the district's classes."""
    classes = class_dim(spark, base).where(F.col("district").isNotNull()).select("class_group_id", "district")
    per_district = classes.groupBy("district").agg(F.count(F.lit(1)).alias("classes"))
    terms = dim(spark, base, "periods").where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("__tid"), F.col("name").alias("term")
    )
    active = (
        read_table(spark, base, "marks").select("classGroupId", "academicTermId").distinct()
        .join(terms, F.col("academicTermId") == F.col("__tid"))
        .join(classes, F.col("classGroupId") == F.col("class_group_id"))
        .groupBy("district", "term").agg(F.count(F.lit(1)).alias("active"))
    )
    # Every district gets every term: the fixed list of term names is a scalar subquery.
    term_list = terms.agg(F.collect_set("term")).scalar()
    grid = per_district.select("district", "classes", F.explode(term_list).alias("term"))
    t = grid.join(active, ["district", "term"], "left")
    act = F.coalesce("active", F.lit(0)).cast("bigint")
    return t.select("district", "term", "classes", act.alias("active"), ratio(act, "classes").alias("share"))


def course_coverage_by_level(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Per level and course, the share of the level's classes with a mark in the course in a term."""
    classes = class_dim(spark, base).select("class_group_id", "level_id")
    levels = dim(spark, base, "levels").select(F.col("id").alias("__lid"), F.col("title").alias("level"))
    leveled = classes.join(levels, F.col("level_id") == F.col("__lid")).select("class_group_id", "level")
    per_level = leveled.groupBy("level").agg(F.count(F.lit(1)).alias("classes"))
    pairs = (
        read_table(spark, base, "marks").select("classGroupId", "courseId", "academicTermId")
        .join(term_ids(spark, base, [term]), F.col("academicTermId") == F.col("__term"), "left_semi")
        .where(F.col("courseId").isNotNull())
        .select("classGroupId", "courseId").distinct()
    )
    covered = pairs.join(leveled, F.col("classGroupId") == F.col("class_group_id")).groupBy("level", "courseId").agg(
        F.count(F.lit(1)).alias("classes_with_marks")
    )
    courses = dim(spark, base, "courses").select(F.col("id").alias("__course"), F.col("name").alias("course"))
    return (
        covered.join(per_level, "level")
        .join(courses, F.col("courseId") == F.col("__course"), "left")
        .select("level", F.col("courseId").alias("course_id"), "course", "classes_with_marks", "classes",
                ratio("classes_with_marks", "classes").alias("share"))
    )


def course_submission_gaps(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Per school, level and course of that level: the school's classes of the level, how many
    have a mark in the course in ``term`` and how many have none.

    This chases missing subjects, not missing classes: a class that submitted in some courses
    still shows up under the courses it skipped. Classes without a school id or level are
    left out, and so are marks in a course of another level. A school id missing from the
    school table keeps its classes, with no code, name or district. The school-level class counts are
    joined to the fixed course list, so classes are counted, never paired with courses. Marks
    are reduced to distinct (class, course) pairs of the term before they meet the classes.
    """
    classes = class_dim(spark, base).where(F.col("school_id").isNotNull() & F.col("level_id").isNotNull()).select(
        "class_group_id", "school_id", "school_code", "school_name", "district", "level_id"
    )
    per_school = classes.groupBy("school_id", "school_code", "school_name", "district", "level_id").agg(
        F.count(F.lit(1)).alias("classes")
    )
    courses = dim(spark, base, "courses").select(
        F.col("id").alias("course_id"), F.col("name").alias("course"), F.col("level_id").alias("__clid")
    )
    levels = dim(spark, base, "levels").select(F.col("id").alias("__lid"), F.col("title").alias("level"))
    grid = per_school.join(courses, F.col("level_id") == F.col("__clid")).join(
        levels, F.col("level_id") == F.col("__lid"), "left"
    )
    pairs = (
        read_table(spark, base, "marks").select("classGroupId", "courseId", "academicTermId")
        .join(term_ids(spark, base, [term]), F.col("academicTermId") == F.col("__term"), "left_semi")
        .where(F.col("courseId").isNotNull())
        .select("classGroupId", "courseId").distinct()
    )
    covered = (
        pairs.join(classes.select("class_group_id", F.col("school_id").alias("__sid"), F.col("level_id").alias("__mlid")),
                   F.col("classGroupId") == F.col("class_group_id"))
        .groupBy("__sid", "__mlid", F.col("courseId").alias("__course"))
        .agg(F.count(F.lit(1)).alias("classes_with_marks"))
    )
    t = grid.join(
        covered,
        (F.col("school_id") == F.col("__sid")) & (F.col("level_id") == F.col("__mlid")) & (F.col("course_id") == F.col("__course")),
        "left",
    )
    with_marks = F.coalesce(F.col("classes_with_marks"), F.lit(0)).cast("bigint")
    return t.select(
        "district", "school_id", "school_code", "school_name", "level", "course_id", "course",
        F.col("classes").cast("bigint").alias("classes"), with_marks.alias("classes_with_marks"),
        (F.col("classes") - with_marks).cast("bigint").alias("classes_without_marks"),
    )


def audit_sample_marks(spark: SparkSession, base: str, per_district: int = 50, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of up to ``per_district`` distinct marks per district.

    Each mark id gets a pseudo-random key ``xxhash64(seed, id)``; a district's sample is its
    ``per_district`` smallest keys, which is a uniform draw without replacement that depends
    only on the seed and the ids, not on how the input is split. Selection runs as a salted
    two-stage top-k, so a large district never sits in one task. Null district is a stratum.
    """
    ids = read_table(spark, base, "marks").select("id", "classGroupId").distinct()
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "district")
    t = ids.join(classes, F.col("classGroupId") == F.col("__cid"), "left").select(
        "district", F.col("id").alias("mark_id"), F.xxhash64(F.lit(seed), F.col("id")).alias("__key")
    )
    picked = top_k_per_group(t, ["district"], [F.col("__key").asc(), F.col("mark_id").asc()], per_district, salt_col="mark_id")
    return picked.select("district", "mark_id")

