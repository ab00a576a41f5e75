"""Completion reports: submissions made against submissions expected, per class, school and level.

A class is expected to submit ``SUBMISSIONS_PER_SUBJECT`` marks per subject of its level
in a term. Actual submissions come from the class-course cross-tab of the term, so a
mark counts only when its class, teacher and course are all known. Classes of every
period count towards the target (the class table carries no term).

The ``*_legacy`` variants reproduce an earlier report that joined class-course rows to
classes without summing them first, which repeats a class's target once per row; they
exist to reconcile figures already sent out.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import float_ratio, format_percent, format_thousands, ratio, ratio_or_zero, replace_non_finite
from coverlens.operators.aggregates import sum_or_zero
from coverlens.operators.ranking import rank_within_groups
from coverlens.plans.registration import school_registration_rows
from coverlens.plans.submissions import (
    class_dim, submissions_by_class, submissions_by_class_course, submissions_by_class_course_per_term, term_ids, term_marks,
)
from coverlens.sources.tables import dim, read_table

SCHOOL_KEYS = ("district", "sector", "cell", "village", "level", "school_code", "school_name", "ownership_type")
_COMPLETION_COLUMNS = (
    "class_group_id", "province", "district", "sector", "cell", "village", "level", "school_code", "school_name",
    "ownership_type", "stream", "grade", "subjects", *config.TYPE_COLUMNS, "submitted", "expected", "completion",
)


def subject_targets(spark: SparkSession) -> DataFrame:
    """The fixed table of subjects per level short name."""
    return spark.createDataFrame(list(config.SUBJECTS_PER_LEVEL), "short_name string, subjects bigint")


def level_subject_targets(spark: SparkSession, base: str) -> DataFrame:
    """Subjects and expected submissions per class for every level (null for an unlisted level)."""
    levels = dim(spark, base, "levels")
    targets = subject_targets(spark).withColumnRenamed("short_name", "__sn")
    t = levels.join(targets, F.col("short_name") == F.col("__sn"), "left")
    return t.select(
        F.col("id").alias("level_id"), "short_name", "title", "subjects",
        (F.col("subjects") * F.lit(config.SUBMISSIONS_PER_SUBJECT)).cast("bigint").alias("expected_per_class"),
    )


def _class_targets(spark: SparkSession, base: str) -> DataFrame:
    """``class_expectations`` and ``__counts``: whether the class is described well enough for its marks to count."""
    classes = class_dim(spark, base)
    targets = level_subject_targets(spark, base).select(
        F.col("level_id").alias("__lid"), F.col("title").alias("level"), "subjects", F.col("expected_per_class").alias("expected")
    )
    described = [F.col(c).isNotNull() for c in ("province", "district", "district_code", "school_name", "grade", "stream")]
    t = classes.join(targets, F.col("level_id") == F.col("__lid"), "left")
    return t.select(
        "class_group_id", "stream", F.col("grade_short").alias("grade"), "level", "subjects", "expected",
        "school_code", "school_name", "ownership_type", "village", "cell", "sector", "district", "province",
        reduce(and_, described).alias("__counts"),
    )


def class_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Every class with its level, school, place and the submissions expected from it in a term."""
    return _class_targets(spark, base).drop("__counts")


def _class_course_rows(spark: SparkSession, base: str, term: str, class_course: DataFrame | None) -> DataFrame:
    """The term's class-course cross-tab: given (e.g. read from the submissions job's output) or computed."""
    rows = class_course if class_course is not None else submissions_by_class_course(spark, base, term)
    return rows.select(
        F.col("class_group_id").alias("__cid"), *config.TYPE_COLUMNS, "submitted"
    )


def class_completion(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """Submissions against expected per class for one term, classes without submissions included.

    Marks are counted per class before they meet the class table, so a class's target is
    counted once. ``class_course``, the stored class-course cross-tab of the term, spares
    reading the marks.
    """
    if class_course is None:
        per_class = submissions_by_class(spark, base, term).withColumnRenamed("class_group_id", "__cid")
    else:
        per_class = _class_course_rows(spark, base, term, class_course).groupBy("__cid").agg(
            *[F.sum(c).alias(c) for c in (*config.TYPE_COLUMNS, "submitted")]
        )
    expectations = _class_targets(spark, base)
    t = expectations.join(per_class, F.col("class_group_id") == F.col("__cid"), "left")
    counts = [F.when(F.col("__counts"), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in (*config.TYPE_COLUMNS, "submitted")]
    t = t.select(*expectations.columns, *counts)
    return t.withColumn("completion", ratio("submitted", "expected")).select(*_COMPLETION_COLUMNS)


def class_completion_legacy(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """Class completion as the legacy report computed it: one row per class-course row.

    A class with k class-course rows appears k times, each with the class's full target;
    a class with none appears once with zeros. completion is IEEE division: NaN for 0/0,
    +Infinity over a zero target, null for an unknown target.
    """
    rows = _class_course_rows(spark, base, term, class_course)
    expectations = class_expectations(spark, base)
    t = expectations.join(rows, F.col("class_group_id") == F.col("__cid"), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*config.TYPE_COLUMNS, "submitted")]
    t = t.select(*expectations.columns, *counts)
    return t.withColumn("completion", float_ratio("submitted", "expected")).select(*_COMPLETION_COLUMNS)


def _formatted(df: DataFrame, completion) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("expected", "submitted")],
        format_thousands("expected").alias("expected"),
        format_thousands("submitted").alias("submitted"),
        format_percent(completion).alias("completion"),
    )


def _level_sums(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("district").isNotNull() & F.col("level").isNotNull())
    return kept.groupBy("district", "level").agg(
        sum_or_zero("expected").alias("expected"), sum_or_zero("submitted").alias("submitted")
    )


def level_report(completion_rows: DataFrame) -> DataFrame:
    """Formatted district and level completion from ``class_completion`` rows."""
    sums = _level_sums(completion_rows)
    return _formatted(sums, ratio_or_zero("submitted", "expected")).select(
        "district", "level", "expected", "submitted", "completion"
    )


def level_completion(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """Formatted expected, submitted and completion per district and level (0% for no target)."""
    return level_report(class_completion(spark, base, term, class_course))


def level_completion_legacy(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """District and level completion with the legacy inflated targets; 0/0 prints 'nan%'."""
    sums = _level_sums(class_completion_legacy(spark, base, term, class_course))
    comp = replace_non_finite(float_ratio("submitted", "expected"), 0.0, nan=False)
    return _formatted(sums, comp).select("district", "level", "expected", "submitted", "completion")


def _school_sums(rows: DataFrame) -> DataFrame:
    for k in SCHOOL_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*SCHOOL_KEYS).agg(
        sum_or_zero("expected").alias("expected"), sum_or_zero("submitted").alias("submitted")
    )


def school_sums(completion_rows: DataFrame) -> DataFrame:
    """Expected and submitted sums per school and level from ``class_completion`` rows."""
    return _school_sums(completion_rows)


def school_report(sums: DataFrame) -> DataFrame:
    """Formatted school and level completion from ``school_sums`` rows."""
    return _formatted(sums, ratio_or_zero("submitted", "expected"))


def national_school_summary(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """Raw expected and submitted sums per school and level, all districts, no ratio."""
    return _school_sums(class_completion(spark, base, term, class_course))


def school_completion(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """Formatted expected, submitted and completion per school and level (0% for no target)."""
    return school_report(national_school_summary(spark, base, term, class_course))


def school_completion_legacy(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, class_course: DataFrame | None = None
) -> DataFrame:
    """School and level completion with the legacy inflated targets (Infinity and NaN print 0%)."""
    sums = _school_sums(class_completion_legacy(spark, base, term, class_course))
    return _formatted(sums, replace_non_finite(float_ratio("submitted", "expected"), 0.0, nan=True))


def school_completion_change(
    spark: SparkSession,
    base: str,
    term_a: str = config.DEFAULT_TERM_PAIR[0],
    term_b: str = config.DEFAULT_TERM_PAIR[1],
) -> DataFrame:
    """Per school and level, completion in ``term_a`` next to ``term_b`` and the change.

    Finds schools whose submissions are falling from one term to the next. Rows, keys and
    ``expected`` are those of ``national_school_summary`` (targets do not depend on the
    term); each term's ``submitted`` is that report's figure for the term. Completion is
    null where nothing is expected, and so is the change. Both terms are counted in one
    pass over the marks: the class-course cross-tab keeps the term id, the term names come
    from the fixed-size period table, and the counts are summed to one row per class
    before they meet the class targets.
    """
    periods = dim(spark, base, "periods").select(F.col("id").alias("__tid"), F.col("name").alias("__term"))
    cc = submissions_by_class_course_per_term(spark, base, [term_a, term_b]).join(
        periods, F.col("academicTermId") == F.col("__tid")
    )
    per_class = cc.groupBy(F.col("class_group_id").alias("__cid")).agg(
        F.sum(F.when(F.col("__term") == term_a, F.col("submitted"))).alias("__a"),
        F.sum(F.when(F.col("__term") == term_b, F.col("submitted"))).alias("__b"),
    )
    rows = class_expectations(spark, base).join(per_class, F.col("class_group_id") == F.col("__cid"), "left")
    for k in SCHOOL_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    sums = rows.groupBy(*SCHOOL_KEYS).agg(
        sum_or_zero("expected").alias("expected"),
        sum_or_zero("__a").alias("term_a_submitted"),
        sum_or_zero("__b").alias("term_b_submitted"),
    )
    comp_a = ratio("term_a_submitted", "expected")
    comp_b = ratio("term_b_submitted", "expected")
    return sums.select(
        *SCHOOL_KEYS, "expected", "term_a_submitted", "term_b_submitted",
        comp_a.alias("term_a_completion"), comp_b.alias("term_b_completion"), (comp_b - comp_a).alias("change"),
    )


def classes_without_submissions(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Classes with no mark at all in the term, with their expected count."""
    active = read_table(spark, base, "marks").select("classGroupId", "academicTermId").join(
        term_ids(spark, base, [term]), F.col("academicTermId") == F.col("__term"), "left_semi"
    ).select("classGroupId").distinct()
    t = class_expectations(spark, base).join(active, F.col("class_group_id") == F.col("classGroupId"), "left_anti")
    return t.select("class_group_id", "school_code", "grade", "stream", "district", "expected")


def class_submission_quantiles_approx(
    spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of distinct marks per class for each level in a term (0 for none)."""
    per_class = term_marks(spark, base, [term], "classGroupId").groupBy("classGroupId").agg(F.count(F.lit(1)).alias("n"))
    classes = class_dim(spark, base).select("class_group_id", "level_id")
    levels = dim(spark, base, "levels").select(F.col("id").alias("__lid"), F.col("title").alias("level"))
    t = (
        classes.join(levels, F.col("level_id") == F.col("__lid"))
        .join(per_class, F.col("class_group_id") == F.col("classGroupId"), "left")
        .select("level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    out = t.groupBy("level").agg(F.count(F.lit(1)).alias("classes"), q.alias("q"))
    return out.select("level", "classes", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def completion_by_ownership(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Expected, submitted and completion per district and school ownership type."""
    t = national_school_summary(spark, base, term).groupBy("district", "ownership_type").agg(
        F.sum("expected").cast("bigint").alias("expected"), F.sum("submitted").cast("bigint").alias("submitted")
    )
    return t.withColumn("completion", ratio("submitted", "expected"))


def school_completion_rank(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Schools ranked within their district by completion, lowest first, with a percentile."""
    t = (
        national_school_summary(spark, base, term).where(F.col("expected") > 0)
        .groupBy("district", "school_code")
        .agg(F.sum("expected").cast("bigint").alias("expected"), F.sum("submitted").cast("bigint").alias("submitted"))
        .withColumn("completion", F.col("submitted") / F.col("expected"))
    )
    ranked = rank_within_groups(t, ["district"], [F.col("completion").asc(), F.col("school_code").asc()], name="rank")
    # A district's size is its highest rank; taken from the ranked rows, so the summary is not computed again.
    sizes = ranked.groupBy(F.col("district").alias("__d")).agg(F.max("rank").alias("__n"))
    out = ranked.join(sizes, F.col("district").eqNullSafe(F.col("__d")))
    pct = F.when(F.col("__n") == 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (F.col("__n") - 1))
    return out.select("district", "school_code", "expected", "submitted", "completion", "rank", pct.alias("percentile"))


def registration_completion_matrix(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Per school code, registration coverage and band next to submission completion.

    A code listed more than once takes its row with the lowest coverage (then book and row). expected and submitted are null when the code has no
    completion rows; completion is null when expected is null or 0.
    """
    reg = school_registration_rows(spark, base)
    first = reg.groupBy("school_code").agg(
        F.min(F.struct(F.col("coverage").isNull(), "coverage", "book", "row_num", "district", "band")).alias("__r")
    ).select("school_code", "__r.district", "__r.coverage", "__r.band")
    sums = national_school_summary(spark, base, term).groupBy(F.col("school_code").alias("__code")).agg(
        F.sum("expected").cast("bigint").alias("expected"), F.sum("submitted").cast("bigint").alias("submitted")
    )
    t = first.join(sums, F.col("school_code") == F.col("__code"), "left")
    return t.select("school_code", "district", "coverage", "band", "expected", "submitted",
                    ratio("submitted", "expected").alias("completion"))


def district_inspection_queue(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Rostered schools of each district in the order an inspector should visit them.

    Lowest registration coverage first (unknown coverage last), then lowest submission
    completion in ``term`` (schools with no completion figure after those with one), then
    the largest headcount, then code, book and row, so the order is total. Every roster
    line with a district and a school code is one entry; completion is the code's
    submitted over expected across all its levels, as in ``registration_completion_matrix``.
    ``queue_position`` starts at 1 in each district. The ranking splits a large district
    over several tasks; written with ``sources.files.partitioned_csv_sink`` by district,
    each inspector gets one file in queue order.
    """
    reg = school_registration_rows(spark, base).where(F.col("district").isNotNull() & F.col("school_code").isNotNull())
    sums = national_school_summary(spark, base, term).groupBy(F.col("school_code").alias("__code")).agg(
        F.sum("expected").cast("bigint").alias("expected"), F.sum("submitted").cast("bigint").alias("submitted")
    )
    t = reg.join(sums, F.col("school_code") == F.col("__code"), "left").select(
        "district", "sector", "school_code", "school_name", "headcount", "registered", "coverage", "band",
        "expected", "submitted", ratio("submitted", "expected").alias("completion"), "book", "row_num",
    )
    ranked = rank_within_groups(
        t, ["district"],
        [
            F.col("coverage").asc_nulls_last(), F.col("completion").asc_nulls_last(), F.col("headcount").desc_nulls_last(),
            F.col("school_code").asc(), F.col("book").asc(), F.col("row_num").asc(),
        ],
        name="queue_position",
    )
    return ranked.select(
        "district", "queue_position", "school_code", "school_name", "sector", "headcount", "registered", "coverage",
        "band", "expected", "submitted", "completion",
    )


def low_compliance_watchlist(
    spark: SparkSession,
    base: str,
    term: str = config.DEFAULT_TERM,
    max_coverage: float = 0.3,
    max_completion: float = 0.5,
) -> DataFrame:
    """Schools at or below both the coverage and the completion thresholds."""
    m = registration_completion_matrix(spark, base, term)
    return m.where(
        F.col("coverage").isNotNull() & (F.col("coverage") <= max_coverage)
        & F.col("completion").isNotNull() & (F.col("completion") <= max_completion)
    )
