"""Score sheets that deserve a look: spread unlike others of their course and term, or copied from another class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.operators.ranking import rank_within_groups
from coverlens.sources.tables import read_table


def _largest_gap(scores: Column, quantiles: Column, steps: int) -> Column:
    """The largest difference between a sheet's share of scores up to a value and that of the course.

    Both shares change only at a score or a quantile, so these are put in one order and counted in a
    single pass; before each new value, the shares up to the one before are compared.
    """
    point = lambda given: lambda v: F.struct(v.alias("value"), F.lit(given).alias("given"), F.lit(1 - given).alias("quantile"))
    points = F.sort_array(F.concat(F.transform(scores, point(1)), F.transform(quantiles, point(0))))
    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).alias("given"), F.lit(0).alias("quantile"), F.lit(0.0).alias("gap"))

    def counted(so_far: Column, p: Column) -> Column:
        gap = F.abs(so_far["given"] / F.size(scores) - so_far["quantile"] / steps)
        return F.struct(
            p["value"].alias("value"), (so_far["given"] + p["given"]).alias("given"), (so_far["quantile"] + p["quantile"]).alias("quantile"),
            F.when(p["value"] == so_far["value"], so_far["gap"]).otherwise(F.greatest(so_far["gap"], gap)).alias("gap"),
        )

    return F.aggregate(points, start, counted, lambda end: end["gap"])


def unusual_score_sheets(spark: SparkSession, base: str, steps: int = 100) -> DataFrame:
    """Score sheets ranked by how far their scores lie from those of the same course and term.

    ``distance`` is the largest difference between the two cumulative distributions; ``weight``
    grows with the number of scores, so that small classes do not lead by chance. Each course and
    term is described by ``steps`` quantiles, taken from a summary that tasks build in parts, so shares are
    off by half a step and 0.001 at most. Absent pupils (null) have no score.
    """
    given = F.sort_array(F.array_compact("scores")).alias("given")
    sheets = read_table(spark, base, "score_sheets").select("id", "class_group_id", "course_id", "term_id", given).where(F.size("given") > 0)
    each = sheets.select("course_id", "term_id", F.explode("given").alias("score"))
    middles = [(i + 0.5) / steps for i in range(steps)]
    courses = each.groupBy("course_id", "term_id").agg(F.percentile_approx("score", middles, 1000).alias("quantiles"))
    rows = sheets.join(courses, ["course_id", "term_id"]).select(
        "id", "class_group_id", "course_id", "term_id", F.size("given").cast("long").alias("scores"),
        _largest_gap(F.col("given"), F.col("quantiles"), steps).alias("distance"),
    )
    weighted = rows.withColumn("weight", F.col("distance") * F.sqrt("scores"))
    ranked = rank_within_groups(weighted, [], [F.desc("weight"), F.asc("id")])
    return ranked.withColumn("position", F.col("position").cast("long"))


def copied_score_sheets(spark: SparkSession, base: str, least: float = 0.7, entries: int = 10) -> DataFrame:
    """Pairs of sheets of different classes, in the same course and term, whose scores agree pupil by pupil.

    ``similarity`` is the share of the longer sheet's entries at which both have the same score;
    pairs from ``least`` on are listed, of sheets with ``entries`` entries or more. Only sheets with
    the same scores in a run of entries at the same place are compared. With at most three entries
    in ten differing, lists of more than 20 entries must share a run of three, and shorter ones
    a run of two, so for ``least`` of 0.7 or more no pair is missed.
    """
    sheets = read_table(spark, base, "score_sheets").where(F.size("scores") >= entries).select("id", "class_group_id", "course_id", "term_id", "scores")

    def runs(length: int) -> Column:
        at = F.sequence(F.lit(0), F.size("scores") - length)
        found = F.transform(at, lambda i: F.struct(F.lit(length).alias("length"), i.alias("at"), F.slice("scores", i + 1, F.lit(length)).alias("run")))
        return F.filter(found, lambda r: F.forall(r["run"], lambda s: s.isNotNull()))

    short = F.when(F.size("scores") <= 20, runs(2)).otherwise(F.array().cast("array<struct<length:int,at:int,run:array<double>>>"))
    keys = ["course_id", "term_id", "length", "at", "run"]
    marked = sheets.select("id", "class_group_id", "course_id", "term_id", F.inline(F.concat(runs(3), short)))
    other = marked.select(*keys, F.col("id").alias("sheet_b"), F.col("class_group_id").alias("class_b"))
    met = marked.join(other, keys).where("id < sheet_b and class_group_id <> class_b").select(F.col("id").alias("sheet_a"), "sheet_b").distinct()
    a = sheets.select(F.col("id").alias("sheet_a"), "course_id", "term_id", F.col("scores").alias("a"))
    b = sheets.select(F.col("id").alias("sheet_b"), F.col("scores").alias("b"))
    same = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda equal: equal)).cast("long")
    compared = met.join(a, "sheet_a").join(b, "sheet_b").withColumn("agreeing", same)
    similarity = F.col("agreeing") / F.greatest(F.size("a"), F.size("b"))
    return compared.select("sheet_a", "sheet_b", "course_id", "term_id", "agreeing", similarity.alias("similarity")).where(F.col("similarity") >= least)
