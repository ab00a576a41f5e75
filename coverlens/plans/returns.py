"""Headcount returns typed by hand, matched with the schools they mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.columns import normalise_person_name, strip_ws
from coverlens.sources.tables import read_table


def shortened(text: Column, letters: int) -> Column:
    """All texts left when up to ``letters`` letters are taken out.

    Two texts that differ in at most so many inserted, deleted or replaced letters have one in common.
    """
    kept = F.array(text)
    for _ in range(letters):
        without = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))
        kept = F.array_distinct(F.concat(kept, F.flatten(F.transform(kept, without))))
    return kept


def headcount_returns_matching(spark: SparkSession, base: str, code_typos: int = 2, name_typos: int = 3) -> DataFrame:
    """The school behind each headcount return, although its code or name was mistyped.

    A school is a candidate if its code differs in at most ``code_typos`` and its name in at most
    ``name_typos`` letters; the one with the smallest sum is the match, unless several share it.
    Returns and schools meet only if their codes have a shortened form in common, which all
    candidates do, so not every return is compared with every school.
    """
    code, name = strip_ws("code"), normalise_person_name("name")
    returns = read_table(spark, base, "headcount_returns").select("id", F.col("school_code").alias("code"), F.col("school_name").alias("name"))
    schools = read_table(spark, base, "entity").select(F.col("id").alias("school_id"), "code", F.col("full_name").alias("name"))
    typed, known = (t.dropna(subset=["code", "name"]).withColumns({"code": code, "name": name}).withColumn("form", F.explode(shortened(F.col("code"), code_typos))) for t in (returns, schools))
    met = typed.join(known.select("form", "school_id", F.col("code").alias("c"), F.col("name").alias("n")), "form")
    apart = met.select("id", "school_id", F.levenshtein("code", "c", code_typos).alias("code_apart"), F.levenshtein("name", "n", name_typos).alias("name_apart"))
    candidates = apart.where("code_apart >= 0 and name_apart >= 0").select("id", "school_id", (F.col("code_apart") + F.col("name_apart")).alias("distance")).distinct()
    nearest = candidates.groupBy("id", "distance").agg(F.count(F.lit(1)).alias("schools"), F.min("school_id").alias("school_id"))
    nearest = nearest.groupBy("id").agg(F.min(F.struct("distance", "schools", "school_id")).alias("best")).select("id", "best.*")
    outcome = F.when(F.col("schools").isNull(), "unmatched").when(F.col("schools") > 1, "ambiguous").otherwise("matched")
    return returns.select("id").join(nearest, "id", "left").select(
        "id", outcome.alias("outcome"), F.when(F.col("schools") == 1, F.col("school_id")).alias("school_id"), F.col("distance").cast("int").alias("distance")
    )
