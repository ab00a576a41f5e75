"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Every source gets a share of all words by its weight, at most a few times what it holds.
A document of a source that is to be repeated r times is taken floor(r) times for certain.
The rest of the source's target is filled by a sample: documents are ranked by their random
odds divided by their inclusion odds, and taken in this order until the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Ranks are whole numbers of RANK_BITS bits; each histogram narrows them by STEP_BITS.
RANK_BITS, STEP_BITS, STEPS = 52, 12, 2


def word_count(text: str = "text") -> Column:
    """Words of a text, separated by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def random_number(*cols: str, seed: int = 42) -> Column:
    """A number strictly between 0 and 1 fixed by the columns and the seed, so that reruns agree."""
    bits = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 32))
    return (bits + 0.5) / float(1 << 32)


def _pareto_rank(random: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds, mapped to whole numbers in the same order; null without a chance."""
    ratio = (random / (1 - random)) / (F.nullif(chance, F.lit(0.0)) / (1 - chance))
    return F.floor(ratio / (1 + ratio) * float(1 << RANK_BITS)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole copies ``whole`` and remaining ``chance``.

    Sources are ordered by code point, null last, and take ``weights`` in turn. A source whose
    share exceeds ``max_repeats`` times its size stops there and the others share the excess.
    With sources sorted by limit per weight, those that stop come first, so one pass of running
    sums finds the common level; these windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = per_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "open", F.col("level") * F.col("weight") < F.col("limit")
    ).withColumn("place", F.row_number().over(by_level))
    common = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(everything)["level"]
    target = F.coalesce(F.least(F.col("limit"), common * F.col("weight")), F.col("limit"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return levels.withColumn("target", target).select(
        "source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")
    )


def source_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the highest Pareto rank that is still taken, ``cutoff`` (-1: none).

    Histograms of words over ever finer ranges of the rank narrow down where a source's sample
    reaches its size; only the documents within the last range are put in order. No task sees
    all documents of a source.
    """
    partly = targets.where("chance > 0").select(
        F.col("source").alias("s"), "chance", F.lit(0).cast("long").alias("range"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"),
    )
    ranked = sizes.join(partly, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", _pareto_rank(F.col("random"), F.col("chance")).alias("rank")
    )
    open_range = partly.drop("chance")
    shift = RANK_BITS
    for _ in range(STEPS):
        inside = ranked.join(open_range, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("rank", shift) == F.col("range")))
        shift -= STEP_BITS
        bins = inside.groupBy("s", "wanted", F.shiftright("rank", shift).alias("bin")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("s").orderBy("bin"))
        open_range = (
            bins.withColumn("running", running).where("running >= wanted").groupBy("s")
            .agg(F.min(F.struct("bin", "wanted", "running", "words")).alias("b"))
            .select("s", F.col("b.bin").alias("range"), (F.col("b.wanted") - F.col("b.running") + F.col("b.words")).alias("wanted"))
        )
        open_range = cut_lineage(open_range)
    inside = ranked.join(open_range, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("rank", shift) == F.col("range")))
    running = F.sum("size").over(Window.partitionBy("s").orderBy("rank"))
    # The document at the edge is taken if that brings the source nearer to its target.
    last = inside.withColumn("running", running).where("running - size / 2 <= wanted").groupBy("s").agg(F.max("rank").alias("rank"))
    start = F.shiftleft(F.col("range"), shift) - 1
    edges = open_range.join(last.withColumnRenamed("s", "t"), F.col("s").eqNullSafe(F.col("t")), "left").select(
        "s", F.coalesce("rank", start).alias("edge")
    )
    return targets.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").select(
        *targets.columns, F.coalesce("edge", F.lit(-1)).alias("cutoff")
    )


def copies_taken(random: Column, plan: str) -> Column:
    """How often a document is taken, given its source's row of the mix in the struct ``plan``."""
    chance = F.col(f"{plan}.chance")
    sampled = (chance > 0) & (_pareto_rank(random, chance) <= F.col(f"{plan}.cutoff"))
    return F.col(f"{plan}.whole") + F.coalesce(sampled, F.lit(False)).cast("long")


def mix_plan(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mix per source, from rows of ``source``, ``size`` and ``random`` (see ``random_number``).

    ``sizes`` is read several times; pass rows that are stored. A source of no words gets a
    target of 0. An empty table gives an empty plan.
    """
    return cut_lineage(source_cutoffs(sizes, cut_lineage(source_targets(sizes, weights, max_repeats))))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42) -> DataFrame:
    """``key``, ``source``, ``size`` in words and ``random`` of every document, stored."""
    return cut_lineage(docs.select(
        F.col(key).alias(key), F.col(source).alias("source"), word_count(text).alias("size"), random_number(key, text, seed=seed).alias("random")
    ))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42,
                  weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns they came with.

    Texts are not shuffled unless there are too many sources to broadcast. Null sources form a
    source of their own; null and empty texts have no words and are repeated like their source.
    """
    plan = mix_plan(measured(docs, key, text, source, seed), weights, max_repeats).select(F.struct("*").alias("__mix"))
    mixed = docs.join(plan, F.col(source).eqNullSafe(F.col("__mix.source")))
    copies = copies_taken(random_number(key, text, seed=seed), "__mix").cast("int")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
