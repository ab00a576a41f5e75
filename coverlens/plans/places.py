"""Place tree reports: the flattened village dimension, tree checks, ancestry and subtree counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import code_prefix, strip_ws
from coverlens.operators.hierarchy import flatten_hierarchy, follow_parents
from coverlens.sources.tables import read_table

_LEAF_UP = tuple(reversed(config.PLACE_LEVELS))


def location_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per village with id, name and code of its cell, sector, district and province.

    Types are matched exactly ('VILLAGE', 'CELL', ...). A parent that is missing or of the
    wrong level nulls that level and all above; names and codes are kept as stored.
    """
    return flatten_hierarchy(read_table(spark, base, "locations"), _LEAF_UP)


def school_places(spark: SparkSession, base: str) -> DataFrame:
    """Every school with its code, name, ownership and the place names of its village.

    Place columns are null when the school's location is not a village of ``location_dim``.
    The village dimension derives from the fixed-size place tree, so it is broadcast.
    """
    places = location_dim(spark, base).select(
        "village_id", "village", "cell", "sector", "sector_code", "district", "district_code", "province"
    )
    schools = read_table(spark, base, "entity").select(
        F.col("id").alias("school_id"),
        F.col("code").alias("school_code"),
        F.col("full_name").alias("school_name"),
        "location_id",
        "ownership_type",
    )
    return schools.join(places, F.col("location_id") == F.col("village_id"), "left").drop("village_id")


def location_tree_check(spark: SparkSession, base: str) -> DataFrame:
    """Nodes that break the five-level structure, one row per node and problem.

    Problems: unknown_type (type not one of the five, exact case; no other check),
    no_parent, province_with_parent, missing_parent and wrong_parent_level (which any existing
    parent of a province is, too).
    """
    nodes = read_table(spark, base, "locations").select("id", "location_type", "parent_id")
    parents = nodes.select(F.col("id").alias("p_id"), F.col("location_type").alias("p_type"))
    above = F.create_map(
        *[x for child, parent in zip(config.PLACE_LEVELS[1:], config.PLACE_LEVELS[:-1]) for x in (F.lit(child), F.lit(parent))]
    )
    t = nodes.join(parents, F.col("parent_id") == F.col("p_id"), "left")
    known = F.col("location_type").isin(*config.PLACE_LEVELS)
    is_province = F.col("location_type") == "PROVINCE"
    problems = F.array(
        F.when(~known, F.lit("unknown_type")),
        F.when(known & ~is_province & F.col("parent_id").isNull(), F.lit("no_parent")),
        F.when(known & is_province & F.col("parent_id").isNotNull(), F.lit("province_with_parent")),
        F.when(known & F.col("parent_id").isNotNull() & F.col("p_id").isNull(), F.lit("missing_parent")),
        F.when(
            known & F.col("p_id").isNotNull()
            & ~F.coalesce(F.col("p_type") == F.try_element_at(above, F.col("location_type")), F.lit(False)),
            F.lit("wrong_parent_level"),
        ),
    )
    return (
        t.select("id", "location_type", "parent_id", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def location_ancestry_iterative(spark: SparkSession, base: str) -> DataFrame:
    """Every node's chain of ancestors to any depth, stopping at gaps and loops (types ignored)."""
    return follow_parents(read_table(spark, base, "locations").select("id", "parent_id"))


def location_subtree_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every node, the schools and classes anywhere beneath it (at any depth).

    Classes are first counted per school (a partial aggregation over the class table),
    then each school is attributed to its node and every ancestor of that node.
    """
    nodes = read_table(spark, base, "locations").select("id", "location_type")
    ancestry = location_ancestry_iterative(spark, base)
    covers = (
        ancestry.select(F.col("id").alias("node"), F.explode(F.concat(F.array("id"), "ancestors")).alias("covered"))
    )
    classes = (
        read_table(spark, base, "class_group")
        .where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(F.count(F.lit(1)).alias("n_classes"))
    )
    schools = read_table(spark, base, "entity").select(F.col("id").alias("school_id"), "location_id")
    per_school = schools.join(classes, "school_id", "left").select(
        "location_id", F.coalesce("n_classes", F.lit(0)).alias("n_classes")
    )
    per_node = per_school.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("schools"), F.sum("n_classes").alias("classes")
    )
    rolled = (
        per_node.join(covers, F.col("location_id") == F.col("node"))
        .groupBy("covered")
        .agg(F.sum("schools").alias("schools"), F.sum("classes").alias("classes"))
    )
    return nodes.join(rolled, nodes["id"] == rolled["covered"], "left").select(
        "id",
        "location_type",
        F.coalesce("schools", F.lit(0)).cast("bigint").alias("schools"),
        F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
    )


def unlocated_schools(spark: SparkSession, base: str) -> DataFrame:
    """Schools whose location is not a fully placed village, with the reason.

    Reasons: no_location, unknown_location, not_village (type not exactly 'VILLAGE') and
    broken_chain (a village whose province cannot be reached).
    """
    nodes = (
        read_table(spark, base, "locations").select(F.col("id").alias("node_id"), F.col("location_type").alias("node_type"))
    )
    dim = location_dim(spark, base).select("village_id", "province")
    schools = read_table(spark, base, "entity").select(F.col("id").alias("school_id"), F.col("code").alias("school_code"), "location_id")
    t = schools.join(nodes, F.col("location_id") == F.col("node_id"), "left").join(
        dim, F.col("location_id") == F.col("village_id"), "left"
    )
    reason = (
        F.when(F.col("location_id").isNull(), F.lit("no_location"))
        .when(F.col("node_id").isNull(), F.lit("unknown_location"))
        .when(F.col("node_type") != "VILLAGE", F.lit("not_village"))
        .when(F.col("province").isNull(), F.lit("broken_chain"))
    )
    return t.select("school_id", "school_code", "location_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def school_place_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Schools whose code's first four characters differ from the sector code of their village."""
    dim = location_dim(spark, base).select("village_id", "sector_code", "sector", "district")
    schools = read_table(spark, base, "entity").where(F.col("code").isNotNull())
    t = schools.join(dim, F.col("location_id") == F.col("village_id")).where(F.col("sector_code").isNotNull())
    t = t.select(
        F.col("id").alias("school_id"),
        F.col("code").alias("school_code"),
        code_prefix(strip_ws("code"), 4).alias("code_prefix"),
        "sector_code",
        "sector",
        "district",
    )
    return t.where(F.col("code_prefix") != F.col("sector_code"))


def school_place_repair(spark: SparkSession, base: str) -> DataFrame:
    """Every school with a sector, district and province, from its location or else from its code.

    The location's first SECTOR on the way up wins (``source`` is ``location``), at any depth, so a
    school filed under a cell or a misplaced village is found too. Otherwise the sector whose code
    begins the school code is taken (``code``; lowest id of several). Case of types is ignored.
    A district or province of the wrong type stays null.
    """
    nodes = read_table(spark, base, "locations").withColumn("type", F.upper("location_type"))
    sectors = nodes.where(F.col("type") == "SECTOR")
    district, province = nodes.alias("d"), nodes.alias("p")
    is_district = (F.col("s.parent_id") == F.col("d.id")) & (F.col("d.type") == "DISTRICT")
    is_province = (F.col("d.parent_id") == F.col("p.id")) & (F.col("p.type") == "PROVINCE") & F.col("d.name").isNotNull()
    placed = sectors.alias("s").join(district, is_district, "left").join(province, is_province, "left").select(
        F.col("s.id").alias("sector_id"), F.col("s.name").alias("sector"), F.col("d.name").alias("district"), F.col("p.name").alias("province")
    )
    way_up = location_ancestry_iterative(spark, base).select(
        F.col("id").alias("node_id"), F.posexplode(F.concat(F.array("id"), "ancestors")).alias("steps", "__above")
    )
    by_node = way_up.join(sectors.select(F.col("id").alias("__above")), "__above").groupBy("node_id").agg(
        F.min_by("__above", "steps").alias("__near")
    )
    by_code = sectors.where(F.col("code").isNotNull()).groupBy(F.col("code").alias("__code")).agg(F.min("id").alias("__named"))
    schools = read_table(spark, base, "entity").select(
        F.col("id").alias("school_id"), F.col("code").alias("school_code"), "location_id", code_prefix(strip_ws("code"), 4).alias("__prefix")
    )
    found = schools.join(by_node, F.col("location_id") == F.col("node_id"), "left").join(by_code, F.col("__prefix") == F.col("__code"), "left")
    source = F.when(F.col("__near").isNotNull(), F.lit("location")).when(F.col("__named").isNotNull(), F.lit("code"))
    return found.join(placed, F.coalesce("__near", "__named") == F.col("sector_id"), "left").select(
        "school_id", "school_code", "sector_id", "sector", "district", "province", source.alias("source")
    )
