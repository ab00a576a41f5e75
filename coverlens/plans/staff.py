"""Staff identity: records that probably describe the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.columns import normalise_person_name
from coverlens.operators.graph import connected_components
from coverlens.sources.tables import read_table


def staff_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Groups of staff records with equal normalised names linked through shared schools.

    Two staff ids link when their names are equal after Unicode NFC, trimming, collapsing
    inner white space and lower-casing, and both are posted to the same school. Rather
    than emitting every pair of a (name, school) group, each member links to the group's
    smallest id (a star), which yields the same components with one edge per member.
    Clusters are the connected components; only clusters of two or more are listed, with
    the smallest staff id as ``cluster_id``.
    """
    staff = read_table(spark, base, "staff").where(F.col("names").isNotNull()).select(
        F.col("id").alias("staff_id"), normalise_person_name("names").alias("name_key")
    )
    posts = read_table(spark, base, "staff_registration").where(
        F.col("staff_id").isNotNull() & F.col("school_id").isNotNull()
    ).select("staff_id", "school_id").distinct()
    members = posts.join(staff, "staff_id")
    hubs = members.groupBy("name_key", "school_id").agg(
        F.min("staff_id").alias("hub"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    edges = members.join(hubs, ["name_key", "school_id"]).select(F.col("staff_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("node").alias("staff_id"), F.col("component").alias("cluster_id"), "size"
    )
