"""One line per district with everything a national meeting compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import normalise_key, ratio
from coverlens.plans.completion import class_completion
from coverlens.plans.places import location_dim
from coverlens.plans.registration import registered_staff, school_registration_rows
from coverlens.sources.tables import read_table
from coverlens.sources.workbooks import district_headcount_ingest, inspector_contacts_ingest

WEAKEST_BAND = config.COVERAGE_BANDS[0][2]


def district_scorecard(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Registration, weak schools, silent classes, completion and inspectors of every district.

    Districts are those of the place tree, so one without any activity appears with zeros.
    ``silent_classes`` have no submission in the term. ``coverage`` is null without a headcount,
    ``completion`` if nothing is expected.
    """
    one = F.count(F.lit(1))
    codes = read_table(spark, base, "locations").where("location_type = 'DISTRICT'").select(
        F.col("name").alias("district"), F.col("code").alias("district_code")
    ).distinct()
    parts = [
        registered_staff(spark, base).groupBy("district").agg(one.alias("registered")),
        codes.join(district_headcount_ingest(spark, base), "district_code").groupBy("district").agg(F.sum("headcount").alias("headcount")),
        school_registration_rows(spark, base).groupBy("district").agg(
            one.alias("schools"), F.count_if(F.col("band") == WEAKEST_BAND).alias("schools_below_10")
        ),
        class_completion(spark, base, term).groupBy("district").agg(
            one.alias("classes"), F.count_if(F.col("submitted") == 0).alias("silent_classes"),
            F.sum("expected").alias("expected"), F.sum("submitted").alias("submitted"),
        ),
    ]
    card = location_dim(spark, base).where(F.col("district").isNotNull()).select("district").distinct()
    for part in parts:
        card = card.join(part, "district", "left")
    contacts = inspector_contacts_ingest(spark, base).groupBy("district_key").agg(one.alias("inspectors"))
    card = card.join(contacts, normalise_key("district") == F.col("district_key"), "left").fillna(
        0, ["registered", "schools", "schools_below_10", "classes", "silent_classes", "expected", "submitted", "inspectors"]
    )
    return card.select(
        "district", "registered", "headcount", ratio("registered", "headcount").alias("coverage"), "schools", "schools_below_10",
        "classes", "silent_classes", "expected", "submitted", ratio("submitted", "expected").alias("completion"), "inspectors",
    )
