"""Registration reports: who has an account, through which channel, against headcounts.

Accounts (``users``) are matched to schools by the account's own school. Staff of every
type count as registered staff; callers who want teachers only filter the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import (
    band,
    code_prefix,
    float_ratio,
    presence_flag,
    ratio,
    shortfall,
    strip_ws,
)
from coverlens.operators.aggregates import first_per_group, pivot_count
from coverlens.operators.ranking import rank_within_groups
from coverlens.plans.places import school_places
from coverlens.sources.tables import read_table
from coverlens.sources.workbooks import district_headcount_ingest, school_headcount_ingest


def users_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with channel flags in place of the password and PIN hashes.

    web/ussd are 1 when the password/PIN is present (an empty string counts). staff_type
    is trimmed and upper-cased. The secret columns are dropped in the first projection,
    so no later step or written table can carry them.
    """
    users = read_table(spark, base, "users")
    return users.select(
        "id",
        "staff_id",
        "school_id",
        F.upper(strip_ws("staff_type")).alias("staff_type"),
        presence_flag("password").alias("web"),
        presence_flag("ussd_pin").alias("ussd"),
        "created_at",
    )


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with flags, staff type as stored and secrets dropped."""
    return read_table(spark, base, "users").select(
        "id", "staff_id", "school_id", "staff_type",
        presence_flag("password").alias("web"), presence_flag("ussd_pin").alias("ussd"), "created_at",
    )


def channel_by_staff_type(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per stored staff type, split by whether a USSD PIN is set; empty cells are null."""
    return pivot_count(_accounts(spark, base), ["staff_type"], "ussd", [(0, "ussd_0"), (1, "ussd_1")])


def registered_staff(spark: SparkSession, base: str) -> DataFrame:
    """One account per person (lowest account id; accounts without a person form one group).

    Adds the code of the account's school and the place names of that school's village.
    """
    kept = first_per_group(
        _accounts(spark, base).select("staff_id", "id", "school_id", "staff_type", "web", "ussd"),
        ["staff_id"],
        ["id"],
    )
    schools = school_places(spark, base).select(
        F.col("school_id").alias("__sid"), "school_code", "village", "cell", "sector", "district", "province"
    )
    return kept.join(schools, F.col("school_id") == F.col("__sid"), "left").select(
        F.col("id").alias("user_id"), "staff_id", "school_id", "staff_type", "web", "ussd",
        "school_code", "village", "cell", "sector", "district", "province",
    )


def account_duplicates_by_staff(spark: SparkSession, base: str) -> DataFrame:
    """Persons with two or more accounts, their account ids and the one that is kept."""
    users = read_table(spark, base, "users").where(F.col("staff_id").isNotNull())
    grouped = users.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_list("id")).alias("user_ids"),
        F.min("id").alias("kept_user_id"),
    ).where(F.col("accounts") >= 2)
    staff = read_table(spark, base, "staff").select(F.col("id").alias("__sid"), "names")
    return grouped.join(staff, F.col("staff_id") == F.col("__sid"), "left").select(
        "staff_id", "names", "accounts", "user_ids", "kept_user_id"
    )


def district_registration(spark: SparkSession, base: str) -> DataFrame:
    """Registered staff against the district headcount, per province and district.

    headcount: the district workbook rows whose code is the code of a DISTRICT node with
    this district's name (summed when several). coverage is null when headcount is null
    or 0; shortfall may be negative. Districts without registered staff do not appear.
    """
    reg = (
        registered_staff(spark, base)
        .where(F.col("province").isNotNull() & F.col("district").isNotNull())
        .groupBy("province", "district")
        .agg(F.count(F.lit(1)).alias("registered"))
    )
    districts = read_table(spark, base, "locations").where(F.col("location_type") == "DISTRICT").select(
        F.col("name").alias("__name"), F.col("code").alias("__code")
    )
    heads = district_headcount_ingest(spark, base)
    per_name = (
        districts.join(heads, F.col("__code") == F.col("district_code"))
        .groupBy("__name")
        .agg(F.sum("headcount").alias("headcount"))
    )
    t = reg.join(per_name, F.col("district") == F.col("__name"), "left")
    return t.select(
        "province", "district", "registered", F.col("headcount").cast("bigint").alias("headcount"),
        ratio("registered", "headcount").alias("coverage"),
        shortfall("headcount", "registered").cast("bigint").alias("shortfall"),
    )


def school_channel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Registered staff, USSD users and web users per school code and its place names."""
    keys = ["school_code", "village", "cell", "sector", "district"]
    rs = registered_staff(spark, base)
    for k in keys:
        rs = rs.where(F.col(k).isNotNull())
    return rs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("ussd") == 1).alias("ussd"),
        F.count_if(F.col("web") == 1).alias("web"),
    )


def school_geography_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Most likely (sector, district) for each four-character school-code prefix.

    Learned from located schools: the pair in most rows wins, ties to the smallest sector
    then district. ``pairs`` > 1 marks an ambiguous prefix.
    """
    counts = school_channel_counts(spark, base).select(code_prefix("school_code", 4).alias("prefix"), "sector", "district")
    per_pair = counts.groupBy("prefix", "sector", "district").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("sector"), F.col("district"))).alias("best")
    return per_pair.groupBy("prefix").agg(
        best, F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("pairs")
    ).select("prefix", F.col("best.sector").alias("sector"), F.col("best.district").alias("district"), "rows", "pairs")


def _roster_matches(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows with the summed registered count and the smallest place of their matches."""
    roster = school_headcount_ingest(spark, base)
    counts = school_channel_counts(spark, base)
    per_code = counts.groupBy(strip_ws("school_code").alias("__code")).agg(
        F.sum("registered").alias("registered"),
        F.min(F.struct("village", "cell", "sector", "district")).alias("__place"),
    )
    return roster.join(per_code, F.col("school_code") == F.col("__code"), "left").select(
        "book", "row_num", "school_code", "school_name", "headcount",
        F.col("registered").cast("bigint").alias("registered"),
        F.col("__place.village").alias("m_village"), F.col("__place.cell").alias("m_cell"),
        F.col("__place.sector").alias("m_sector"), F.col("__place.district").alias("m_district"),
    )


def school_registration_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each rostered school's registered staff against its headcount, with band and place.

    A school without accounts counts 0 registered, and its shortfall is its headcount.
    Place comes from the matched accounts; without a match, sector and district are
    imputed from the school code's prefix and village and cell stay null. coverage is 0
    when headcount is unknown or both counts are 0, and null (no band) when accounts exist
    over a zero headcount.
    """
    m = _roster_matches(spark, base)
    geo = school_geography_by_prefix(spark, base).select(
        F.col("prefix").alias("__prefix"), F.col("sector").alias("g_sector"), F.col("district").alias("g_district")
    )
    t = m.join(geo, code_prefix("school_code", 4) == F.col("__prefix"), "left")
    matched = F.col("registered").isNotNull()
    registered = F.coalesce(F.col("registered"), F.lit(0)).cast("bigint")
    head = F.col("headcount")
    coverage = (
        F.when(head.isNull(), F.lit(0.0))
        .when((head == 0) & (registered == 0), F.lit(0.0))
        .when(head == 0, F.lit(None).cast("double"))
        .otherwise(registered.cast("double") / head.cast("double"))
    )
    t = t.select(
        F.when(matched, F.col("m_district")).otherwise(F.col("g_district")).alias("district"),
        F.when(matched, F.col("m_sector")).otherwise(F.col("g_sector")).alias("sector"),
        F.col("m_village").alias("village"),
        F.col("m_cell").alias("cell"),
        "school_code", "school_name", "headcount",
        registered.alias("registered"),
        shortfall(head, registered).cast("bigint").alias("shortfall"),
        coverage.alias("coverage"),
        "book", "row_num",
    ).withColumn("band", band("coverage"))
    return t


def school_registration(spark: SparkSession, base: str) -> DataFrame:
    """Each rostered school's registered staff against its headcount, worst first per district.

    Rows and values as in ``school_registration_rows``; ``position`` ranks rows within
    their district (null district is one group) by coverage (nulls last), then code,
    book and row, starting at 1.
    """
    t = school_registration_rows(spark, base)
    ranked = rank_within_groups(
        t, ["district"],
        [F.col("coverage").asc_nulls_last(), F.col("school_code").asc(), F.col("book").asc(), F.col("row_num").asc()],
    )
    return ranked.select(
        "district", "sector", "village", "cell", "school_code", "school_name", "headcount", "registered",
        "shortfall", "coverage", "band", "position", "book", "row_num",
    )


def school_registration_legacy(spark: SparkSession, base: str) -> DataFrame:
    """School registration with the legacy report's numbers, for reconciling reports already sent.

    Differences from ``school_registration``: registered stays null without a match and the
    shortfall is then 0; every (prefix, sector, district) seen among located schools is
    joined on the code prefix, so an ambiguous prefix repeats the row, and that sector and
    district replace the matched ones; coverage over a zero headcount is +Infinity (no
    band), and missing or NaN coverage becomes 0.
    """
    m = _roster_matches(spark, base)
    pairs = (
        school_channel_counts(spark, base)
        .select(code_prefix("school_code", 4).alias("__prefix"), F.col("sector").alias("g_sector"), F.col("district").alias("g_district"))
        .distinct()
    )
    t = m.join(pairs, code_prefix("school_code", 4) == F.col("__prefix"), "left")
    cov = float_ratio("registered", "headcount")
    cov = F.when(cov.isNull() | F.isnan(cov), F.lit(0.0)).otherwise(cov)
    return t.select(
        F.col("g_district").alias("district"),
        F.col("g_sector").alias("sector"),
        F.col("m_village").alias("village"),
        F.col("m_cell").alias("cell"),
        "school_code", "school_name", "headcount", "registered",
        F.coalesce(shortfall("headcount", "registered"), F.lit(0)).cast("bigint").alias("shortfall"),
        cov.alias("coverage"),
        band(cov).alias("band"),
        "book", "row_num",
    )


def registration_bands(spark: SparkSession, base: str) -> DataFrame:
    """Rostered schools per coverage band and district, all five bands for every district.

    A null district forms its own group; rows without a school code or band are in no band.
    """
    return registration_bands_from(school_registration_rows(spark, base))


def registration_bands_from(sr: DataFrame) -> DataFrame:
    """Band counts per district from school registration rows (see ``registration_bands``)."""
    aggs = [
        F.count_if((F.col("band") == label) & F.col("school_code").isNotNull()).alias(f"b{i}")
        for i, (_, _, label) in enumerate(config.COVERAGE_BANDS, start=1)
    ]
    per_district = sr.groupBy("district").agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(label).alias("band"), F.lit(i).alias("band_order"), F.col(f"b{i}").alias("schools"))
            for i, (_, _, label) in enumerate(config.COVERAGE_BANDS, start=1)
        ])
    ).alias("s")
    return per_district.select("district", stacked).select(
        "district", "s.band", F.col("s.band_order").cast("int").alias("band_order"),
        F.col("s.schools").cast("bigint").alias("schools"),
    )


def channel_adoption_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Registered staff per district by channel: web only, USSD only, both, neither."""
    rs = registered_staff(spark, base).where(F.col("district").isNotNull())
    w, u = F.col("web"), F.col("ussd")
    return rs.groupBy("district").agg(
        F.count_if((w == 1) & (u == 0)).alias("web_only"),
        F.count_if((w == 0) & (u == 1)).alias("ussd_only"),
        F.count_if((w == 1) & (u == 1)).alias("both"),
        F.count_if((w == 0) & (u == 0)).alias("neither"),
        F.count(F.lit(1)).alias("total"),
    )


def registration_growth_by_month(spark: SparkSession, base: str) -> DataFrame:
    """New accounts per month and district with the district's running total."""
    users = read_table(spark, base, "users").select("school_id", "created_at")
    schools = school_places(spark, base).select(F.col("school_id").alias("__sid"), "district")
    t = users.join(schools, F.col("school_id") == F.col("__sid"), "left")
    monthly = t.groupBy("district", F.trunc(F.col("created_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_accounts")
    )
    # One row per district and month: a window over this aggregated table is cheap.
    w = Window.partitionBy("district").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("new_accounts").over(w).cast("bigint"))


def unregistered_staff(spark: SparkSession, base: str) -> DataFrame:
    """Persons with an active posting and no account, with the school of their first posting."""
    posts = read_table(spark, base, "staff_registration").where(
        (F.col("status") == "ACTIVE") & F.col("staff_id").isNotNull()
    )
    users = read_table(spark, base, "users").where(F.col("staff_id").isNotNull()).select(F.col("staff_id").alias("__uid"))
    active = posts.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("active_postings"), F.min(F.struct("id", "school_id")).alias("__first")
    )
    lonely = active.join(users, F.col("staff_id") == F.col("__uid"), "left_anti")
    staff = read_table(spark, base, "staff").select(F.col("id").alias("__sid"), "names")
    return lonely.join(staff, F.col("staff_id") == F.col("__sid"), "left").select(
        "staff_id", "names", "active_postings", F.col("__first.school_id").alias("school_id")
    )


def schools_without_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Schools where no account exists, with their district and number of postings."""
    schools = school_places(spark, base).select("school_id", "school_code", "school_name", "district")
    users = read_table(spark, base, "users").where(F.col("school_id").isNotNull()).select(F.col("school_id").alias("__u"))
    lonely = schools.join(users, F.col("school_id") == F.col("__u"), "left_anti")
    posts = read_table(spark, base, "staff_registration").groupBy(F.col("school_id").alias("__p")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    return lonely.join(posts, F.col("school_id") == F.col("__p"), "left").select(
        "school_id", "school_code", "school_name", "district", F.coalesce("postings", F.lit(0)).alias("postings")
    )


def roster_unknown_schools(spark: SparkSession, base: str) -> DataFrame:
    """Roster lines whose school code matches no school code (both trimmed)."""
    roster = school_headcount_ingest(spark, base)
    codes = read_table(spark, base, "entity").where(F.col("code").isNotNull()).select(strip_ws("code").alias("__code"))
    return roster.join(codes, F.col("school_code") == F.col("__code"), "left_anti").select(
        "book", "row_num", "school_code", "school_name", "headcount"
    )


def school_staff_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Roster headcount, active postings and accounts side by side for every school."""
    schools = read_table(spark, base, "entity").select(F.col("id").alias("school_id"), F.col("code").alias("school_code"))
    posts = (
        read_table(spark, base, "staff_registration").where(F.col("status") == "ACTIVE")
        .groupBy(F.col("school_id").alias("__p")).agg(F.count(F.lit(1)).alias("postings"))
    )
    accounts = read_table(spark, base, "users").groupBy(F.col("school_id").alias("__a")).agg(
        F.count(F.lit(1)).alias("accounts")
    )
    heads = school_headcount_ingest(spark, base).groupBy(F.col("school_code").alias("__h")).agg(
        F.max("headcount").alias("headcount")
    )
    t = (
        schools.join(posts, F.col("school_id") == F.col("__p"), "left")
        .join(accounts, F.col("school_id") == F.col("__a"), "left")
        .join(heads, strip_ws("school_code") == F.col("__h"), "left")
    )
    postings = F.coalesce("postings", F.lit(0)).cast("bigint")
    return t.select(
        "school_id", "school_code", "headcount", postings.alias("postings"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        (F.col("headcount") - postings).alias("gap"),
    )


def staff_multi_school_postings(spark: SparkSession, base: str) -> DataFrame:
    """Persons posted to two or more distinct schools, with the schools."""
    posts = read_table(spark, base, "staff_registration").where(
        F.col("staff_id").isNotNull() & F.col("school_id").isNotNull()
    ).select("staff_id", "school_id").distinct()
    grouped = posts.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("schools"), F.array_sort(F.collect_list("school_id")).alias("school_ids")
    ).where(F.col("schools") >= 2)
    staff = read_table(spark, base, "staff").select(F.col("id").alias("__sid"), "names")
    return grouped.join(staff, F.col("staff_id") == F.col("__sid"), "left").select(
        "staff_id", "names", "schools", "school_ids"
    )


def account_school_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Accounts at a school where their holder has no active posting, though they have one elsewhere.

    ``posted_school_ids`` lists the schools of the person's active postings.
    """
    active = read_table(spark, base, "staff_registration").where("status = 'ACTIVE' and staff_id is not null")
    posted = active.groupBy(F.col("staff_id").alias("__staff")).agg(F.array_sort(F.collect_set("school_id")).alias("posted_school_ids"))
    districts = school_places(spark, base).select(F.col("school_id").alias("__sid"), "district")
    accounts = read_table(spark, base, "users").select(F.col("id").alias("user_id"), "staff_id", "school_id")
    elsewhere = accounts.join(posted, F.col("staff_id") == F.col("__staff")).where(
        F.col("school_id").isNotNull() & ~F.array_contains("posted_school_ids", F.col("school_id"))
    )
    return elsewhere.join(districts, F.col("school_id") == F.col("__sid"), "left").select(
        "user_id", "staff_id", "school_id", "district", "posted_school_ids"
    )


def district_coverage_history(spark: SparkSession, base: str) -> DataFrame:
    """Registration coverage per district and report date, with the change since the district's last report.

    Spellings of places were corrected over time, so names are compared trimmed and in lower
    case. Days without a report have no row.
    """
    place = [F.lower(F.trim(F.col(c))).alias(c) for c in ("province", "district")]
    lines = read_table(spark, base, "registration_snapshots").groupBy("run_date", *place).agg(
        F.sum("registered").alias("registered"), F.sum("headcount").alias("headcount")
    ).withColumn("coverage", ratio("registered", "headcount"))
    earlier = Window.partitionBy("province", "district").orderBy("run_date")
    return lines.select(
        "run_date", "province", "district", "registered", "headcount", "coverage",
        F.lag("run_date").over(earlier).alias("previous_date"),
        (F.col("registered") - F.lag("registered").over(earlier)).alias("new_registered"),
        (F.col("coverage") - F.lag("coverage").over(earlier)).alias("coverage_change"),
    )
