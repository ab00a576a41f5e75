"""Learned estimates with Spark ML: blank roster headcounts and schools at risk of low completion.

Features are aggregated per school with Spark and the models are fitted with
``pyspark.ml`` (JVM-side, distributed), so both scale with the number of schools.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.columns import strip_ws
from coverlens.operators.lineage import cut_lineage
from coverlens.plans.completion import school_completion_change
from coverlens.plans.registration import registered_staff
from coverlens.sources.tables import read_table
from coverlens.sources.workbooks import school_headcount_ingest

HEADCOUNT_FEATURES = ("postings", "active_postings", "active_teachers", "accounts", "classes")


def school_staff_features(spark: SparkSession, base: str) -> DataFrame:
    """Per trimmed school code: postings, active postings, active teacher postings, accounts and classes."""
    schools = read_table(spark, base, "entity").where(F.col("code").isNotNull()).select(
        F.col("id").alias("school_id"), strip_ws("code").alias("code")
    )
    posts = read_table(spark, base, "staff_registration").groupBy("school_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_postings"),
        F.count_if((F.col("status") == "ACTIVE") & (F.col("position") == "TEACHER")).alias("active_teachers"),
    )
    accounts = read_table(spark, base, "users").groupBy("school_id").agg(F.count(F.lit(1)).alias("accounts"))
    classes = read_table(spark, base, "class_group").groupBy("school_id").agg(F.count(F.lit(1)).alias("classes"))
    t = schools.join(posts, "school_id", "left").join(accounts, "school_id", "left").join(classes, "school_id", "left")
    return t.groupBy("code").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in HEADCOUNT_FEATURES])


def headcount_imputation_model(spark: SparkSession, base: str) -> DataFrame:
    """Predict every located roster row's headcount from the school's postings, accounts and classes.

    Rows: roster lines whose code is a school code. The model is a ridge linear regression
    fitted on rows with a known headcount whose row number is not a multiple of 5 (rows
    that are multiples of 5 are held out to judge it); predictions are clipped at 0.
    """
    roster = school_headcount_ingest(spark, base)
    feats = school_staff_features(spark, base)
    rows = roster.join(feats, roster["school_code"] == feats["code"]).drop("code")
    train = rows.where(F.col("headcount").isNotNull() & (F.col("row_num") % 5 != 0)).withColumn(
        "label", F.col("headcount").cast("double")
    )
    assembler = VectorAssembler(inputCols=list(HEADCOUNT_FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.1, elasticNetParam=0.0)]).fit(train)
    scored = model.transform(rows)
    return scored.select(
        "book", "row_num", "school_code", "headcount", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted")
    )


def school_completion_risk_model(spark: SparkSession, base: str, this_term: str = "Term 1/2022/23",
                                 next_term: str = "Term 2/2022/23") -> DataFrame:
    """Probability that a school's completion falls below one half next term.

    Schools with a target in both terms. Features come from this term (completion,
    submitted, expected) and from accounts (registered staff, web and USSD users). A
    logistic regression is fitted on schools whose code does not end in 0; those ending
    in 0 are held out. ``label`` is the observed next-term outcome.
    """
    terms = school_completion_change(spark, base, this_term, next_term).groupBy("school_code").agg(
        F.sum("expected").cast("double").alias("exp1"), F.sum("term_a_submitted").cast("double").alias("sub1"), F.sum("term_b_submitted").alias("sub2"),
    ).where("exp1 > 0")
    terms = terms.select("school_code", "exp1", "sub1", ((F.col("sub2") / F.col("exp1")) < 0.5).cast("int").alias("label"))
    reg = registered_staff(spark, base).where(F.col("school_code").isNotNull()).groupBy("school_code").agg(
        F.count(F.lit(1)).cast("double").alias("registered"),
        F.sum("web").cast("double").alias("web"), F.sum("ussd").cast("double").alias("ussd"),
    )
    t = terms.join(reg, "school_code", "left").na.fill(0.0, ["registered", "web", "ussd"])
    # Scaling, fitting and scoring all read these rows; stored, the marks are read for them once.
    t = cut_lineage(t.withColumn("comp1", F.col("sub1") / F.col("exp1")).withColumn("log_exp1", F.log1p("exp1")))
    cols = ["comp1", "sub1", "exp1", "log_exp1", "registered", "web", "ussd"]
    train = t.where(~F.col("school_code").endswith("0")).withColumn("label_d", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label_d", regParam=0.05),
    ])
    model = pipeline.fit(train)
    scored = model.transform(t)
    return scored.select("school_code", "label", vector_to_array("probability")[1].alias("risk"))
