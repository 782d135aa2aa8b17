"""Which customers will buy again soon, learned from the half-year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.analytics import fact_from_raw

CUTOFF = dt.date(2024, 7, 1)
MONTHS = 6
FEATURES = ["orders", "recent_orders", "months_since"]


def habits_of(fact: DataFrame, day: dt.date) -> DataFrame:
    """Each customer's habits from lines before ``day``, in whole steps.

    Order counts are on a logarithmic scale with eight steps per doubling and
    end at a million; months since the last order end at 60.  So there are a
    bounded number of different habits, whatever the number of customers.
    """
    before = fact.filter((F.col("order_date") < F.lit(day)) & F.col("customer_id").isNotNull())
    recent = F.col("order_date") >= F.add_months(F.lit(day), -MONTHS)
    counted = before.groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("prior_orders"),
        F.count_distinct(F.when(recent, F.col("order_number"))).alias("_recent"),
        F.max("order_date").alias("_last"),
    )

    def steps(count: str):
        return F.round(8 * F.log2(1.0 + F.least(F.col(count), F.lit(1_000_000)))).cast("int")

    return counted.select(
        "customer_id", "prior_orders", steps("prior_orders").alias("orders"), steps("_recent").alias("recent_orders"),
        F.least(F.lit(60), F.floor(F.months_between(F.lit(day), "_last"))).cast("int").alias("months_since"))


def buyers_from(fact: DataFrame, day: dt.date) -> DataFrame:
    """Customers with a line in the half-year from ``day`` on."""
    dated = F.col("order_date")
    return fact.filter((dated >= F.lit(day)) & (dated < F.add_months(F.lit(day), MONTHS))).select("customer_id").distinct()


def _with_outcome(fact: DataFrame, day: dt.date) -> DataFrame:
    bought = buyers_from(fact, day).withColumn("bought", F.lit(True))
    return habits_of(fact, day).join(bought, "customer_id", "left").fillna(False, "bought")


def repurchase_scores(fact: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """(customer_id, prior_orders, bought, score) of every customer who bought before ``cutoff``.

    A logistic regression learns from the half-year that ended at the cutoff
    and from habits before it, so later lines change no score.
    """
    start = (cutoff.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    for _ in range(MONTHS - 1):
        start = (start - dt.timedelta(days=1)).replace(day=1)
    past = _with_outcome(fact.filter(F.col("order_date") < F.lit(cutoff)), start)
    seen = past.groupBy(*FEATURES, F.col("bought").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    # Two weak examples, so that there is a model where all or no customers came back.
    belief = fact.sparkSession.createDataFrame(
        [(8, 0, 60, 0.0, 1.0), (80, 40, 0, 1.0, 1.0)], "orders int, recent_orders int, months_since int, label double, weight double")
    # A bounded number of habits: one task in a fixed order gives the same model each time.
    examples = seen.unionByName(belief).repartition(1).sortWithinPartitions(*FEATURES, "label").select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(examples)
    rising = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        rising = rising + F.col(name) * weight
    return _with_outcome(fact, cutoff).select("customer_id", "prior_orders", "bought", (1 / (1 + F.exp(-rising))).alias("score"))


def repeat_purchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each customer buys in the second half of 2024, and whether they did."""
    return repurchase_scores(fact_from_raw(spark, source_dir))
