"""How long new customers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.analytics import fact_from_raw
from strata.plans.gold import GOLD_CTES_SQL
from strata.session import stored


def second_order_survival_of(fact: DataFrame) -> DataFrame:
    """Share of customers still waiting for their second order day, by days (Kaplan-Meier).

    Customers who have not returned count as waiting up to the last order date
    of all, so recent ones don't pass for lost.  The sales are read once.
    """
    days = F.slice(F.array_sort(F.collect_set("order_date")), 1, 2)
    customers = stored(
        fact.where("customer_id is not null and order_date is not null").groupBy("customer_id")
        .agg(days.alias("days"), F.max("order_date").alias("last")), "second-orders")
    end = customers.agg(F.max("last").alias("end"))  # one row
    waited = customers.crossJoin(F.broadcast(end)).select(
        (F.size("days") > 1).alias("returned"), F.date_diff(F.coalesce(F.get("days", F.lit(1)), "end"), F.col("days")[0]).alias("days"))
    # From here on there is at most one row per day of the calendar.
    by_day = waited.groupBy("days").agg(F.count_if("returned").alias("returned"), F.count("*").alias("ended"))
    at_risk = by_day.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("days")))).where("returned > 0")
    still = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("days", "at_risk", "returned", still.alias("still_waiting"))


def second_order_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waiting times from the first to the second order day of every customer."""
    return second_order_survival_of(fact_from_raw(spark, source_dir))


# DuckDB statement over the raw tables.
SECOND_ORDER_SURVIVAL_SQL = GOLD_CTES_SQL + """
, d AS (SELECT DISTINCT customer_id, order_date FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n,
             lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM d),
w AS (SELECT next IS NOT NULL AS back, coalesce(next, (SELECT max(order_date) FROM d)) - order_date AS days FROM r WHERE n = 1),
s AS (SELECT days, count(*) FILTER (back) AS returned, (SELECT count(*) FROM w x WHERE x.days >= w.days) AS at_risk FROM w GROUP BY days)
SELECT days::INTEGER AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days ROWS UNBOUNDED PRECEDING) AS still_waiting
FROM s WHERE returned > 0
"""
