"""Approximate answers with stated error bounds: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.analytics import fact_from_raw
from strata.plans.star import STAR_CTES_SQL
from strata.session import cut_lineage


def approx_distinct_by_month_of(fact: DataFrame) -> DataFrame:
    """Lines and distinct customers per order month, in one scan.

    Customers are made distinct before the shuffle, which costs little more
    than a sketch per month, so the counts reported are exact.
    """
    return (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("customer_id").alias("approx_customers"))
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying customers per month, well within the 5% that readers are promised."""
    return approx_distinct_by_month_of(fact_from_raw(spark, source_dir))


# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the year's lines.
QUANTILE_ACCURACY = 10_000


def approx_quantiles_of(fact: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    rows = fact.filter(F.col("sales").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("sales", list(probs), QUANTILE_ACCURACY)
    out = rows.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q")
    )
    names = [f"p{round(p * 100)}" for p in probs]
    return out.select("order_year", "line_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile line amounts per year within a 0.01 rank error."""
    return approx_quantiles_of(fact_from_raw(spark, source_dir))


def heavy_products_of(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the lines, with their line counts.

    Per-product counts combine map-side, so a product on a large share of
    lines is summed in every task before the shuffle; the counts reported
    are exact, which is within any stated error.
    """
    lines = fact.filter(F.col("order_id").isNotNull())
    # One row per product, read for the total and for the shares: the lines are scanned once.
    counts = cut_lineage(lines.groupBy(F.col("order_id").alias("product_key")).agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.agg(F.sum("est_lines").alias("_n"))  # one row
    return counts.crossJoin(F.broadcast(total)).filter(F.col("est_lines") >= F.lit(share) * F.col("_n")).select(
        "product_key", "est_lines"
    )


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of lines with their line counts."""
    return heavy_products_of(fact_from_raw(spark, source_dir))


# DuckDB statements of the exact values these estimates approximate.
APPROX_DISTINCT_EXACT_SQL = STAR_CTES_SQL + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(DISTINCT customer_id) AS exact_customers
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1
"""

SALES_AMOUNTS_BY_YEAR_SQL = STAR_CTES_SQL + """
SELECT year(order_date)::INTEGER AS order_year, sales FROM fact_sales
WHERE sales IS NOT NULL AND order_date IS NOT NULL
"""

PRODUCT_LINE_COUNTS_SQL = STAR_CTES_SQL + """
SELECT order_id AS product_key, count(*) AS lines, sum(count(*)) OVER () AS total
FROM fact_sales WHERE order_id IS NOT NULL GROUP BY 1
"""

# The heavy-product report is exact, so DuckDB can state it.
APPROX_TOP_PRODUCTS_SQL = STAR_CTES_SQL + """
SELECT product_key, lines AS est_lines FROM (
  SELECT order_id AS product_key, count(*) AS lines, sum(count(*)) OVER () AS total
  FROM fact_sales WHERE order_id IS NOT NULL GROUP BY 1) c
WHERE lines >= 0.01 * total
"""
