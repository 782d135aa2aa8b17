"""Dated versions of customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.silver import cleanse_customer_fields
from strata.sources.raw import read_raw

ATTRIBUTES = {
    "cst_firstname": "firstname", "cst_lastname": "lastname",
    "cst_marital_status": "marital_status", "cst_gndr": "gender",
}


def customer_versions_of(raw: DataFrame) -> DataFrame:
    """A row per run of equal names, marital status and gender of a customer.

    Of the records of one customer and create date, the first in text order
    counts, so that repeated records change nothing and a customer never has
    more rows in one task than there are dates.  A missing date is the latest.
    """
    records = cleanse_customer_fields(raw).filter(F.col("cst_id").isNotNull()).withColumnsRenamed(ATTRIBUTES)
    names = list(ATTRIBUTES.values())
    nulls_last = [c for n in names for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))]
    daily = records.groupBy(F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("valid_from")).agg(
        F.min(F.struct(*nulls_last)).alias("first"))
    by_date = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_last())
    starts = daily.withColumn("before", F.lag("first").over(by_date)).filter(~F.col("first").eqNullSafe(F.col("before")))
    return starts.select(
        "customer_id",
        F.row_number().over(by_date).alias("version"),
        *[F.col(f"first.{n}").alias(n) for n in names],
        "valid_from",
        F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"),
        F.lead(F.lit(True)).over(by_date).isNull().alias("is_current"),
    )


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's attributes, where the cleansed table keeps the latest alone."""
    return customer_versions_of(read_raw(spark, source_dir, "crm_cust_info"))


# DuckDB statement of the same history over the raw records.
CUSTOMER_HISTORY_SCD2_SQL = """
WITH r AS (
  SELECT cst_id, cst_create_date AS d, trim(cst_firstname, ' ') AS f, trim(cst_lastname, ' ') AS l,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END AS m,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS g
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
one AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY cst_id, d ORDER BY f NULLS LAST, l NULLS LAST, m NULLS LAST, g NULLS LAST) = 1),
turns AS (
  SELECT *, row_number() OVER w = 1 OR f IS DISTINCT FROM lag(f) OVER w OR l IS DISTINCT FROM lag(l) OVER w
            OR m IS DISTINCT FROM lag(m) OVER w OR g IS DISTINCT FROM lag(g) OVER w AS turned
  FROM one WINDOW w AS (PARTITION BY cst_id ORDER BY d NULLS LAST))
SELECT cst_id, CAST(row_number() OVER v AS INTEGER), f, l, m, g, d, CAST(lead(d) OVER v - 1 AS DATE),
       lead(cst_id) OVER v IS NULL
FROM turns WHERE turned WINDOW v AS (PARTITION BY cst_id ORDER BY d NULLS LAST)
"""
