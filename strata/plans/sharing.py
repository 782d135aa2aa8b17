"""A copy of the sales for outside analysts, in which orders and customers keep apart but stay unnamed."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import build_view
from strata.plans.silver import SILVER_CTES_SQL, cleansed
from strata.sources.layers import Warehouse
from strata.sources.raw import read_raw

# Customers share their country and decade of birth with so many others, or lose both.
SMALLEST_GROUP = 10
# The session setting that holds the secret; names with "secret" are redacted in logs.
SECRET_SETTING = "spark.strata.sharing.secret"


def token(value: Column, purpose: str, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA256, 128 bits) of the value; NULL for NULL.

    Digests of one value differ between purposes.  The secret travels with the
    function and not as a literal, which query plans and event logs would show.
    """
    key = hmac.digest(secret, purpose.encode(), "sha256")

    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield values.map(lambda v: None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:32])

    return F.pandas_udf(digests, "string")(value.cast("string"))


def coarse_customers(
    records: DataFrame, locations: DataFrame, demographics: DataFrame, smallest_group: int = SMALLEST_GROUP
) -> DataFrame:
    """(cst_id, country, birth_decade) of every customer id; both NULL where fewer than ``smallest_group`` ids share them."""
    keys = records.where("cst_id is not null").select("cst_id", F.col("cst_key").alias("cid")).distinct()
    countries = locations.groupBy("cid").agg(F.min("cntry").alias("country"))
    births = demographics.groupBy("cid").agg(F.min("bdate").alias("born"))
    people = keys.join(countries, "cid", "left").join(births, "cid", "left").groupBy("cst_id").agg(
        F.min("country").alias("country"), F.min("born").alias("born"))
    people = people.select(
        "cst_id", "country", (F.floor(F.year("born") / 10) * 10).cast("int").alias("birth_decade"))
    common = people.groupBy(F.col("country").alias("_country"), F.col("birth_decade").alias("_decade")).count().where(
        F.col("count") >= smallest_group)
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("birth_decade").eqNullSafe(F.col("_decade"))
    return people.join(common, same, "left").select(
        "cst_id", F.col("_country").alias("country"), F.col("_decade").alias("birth_decade"))


def share_sales(wh: Warehouse, fact: DataFrame, customers: DataFrame, secret: bytes) -> DataFrame:
    """Store the unnamed copy of the sales fact in the layer ``shared``, in place of the one before; return its rows.

    The same secret gives the same tokens in every run.
    """
    copy = fact.join(customers, fact["customer_id"] == customers["cst_id"], "left").select(
        token(F.col("order_number"), "order", secret).alias("order_token"),
        token(F.col("customer_id"), "customer", secret).alias("customer_token"),
        "country", "birth_decade", F.col("order_id").alias("product_key"), "order_date", "sales", "quantity", "price")
    return wh.full_refresh(copy, "shared", "sales")


def share_pseudonymised_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sales without names, under the session's secret.

    Without that setting a new secret is drawn and forgotten, so that these
    tokens cannot be matched with those of any other run.
    """
    sales, locations, demographics = (
        cleansed(spark, source_dir, t) for t in ("crm_sales_details", "erp_loc_a101", "erp_cust_az12"))
    customers = coarse_customers(read_raw(spark, source_dir, "crm_cust_info"), locations, demographics)
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    wh = Warehouse.for_session(spark, shared="shared")
    return share_sales(wh, build_view(spark, "fact_sales", {"crm_sales_details": sales}), customers, secret.encode())


# DuckDB statement of the same rows with the original numbers in place of tokens.
SHARED_SALES_SQL = SILVER_CTES_SQL + """
, people AS (
    SELECT cst_id, min(cntry) AS country, CAST(year(min(bdate)) // 10 * 10 AS INTEGER) AS decade
    FROM (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL) c
    LEFT JOIN s_locations l ON l.cid = cst_key LEFT JOIN s_demographics d ON d.cid = cst_key
    GROUP BY cst_id)
, counted AS (SELECT *, count(*) OVER (PARTITION BY country, decade) AS n FROM people)
SELECT sls_ord_num, sls_cust_id, CASE WHEN n >= 10 THEN country END, CASE WHEN n >= 10 THEN decade END,
       sls_prd_key, sls_order_dt, sls_sales, sls_quantity, sls_price
FROM s_sales LEFT JOIN counted ON cst_id = sls_cust_id
"""
