"""Cleansed layer: one transform per raw table.

Transforms take and return DataFrames and trigger no action.  Only the
customer and product transforms shuffle (latest record per id, version
ranges per raw key); the others are single projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions import cleansing as C
from strata.operators.history import close_versions, latest_per_key
from strata.sources.layers import Warehouse
from strata.sources.raw import read_raw


def cleanse_customer_fields(df: DataFrame) -> DataFrame:
    """Row-wise customer rules: names trimmed of spaces, codes decoded."""
    return df.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Latest record per customer id (a NULL create date counts as latest),
    then names trimmed of spaces and marital status and gender decoded."""
    return cleanse_customer_fields(latest_per_key(df, ["cst_id"], ["cst_create_date"], nulls_latest=True))


def latest_cleansed_customers(df: DataFrame) -> DataFrame:
    """Cleanse every record, then keep the latest per id.

    Used where records arrive in batches or on a stream: the winner is the
    greatest cleansed record, so it does not depend on how records were
    grouped into batches.
    """
    return latest_per_key(cleanse_customer_fields(df), ["cst_id"], ["cst_create_date"], nulls_latest=True)


# Ties on the raw start are broken on these raw columns, ascending.
PRODUCT_TIE_BREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def clean_products(df: DataFrame) -> DataFrame:
    """Split the raw key, default the cost, decode the line and derive
    version ranges.  Ranges are computed per untrimmed raw key, before the
    key is shortened, so products that share a short key stay apart."""
    versions = close_versions(df, ["prd_key"], "prd_start_dt", end_col="_next_end", tie_break=PRODUCT_TIE_BREAK)
    return cleanse_product_fields(versions, "_next_end")


def cleanse_product_fields(versions: DataFrame, end_col: str) -> DataFrame:
    """Row-wise product rules over raw versions whose end is already in ``end_col``."""
    return versions.select(
        "prd_id",
        C.key_prefix("prd_key").alias("cat_id"),
        C.key_suffix("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_missing("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        C.as_date("prd_start_dt").alias("prd_start_dt"),
        F.col(end_col).alias("prd_end_dt"),
    )


def clean_sales(df: DataFrame, on_invalid_date: str = "error") -> DataFrame:
    """Parse the three YYYYMMDD dates and repair amount and price.

    Both repairs read the raw values in one projection, so neither sees the
    other's result.
    """
    return df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt", on_invalid_date).alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt", on_invalid_date).alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt", on_invalid_date).alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def clean_demographics(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Cut the three-character id prefix from every id, blank birth dates
    after ``as_of`` (default today), standardise gender spellings exactly."""
    return df.select(
        C.drop_prefix("cid", 3).alias("cid"),
        C.null_if_future("bdate", as_of).alias("bdate"),
        C.standardize_erp_gender("gen").alias("gen"),
    )


def clean_locations(df: DataFrame) -> DataFrame:
    """Remove hyphens from ids and expand country codes exactly."""
    return df.select(
        C.remove_chars("cid", "-").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
    )


def clean_categories(df: DataFrame) -> DataFrame:
    """The category lookup, copied unchanged."""
    return df.select("id", "cat", "subcat", "maintenance")


def build_silver(raw: dict[str, DataFrame], as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """All six cleansed tables from the six raw tables."""
    return {
        "crm_cust_info": clean_customers(raw["crm_cust_info"]),
        "crm_prd_info": clean_products(raw["crm_prd_info"]),
        "crm_sales_details": clean_sales(raw["crm_sales_details"]),
        "erp_cust_az12": clean_demographics(raw["erp_cust_az12"], as_of),
        "erp_loc_a101": clean_locations(raw["erp_loc_a101"]),
        "erp_px_cat_g1v2": clean_categories(raw["erp_px_cat_g1v2"]),
    }


CLEANSERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": lambda df: clean_demographics(df, AS_OF_DEFAULT),
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def cleansed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The cleansed form of one raw table, computed lazily from the extracts."""
    return CLEANSERS[table](read_raw(spark, source_dir, table))


def refresh_silver_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Rebuild one cleansed table in the session's warehouse; return its stored rows."""
    wh = Warehouse.for_session(spark)
    return wh.full_refresh(cleansed(spark, source_dir, table), "silver", table)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_px_cat_g1v2")


# DuckDB statements stating each cleansed table over the raw tables (as-of
# 2025-01-01).  Ties are broken the same way as the Spark plans.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'N/A' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date IS NULL DESC, cst_create_date DESC,
                   cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                   cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
                   cst_gndr DESC NULLS LAST) AS rn
      FROM crm_cust_info) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(trim(raw_key, ' '), 1, 5), '-', '_') AS cat_id,
       substr(trim(raw_key, ' '), 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
            PARTITION BY raw_key
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                     prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
            - 1 AS DATE) AS prd_end_dt
FROM (SELECT prd_key AS raw_key, * EXCLUDE (prd_key) FROM crm_prd_info) p
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT substr(cid, 4) AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN gen IN ('Male', 'M') THEN 'Male' WHEN gen IN ('Female', 'F') THEN 'Female'
            ELSE 'N/A' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR cntry = '' THEN 'N/A' WHEN cntry = 'DE' THEN 'Germany'
            WHEN cntry IN ('US', 'USA') THEN 'United States' ELSE cntry END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

# The six cleansed tables as a DuckDB WITH clause, for statements built on them.
SILVER_CTES_SQL = (
    "WITH s_customers AS (" + SILVER_CUSTOMERS_SQL + "),\n"
    "s_products AS (" + SILVER_PRODUCTS_SQL + "),\n"
    "s_sales AS (" + SILVER_SALES_SQL + "),\n"
    "s_demographics AS (" + SILVER_DEMOGRAPHICS_SQL + "),\n"
    "s_locations AS (" + SILVER_LOCATIONS_SQL + "),\n"
    "s_categories AS (" + SILVER_CATEGORIES_SQL + ")\n"
)

# Latest record per id chosen among cleansed records (batch and stream merges).
LATEST_CLEANSED_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date IS NULL DESC, cst_create_date DESC,
                   cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                   cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
                   cst_gndr DESC NULLS LAST) AS rn
      FROM (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
                   trim(cst_lastname, ' ') AS cst_lastname,
                   CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
                        ELSE 'N/A' END AS cst_marital_status,
                   CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
                        ELSE 'N/A' END AS cst_gndr,
                   cst_create_date
            FROM crm_cust_info) cleansed) ranked
WHERE rn = 1
"""
