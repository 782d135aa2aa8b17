"""Each cleansing rule, window and lookup on its own, over a whole raw table.

These show a rule's effect row by row: the row's identifiers, the raw value
and the value the rule gives.  They use the same column functions and
operators as the cleansed layer, so they double as an audit of every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions import cleansing as C
from strata.operators.history import latest_per_key
from strata.operators.joins import enrich
from strata.plans.silver import (
    PRODUCT_TIE_BREAK, SILVER_CTES_SQL, clean_categories, clean_customers, clean_demographics, clean_locations,
)
from strata.operators.history import close_versions
from strata.sources.raw import read_raw


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_raw(spark, source_dir, table)


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last names with outer spaces removed; the key is not trimmed."""
    df = _raw(spark, source_dir, "crm_cust_info")
    return df.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        C.trim_spaces("cst_firstname").alias("firstname"), C.trim_spaces("cst_lastname").alias("lastname"),
    )


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_cust_info")
    return df.select("cst_id", "cst_key", "cst_marital_status", C.decode_marital_status("cst_marital_status").alias("marital_status"))


def decode_crm_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_cust_info")
    return df.select("cst_id", "cst_key", "cst_gndr", C.decode_crm_gender("cst_gndr").alias("gender"))


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", "prd_line", C.decode_product_line("prd_line").alias("product_line"))


def derive_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", C.key_prefix("prd_key").alias("cat_id"))


def derive_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", C.key_suffix("prd_key").alias("product_key"))


def default_missing_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", "prd_cost", C.fill_missing("prd_cost", 0).cast("int").alias("cost"))


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", "prd_start_dt", C.as_date("prd_start_dt").alias("start_date"))


def parse_integer_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_sales_details")
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        C.int_to_date("sls_order_dt").alias("order_date"),
        C.int_to_date("sls_ship_dt").alias("shipping_date"),
        C.int_to_date("sls_due_dt").alias("due_date"),
    )


def repair_sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_sales_details")
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sales"),
    )


def repair_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_sales_details")
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("price"),
    )


def strip_id_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "erp_cust_az12")
    return df.select(F.col("cid").alias("raw_cid"), C.drop_prefix("cid", 3).alias("cid"))


def null_future_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "erp_cust_az12")
    return df.select("cid", F.col("bdate").alias("raw_bdate"), C.null_if_future("bdate", AS_OF_DEFAULT).alias("bdate"))


def standardize_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "erp_cust_az12")
    return df.select("cid", F.col("gen").alias("raw_gen"), C.standardize_erp_gender("gen").alias("gen"))


def strip_id_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "erp_loc_a101")
    return df.select(F.col("cid").alias("raw_cid"), C.remove_chars("cid", "-").alias("cid"))


def standardize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "erp_loc_a101")
    return df.select("cid", F.col("cntry").alias("raw_cntry"), C.standardize_country("cntry").alias("cntry"))


def latest_record_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer record kept per id (a NULL create date counts as latest)."""
    return latest_per_key(_raw(spark, source_dir, "crm_cust_info"), ["cst_id"], ["cst_create_date"], nulls_latest=True)


def derive_validity_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's end: the day before the next version of its raw key starts."""
    df = _raw(spark, source_dir, "crm_prd_info")
    ranged = close_versions(df, ["prd_key"], "prd_start_dt", end_col="end_date", tie_break=PRODUCT_TIE_BREAK)
    return ranged.select("prd_id", "prd_key", C.as_date("prd_start_dt").alias("start_date"), "end_date")


def _customers(spark, source_dir):
    return clean_customers(_raw(spark, source_dir, "crm_cust_info"))


def join_customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customers with the birth date and gender of every matching ERP row."""
    cust = _customers(spark, source_dir)
    demo = clean_demographics(_raw(spark, source_dir, "erp_cust_az12"), AS_OF_DEFAULT)
    return enrich(cust, demo, cust["cst_key"] == demo["cid"], [cust["cst_id"], cust["cst_key"], demo["bdate"], demo["gen"]])


def join_customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customers with the country of every matching ERP row."""
    cust = _customers(spark, source_dir)
    loc = clean_locations(_raw(spark, source_dir, "erp_loc_a101"))
    return enrich(cust, loc, cust["cst_key"] == loc["cid"], [cust["cst_id"], cust["cst_key"], loc["cntry"]])


def join_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product version with its category, subcategory and maintenance flag."""
    prd = _raw(spark, source_dir, "crm_prd_info").select("prd_id", "prd_key", C.key_prefix("prd_key").alias("cat_id"))
    cat = clean_categories(_raw(spark, source_dir, "erp_px_cat_g1v2"))
    return enrich(
        prd, cat, prd["cat_id"] == cat["id"],
        [prd["prd_id"], prd["prd_key"], prd["cat_id"], cat["cat"], cat["subcat"], cat["maintenance"]],
    )


def resolve_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CRM gender unless it is unknown; then the matched ERP gender, even when NULL."""
    joined = join_customer_demographics(spark, source_dir)
    cust = _customers(spark, source_dir).select(F.col("cst_id").alias("_id"), F.col("cst_gndr").alias("crm_gender"))
    out = joined.join(cust, joined["cst_id"].eqNullSafe(cust["_id"])).drop("_id")
    return out.select(
        "cst_id", "cst_key", "crm_gender", F.col("gen").alias("erp_gender"),
        C.prefer_source("crm_gender", "gen").alias("gender"),
    )


# DuckDB statements of the rule reports over the raw tables.
_C = "SELECT cst_id, cst_key, {cols} FROM crm_cust_info"
_P = "SELECT prd_id, prd_key, {cols} FROM crm_prd_info"
_S = "SELECT sls_ord_num, sls_prd_key, {cols} FROM crm_sales_details"
_DATE = ("CASE WHEN {c} >= 10000000 AND {c} <= 99999999 THEN CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

TRIM_NAMES_SQL = _C.format(cols="cst_firstname, cst_lastname, trim(cst_firstname, ' ') AS firstname, trim(cst_lastname, ' ') AS lastname")
DECODE_MARITAL_STATUS_SQL = _C.format(cols="cst_marital_status, CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END")
DECODE_CRM_GENDER_SQL = _C.format(cols="cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END")
DECODE_PRODUCT_LINE_SQL = _P.format(cols="prd_line, CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END")
DERIVE_CATEGORY_ID_SQL = _P.format(cols="replace(substr(trim(prd_key, ' '), 1, 5), '-', '_')")
DERIVE_PRODUCT_KEY_SQL = _P.format(cols="substr(trim(prd_key, ' '), 7)")
DEFAULT_MISSING_COST_SQL = _P.format(cols="prd_cost, coalesce(prd_cost, 0)")
TIMESTAMP_TO_DATE_SQL = _P.format(cols="prd_start_dt, CAST(prd_start_dt AS DATE)")
PARSE_INTEGER_DATES_SQL = _S.format(cols="sls_order_dt, sls_ship_dt, sls_due_dt, " + ", ".join(_DATE.format(c=c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")))
REPAIR_SALES_AMOUNT_SQL = _S.format(cols="sls_sales, sls_quantity, sls_price, CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price) THEN sls_quantity * abs(sls_price) ELSE sls_sales END")
REPAIR_UNIT_PRICE_SQL = _S.format(cols="sls_sales, sls_quantity, sls_price, CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END")
STRIP_ID_PREFIX_SQL = "SELECT cid, substr(cid, 4) FROM erp_cust_az12"
NULL_FUTURE_BIRTHDATES_SQL = "SELECT cid, bdate, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END FROM erp_cust_az12"
STANDARDIZE_ERP_GENDER_SQL = "SELECT cid, gen, CASE WHEN gen IN ('Male', 'M') THEN 'Male' WHEN gen IN ('Female', 'F') THEN 'Female' ELSE 'N/A' END FROM erp_cust_az12"
STRIP_ID_SEPARATORS_SQL = "SELECT cid, replace(cid, '-', '') FROM erp_loc_a101"
STANDARDIZE_COUNTRY_SQL = "SELECT cid, cntry, CASE WHEN cntry IS NULL OR cntry = '' THEN 'N/A' WHEN cntry = 'DE' THEN 'Germany' WHEN cntry IN ('US', 'USA') THEN 'United States' ELSE cntry END FROM erp_loc_a101"
LATEST_RECORD_PER_KEY_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date IS NULL DESC, cst_create_date DESC, cst_key DESC NULLS LAST,
                   cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                   cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
      FROM crm_cust_info) r
WHERE rn = 1
"""
DERIVE_VALIDITY_END_SQL = """
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE),
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                     prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST) - 1 AS DATE)
FROM crm_prd_info
"""
JOIN_CUSTOMER_DEMOGRAPHICS_SQL = SILVER_CTES_SQL + """
SELECT c.cst_id, c.cst_key, d.bdate, d.gen FROM s_customers c LEFT JOIN s_demographics d ON c.cst_key = d.cid
"""
JOIN_CUSTOMER_LOCATION_SQL = SILVER_CTES_SQL + """
SELECT c.cst_id, c.cst_key, l.cntry FROM s_customers c LEFT JOIN s_locations l ON c.cst_key = l.cid
"""
JOIN_PRODUCT_CATEGORY_SQL = """
SELECT p.prd_id, p.prd_key, p.cat_id, c.cat, c.subcat, c.maintenance
FROM (SELECT prd_id, prd_key, replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id FROM crm_prd_info) p
LEFT JOIN erp_px_cat_g1v2 c ON p.cat_id = c.id
"""
RESOLVE_GENDER_SQL = SILVER_CTES_SQL + """
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr = 'N/A' THEN d.gen ELSE c.cst_gndr END AS gender
FROM s_customers c LEFT JOIN s_demographics d ON c.cst_key = d.cid
"""
