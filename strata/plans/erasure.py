"""Erasing the personal data of customers from every layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.plans.silver import build_silver
from strata.schemas import RAW
from strata.sources.layers import Warehouse

# The customer records come last: they tell which ERP rows belong to a request,
# so a run that was stopped can be repeated.
ERASED = ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "crm_cust_info"]


def customer_key_of(cid: Column) -> Column:
    """The CRM customer key in an ERP id: without hyphens and the leading NAS."""
    return F.regexp_replace(F.replace(cid, F.lit("-"), F.lit("")), "^(?i)NAS", "")


def without_customers(raw: dict[str, DataFrame], requested: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the customers whose ids ``requested`` (``cst_id``) lists.

    Their records and ERP rows go, also records without an id that carry one
    of their keys.  Sales lines stay and lose the customer id.
    """
    ids = requested.select(F.col("cst_id").alias("_id")).filter("_id is not null").distinct()
    customers, sales = raw["crm_cust_info"], raw["crm_sales_details"]
    keys = (
        customers.join(ids, F.col("cst_id") == F.col("_id"), "left_semi")
        .select(F.col("cst_key").alias("_key")).filter("_key is not null").distinct()
    )
    marked = sales.join(ids, F.col("sls_cust_id") == F.col("_id"), "left")
    erased = {
        "crm_sales_details": marked.withColumn("sls_cust_id", F.when(F.col("_id").isNull(), F.col("sls_cust_id"))).select(sales.columns),
        "crm_cust_info": customers.join(ids, F.col("cst_id") == F.col("_id"), "left_anti")
        .join(keys, F.col("cst_id").isNull() & (F.col("cst_key") == F.col("_key")), "left_anti"),
    }
    for table in ("erp_cust_az12", "erp_loc_a101"):
        erased[table] = raw[table].join(keys, customer_key_of(F.col("cid")) == F.col("_key"), "left_anti")
    return raw | {t: erased[t] for t in ERASED}


def erase_customers(wh: Warehouse, requested: DataFrame, as_of: dt.date | None = AS_OF_DEFAULT) -> DataFrame:
    """Erase the requested customers from the stored raw and cleansed tables.

    Returns, by layer and table, the rows before and after and the sales
    lines that lost their customer.  Earlier versions of the tables that this
    warehouse object wrote are deleted.  Those of earlier sessions are listed
    by ``Warehouse.older_versions`` for the operator to delete.
    """
    before = {(layer, t): wh.table(layer, t).count() for layer in ("bronze", "silver") for t in ERASED}
    ids = requested.select(F.col("cst_id").alias("_id")).distinct()
    blanked = wh.table("bronze", "crm_sales_details").join(ids, F.col("sls_cust_id") == F.col("_id"), "left_semi").count()
    raw = without_customers({t: wh.table("bronze", t) for t in RAW}, requested)
    # The cleansed tables are built from what the raw layer will hold, and both are published before anything is deleted.
    staged = {t: wh.stage(raw[t], "bronze", t)[0] for t in ERASED}
    kept = {t: wh.spark.read.schema(RAW[t]).parquet(staged[t]) if t in staged else raw[t] for t in RAW}
    cleansed = build_silver(kept, as_of)
    wh.refresh_all({t: cleansed[t] for t in ERASED}, "silver")
    wh.publish_all("bronze", {t: (staged[t], RAW[t]) for t in ERASED})
    rows = []
    for (layer, t), n in before.items():
        wh.delete_own_versions(layer, t)
        rows.append((layer, t, n, wh.table(layer, t).count(), blanked if t == "crm_sales_details" else 0))
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, rows_before bigint, rows_after bigint, rows_blanked bigint")
