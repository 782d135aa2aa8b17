"""Corrected and cancelled orders, applied to the stored cleansed sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import rows_without
from strata.plans.silver import clean_sales
from strata.session import cut_lineage
from strata.sources.layers import Warehouse

SALES = "crm_sales_details"
DECIDED_SCHEMA = "sls_ord_num string, batch bigint"


def apply_corrections(wh: Warehouse, orders: DataFrame, lines: DataFrame, batch: int) -> None:
    """Replace all stored lines of the named orders by ``lines``, cleansed.

    ``orders`` has the order numbers (``sls_ord_num``) that the batch names;
    an order without lines is cancelled.  The highest batch number decides an
    order, in whatever sequence batches arrive.  Lines of orders that are not
    named, or without an order number, are not taken.

    A ledger holds the batch that decided each order.  It is written before
    the table moves: after a stop in between, an older batch still cannot
    decide, and applying this one again finishes the work.
    """
    spark = wh.spark
    ledger = f"{wh.root}/_ledgers/silver.{SALES}.corrections"
    # Appending no rows creates the folder once, so reads never miss it.
    spark.createDataFrame([], DECIDED_SCHEMA).write.mode("append").parquet(ledger)
    newer = spark.read.schema(DECIDED_SCHEMA).parquet(ledger).filter(F.col("batch") > batch)
    named = orders.select("sls_ord_num").filter(F.col("sls_ord_num").isNotNull()).distinct()
    decided = cut_lineage(named.join(newer, "sls_ord_num", "left_anti"))
    decided.select("sls_ord_num", F.lit(batch).cast("bigint").alias("batch")).write.mode("append").parquet(ledger)
    untouched = rows_without(wh.table("silver", SALES), decided, "sls_ord_num")
    corrected = clean_sales(lines.join(decided, "sls_ord_num", "left_semi"))
    wh.full_refresh(untouched.unionByName(corrected), "silver", SALES)
