"""Incremental maintenance: merges of changed records, new files, exports.

Parquet has no MERGE, so each merge writes a new version of the table and
repoints it (see ``strata.sources.layers``).  A small ledger table per target
records applied batches, so re-applying a batch is skipped, and every merge
is itself idempotent, so a crash between publishing and recording is
harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.history import close_versions, latest_per_key
from strata.plans.gold import GOLD_CTES_SQL
from strata.plans.silver import (
    PRODUCT_TIE_BREAK, cleanse_customer_fields, cleanse_product_fields,
)
from strata.schemas import RAW, SILVER
from strata.sources.csv import READ_OPTIONS, _text_schema, enforce_layout
from strata.session import cut_lineage
from strata.sources.layers import Warehouse
from strata.streaming.sales import start_appending

LEDGER_SCHEMA = "batch_id string, applied_at timestamp, row_count bigint"

# Raw product versions with their derived end and the batch that brought them.
RANGED_HISTORY = "crm_prd_info_history"
RANGED_HISTORY_SCHEMA = T.StructType(
    RAW["crm_prd_info"].fields + [T.StructField("_end", T.DateType()), T.StructField("_batch", T.StringType())]
)


class BatchLedger:
    """Applied batch ids of one target, stored beside the warehouse tables."""

    def __init__(self, wh: Warehouse, target: str):
        self.wh = wh
        self.path = f"{wh.root}/_ledgers/{target}"
        # Appending no rows creates the folder once, so reads never miss it.
        wh.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def has(self, batch_id: str) -> bool:
        return not self.table().filter(F.col("batch_id") == batch_id).isEmpty()

    def record(self, batch_id: str, rows: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.wh.spark.createDataFrame([(batch_id, now, rows)], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        return self.wh.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)


def _current_or_empty(wh: Warehouse, layer: str, table: str, schema) -> DataFrame:
    if wh.exists(layer, table):
        return wh.table(layer, table)
    return wh.spark.createDataFrame([], schema)


def split_by_keys(current: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose ``key`` is among ``keys`` (NULL matches NULL), and the rest.

    The key list is computed once for both.
    """
    ids = cut_lineage(keys.select(F.col(key).alias("_merge_key")).distinct())
    cond = current[key].eqNullSafe(ids["_merge_key"])
    return current.join(ids, cond, "left_semi"), current.join(ids, cond, "left_anti")


def merge_latest_customers(current: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Stored cleansed customers merged with a batch of raw records.

    The later record per id wins by the cleansing rule (a NULL create date
    counts as latest); new ids are inserted.  Only the stored rows of ids in
    the batch take part in the decision; the others pass through unchanged.
    Merging the same batch twice gives the same table.
    """
    incoming = cleanse_customer_fields(incoming_raw)
    touched, untouched = split_by_keys(current, incoming, "cst_id")
    decided = latest_per_key(touched.unionByName(incoming), ["cst_id"], ["cst_create_date"], nulls_latest=True)
    return untouched.unionByName(decided)


def upsert_customers(wh: Warehouse, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of raw CRM customer records into ``silver.crm_cust_info``.

    Returns False when the batch was applied before.
    """
    ledger = BatchLedger(wh, "silver.crm_cust_info")
    if ledger.has(batch_id):
        return False
    current = _current_or_empty(wh, "silver", "crm_cust_info", SILVER["crm_cust_info"])
    path, _ = wh.stage(merge_latest_customers(current, batch), "silver", "crm_cust_info")
    wh.publish("silver", "crm_cust_info", path, SILVER["crm_cust_info"])
    ledger.record(batch_id, batch.count())
    return True


def merge_product_versions(wh: Warehouse, batch: DataFrame, batch_id: str) -> bool:
    """Add a batch of raw product versions and re-derive the affected version ranges.

    Ranges are defined on the untrimmed raw key and the raw start time, which
    the cleansed table no longer holds, so a ranged raw history (raw columns,
    derived end, batch id) is kept in the raw layer.  Only the raw keys the
    batch touches are re-ranged; the previously open version of such a key
    is closed when a later one arrives.  Rows of the same batch id are
    dropped before adding the batch, so a batch re-applied after a crash is
    not counted twice.  Returns False when the batch was applied before.
    """
    ledger = BatchLedger(wh, "silver.crm_prd_info")
    if ledger.has(batch_id):
        return False
    raw_cols = RAW["crm_prd_info"].fieldNames()
    if wh.exists("bronze", RANGED_HISTORY):
        history = wh.table("bronze", RANGED_HISTORY).filter(F.col("_batch") != batch_id)
    else:
        history = wh.spark.createDataFrame([], RANGED_HISTORY_SCHEMA)
    incoming = batch.select(*raw_cols).withColumn("_batch", F.lit(batch_id))
    touched, untouched = split_by_keys(history, incoming, "prd_key")
    reranged = close_versions(
        touched.drop("_end").unionByName(incoming), ["prd_key"], "prd_start_dt", end_col="_end",
        tie_break=PRODUCT_TIE_BREAK,
    )
    path, _ = wh.stage(untouched.unionByName(reranged.select(*RANGED_HISTORY_SCHEMA.fieldNames())), "bronze", RANGED_HISTORY)
    wh.publish("bronze", RANGED_HISTORY, path, RANGED_HISTORY_SCHEMA)
    ranged = wh.spark.read.schema(RANGED_HISTORY_SCHEMA).parquet(path)
    silver_path, _ = wh.stage(cleanse_product_fields(ranged, "_end"), "silver", "crm_prd_info")
    wh.publish("silver", "crm_prd_info", silver_path, SILVER["crm_prd_info"])
    ledger.record(batch_id, batch.count())
    return True


# -- new extract files -------------------------------------------------------


def sales_extract_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New sales extract files under ``landing`` as a stream of typed raw lines."""
    reader = (
        spark.readStream.schema(_text_schema(RAW["crm_sales_details"]))
        .options(**READ_OPTIONS)
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    from strata.schemas import RAW_WIDTHS

    return enforce_layout(reader.csv(landing), RAW["crm_sales_details"], RAW_WIDTHS["crm_sales_details"])


def start_sales_ingest(
    wh: Warehouse,
    landing: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append new sales extract files to the raw and the cleansed sales table.

    The source's checkpoint remembers which files were read, and a replayed
    micro-batch replaces itself, so a stop at any point and a restart neither
    skip nor repeat a file.  Repeated lines inside a file are kept.
    """
    lines = sales_extract_stream(wh.spark, landing, max_files_per_trigger)
    return start_appending(wh, lines, "extracts", f"{wh.root}/_checkpoints/sales_extracts", available_now=available_now)


def append_sales_extracts(wh: Warehouse, landing: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load every not yet loaded extract file under ``landing``; return raw and cleansed tables."""
    start_sales_ingest(wh, landing, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return wh.table("bronze", "crm_sales_details"), wh.table("silver", "crm_sales_details")


# -- exports -------------------------------------------------------------------

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_YEARS = 16


def export_by_year(wh: Warehouse, fact: DataFrame, name: str = "fact_sales_by_year") -> DataFrame:
    """Write ``fact`` as Parquet partitioned by order year and repoint the export.

    Rows with a NULL order date land in the default (NULL) partition.  The
    new export is written beside the old one and the catalog view moves to
    it in one step, so readers never see a half-written export.  No
    repartition before the write: each task writes its own file per year,
    so a year holding most rows is still written by many tasks.  A task keeps
    the files of up to ``OPEN_YEARS`` years open, so it need not hold and sort
    all its rows first; only the rows of further years are sorted.
    """
    out = fact.withColumn("order_year", F.year("order_date"))
    path = wh.new_location("gold", name)
    before = wh.spark.conf.get(OPEN_FILES_SETTING)
    wh.spark.conf.set(OPEN_FILES_SETTING, str(OPEN_YEARS))
    try:
        out.write.partitionBy("order_year").mode("errorifexists").parquet(path)
    finally:
        wh.spark.conf.set(OPEN_FILES_SETTING, before)
    wh.ensure_layer("gold")
    table = wh.name("gold", name)
    if wh.exists("gold", name) and wh.spark.catalog.getTable(table).tableType != "VIEW":
        # Exports used to be tables, whose partitions stayed at the first one.
        wh.spark.sql(f"DROP TABLE {table}")
    wh.spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path}`")
    return wh.spark.table(table)


def export_summary(exported: DataFrame) -> DataFrame:
    return exported.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales").cast("bigint").alias("total_sales")
    ).select(F.col("order_year").cast("int").alias("order_year"), "row_count", "total_sales")


def export_fact_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales fact partitioned by order year; summarise what was written."""
    from strata.plans.analytics import fact_from_raw

    wh = Warehouse.for_session(spark)
    return export_summary(export_by_year(wh, fact_from_raw(spark, source_dir)))


# DuckDB statement of the export summary over the raw tables.
EXPORT_FACT_BY_YEAR_SQL = GOLD_CTES_SQL + """
SELECT year(order_date)::INTEGER AS order_year, count(*) AS row_count, sum(sales)::BIGINT AS total_sales
FROM fact_sales GROUP BY 1
"""
