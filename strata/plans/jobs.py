"""Warehouse jobs: create layers, load raw extracts, cleanse, publish the star.

Each job replaces whole tables through staged writes (see
``strata.sources.layers``), so a rerun converges to the same tables and a
failed run leaves the previous ones readable.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata import AS_OF_DEFAULT
from strata.plans import gold
from strata.plans.silver import SILVER_CTES_SQL, build_silver
from strata.schemas import LAYERS, RAW, TABLES
from strata.sources.csv import read_raw_extract
from strata.sources.layers import LoadLog, Warehouse, column_profile
from strata.sources.raw import check_layouts, read_all_raw

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def recreate_tables(wh: Warehouse, layers=("bronze", "silver")) -> None:
    """Drop and recreate every table of the given layers, empty, with declared schemas."""
    for layer in layers:
        wh.recreate_tables(layer, LAYERS[layer])


def describe_layers(wh: Warehouse, layers=("bronze", "silver")) -> DataFrame:
    """Columns of every layer table as the catalog reports them, with row counts."""
    rows = []
    for layer in layers:
        for table in LAYERS[layer]:
            name = f"{wh.databases[layer]}.{table}"
            count = wh.table(layer, table).count()
            # Unlike the catalog's column list, this keeps the widths of text columns.
            for pos, col in enumerate(wh.spark.sql(f"DESCRIBE TABLE {name}").collect(), start=1):
                rows.append((layer, table, pos, col.col_name, col.data_type, count))
    return wh.spark.createDataFrame(rows, CATALOG_SCHEMA)


def recreate_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate both layers' tables empty and report their catalog layout."""
    check_layouts(spark, source_dir)
    wh = Warehouse.for_session(spark)
    recreate_tables(wh)
    return describe_layers(wh)


def load_bronze(wh: Warehouse, extracts: dict[str, str], *, multi_line: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the six CSV extracts into the raw layer as one all-or-nothing job.

    All six are read and staged first, then published in one step.
    Returns the stored tables and the load log.
    """
    missing = set(TABLES) - set(extracts)
    if missing:
        raise ValueError(f"missing extracts: {sorted(missing)}")
    log = LoadLog()
    started = time.time()
    frames = {t: read_raw_extract(wh.spark, extracts[t], t, multi_line=multi_line) for t in TABLES}
    paths = wh.refresh_all(frames, "bronze", log)
    log.add("bronze", "*", started, time.time(), None)
    return {t: wh.spark.read.parquet(p) for t, p in paths.items()}, log.to_df(wh.spark)


def load_silver(
    wh: Warehouse, raw: dict[str, DataFrame] | None = None, as_of: dt.date | None = AS_OF_DEFAULT
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rebuild the six cleansed tables from the raw layer; publish all or nothing."""
    if raw is None:
        raw = wh.tables("bronze", TABLES)
    log = LoadLog()
    started = time.time()
    paths = wh.refresh_all(build_silver(raw, as_of), "silver", log)
    log.add("silver", "*", started, time.time(), None)
    return {t: wh.spark.read.parquet(p) for t, p in paths.items()}, log.to_df(wh.spark)


def load_silver_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the raw extracts into the session's warehouse; profile the stored tables."""
    stored, _ = load_silver(Warehouse.for_session(spark), read_all_raw(spark, source_dir))
    return column_profile(stored)


def publish_gold(wh: Warehouse) -> DataFrame:
    """Create or replace the three views and count their rows read by name."""
    gold.publish_views(wh)
    rows = [(v, wh.table("gold", v).count()) for v in gold.VIEWS]
    return wh.spark.createDataFrame(rows, "view_name string, row_count bigint")


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the extracts into the warehouse, publish the star views, count them."""
    wh = Warehouse.for_session(spark)
    load_silver(wh, read_all_raw(spark, source_dir))
    return publish_gold(wh)


def build_warehouse(wh: Warehouse, extracts: dict[str, str], as_of: dt.date | None = AS_OF_DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Run the warehouse end to end; return row counts per stored table or view, and the log.

    Every step replaces whole tables, so running again, also after a stop at
    any point, converges to the same result without duplicated rows.
    """
    for layer in ("bronze", "silver"):
        wh.ensure_layer(layer)
    # Tables are recreated only when missing: a restart keeps what it has.
    for layer in ("bronze", "silver"):
        missing = {t: s for t, s in LAYERS[layer].items() if not wh.exists(layer, t)}
        if missing:
            wh.recreate_tables(layer, missing)
    bronze, bronze_log = load_bronze(wh, extracts)
    silver, silver_log = load_silver(wh, bronze, as_of)
    gold.publish_views(wh)
    rows = [("bronze", t, df.count()) for t, df in bronze.items()]
    rows += [("silver", t, df.count()) for t, df in silver.items()]
    rows += [("gold", v, wh.table("gold", v).count()) for v in gold.VIEWS]
    counts = wh.spark.createDataFrame(rows, "layer string, name string, row_count bigint")
    return counts, bronze_log.unionByName(silver_log)


def refresh_table(wh: Warehouse, raw: DataFrame, table: str, as_of: dt.date | None = AS_OF_DEFAULT) -> DataFrame:
    """Rebuild one cleansed table outside the full job and return its stored rows."""
    from strata.plans.silver import CLEANSERS, clean_demographics

    clean = clean_demographics(raw, as_of) if table == "erp_cust_az12" else CLEANSERS[table](raw)
    return wh.full_refresh(clean, "silver", table)


def column_profile_sql(sources: dict[str, str], layouts: dict) -> str:
    """DuckDB statement of ``column_profile`` over the given relations."""
    parts = []
    for table, src in sources.items():
        for name in layouts[table].fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count({name}) AS non_null FROM {src}"
            )
    return "\nUNION ALL\n".join(parts)


_SILVER_SOURCES = {
    "crm_cust_info": "s_customers",
    "crm_prd_info": "s_products",
    "crm_sales_details": "s_sales",
    "erp_cust_az12": "s_demographics",
    "erp_loc_a101": "s_locations",
    "erp_px_cat_g1v2": "s_categories",
}

# DuckDB statements of the job outputs over the raw tables.
RAW_COLUMN_PROFILE_SQL = column_profile_sql({t: t for t in TABLES}, RAW)
LOAD_SILVER_SQL = SILVER_CTES_SQL + column_profile_sql(_SILVER_SOURCES, LAYERS["silver"])
PUBLISH_GOLD_VIEWS_SQL = gold.GOLD_CTES_SQL + """
SELECT 'dim_customer' AS view_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""
WAREHOUSE_COUNTS_SQL = gold.GOLD_CTES_SQL + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS name, count(*) AS row_count FROM {t}" for t in TABLES]
    + [f"SELECT 'silver', '{t}', count(*) FROM {s}" for t, s in _SILVER_SOURCES.items()]
    + [f"SELECT 'gold', '{v}', count(*) FROM {v}" for v in gold.VIEWS]
)


def ingest(wh: Warehouse, table: str, path: str, *, multi_line: bool = False) -> DataFrame:
    """Load one CSV extract into its raw table (typed read, then full refresh)."""
    return wh.full_refresh(read_raw_extract(wh.spark, path, table, multi_line=multi_line), "bronze", table)


def load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per cleansed table by a silver load, without the clock columns."""
    _, log = load_silver(Warehouse.for_session(spark), read_all_raw(spark, source_dir))
    return log.filter("table_name <> '*'").select("layer", "table_name", "row_count")


LOAD_LOG_SQL = SILVER_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {s}" for t, s in _SILVER_SOURCES.items()
)
