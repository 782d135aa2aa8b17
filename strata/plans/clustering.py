"""Sales stored so that filters on order date and on product each read few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import prefix_aggregate
from strata.plans.silver import cleansed
from strata.sources.layers import Warehouse

CLUSTERED = "sales_by_date_and_product"
COLUMNS = ("sls_order_dt", "sls_prd_key")
# A file holds about so many rows, unless there would be fewer files than this.
FILE_ROWS = 5_000_000
LEAST_FILES = 100


def clustered(sales: DataFrame, files: int) -> DataFrame:
    """``sales`` dealt to ``files`` partitions of about equal size, by order date and product.

    The dates are cut into slices of equal numbers of rows, and each slice by
    product, so a file covers a small part of either.  A checksum of the row
    comes last, so that a product with very many lines fills several files.
    """
    slices = max(1, round(math.sqrt(files)))
    day = F.unix_date("sls_order_dt")
    bounds = sales.agg(F.percentile_approx(day, [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0] or []
    of_slice = sum((F.when(day > b, 1).otherwise(0) for b in bounds), F.lit(0))
    row = F.xxhash64(*sales.columns)
    ranged = sales.select("*", of_slice.alias("_slice"), row.alias("_row")).repartitionByRange(files, "_slice", "sls_prd_key", "_row")
    return ranged.sortWithinPartitions("sls_prd_key", "sls_order_dt").drop("_slice", "_row")


def store_clustered(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Write the clustered sales table in place of the one before."""
    files = max(LEAST_FILES, sales.count() // FILE_ROWS)
    wh.full_refresh(clustered(sales, files), "gold", CLUSTERED)
    return wh.table("gold", CLUSTERED)


def files_read_by_value(table: DataFrame) -> DataFrame:
    """For each value of the clustering columns, the rows that have it and the files that a filter on it reads."""
    as_text = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in COLUMNS]
    by_file = table.select(F.col("_metadata.file_path").alias("file"), F.explode(F.array(*as_text)).alias("at")).select("file", "at.*")
    found = by_file.where("value is not null").groupBy("file", "column_name", "value").agg(F.count("*").alias("n"))
    ranges = found.groupBy("file", "column_name").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    values = found.groupBy("column_name", "value").agg(F.sum("n").alias("row_count"))
    # In the order of values, a file opens before its smallest and closes after its largest one.
    steps = values.select("column_name", "value", "row_count", F.lit(1).alias("step"), F.lit(0).alias("opened")).unionByName(
        ranges.select("column_name", F.inline(F.array(
            F.struct(F.col("low").alias("value"), F.lit(0).alias("step"), F.lit(1).alias("opened")),
            F.struct(F.col("high").alias("value"), F.lit(2).alias("step"), F.lit(-1).alias("opened"))))), allowMissingColumns=True)
    open_files = prefix_aggregate(steps, [F.col("column_name"), F.col("value"), F.col("step")], "opened", "files_read")
    total = table.select(F.col("_metadata.file_path").alias("file")).agg(F.count_distinct("file").alias("files_total"))  # one row
    return open_files.where("step = 1").crossJoin(F.broadcast(total)).select(
        "column_name", "value", "row_count", F.col("files_read").cast("long").alias("files_read"), "files_total")


def cluster_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleansed sales clustered, and measure what filters read of them."""
    return files_read_by_value(store_clustered(Warehouse.for_session(spark), cleansed(spark, source_dir, "crm_sales_details")))
