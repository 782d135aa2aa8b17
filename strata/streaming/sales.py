"""Order lines as a stream: continuous cleansing and restated daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import FACT_SALES_SQL
from strata.plans.silver import clean_sales
from strata.schemas import LAYERS, RAW
from strata.sources.layers import Warehouse

SALES = "crm_sales_details"

DAILY_TOTALS_SCHEMA = (
    "order_date date, total_sales bigint, total_quantity bigint, line_count bigint, order_count bigint"
)


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(RAW["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def start_appending(
    wh: Warehouse, lines: DataFrame, source: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append a stream of raw order lines to the raw and the cleansed sales table.

    Each micro-batch becomes a batch of both tables, named after ``source``,
    the stream's id in its checkpoint, and its number.  So a replay replaces
    its own batch, and streams with other checkpoints only add to the tables.
    Both tables keep what they held.  Rebuild them only while no stream is
    stopped inside a micro-batch: a replay knows its own batch alone.
    """
    for layer, layouts in LAYERS.items():
        if not wh.exists(layer, SALES):
            wh.recreate_tables(layer, {SALES: layouts[SALES]})

    def append(batch: DataFrame, epoch: int) -> None:
        stream = wh.spark.read.json(f"{checkpoint}/metadata").first()["id"]
        name = f"{source}-{stream}-{epoch}"
        raw = wh.append_batch(batch, "bronze", SALES, name)
        wh.append_batch(clean_sales(raw), "silver", SALES, name)

    writer = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_sales_to_silver(
    wh: Warehouse,
    source: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Cleanse order lines arriving as Parquet files and append them to the sales tables.

    With the checkpoint a restart resumes after the last finished batch, so
    no line is lost or written twice and repeated input lines are kept.
    """
    return start_appending(
        wh, sales_stream(wh.spark, source, max_files_per_trigger), "lines", checkpoint, available_now=available_now)


class DailyTotalsWriter:
    """``foreachBatch`` sink that restates the daily totals touched by a micro-batch.

    State lives in two small stores beside the output: the distinct
    (order date, order number) pairs seen so far, which make the distinct
    order count exact across batches, and one snapshot of the totals per
    batch (one row per day, bounded by the calendar).  Re-running a batch
    overwrites its own pairs and snapshot and ignores them as input, so a
    retried or replayed batch gives the same result.  No watermark drops
    late lines: a back-dated line simply restates its day.
    """

    def __init__(self, root: str, spark: SparkSession | None = None):
        self.root = root.rstrip("/")
        if spark is not None:
            # Appending no rows creates the commit log once, so reads never miss it.
            spark.createDataFrame([], "epoch bigint").write.mode("append").parquet(self.commits)

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    def _latest_epoch(self, spark: SparkSession, below: int | None = None) -> int | None:
        commits = spark.read.schema("epoch bigint").parquet(self.commits)
        if below is not None:
            commits = commits.filter(F.col("epoch") < below)
        row = commits.agg(F.max("epoch").alias("e")).collect()[0]
        return row.e

    def totals(self, spark: SparkSession) -> DataFrame:
        """The latest committed daily totals."""
        epoch = self._latest_epoch(spark)
        if epoch is None:
            return spark.createDataFrame([], DAILY_TOTALS_SCHEMA)
        return spark.read.schema(DAILY_TOTALS_SCHEMA).parquet(f"{self.root}/totals/epoch={epoch}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.persist()
        try:
            self._apply(spark, lines, epoch_id)
        finally:
            lines.unpersist()

    def _apply(self, spark: SparkSession, lines: DataFrame, epoch_id: int) -> None:
        partial = lines.groupBy("order_date").agg(
            F.sum("sales").alias("b_sales"),
            F.sum("quantity").alias("b_quantity"),
            F.count(F.lit(1)).alias("b_lines"),
        )
        pairs = (
            lines.filter(F.col("order_number").isNotNull())
            .select("order_date", "order_number")
            .distinct()
            .withColumn("month", F.trunc("order_date", "month"))
        )
        prev_epoch = self._latest_epoch(spark, below=epoch_id)
        if prev_epoch is not None:
            # Pairs are stored by order month: read only the months this batch touches.
            months = [r.month for r in pairs.select("month").distinct().collect()]  # bounded by the calendar
            wanted = F.col("month").isin([m for m in months if m is not None])
            if None in months:
                wanted = wanted | F.col("month").isNull()
            seen = (
                spark.read.schema("order_date date, order_number string, month date, epoch bigint")
                .parquet(f"{self.root}/pairs")
                .filter(wanted & (F.col("epoch") <= prev_epoch))
                .select("order_date", "order_number")
            )
            new_pairs = pairs.join(
                seen,
                pairs["order_date"].eqNullSafe(seen["order_date"]) & (pairs["order_number"] == seen["order_number"]),
                "left_anti",
            )
        else:
            new_pairs = pairs
        (
            new_pairs.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "epoch")
            .parquet(f"{self.root}/pairs")
        )
        new_pairs = (
            spark.read.schema("order_date date, order_number string, month date, epoch bigint")
            .parquet(f"{self.root}/pairs")
            .filter(F.col("epoch") == epoch_id)
        )
        new_orders = new_pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("b_orders"))
        batch_totals = partial.join(new_orders, partial["order_date"].eqNullSafe(new_orders["order_date"]), "left").select(
            partial["order_date"], "b_sales", "b_quantity", "b_lines", F.coalesce("b_orders", F.lit(0)).alias("b_orders")
        )
        if prev_epoch is not None:
            prev = spark.read.schema(DAILY_TOTALS_SCHEMA).parquet(f"{self.root}/totals/epoch={prev_epoch}")
        else:
            prev = spark.createDataFrame([], DAILY_TOTALS_SCHEMA)
        joined = prev.join(batch_totals, prev["order_date"].eqNullSafe(batch_totals["order_date"]), "full_outer")

        def add(a: str, b: str):
            return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
            ).cast("bigint")

        restated = joined.select(
            F.coalesce(prev["order_date"], batch_totals["order_date"]).alias("order_date"),
            add("total_sales", "b_sales").alias("total_sales"),
            add("total_quantity", "b_quantity").alias("total_quantity"),
            (F.coalesce("line_count", F.lit(0)) + F.coalesce("b_lines", F.lit(0))).alias("line_count"),
            (F.coalesce("order_count", F.lit(0)) + F.coalesce("b_orders", F.lit(0))).alias("order_count"),
        )
        restated.write.mode("overwrite").parquet(f"{self.root}/totals/epoch={epoch_id}")
        spark.createDataFrame([(epoch_id,)], "epoch bigint").write.mode("append").parquet(self.commits)


def start_daily_sales_totals(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, DailyTotalsWriter]:
    """Maintain daily totals of cleansed order lines arriving under ``source``."""
    fact = spark.sql(FACT_SALES_SQL, sales=clean_sales(sales_stream(spark, source, max_files_per_trigger)))
    sink = DailyTotalsWriter(root, spark)
    writer = fact.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(), sink


def daily_totals_of(fact: DataFrame) -> DataFrame:
    """The same totals computed in one batch pass."""
    return fact.groupBy("order_date").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_number").alias("order_count"),
    )


__all__ = ["sales_stream", "start_appending", "start_sales_to_silver", "DailyTotalsWriter", "start_daily_sales_totals", "daily_totals_of"]
