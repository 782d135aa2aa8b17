"""Customers who stopped ordering, reported while order lines keep arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import FACT_SALES_SQL, GOLD_CTES_SQL
from strata.plans.silver import clean_sales
from strata.streaming.sales import _trigger, sales_stream

# A customer lapses after so many days without an order.
LAPSE_DAYS = 180
HISTORY_SCHEMA = (
    "customer_id bigint, latest date, lapses array<struct<last_order_date: date, lapsed_on: date, returned_on: date>>, batch bigint")


def lapses_between(days: Column) -> Column:
    """Order days that no other follows within ``LAPSE_DAYS``, with the next one after that."""
    in_order = F.array_sort(days)
    gaps = F.transform(in_order, lambda day, at: F.struct(
        day.alias("last_order_date"), F.date_add(day, LAPSE_DAYS).alias("lapsed_on"),
        F.get(in_order, at + 1).alias("returned_on")))
    return F.filter(gaps, lambda gap: gap["returned_on"].isNull() | (gap["returned_on"] > gap["lapsed_on"]))


def order_days_of(fact: DataFrame) -> DataFrame:
    """The distinct order days of every customer; as many as the calendar allows."""
    known = fact.where("customer_id is not null and order_date is not null")
    return known.groupBy("customer_id").agg(F.collect_set("order_date").alias("days"))


class LapseHistory:
    """``foreachBatch`` sink with the lapses of the customers that each micro-batch touched.

    A batch adds one row per touched customer and rewrites nothing; a customer's
    latest row holds.  So back-dated lines correct earlier alerts, and a
    replayed batch replaces itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        # Appending no rows creates the table once, so reads never miss it.
        spark.createDataFrame([], HISTORY_SCHEMA).write.partitionBy("batch").mode("append").parquet(self.root)

    def __call__(self, touched: DataFrame, batch: int) -> None:
        rows = touched.select("customer_id", F.array_max("days").alias("latest"), lapses_between(F.col("days")).alias("lapses"))
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One row per lapse whose day the order dates of all customers have passed."""
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(self.root)
        today = stored.agg(F.max("latest").alias("today"))  # one row
        current = stored.groupBy("customer_id").agg(F.max_by("lapses", "batch").alias("lapses"))
        found = current.select("customer_id", F.inline("lapses"))
        return found.join(F.broadcast(today), F.col("lapsed_on") < F.col("today")).drop("today")


def start_lapsed_customers(
    spark: SparkSession, source: str, root: str, checkpoint: str, *, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, LapseHistory]:
    """Keep alerts on lapsed customers current while order lines arrive under ``source``.

    Spark's state holds each customer's order days, so no line is too late to count.
    """
    fact = spark.sql(FACT_SALES_SQL, sales=clean_sales(sales_stream(spark, source, max_files_per_trigger)))
    history = LapseHistory(spark, root)
    writer = order_days_of(fact).writeStream.outputMode("update").foreachBatch(history).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(), history


# DuckDB statement of the alerts over all raw lines.
STREAM_LAPSED_CUSTOMERS_SQL = GOLD_CTES_SQL + """
, d AS (SELECT DISTINCT customer_id, order_date FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next, max(order_date) OVER () AS today FROM d)
SELECT customer_id, order_date AS last_order_date, order_date + 180 AS lapsed_on, next AS returned_on
FROM n WHERE order_date + 180 < today AND (next IS NULL OR next > order_date + 180)
"""
