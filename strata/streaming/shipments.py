"""Orders that did not ship in time, from a stream of orders and a stream of shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import GOLD_CTES_SQL
from strata.streaming.sales import _trigger

SHIPPING_DAYS = 14
ORDERS = "order_number string, customer_id bigint, order_date date, first_due_date date"
SHIPMENTS = "order_number string, shipping_date date"
# The latest date of either stream in a micro-batch.
DAYS = "placed date, shipped date, batch bigint"


def unshipped(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders without a shipment from their own day to ``SHIPPING_DAYS`` later."""
    # Repeated shipments are combined before rows are dealt out by order.
    shipped = shipments.select(F.col("order_number").alias("shipped_number"), "shipping_date").distinct()
    in_time = F.col("shipping_date").between(F.col("order_date"), F.date_add("order_date", SHIPPING_DAYS))
    return orders.join(shipped, (F.col("order_number") == F.col("shipped_number")) & in_time, "left_anti")


class UnshippedOrders:
    """``foreachBatch`` sink that gives out orders once their days have passed in both streams.

    A micro-batch and the events that still wait are compared in one join.
    Orders wait until they ship or their days are over, shipments as long as
    orders of their day can follow.  What waits is stored for each batch under
    ``state``, so a replayed batch replaces itself.
    """

    def __init__(self, target: str, state: str):
        self.target, self.state = target.rstrip("/"), state.rstrip("/")

    def _orders(self, spark: SparkSession, batch: int, over: bool) -> DataFrame:
        found = spark.read.schema(f"{ORDERS}, over boolean").parquet(f"{self.state}/orders/batch={batch}")
        return found.where(F.col("over") == over).drop("over")

    def __call__(self, events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        events.agg(F.max("order_date").alias("placed"), F.max("shipping_date").alias("shipped")).write.mode("overwrite").parquet(
            f"{self.state}/days/batch={batch}")
        days = spark.read.schema(DAYS).parquet(f"{self.state}/days").where(F.col("batch") <= batch)
        placed, shipped = days.agg(F.max("placed"), F.max("shipped")).first()

        orders = events.where("order_number is not null and order_date is not null").select(
            "order_number", "customer_id", "order_date", "first_due_date")
        shipments = events.where("order_number is not null and shipping_date is not null").select("order_number", "shipping_date")
        if batch:
            orders = orders.unionByName(self._orders(spark, batch - 1, over=False))
            shipments = shipments.unionByName(spark.read.schema(SHIPMENTS).parquet(f"{self.state}/shipments/batch={batch - 1}"))
        # Events of the latest day may still arrive.
        over = F.lit(False) if None in (placed, shipped) else F.date_add("order_date", SHIPPING_DAYS) < min(placed, shipped)
        unshipped(orders, shipments).withColumn("over", over).write.mode("overwrite").parquet(f"{self.state}/orders/batch={batch}")
        waiting = shipments if placed is None else shipments.where(F.col("shipping_date") >= placed)
        waiting.write.mode("overwrite").parquet(f"{self.state}/shipments/batch={batch}")
        self._orders(spark, batch, over=True).write.mode("overwrite").parquet(f"{self.target}/batch={batch}")

    def finish(self, spark: SparkSession) -> None:
        """Give out the orders that still wait; should events follow after all, the next micro-batch takes these back."""
        last = spark.read.schema(DAYS).parquet(f"{self.state}/days").agg(F.max("batch")).first()[0]
        self._orders(spark, last, over=False).write.mode("overwrite").parquet(f"{self.target}/batch={last + 1}")


def start_unshipped_orders(
    spark: SparkSession, orders: str, shipments: str, target: str, checkpoint: str, *,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append orders that did not ship in time to the Parquet table at ``target``.

    Files arrive in the folders ``orders`` and ``shipments`` by ascending date;
    either stream may run ahead.  Each micro-batch has its own folder in the
    table, so a restart neither loses nor repeats an order.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    placed, shipped = (
        spark.readStream.schema(schema).options(**options).parquet(path) for schema, path in ((ORDERS, orders), (SHIPMENTS, shipments)))
    events = placed.unionByName(shipped, allowMissingColumns=True)
    writer = events.writeStream.foreachBatch(UnshippedOrders(target, f"{checkpoint}/waiting")).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def finish_unshipped_orders(spark: SparkSession, orders: str, shipments: str, target: str, checkpoint: str) -> None:
    """Also give out the orders that were still waiting when both streams ended."""
    start_unshipped_orders(spark, orders, shipments, target, checkpoint).awaitTermination()
    UnshippedOrders(target, f"{checkpoint}/waiting").finish(spark)


# DuckDB statement of the same comparison over all raw lines.
STREAM_UNSHIPPED_ORDERS_SQL = GOLD_CTES_SQL + """
, o AS (SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date, min(due_date) AS first_due_date
        FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1)
SELECT * FROM o WHERE order_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fact_sales s WHERE s.order_number = o.order_number AND s.shipping_date BETWEEN o.order_date AND o.order_date + 14)
"""
