"""CRM customer record changes as a stream, reduced to the latest record per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.incremental import split_by_keys
from strata.plans.silver import latest_cleansed_customers
from strata.schemas import RAW, SILVER
from strata.session import stored


def customer_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW["crm_cust_info"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


class LatestCustomersWriter:
    """``foreachBatch`` sink: replace stored customers by the batch's new winners.

    The streaming aggregation upstream keeps the winning record per id in its
    state store, so every row it emits is final for its id so far; the sink
    swaps those ids' rows in a new version of the table and publishes it.
    Replaying a batch writes the same version again.
    """

    def __init__(self, root: str, spark: SparkSession | None = None):
        self.root = root.rstrip("/")
        if spark is not None:
            # Appending no rows creates the version log once, so reads never miss it.
            spark.createDataFrame([], "epoch bigint, path string").write.mode("append").parquet(self._pointer())

    def _pointer(self) -> str:
        return f"{self.root}/_versions"

    def latest_version(self, spark: SparkSession, below: int | None = None) -> str | None:
        """Folder of the newest version, optionally only among batches before ``below``."""
        versions = spark.read.schema("epoch bigint, path string").parquet(self._pointer())
        if below is not None:
            versions = versions.filter(F.col("epoch") < below)
        row = versions.orderBy(F.desc("epoch")).limit(1).collect()
        return row[0].path if row else None

    def table(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        path = self.latest_version(spark, below)
        if path is None:
            return spark.createDataFrame([], SILVER["crm_cust_info"])
        return spark.read.schema(SILVER["crm_cust_info"]).parquet(path)

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        # Read for the ids and for the rows, so written once: the aggregation upstream runs a single time.
        self._replace(stored(updates, "latest-customers"), epoch_id)

    def _replace(self, updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession
        # A replayed batch builds on the version before it, never on its own output.
        current = self.table(spark, below=epoch_id)
        _, kept = split_by_keys(current, updates, "cst_id")
        path = f"{self.root}/epoch={epoch_id}"
        kept.unionByName(updates.select(*SILVER["crm_cust_info"].fieldNames())).write.mode("overwrite").parquet(path)
        spark.createDataFrame([(epoch_id, path)], "epoch bigint, path string").write.mode("append").parquet(self._pointer())


def start_customer_latest(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, LatestCustomersWriter]:
    """Keep the latest cleansed record per customer id from arriving records.

    The winner per id is a streaming aggregation (update mode) whose state
    is checkpointed with the query, so a restart resumes with the same state
    and neither loses nor repeats records.
    """
    latest = latest_cleansed_customers(customer_stream(spark, source, max_files_per_trigger))
    sink = LatestCustomersWriter(root, spark)
    writer = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(), sink
