"""Session-level helpers: the shared storage root and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting only what is measured small), coalesces small
# shuffle partitions towards the advisory size and splits skewed ones; ANSI
# mode makes bad casts and overflows fail loudly; RocksDB keeps streaming
# state (one row per customer for the latest-record stream) on local disk
# instead of executor memory.  The state store choice is fixed when a
# stream's checkpoint is created.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder this application may write to.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder, which is then also set as
    its checkpoint directory; on a cluster the setting is required, because
    a machine-local folder is invisible to the executors.  (The context may
    place its own checkpoints in a subfolder; this root is the folder itself
    when it is configured.)
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse storage")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared root."""
    return f"{shared_root(spark)}/strata/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and read it back.

    Used before a result is read several times (sampling, counting, joining),
    so the plan that produced it runs once.  The checkpoint is reliable: it
    lives in the shared folder and survives the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """``df`` written as Parquet to the shared folder and read back.

    For results that are read several times: the work behind them is done
    once, and a lost executor costs no more than a second read.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
