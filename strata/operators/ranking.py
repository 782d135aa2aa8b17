"""Order-dependent aggregates over a whole table without a single-task window.

An unpartitioned window (a global rank or running total) sorts every row in
one task.  These operators spread the work: rows are range-partitioned in the
wanted order, each partition computes its local prefix in parallel, and a
small table of partition totals supplies the offset of every earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage


def prefix_aggregate(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    how: str = "sum",
    *,
    inclusive: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over all rows before this one.

    ``order`` gives the row order.  With ``inclusive`` the row itself is
    included.  Rows with equal order values are still distinct rows; callers
    that need ties to share a result aggregate them first.  Without
    ``buckets`` the session's shuffle settings decide how many ranges there
    are.
    """
    fn = {"sum": F.sum, "max": F.max}[how]
    ranged = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    # Range bounds are sampled: kept, so that totals and rows agree on them.
    staged = cut_lineage(ranged.withColumn("_bucket", F.spark_partition_id()))
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = staged.withColumn("_local", fn(value).over(local_w))
    totals = staged.groupBy("_bucket").agg(fn(value).alias("_total"))
    # One row per partition of the shuffle, here and in the broadcast.
    offset_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", fn("_total").over(offset_w).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_bucket", "left")
    if how == "sum":
        combined = F.when(
            F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_bucket", "_local", "_offset")


def competition_rank(
    df: DataFrame, col: str, out: str, *, descending: bool = False, buckets: int | None = None
) -> DataFrame:
    """Add ``out``: 1 + the number of rows ordered strictly before (ties share a rank).

    Works on the distinct values with their multiplicities, so a value held
    by many rows is one row of the prefix computation; the ranks are then
    joined back by value.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    c = F.col(col)
    order = [c.desc_nulls_last() if descending else c.asc_nulls_last()]
    ranked = prefix_aggregate(counts, order, "_n", "_before", "sum", buckets=buckets)
    ranks = ranked.select(col, (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("bigint").alias(out))
    return df.join(ranks, df[col].eqNullSafe(ranks[col]), "left").drop(ranks[col])
