"""Reading corpus tables and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Numbering spreads each group over so many cells.
GROUP_CELLS = 64


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def number_rows(rows: DataFrame, group: str, order: list[Column], out: str, cells: int | Column = GROUP_CELLS) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``, without a gap.

    No task holds a whole group: its rows are dealt to ``cells`` by a hash of
    the order columns, numbered there, and moved on by the counts of the
    cells before.  ``cells`` may differ between groups.  ``group`` must take
    a bounded number of values, since the counts of all (group, cell) pairs
    are broadcast.
    """
    cells = F.lit(cells) if isinstance(cells, int) else cells
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), cells).cast("int"))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_of")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (
        dealt.withColumn("_at", F.row_number().over(within) - 1)
        .join(F.broadcast(before), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
        .withColumn(out, F.col("_before") + F.col("_at"))
        .drop("_cell", "_group", "_of", "_before", "_at")
    )
