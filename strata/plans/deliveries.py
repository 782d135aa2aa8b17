"""Differences between two deliveries of the same extracts, for review before a reload."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Records of more rows than this are spread over several tasks.
RECORD_ROWS = 1_000_000
# The other records are dealt out whole, with about so many rows to a task.
TASK_ROWS = 250_000
# Stands for the whole row where the other places stand for single columns.
ROW = -1


def _differences(table: str, older: DataFrame, newer: DataFrame) -> DataFrame:
    columns = newer.columns
    key = F.col(columns[0]).cast("string").alias("_key")
    counted = older.select(key, *columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionAll(
        newer.select(key, *columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    sizes = counted.groupBy("_key").count().agg(
        F.sum("count"), F.collect_list(F.when(F.col("count") > RECORD_ROWS, F.struct("_key"))))
    total, large = sizes.first()
    tasks = math.ceil((total or 1) / TASK_ROWS)
    if not large:
        return _changes(table, columns, counted.repartition(tasks, "_key"))
    # There are few large records, since each holds very many rows.
    listed = F.broadcast(counted.sparkSession.createDataFrame([tuple(r) for r in large], "_large string"))
    is_large = F.col("_key").eqNullSafe(F.col("_large"))
    return _changes(table, columns, counted.join(listed, is_large, "left_anti").repartition(tasks, "_key")).unionAll(
        _changes(table, columns, counted.join(listed, is_large, "left_semi")))


def _changes(table: str, columns: list[str], counted: DataFrame) -> DataFrame:
    """Records that differ; rows dealt by ``_key`` are not shuffled again."""
    # Equal rows meet in one, with how often either delivery has them.
    rows = counted.groupBy("_key", *columns).agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    # Only rows that differ are taken apart into values: the others add as much to both sides.
    value = lambda at, text: F.struct(F.lit(at).alias("at"), text.cast("string").alias("value"))
    whole = value(ROW, F.lit(None))
    values = F.when(F.col("_before") == F.col("_after"), F.array(whole)).otherwise(
        F.array(whole, *[value(k, F.col(c)) for k, c in enumerate(columns)]))
    parts = rows.select("_key", "_before", "_after", (F.col("_before") != F.col("_after")).alias("_differs"), F.inline(values))
    sums = parts.groupBy("_key", "at", "value").agg(
        F.sum("_before").alias("before"), F.sum("_after").alias("after"), F.max("_differs").alias("differs"))
    of_rows = lambda c: F.max(F.when(F.col("at") == ROW, F.col(c)))
    changed = F.array_sort(F.collect_set(F.when((F.col("at") != ROW) & (F.col("before") != F.col("after")), F.col("at"))))
    records = sums.groupBy("_key").agg(
        of_rows("before").alias("rows_before"), of_rows("after").alias("rows_after"),
        of_rows("differs").alias("differs"), changed.alias("changed")).where("differs")
    names = F.array(*map(F.lit, columns))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return records.select(
        F.lit(table).alias("table_name"), F.col("_key").alias("record_key"), change.alias("change"), "rows_before", "rows_after",
        F.when(change == "changed", F.transform("changed", lambda k: F.get(names, k)))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def compare_deliveries(older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame]) -> DataFrame:
    """Every record that is added, removed or changed in ``newer``, one row per table and record.

    Both hold the same tables with the same columns.  The rows of a table that
    share their first column form one record; those without a value there form
    one too.  Rows and values compare in any order, and repeats count.  A
    record whose values only moved between its rows is changed, but in no
    column.  Nothing is written.
    """
    return reduce(DataFrame.unionAll, (_differences(t, older[t], newer[t]) for t in newer))
