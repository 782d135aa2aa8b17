"""Lookup joins.

None asks for a broadcast of a lookup: adaptive execution picks it where the
lookup's measured bytes are small, and splits hot keys elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed keys are marked in so many rows of 64 numbers of 64 bits: 16 MB, however many keys there are.
MARK_ROWS = 1 << 15


def enrich(
    base: DataFrame,
    lookup: DataFrame,
    condition: Column,
    columns: Sequence[Column],
) -> DataFrame:
    """Left join ``lookup`` onto ``base`` and keep ``columns``.

    Every base row survives; a repeated lookup key multiplies rows and a
    NULL key never matches.
    """
    return base.join(lookup, condition, "left").select(*columns)


def valid_version_condition(
    on_date: Column, start: Column, end: Column
) -> Column:
    """``start <= on_date <= end`` with an open (NULL) end; NULL dates never match."""
    return (start <= on_date) & (end.isNull() | (on_date <= end))


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among those of ``keys``; NULL never is.

    For large tables of which ``keys`` names a small part.  Hashed keys are
    marked as bits in a table of fixed size that goes to all tasks.  Rows with
    an unmarked hash stay where they are read; only the others are dealt out
    and compared with the keys themselves.
    """
    hashed = F.xxhash64(key)
    at = F.pmod(hashed, F.lit(MARK_ROWS))
    word = F.shiftrightunsigned(hashed, 58).cast("int")
    bit = F.shiftrightunsigned(hashed, 52).bitwiseAND(F.lit(63)).cast("int")
    words = (
        keys.select(at.alias("_at"), word.alias("_word"), bit.alias("_bit"))
        .groupBy("_at", "_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    marks = words.groupBy("_at").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_map")).select(
        "_at", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.col("_map")[i], F.lit(0))).alias("_marks"))
    read = rows.withColumn("_at", at).join(F.broadcast(marks), "_at", "left")
    marked = F.coalesce(F.getbit(F.get("_marks", word), bit) == 1, F.lit(False))
    compared = read.where(marked).select(*rows.columns).join(keys, key, "left_anti")
    return read.where(~marked).select(*rows.columns).unionByName(compared)
