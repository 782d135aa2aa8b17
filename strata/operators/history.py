"""Record history operators: latest record per key and version ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    nulls_latest: bool = True,
) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by`` values.

    With ``nulls_latest`` a NULL ordering value counts as the latest.  NULL
    keys form one group.  Ties go to the row whose remaining columns are
    greatest, so the choice does not depend on partitioning.

    This is an aggregation (``max`` of a struct), not a window: Spark combines
    it map-side before the shuffle, so one key holding a large share of the
    rows costs one partial row per input partition rather than one task
    holding all of them.
    """
    keys, order_by = list(keys), list(order_by)
    payload = [c for c in df.columns if c not in keys]
    rank = []
    for i, c in enumerate(order_by):
        flag = F.col(c).isNull() if nulls_latest else F.col(c).isNotNull()
        rank += [flag.alias(f"_o{i}_flag"), F.col(c).alias(f"_o{i}")]
    best = F.max(F.struct(*rank, *[F.col(c).alias(f"_p_{c}") for c in payload]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best._p_{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def close_versions(
    df: DataFrame, keys: Sequence[str], start: str, *, end_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``end_col``: the day before the next version of the same key starts.

    Versions are ordered by ``start`` ascending with NULL starts last, then
    by ``tie_break``.  The last version, and one followed by a NULL start,
    stay open (NULL).  Two versions starting on one day give the first an
    end before its own start, as the rule implies.

    The next start is looked up among the distinct starts of a key, which the
    calendar bounds, so a key with very many rows is never in one task.  Rows
    that share a start only settle which of them is last.
    """
    distinct = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(start).alias("_start")).distinct()
    onward = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy(F.col("_start").asc_nulls_last())
    nexts = distinct.withColumn("_next", F.lead("_start").over(onward))
    ties = [F.col(c).asc_nulls_last() for c in tie_break] or [F.col(start)]
    same_start = Window.partitionBy(*keys, start).orderBy(*ties)
    ranked = df.withColumn("_followed", F.lead(F.lit(True)).over(same_start))
    cond = F.col(start).eqNullSafe(F.col("_start"))
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    following = F.when(F.col("_followed"), F.col(start)).otherwise(F.col("_next"))
    return ranked.join(nexts, cond, "left").select(
        *[F.col(c) for c in df.columns if c != end_col], F.date_sub(following.cast("date"), 1).alias(end_col))
