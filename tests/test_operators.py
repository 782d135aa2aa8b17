"""Distributed prefix and rank operators against brute-force versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.ranking import competition_rank, prefix_aggregate

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_competition_rank_matches_brute_force(spark, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    got = {r.i: r.rk for r in competition_rank(df, "v", "rk", buckets=4).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            expected = len(present) + 1
        else:
            expected = 1 + sum(1 for w in present if w < v)
        assert got[i] == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=80, unique=True))
def test_exclusive_running_max_and_sum(spark, keys):
    df = spark.createDataFrame([(k, (k * 7) % 13) for k in keys], "k int, x int")
    order = [F.col("k")]
    mx = {r.k: r.m for r in prefix_aggregate(df, order, "x", "m", "max", buckets=5).collect()}
    sm = {r.k: r.s for r in prefix_aggregate(df, order, "x", "s", "sum", buckets=5).collect()}
    for k in keys:
        before = [(j * 7) % 13 for j in keys if j < k]
        assert mx[k] == (max(before) if before else None)
        assert sm[k] == (sum(before) if before else None)
