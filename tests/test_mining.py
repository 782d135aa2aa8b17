"""Approximate and mined results against exact and brute-force versions."""

import itertools
import math
import os

import numpy as np
import pytest

from strata.plans import approx
from strata.plans.analytics import fact_from_raw
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_customer_estimates_within_bounds(spark, sf001, con):
    exact = {r[0]: (r[1], r[2]) for r in con.execute(approx.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    got = approx.approx_distinct_customers_by_month(spark, sf001).collect()
    assert {r.order_month for r in got} == set(exact)
    for r in got:
        lines, n = exact[r.order_month]
        assert r.line_count == lines
        assert abs(r.approx_customers - n) <= 0.05 * n
        if n < 100:
            assert r.approx_customers == n


def test_quantiles_within_rank_error(spark, sf001, con):
    amounts = {}
    for year, sales in con.execute(approx.SALES_AMOUNTS_BY_YEAR_SQL).fetchall():
        amounts.setdefault(year, []).append(sales)
    for r in approx.approx_sales_quantiles(spark, sf001).collect():
        vals = np.array(sorted(amounts[r.order_year]))
        n = len(vals)
        assert r.line_count == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert (vals < v).sum() <= (q + 0.01) * n and (vals <= v).sum() >= (q - 0.01) * n
