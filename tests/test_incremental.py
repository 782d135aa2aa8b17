"""Merges of batches: order independence, idempotence, recovery after a crash.

All rows are small invented examples built for the test.
"""

import datetime as dt
import uuid

import pytest

from strata.plans import incremental, silver
from strata.session import new_run_dir
from strata.sources.layers import Warehouse

CUST = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
PRD = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)


def private_warehouse(spark):
    tag = uuid.uuid4().hex[:8]
    return Warehouse.for_session(spark, new_run_dir(spark, "test-merge"), bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}")


def customers(spark):
    rows = []
    for i in range(60):
        cid = None if i % 19 == 0 else i % 23
        date = None if i % 13 == 0 else dt.date(2020 + i % 4, 1 + i % 12, 1 + i % 27)
        rows.append((cid, f"CU{i % 23}", f" n{i} ", f"l{i % 5}", " m" if i % 2 else "S", "f", date))
    return spark.createDataFrame(rows, CUST)


def test_upserts_in_any_order_equal_the_batch_rule(spark):
    raw = customers(spark)
    batches = [raw.filter(f"cst_create_date IS NULL OR month(cst_create_date) % 3 = {i}") for i in range(3)]
    expected = sorted(map(tuple, silver.latest_cleansed_customers(raw).collect()), key=str)
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        wh = private_warehouse(spark)
        for i in order:
            incremental.upsert_customers(wh, batches[i], f"b{i}")
        got = sorted(map(tuple, wh.table("silver", "crm_cust_info").collect()), key=str)
        assert got == expected


def products(spark):
    rows = []
    for i in range(40):
        key = None if i % 11 == 0 else f"AA-BB-P{i % 6}"
        start = None if i % 17 == 0 else dt.datetime(2019 + i % 6, 1 + i % 12, 1)
        rows.append((i, key, f"n{i}", None if i % 7 == 0 else 10 * i, "R ", start, None))
    return spark.createDataFrame(rows, PRD)


def test_product_merge_recovers_from_a_crash_before_recording(spark, monkeypatch):
    raw = products(spark)
    years = sorted({r[0] for r in raw.selectExpr("year(prd_start_dt)").collect() if r[0] is not None})
    batches = [(f"y{y}", raw.filter(f"year(prd_start_dt) = {y}")) for y in years]
    batches.append(("none", raw.filter("prd_start_dt IS NULL")))
    wh = private_warehouse(spark)
    for batch_id, batch in batches[:-2]:
        incremental.merge_product_versions(wh, batch, batch_id)
    crashing_id, crashing = batches[-2]
    original = incremental.BatchLedger.record

    def crash(self, batch_id, rows):
        raise RuntimeError("stopped before recording the batch")

    monkeypatch.setattr(incremental.BatchLedger, "record", crash)
    with pytest.raises(RuntimeError):
        incremental.merge_product_versions(wh, crashing, crashing_id)
    monkeypatch.setattr(incremental.BatchLedger, "record", original)
    assert incremental.merge_product_versions(wh, crashing, crashing_id)
    assert incremental.merge_product_versions(wh, *batches[-1][::-1])
    assert not incremental.merge_product_versions(wh, batches[0][1], batches[0][0])
    got = sorted(map(tuple, wh.table("silver", "crm_prd_info").collect()), key=str)
    want = sorted(map(tuple, silver.clean_products(raw).collect()), key=str)
    assert got == want
