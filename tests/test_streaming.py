"""Streaming sinks: replaying a micro-batch gives the same stored result.

All rows are small invented examples built for the test.
"""

import datetime as dt

from strata.plans.silver import latest_cleansed_customers
from strata.schemas import RAW
from strata.session import new_run_dir
from strata.sources.layers import Warehouse
from strata.streaming.customers import LatestCustomersWriter, start_customer_latest
from strata.streaming.lapsed import start_lapsed_customers
from strata.streaming.shipments import ORDERS, SHIPMENTS, finish_unshipped_orders, start_unshipped_orders
from strata.streaming.sales import DailyTotalsWriter, daily_totals_of, start_sales_to_silver

FACT = (
    "order_number string, order_id string, customer_id bigint, order_date date, shipping_date date, "
    "due_date date, sales int, quantity int, price int"
)
CUST = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)


def d(day):
    return None if day is None else dt.date(2024, 1, 1) + dt.timedelta(days=day)


def lines(spark, spec):
    rows = [(o, "P1", 1, d(day), None, None, s, 1, s) for o, day, s in spec]
    return spark.createDataFrame(rows, FACT)


def test_daily_totals_survive_replays_and_late_lines(spark):
    b0 = lines(spark, [("SO1", 0, 10), ("SO1", 0, 10), ("SO2", 1, None), (None, 1, 5), ("SO3", None, 7)])
    b1 = lines(spark, [("SO4", 2, 3), ("SO1", 0, 1), ("SO5", 0, 2), ("SO6", None, None)])  # late lines for day 0
    b2 = lines(spark, [("SO2", 1, 4)])
    sink = DailyTotalsWriter(new_run_dir(spark, "test-daily"), spark)
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)  # replayed after a failure
    sink(b2, 2)
    got = sorted(map(tuple, sink.totals(spark).collect()), key=str)
    want = sorted(map(tuple, daily_totals_of(b0.unionByName(b1).unionByName(b2)).collect()), key=str)
    assert got == want


def test_latest_customers_survive_replays(spark):
    rows = [
        (1, "CU1", "a", "b", "M", "F", dt.date(2024, 1, 1)),
        (1, "CU1", "c", "d", "S", "M", None),
        (2, "CU2", "e", "f", "M", "F", dt.date(2023, 1, 1)),
        (None, "CUx", "g", "h", "M", "F", dt.date(2022, 1, 1)),
        (2, "CU2", "i", "j", "S", "M", dt.date(2024, 5, 1)),
        (None, "CUy", "k", "l", "M", "F", dt.date(2021, 1, 1)),
    ]
    raw = spark.createDataFrame(rows, CUST)
    first, second = raw.limit(3), spark.createDataFrame(rows[3:], CUST)
    sink = LatestCustomersWriter(new_run_dir(spark, "test-latest"), spark)
    # The upstream aggregation emits the winners so far for the ids it saw.
    sink(latest_cleansed_customers(first), 0)
    winners = latest_cleansed_customers(raw)
    touched = winners.join(second.select("cst_id").distinct(), winners["cst_id"].eqNullSafe(second["cst_id"]), "left_semi")
    sink(touched, 1)
    sink(touched, 1)  # replayed
    got = sorted(map(tuple, sink.table(spark).collect()), key=str)
    assert got == sorted(map(tuple, winners.collect()), key=str)


def test_latest_customers_stream_restarts(spark):
    run = new_run_dir(spark, "test-customer-stream")
    rows = [(i % 40, f"CU{i}", " a", "b", "M", "F", None if i % 31 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=i * 7 % 900)) for i in range(300)]
    for part in (rows[:100], rows[100:250], rows[250:]):
        # Each part is a new file; every start after the first resumes from the checkpoint.
        spark.createDataFrame(part, RAW["crm_cust_info"]).coalesce(1).write.mode("append").parquet(f"{run}/source")
        query, sink = start_customer_latest(spark, f"{run}/source", f"{run}/latest", f"{run}/checkpoint")
        query.awaitTermination()
    got = {r.cst_id: r for r in sink.table(spark).collect()}
    want = {r.cst_id: r for r in latest_cleansed_customers(spark.createDataFrame(rows, RAW["crm_cust_info"])).collect()}
    assert len(got) == 40 and sink.table(spark).count() == 40
    assert {k: r.cst_create_date for k, r in got.items()} == {k: r.cst_create_date for k, r in want.items()}


def test_two_sources_fill_one_warehouse(spark):
    run = new_run_dir(spark, "test-two-sources")
    wh = Warehouse.for_session(spark, run, bronze="two_bronze", silver="two_silver", gold="two_gold")
    line = ("SO1", "P1", 1, 20240101, 20240103, 20240110, 10, 1, 10)
    for source, n in (("a", 300), ("b", 200), ("a", 50)):
        spark.createDataFrame([line] * n, RAW["crm_sales_details"]).coalesce(1).write.mode("append").parquet(f"{run}/{source}")
        start_sales_to_silver(wh, f"{run}/{source}", f"{run}/checkpoint-{source}").awaitTermination()
    assert wh.table("silver", "crm_sales_details").count() == wh.table("bronze", "crm_sales_details").count() == 550


def test_back_dated_lines_correct_lapse_alerts(spark):
    run = new_run_dir(spark, "test-lapsed")
    line = lambda customer, day: ("SO1", "P1", customer, day, None, None, 10, 1, 10)
    arriving = [
        ([line(1, 20230101), line(2, 20230101), line(2, 20230601), line(None, 20230101)], []),
        ([line(3, 20231231)], [(1, d(-365), None), (2, d(-214), None)]),
        # Customer 1 had ordered in May after all; customer 2 comes back.
        ([line(1, 20230501), line(2, 20240101)], [(1, d(-245), None), (2, d(-214), d(0))]),
    ]
    for lines_, alerts in arriving:
        spark.createDataFrame(lines_, RAW["crm_sales_details"]).coalesce(1).write.mode("append").parquet(f"{run}/source")
        query, history = start_lapsed_customers(spark, f"{run}/source", f"{run}/alerts", f"{run}/checkpoint")
        query.awaitTermination()
        found = history.alerts(spark).collect()
        assert sorted((r.customer_id, r.last_order_date, r.returned_on) for r in found) == alerts
        assert all(r.lapsed_on - r.last_order_date == dt.timedelta(days=180) for r in found)


def test_orders_are_reported_once_their_days_have_passed(spark):
    run = new_run_dir(spark, "test-unshipped")
    paths = [f"{run}/{name}" for name in ("orders", "shipments", "late", "checkpoint")]
    arriving = [
        ([("in time", d(0)), ("too late", d(0)), ("before", d(1)), ("never", d(1))], [("before", d(0)), ("in time", d(14))]),
        ([("waiting", d(40)), ("last day", d(40))], [("too late", d(15)), ("waiting", d(39))]),
        ([], [("last day", d(54))]),
    ]
    for placed, shipped in arriving:
        for rows, schema, path in (([(n, 1, day, None) for n, day in placed], ORDERS, paths[0]), (shipped, SHIPMENTS, paths[1])):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        start_unshipped_orders(spark, *paths).awaitTermination()
    finish_unshipped_orders(spark, *paths)
    found = [r.order_number for r in spark.read.schema(ORDERS).parquet(paths[2]).collect()]
    assert sorted(found) == ["before", "never", "too late", "waiting"]


def test_orders_given_out_at_the_end_are_taken_back_when_events_follow(spark):
    run = new_run_dir(spark, "test-unshipped-again")
    paths = [f"{run}/{name}" for name in ("orders", "shipments", "late", "checkpoint")]
    arriving = [
        ([("ships later", d(0)), ("never", d(0))], [("other", d(2))], ["never", "ships later"]),
        # Shipments run ahead and repeat; the latest order still waits for them.
        ([("ahead", d(1))], [("ships later", d(3)), ("ahead", d(5)), ("ahead", d(5)), ("next", d(30))], ["never"]),
        ([("next", d(29)), ("last", d(31))], [], ["last", "never"]),
    ]
    for placed, shipped, late in arriving:
        for rows, schema, path in (([(n, 1, day, None) for n, day in placed], ORDERS, paths[0]), (shipped, SHIPMENTS, paths[1])):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        finish_unshipped_orders(spark, *paths)
        assert sorted(r.order_number for r in spark.read.schema(ORDERS).parquet(paths[2]).collect()) == late
