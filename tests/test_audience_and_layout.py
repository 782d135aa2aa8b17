"""Sketched overlaps, visits, waiting times and clustered files, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.audience import category_overlap_of, distinct_customers_of
from strata.plans.clustering import clustered, files_read_by_value
from strata.plans.survival import second_order_survival_of
from strata.plans.visits import visits_of


def test_overlap_estimates_stay_close_for_many_customers(spark):
    # Three categories of 400,000, 300,000 and 20 customers; the first two share 100,000.
    sold = {"a": (0, 400_000), "b": (300_000, 600_000), "c": (599_990, 600_010)}
    fact = spark.range(0).selectExpr("id customer_id", "'' order_id")
    for product, (first, end) in sold.items():
        fact = fact.unionByName(spark.range(first, end).selectExpr("id customer_id", f"'{product}' order_id"))
    products = spark.createDataFrame([(p, p.upper(), None) for p in sold] * 2, "product_key string, category string, end_date date")
    found = {(r[0], r[1]): r[2:] for r in category_overlap_of(fact, products).collect()}
    for (a, b), estimates in found.items():
        x, y = (set(range(*sold[k.lower()])) for k in (a, b))
        exact = (len(x), len(y), len(x & y), len(x | y))
        assert all(abs(e - v) <= 0.03 * exact[3] for e, v in zip(estimates, exact)), (a, b)
    assert sorted(found) == [("A", "B"), ("A", "C"), ("B", "C")]


def test_cube_without_customers_has_its_grand_total(spark):
    star = spark.createDataFrame([], "customer_id long, order_date date, country string, category string")
    assert [tuple(r) for r in distinct_customers_of(star).collect()] == [("all", None, None, None, 0)]


def test_customers_who_have_not_returned_count_as_waiting(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(0)), (1, day(0)), (1, day(10)), (2, day(0)), (2, day(30)), (3, day(25)), (4, day(0)), (None, day(90)), (5, None)]
    found = second_order_survival_of(spark.createDataFrame(rows, "customer_id long, order_date date")).collect()
    # After 10 days one of three has returned (one waits only since day 25); after 30 days, one of two.
    assert [(r.days, r.at_risk, r.returned, round(r.still_waiting, 6)) for r in found] == [(10, 3, 1, 0.666667), (30, 2, 1, 0.333333)]


def test_visits_follow_the_steps_in_order(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)
    events = [
        (1, at(0), "click"), (1, at(1), "view"), (1, at(1), "click"), (1, at(6, 30), "click"), (1, at(12, 30), "purchase"),  # six hours apart: one visit
        (1, at(18, 31), "purchase"), (1, at(18, 32), "view"),
        (2, at(5), "view"), (2, at(5, 30), "purchase"), (2, at(5, 40), None), (2, at(5, 40), None), (None, at(1), "view"), (2, None, "view"),
    ]
    found = visits_of(spark.createDataFrame(events, "user_id long, ts timestamp_ntz, event_type string")).collect()
    assert sorted((r.user_id, r.visit_start, r.event_count, r.steps_reached, r.purchased_at) for r in found) == [
        (1, at(0), 5, 3, at(12, 30)), (1, at(18, 31), 2, 1, None), (2, at(5), 3, 1, None)]


@pytest.mark.parametrize("rows", [0, 30, 40_000])
def test_clustered_files_are_even_and_narrow(spark, tmp_path, rows):
    # A third of all lines is one product, and some have no date or product.
    sales = spark.range(rows).select(
        F.expr("if(id % 50 = 0, null, date_add(date'2021-01-01', cast(xxhash64(id) % 700 as int)))").alias("sls_order_dt"),
        F.expr("case when id % 3 = 0 then 'P0' when id % 97 = 1 then null else concat('P', abs(xxhash64(id, 1)) % 500) end").alias("sls_prd_key"),
        F.col("id").alias("line"))
    clustered(sales, 100).write.parquet(str(tmp_path / "sales"))
    table = spark.read.schema(sales.schema).parquet(str(tmp_path / "sales"))
    assert table.exceptAll(sales).isEmpty() and table.count() == rows
    found = files_read_by_value(table)
    in_files = [r["count"] for r in table.groupBy("_metadata.file_path").count().collect()]
    if rows == 40_000:
        assert len(in_files) >= 64 and max(in_files) <= 3 * rows / len(in_files)
        shares = found.groupBy("column_name").agg(F.avg(F.col("files_read") / F.col("files_total")).alias("s")).collect()
        assert len(shares) == 2 and all(r.s <= 0.3 for r in shares)
    ranges = table.groupBy("_metadata.file_path").agg(F.min("sls_prd_key").alias("a"), F.max("sls_prd_key").alias("b")).collect()
    for r in found.where("column_name = 'sls_prd_key'").limit(40).collect():
        assert r.files_read == sum(f.a is not None and f.a <= r.value <= f.b for f in ranges)
