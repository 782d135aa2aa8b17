"""Reports over a few made-up rows, with the expected rows written out."""

import datetime as dt
import itertools

from strata.plans import analytics, approx, customer_history, quality, star
from strata.schemas import RAW

D = dt.date
FACT = (
    "order_number string, order_id string, customer_id bigint, order_date date, shipping_date date, due_date date, "
    "sales int, quantity int, price int")


def fact(spark, *lines):
    """Sales of (order, product, customer, date, amount)."""
    return spark.createDataFrame([(o, p, c, d, None, None, s, 1, s) for o, p, c, d, s in lines], FACT)


def star_frames(spark):
    """Customer 1 has two ERP rows; product P has two overlapping versions, one of them open."""
    sales = fact(
        spark, ("SO1", "P", 1, D(2024, 1, 5), 10), ("SO1", None, None, D(2024, 1, 5), 3), ("SO2", "P", 2, D(2023, 6, 1), 7),
        ("SO3", "Q", 2, None, 5))
    customers = spark.createDataFrame(
        [(1, "A", "Germany", "Male", None), (1, "A", "France", "Male", None), (2, "B", None, None, None), (None, "C", "X", "N/A", None)],
        "customer_id bigint, customer_key string, country string, gender string, birth_date date")
    products = spark.createDataFrame(
        [(1, "P", "old", D(2023, 1, 1), D(2024, 1, 31), "Bikes"), (2, "P", "new", D(2024, 1, 1), None, "Parts"),
         (3, None, "none", D(2020, 1, 1), None, "Lost")],
        "product_id bigint, product_key string, product_name string, start_date date, end_date date, category string")
    for name, kind in [("product_line", "string"), ("product_cost", "int"), ("subcategory", "string")]:
        products = products.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    return sales, customers, products


def joined(spark, version):
    rows = star.sales_star(*star_frames(spark), version).select("order_number", "sales", "country", "product_name").collect()
    return sorted(map(tuple, rows), key=str)


def test_current_star_takes_open_versions_and_keeps_every_sale(spark):
    assert joined(spark, "current") == [
        ("SO1", 10, "France", "new"), ("SO1", 10, "Germany", "new"), ("SO1", 3, None, None),
        ("SO2", 7, None, "new"), ("SO3", 5, None, None)]


def test_as_of_star_takes_all_versions_valid_on_the_order_date(spark):
    assert joined(spark, "as_of") == [
        ("SO1", 10, "France", "new"), ("SO1", 10, "France", "old"), ("SO1", 10, "Germany", "new"), ("SO1", 10, "Germany", "old"),
        ("SO1", 3, None, None), ("SO2", 7, None, "old"), ("SO3", 5, None, None)]


def test_sales_report_groups_missing_values_together(spark):
    report = star.sales_report_of(star.with_order_year(star.sales_star(*star_frames(spark), "current")))
    got = {(r.country, r.category, r.order_year): (r.total_sales, r.line_count, r.order_count) for r in report.collect()}
    assert got == {
        ("France", "Parts", 2024): (10, 1, 1), ("Germany", "Parts", 2024): (10, 1, 1), (None, None, 2024): (3, 1, 1),
        (None, "Parts", 2023): (7, 1, 1), (None, None, None): (5, 1, 1)}


def test_growth_needs_the_calendar_year_before(spark):
    rows = [(None, D(2021, 1, 1), 4), (None, D(2022, 1, 1), 6), ("A", D(2021, 1, 1), 4), ("A", D(2023, 1, 1), 5)]
    sales = spark.createDataFrame(rows, "category string, order_date date, sales int")
    got = {(r.category, r.order_year): (r.prev_sales, r.growth) for r in analytics.year_over_year_of(sales).collect()}
    assert got == {(None, 2021): (None, None), (None, 2022): (4, 0.5), ("A", 2021): (None, None), ("A", 2023): (None, None)}


def test_late_orders_compare_numbers_of_any_length(spark):
    orders = spark.createDataFrame(
        [("SO9", D(2024, 3, 1), 1), ("SO10", D(2024, 2, 1), 2), ("SO" + "9" * 400, D(2024, 2, 28), 3), ("SOx", D(2020, 1, 1), 4),
         ("SO010", D(2024, 2, 2), 5)],
        "order_number string, order_date date, total_sales int")
    got = {(r.order_number, r.max_prior_date, r.days_late) for r in analytics.late_orders_of(orders).collect()}
    assert got == {("SO10", D(2024, 3, 1), 29), ("SO010", D(2024, 3, 1), 28)}


def test_scores_share_ties_and_count_from_one(spark):
    sales = fact(spark, *[(f"SO{c}", "P", c, D(2024, 1, 1), s) for c, s in [(1, 5), (2, 5), (3, 9), (4, 20), (5, 30)]])
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in analytics.rfm_of(sales).collect()}
    assert got == {1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 1, 3), 4: (1, 1, 4), 5: (1, 1, 5)}


def test_distinct_customers_per_month(spark):
    sales = fact(spark, ("1", "P", 1, D(2024, 1, 1), 1), ("2", "P", 1, D(2024, 1, 9), 1), ("3", "P", 2, None, 1), ("4", "P", None, None, 1))
    assert set(map(tuple, approx.approx_distinct_by_month_of(sales).collect())) == {(D(2024, 1, 1), 2, 1), (None, 1, 1)}


def test_category_gaps_group_missing_keys(spark):
    products = spark.createDataFrame([(" AC-HE-1",), ("AC-HE-1",), ("AC-HE-2",), ("BI-RB-9",), ("AC",), (None,)], "prd_key string")
    categories = spark.createDataFrame([("BI_RB",), ("BI_RB",), (None,)], "id string")
    assert set(map(tuple, quality.mapping_gaps_of(products, categories).collect())) == {
        ("AC-HE", "AC_HE", 3, 2), ("AC", "AC", 1, 1), (None, None, 1, 0)}


def test_customer_versions(spark):
    rows = [
        (1, "K", " Ann", "Lee", "S", "F", D(2024, 1, 1)), (1, "K", "Ann", "Lee", "s", "F", D(2024, 2, 1)),
        (1, "K", "Ann", "Ray", "M", "F", D(2024, 3, 1)), (1, "K", "Ann", "Ray", "M", "F", D(2024, 3, 1)),
        (1, "K", "Ann", "Lee", "S", "F", None), (2, "L", None, None, None, None, None), (None, "M", "x", "y", "S", "M", D(2024, 1, 1)),
    ]
    got = customer_history.customer_versions_of(spark.createDataFrame(rows, RAW["crm_cust_info"])).collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, "Ann", "Lee", "Single", "Female", D(2024, 1, 1), D(2024, 2, 29), False),
        (1, 2, "Ann", "Ray", "Married", "Female", D(2024, 3, 1), None, False),
        (1, 3, "Ann", "Lee", "Single", "Female", None, None, True),
        (2, 1, None, None, "N/A", "N/A", None, None, True)]
