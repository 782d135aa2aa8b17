"""Physical plans: no Python in the hot path, no needless shuffles, pushdown."""

import os

from strata.plans import analytics, silver, star
from strata.sources.raw import read_raw


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_only_transforms_do_not_shuffle(spark, sf001):
    for table, fn in [
        ("crm_sales_details", silver.clean_sales),
        ("erp_cust_az12", silver.clean_demographics),
        ("erp_loc_a101", silver.clean_locations),
        ("erp_px_cat_g1v2", silver.clean_categories),
    ]:
        plan = plan_of(fn(read_raw(spark, sf001, table)))
        assert "Exchange" not in plan, table


def test_no_python_evaluation_in_star_and_report(spark, sf001):
    for df in [star.sales_report(spark, sf001), analytics.monthly_sales(spark, sf001), star.sales_star_as_of(spark, sf001)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_as_of_join_is_not_a_nested_loop(spark, sf001):
    plan = plan_of(star.sales_star_as_of(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    fact = analytics.fact_from_raw(spark, sf001).filter("customer_id = 100001").select("sales")
    plan = plan_of(fact)
    assert "PushedFilters: [IsNotNull(sls_cust_id), EqualTo(sls_cust_id,100001)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and os.path.basename(sf001) in line][0]
    assert "sls_ord_num" not in scan  # unused columns are not read


def test_star_joins_follow_measured_sizes(spark, sf001):
    from strata.plans.gold import star_from_raw

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = star_from_raw(spark, sf001)
        plan = plan_of(star.sales_star(g["fact_sales"], g["dim_customer"], g["dim_product"], "current"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # No hint forces a dimension onto every executor.
    assert plan.count("SortMergeJoin") >= 2 and "BroadcastHashJoin" not in plan


def test_reports_scan_the_sales_once(spark, sf001):
    from strata.plans import approx

    for df in [
        analytics.category_year_over_year(spark, sf001), approx.approx_distinct_customers_by_month(spark, sf001),
        analytics.monthly_sales(spark, sf001),
    ]:
        scans = [line for line in plan_of(df).splitlines() if "FileScan parquet" in line and "sls_order_dt" in line]
        assert len(scans) == 1


def test_a_filter_on_the_reason_parses_each_line_once(spark, tmp_path):
    from strata.sources.csv import validate_lines

    (tmp_path / "sales.csv").write_text("header\n")
    lines = validate_lines(spark, str(tmp_path), "crm_sales_details").filter("reason is not null")
    lines.count()
    filters = [line for line in plan_of(lines).split("== Initial Plan ==")[0].splitlines() if "from_csv(" in line and "Filter" in line]
    assert filters and all(line.count("from_csv(") == 1 for line in filters)


def test_only_lines_of_named_orders_are_dealt_out(spark):
    from strata.operators.joins import rows_without

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = spark.range(0, 20_000, 100).selectExpr("concat('SO', id) as order_number")
        lines = spark.range(20_000).selectExpr("if(id % 50 = 1, null, concat('SO', id)) as order_number", "id")
        rest = rows_without(lines, keys, "order_number")
        found = [r.id for r in rest.collect()]
        plan = rest._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(found) == [i for i in range(20_000) if i % 100]
    # No exchange lies between the unmarked rows and the result.
    stages = plan.toString().split("== Initial Plan ==")[0]
    first = stages[stages.index("Union"):].split("SortMergeJoin")[0]
    assert "BroadcastHashJoin" in first and "hashpartitioning(order_number" not in first
