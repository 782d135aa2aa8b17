"""What readers of published tables, validators and reports see in awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from strata.plans.analytics import late_orders_of
from strata.plans.incremental import OPEN_FILES_SETTING, export_by_year
from strata.plans.quality import sales_rules
from strata.sources.csv import read_extract, validate_lines
from strata.sources.layers import Warehouse

DAY = dt.date


def test_second_export_is_what_the_name_shows(spark, tmp_path):
    wh = Warehouse.for_session(spark, str(tmp_path))
    schema = "order_number string, order_date date, sales int"
    for rows in ([("a", DAY(2021, 1, 1), 1)], [("b", DAY(2021, 5, 1), 2), ("c", DAY(2022, 1, 1), 3), ("d", None, 4)]):
        export_by_year(wh, spark.createDataFrame(rows, schema), "export_seen_by_name")
        found = wh.table("gold", "export_seen_by_name").select("order_number", "order_date", "sales").collect()
        assert sorted(map(tuple, found)) == rows


def test_refresh_with_a_new_column_shows_it(spark, tmp_path):
    wh = Warehouse.for_session(spark, str(tmp_path))
    wh.full_refresh(spark.createDataFrame([(1,)], "a int"), "silver", "layout_grows")
    wh.full_refresh(spark.createDataFrame([(2, "x")], "a int, b string"), "silver", "layout_grows")
    assert [tuple(r) for r in wh.table("silver", "layout_grows").collect()] == [(2, "x")]


@pytest.mark.parametrize("kind", [T.DateType(), T.TimestampNTZType()])
@pytest.mark.parametrize("text", ["2024", "2024-03", "2024-03-01 junk", "2024-02-30"])
def test_malformed_dates_fail_the_load(spark, tmp_path, kind, text):
    (tmp_path / "x.csv").write_text(f"d\n{text}\n")
    with pytest.raises(Exception, match="not a"):
        read_extract(spark, str(tmp_path / "x.csv"), T.StructType([T.StructField("d", kind)])).collect()


def test_validator_reports_bad_dates_and_very_long_fields(spark, tmp_path):
    lines = ["cid,bdate,gen", "1,2024-03-01,M", "2,2024,M", "3,2024-03-01 junk,M", f'4,2024-03-01,"{"x" * 50_000}"']
    (tmp_path / "erp.csv").write_text("\n".join(lines) + "\n")
    found = {r.line_number: r.reason for r in validate_lines(spark, str(tmp_path / "erp.csv"), "erp_cust_az12").collect()}
    assert found[2] is None and found[3] == found[4] == "not a date in bdate" and "longer than" in found[5]


def test_large_amounts_are_compared_without_overflow(spark):
    row = spark.createDataFrame([(1, 100_000, 100_000)], "sls_sales int, sls_quantity int, sls_price int")
    assert row.select(sales_rules()["sales_equals_quantity_times_price"]).first()[0] is True


def test_order_numbers_end_where_the_text_ends(spark):
    rows = [("SO1", DAY(2024, 6, 1), 1), ("SO2", DAY(2024, 1, 1), 1), ("SO3\n", DAY(2024, 1, 1), 1)]
    found = late_orders_of(spark.createDataFrame(rows, "order_number string, order_date date, total_sales long"))
    assert [r.order_number for r in found.collect()] == ["SO2"]


def test_export_writes_years_without_sorting_them(spark, tmp_path):
    wh = Warehouse.for_session(spark, str(tmp_path))
    before = spark.conf.get(OPEN_FILES_SETTING)
    # More years than a task keeps open.
    rows = spark.range(400).selectExpr("id as sales", "make_date(cast(1990 + id % 40 as int), 1, 1) as order_date")
    exported = export_by_year(wh, rows, "export_of_many_years")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "export_of_many_years" in p]
    assert written and not any("Sort" in p for p in written)
    assert spark.conf.get(OPEN_FILES_SETTING) == before
    assert {(r.order_year, r["count"]) for r in exported.groupBy("order_year").count().collect()} == {(1990 + k, 10) for k in range(40)}
