"""Jobs: CSV fidelity, all-or-nothing loads, reruns, views that follow refreshes.

Rows built here are small invented examples made up for the test.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import gold, jobs
from strata.schemas import RAW, TABLES
from strata.sources import csv
from strata.sources.layers import Warehouse
from strata.sources.raw import check_layouts, read_raw
from strata.session import new_run_dir


def private_warehouse(spark):
    tag = uuid.uuid4().hex[:8]
    return Warehouse.for_session(
        spark, new_run_dir(spark, "test-wh"), bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}"
    )


def test_csv_round_trip_keeps_blanks_nulls_quotes_and_spaces(spark):
    rows = [("", None, 'x"y', "  pad\t"), ("a,b", " nbsp", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = new_run_dir(spark, "test-csv")
    csv.write_extract(df, path)
    back = csv.read_extract(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


@pytest.mark.parametrize(
    "lines, message",
    [
        (["cst_id,a", "zz,1"], "not a bigint"),
        (["cst_id,a", "1"], "Malformed"),
        (["cst_id,a", "1," + "x" * 6], "longer than 5"),
    ],
)
def test_bad_extract_lines_fail_the_read(spark, lines, message):
    schema = T.StructType([T.StructField("cst_id", T.LongType()), T.StructField("a", T.StringType())])
    path = new_run_dir(spark, "test-bad")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match=message):
        csv.read_extract(spark, path, schema, {"a": 5}).collect()


@pytest.fixture(scope="module")
def extracts(spark, sf0001):
    run = new_run_dir(spark, "test-extracts")
    out = {}
    for t in TABLES:
        out[t] = f"{run}/{t}"
        csv.write_extract(read_raw(spark, sf0001, t), out[t])
    return out


def test_bronze_load_equals_its_input_and_rerun_replaces(spark, sf0001, extracts):
    wh = private_warehouse(spark)
    jobs.load_bronze(wh, extracts)
    stored, log = jobs.load_bronze(wh, extracts)
    for t in TABLES:
        a = wh.table("bronze", t)
        b = read_raw(spark, sf0001, t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {r.table_name for r in log.collect()} >= set(TABLES)


def test_failed_load_keeps_previous_tables(spark, extracts):
    wh = private_warehouse(spark)
    jobs.load_bronze(wh, extracts)
    before = {t: wh.table("bronze", t).count() for t in TABLES}
    broken = dict(extracts)
    path = new_run_dir(spark, "test-broken")
    header = ",".join(RAW["erp_px_cat_g1v2"].fieldNames())
    spark.createDataFrame([(header,), ("A_B,cat,sub,Yes",), ("x" * 60 + ",c,s,No",)], "value string").coalesce(
        1
    ).write.text(path)
    broken["erp_px_cat_g1v2"] = path
    with pytest.raises(Exception):
        jobs.load_bronze(wh, broken)
    assert {t: wh.table("bronze", t).count() for t in TABLES} == before


def test_silver_failure_on_impossible_date_changes_nothing(spark, sf0001):
    wh = private_warehouse(spark)
    raw = {t: read_raw(spark, sf0001, t) for t in TABLES}
    jobs.load_silver(wh, raw)
    before = wh.table("silver", "crm_sales_details").count()
    bad = dict(raw)
    bad["crm_sales_details"] = raw["crm_sales_details"].limit(5).withColumn("sls_order_dt", F.lit(20230231))
    with pytest.raises(Exception, match="calendar date"):
        jobs.load_silver(wh, bad)
    assert wh.table("silver", "crm_sales_details").count() == before
    assert wh.table("silver", "crm_cust_info").count() == raw["crm_cust_info"].select("cst_id").distinct().count()


def test_views_follow_refreshed_tables(spark, sf0001):
    wh = private_warehouse(spark)
    raw = {t: read_raw(spark, sf0001, t) for t in TABLES}
    jobs.load_silver(wh, raw)
    jobs.publish_gold(wh)
    full = wh.table("gold", "fact_sales").count()
    smaller = dict(raw)
    smaller["crm_sales_details"] = raw["crm_sales_details"].limit(10)
    jobs.load_silver(wh, smaller)
    assert wh.table("gold", "fact_sales").count() == 10 < full


def test_build_warehouse_twice_gives_same_counts(spark, extracts):
    wh = private_warehouse(spark)
    first, _ = jobs.build_warehouse(wh, extracts)
    second, _ = jobs.build_warehouse(wh, extracts)
    assert sorted(first.collect()) == sorted(second.collect())
    for view in gold.VIEWS:
        assert wh.table("gold", view).count() > 0


def test_recreate_empties_tables(spark, sf0001):
    wh = private_warehouse(spark)
    jobs.load_silver(wh, {t: read_raw(spark, sf0001, t) for t in TABLES})
    jobs.recreate_tables(wh)
    layout = jobs.describe_layers(wh).collect()
    assert {r.row_count for r in layout} == {0}
    silver_prd = [r.column_name for r in layout if r.layer == "silver" and r.table_name == "crm_prd_info"]
    assert silver_prd[:3] == ["prd_id", "cat_id", "prd_key"]
    types = {(r.layer, r.table_name, r.column_name): r.data_type for r in layout}
    assert types["bronze", "crm_cust_info", "cst_key"] == "varchar(20)"
    assert types["bronze", "crm_cust_info", "cst_gndr"] == "varchar(5)"
    assert types["silver", "crm_cust_info", "cst_gndr"] == "varchar(50)"
    assert types["silver", "crm_sales_details", "sls_order_dt"] == "date"


def test_layout_check_refuses_a_wrong_column_type(spark, sf0001):
    run = new_run_dir(spark, "test-layouts")
    for table in TABLES:
        df = read_raw(spark, sf0001, table)
        if table == "erp_loc_a101":
            df = df.withColumn("cntry", F.length("cntry"))
        df.write.parquet(f"{run}/{table}.parquet")
    check_layouts(spark, sf0001)
    with pytest.raises(ValueError, match="erp_loc_a101"):
        check_layouts(spark, run)


def test_validate_reports_and_quarantines_bad_lines(spark, sf0001):
    run = new_run_dir(spark, "test-validate")
    table = "crm_cust_info"
    csv.write_extract(read_raw(spark, sf0001, table), f"{run}/good")
    header = ",".join(RAW[table].fieldNames())
    bad = ["zz,CU1,a,b,M,F,2024-01-01", "1,CU1,a,b,M,F", "1,CU1,a," + "L" * 31 + ",M,F,2024-01-01"]
    spark.createDataFrame([(header,)] + [(b,) for b in bad], "value string").coalesce(1).write.text(f"{run}/bad")
    summary = csv.validate_extracts(spark, {table: f"{run}/*"}, f"{run}/quarantine").collect()[0]
    n = read_raw(spark, sf0001, table).count()
    assert (summary.lines_read, summary.good_lines, summary.bad_lines) == (n + 3, n, 3)
    rejected = spark.read.parquet(f"{run}/quarantine").orderBy("line_number").collect()
    assert [r.line_number for r in rejected] == [2, 3, 4]
    assert all(os.path.basename(r.file).endswith(".txt") for r in rejected)


def test_compressed_extracts_are_small_and_read_back_unchanged(spark, sf0001):
    run = new_run_dir(spark, "test-compressed")
    rows = read_raw(spark, sf0001, "crm_sales_details")
    size = {}
    for compress in (False, True):
        csv.write_extract(rows, f"{run}/{compress}", compress=compress)
        back = csv.read_raw_extract(spark, f"{run}/{compress}", "crm_sales_details")
        assert rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()
        size[compress] = spark.read.format("binaryFile").load(f"{run}/{compress}").agg(F.sum("length")).first()[0]
    assert size[True] < size[False] / 2


def test_line_numbers_hold_across_file_splits(spark):
    # Invented lines; small split size forces several splits per file.
    run = new_run_dir(spark, "test-lines")
    lines = [(f"{i},row-{i:05d}," + "x" * (i % 37),) for i in range(6000)]
    spark.createDataFrame(lines, "value string").repartition(3).write.text(run)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = csv.number_lines(spark, run).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in numbered:
        by_file.setdefault(r.file, []).append((r.line_number, r.line))
    assert sum(len(v) for v in by_file.values()) == 6000
    for file, rows in by_file.items():
        with open(file.removeprefix("file:")) as fh:
            expected = [(i + 1, text.rstrip("\n")) for i, text in enumerate(fh)]
        assert sorted(rows) == expected


@pytest.mark.parametrize("stop_at", range(7))
def test_a_stopped_refresh_leaves_no_mixture(spark, monkeypatch, stop_at):
    names = dict.fromkeys(("bronze", "silver", "gold"), f"stopped_{stop_at}")
    wh = Warehouse.for_session(spark, new_run_dir(spark, "test-stopped"), **names)
    tables = [f"t{i}" for i in range(6)]
    wh.refresh_all({t: spark.createDataFrame([("old",)], "v string") for t in tables}, "silver")
    wh.create_or_replace_view("gold", "all_tables", " UNION ALL ".join(f"SELECT * FROM {wh.name('silver', t)}" for t in tables))
    repoint, done = Warehouse._repoint, []

    def stopped(self, *args):
        if len(done) == stop_at:
            raise RuntimeError("stopped")
        done.append(repoint(self, *args))

    def seen():
        reader = Warehouse.for_session(spark, wh.root, **names)
        by_name = {r.v for r in reader.table("gold", "all_tables").collect()}
        return {df.first().v for df in reader.tables("silver", tables).values()} | by_name

    new = {t: spark.createDataFrame([("new",)], "v string") for t in tables}
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_repoint", stopped)
        if stop_at < 6:
            with pytest.raises(RuntimeError):
                wh.refresh_all(new, "silver")
        else:
            wh.refresh_all(new, "silver")
    assert seen() == {"new"}
    # A table that can't be written leaves all of them as they were.
    with pytest.raises(Exception):
        wh.refresh_all(new | {"t5": spark.range(1).selectExpr("raise_error('bad') v")}, "silver")
    assert seen() == {"new"}
