"""Edge cases of the column rules and of the two history operators.

All rows here are small invented examples built for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleansing as C
from strata.operators.history import close_versions, latest_per_key
from strata.plans import silver

D = dt.date


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, expr, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(expr(F.col("v"))).collect()]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    assert apply(spark, ["  Ada ", "Ada\t", " Ada", None], C.trim_spaces) == ["Ada", "Ada\t", " Ada", None]


def test_decode_marital_status(spark):
    assert apply(spark, ["M", " s ", "X", "", None], C.decode_marital_status) == ["Married", "Single", "N/A", "N/A", "N/A"]


def test_decode_crm_gender_word_is_unknown(spark):
    assert apply(spark, [" m", "F", "Male", None], C.decode_crm_gender) == ["Male", "Female", "N/A", "N/A"]


def test_decode_product_line(spark):
    got = apply(spark, ["M ", "r", "S ", "T", "Z", None], C.decode_product_line)
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "N/A", "N/A"]


def test_category_id_and_product_key(spark):
    vals = [" AA-BB-PT-01 ", "A-B", "AA-BB", None]
    assert apply(spark, vals, C.key_prefix) == ["AA_BB", "A_B", "AA_BB", None]
    assert apply(spark, vals, C.key_suffix) == ["PT-01", "", "", None]


def test_fill_missing_cost(spark):
    assert apply(spark, [None, -5, 12], lambda c: C.fill_missing(c, 0), "int") == [0, -5, 12]


def test_int_to_date(spark):
    got = apply(spark, [20240229, 0, 2024011, 202401011, None], C.int_to_date, "int")
    assert got == [D(2024, 2, 29), None, None, None, None]


def test_int_to_date_fails_on_impossible_date(spark):
    with pytest.raises(Exception, match="calendar date"):
        one_col(spark, [20230231], "int").select(C.int_to_date(F.col("v"))).collect()
    assert apply(spark, [20230231], lambda c: C.int_to_date(c, "null"), "int") == [None]


def test_drop_prefix_is_unconditional_by_default(spark):
    assert apply(spark, ["NASCU001", "CU001", "CU", None], C.drop_prefix) == ["CU001", "01", "", None]
    assert apply(spark, ["NASCU001", "nasCU1", "CU001"], lambda c: C.drop_prefix(c, 3, only_if="NAS")) == [
        "CU001", "CU1", "CU001"]


def test_null_if_future(spark):
    as_of = D(2025, 1, 1)
    got = apply(spark, [D(2025, 1, 1), D(2025, 1, 2), D(1900, 1, 1), None], lambda c: C.null_if_future(c, as_of), "date")
    assert got == [D(2025, 1, 1), None, D(1900, 1, 1), None]


def test_erp_gender_is_exact(spark):
    got = apply(spark, ["M", "Female", "M ", "female", "", None], C.standardize_erp_gender)
    assert got == ["Male", "Female", "N/A", "N/A", "N/A", "N/A"]


def test_remove_hyphens(spark):
    assert apply(spark, ["CU-00-1", None], lambda c: C.remove_chars(c, "-")) == ["CU001", None]


def test_country_codes(spark):
    got = apply(spark, ["DE", "US", "USA", "", None, " ", "de", "France "], C.standardize_country)
    assert got == ["Germany", "United States", "United States", "N/A", "N/A", " ", "de", "France "]


REPAIRS = [
    # sales, quantity, price -> sales out, price out
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((20, 2, 0), (0, 10)),
    ((30, 2, -10), (20, 15)),
    ((-25, 2, -10), (20, -12)),
    ((None, 2, -10), (20, None)),
    ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
    ((20, -2, 10), (-20, 10)),
]


def test_sales_and_price_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    got = df.select(C.repair_amount("s", "q", "p"), C.repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [e for _, e in REPAIRS]


CUST = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def test_latest_record_per_customer(spark):
    rows = [
        (1, "CU1", "A", "B", "M", "M", D(2024, 1, 1)),
        (1, "CU1", "A", "B", "M", "M", D(2024, 2, 1)),
        (2, "CU2", "A", "B", "M", "M", D(2024, 1, 1)),
        (2, "CU2", "A", "B", "M", "M", None),
        (None, "CUa", "A", "B", "M", "M", D(2024, 1, 1)),
        (None, "CUb", "A", "B", "M", "M", D(2024, 1, 1)),
        (None, "CUc", "A", "B", "M", "M", D(2023, 1, 1)),
    ]
    out = {r.cst_id: r for r in silver.clean_customers(spark.createDataFrame(rows, CUST)).collect()}
    assert len(out) == 3
    assert out[1].cst_create_date == D(2024, 2, 1)
    assert out[2].cst_create_date is None  # an undated record counts as the latest
    assert out[None].cst_create_date == D(2024, 1, 1)


def test_latest_per_key_is_deterministic_under_repartitioning(spark):
    rows = [(k % 7, k % 3, f"v{k}") for k in range(200)]
    df = spark.createDataFrame(rows, "k int, d int, v string")
    a = sorted(latest_per_key(df, ["k"], ["d"]).collect())
    b = sorted(latest_per_key(df.repartition(13), ["k"], ["d"]).collect())
    assert a == b and len(a) == 7


PRD = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"


def ts(y, m, d):
    return dt.datetime(y, m, d)


def test_version_ranges(spark):
    rows = [
        (1, "AA-BB-P1", "n", 1, "M", ts(2023, 3, 1), ts(2000, 1, 1)),
        (2, "AA-BB-P1", "n", 1, "M", ts(2024, 3, 1), ts(2000, 1, 1)),
        (3, "AA-BB-X", "n", 1, "M", ts(2024, 3, 1), None),
        (4, "CC-DD-X", "n", 1, "M", ts(2024, 3, 1), None),
        (5, "EE-FF-T", "n", 1, "M", ts(2024, 3, 1), None),
        (6, "EE-FF-T", "n", 1, "M", ts(2024, 3, 1), None),
        (7, "GG-HH-N", "n", 1, "M", ts(2024, 3, 1), None),
        (8, "GG-HH-N", "n", 1, "M", None, None),
    ]
    out = {r.prd_id: r for r in silver.clean_products(spark.createDataFrame(rows, PRD)).collect()}
    assert out[1].prd_end_dt == D(2024, 2, 29) and out[2].prd_end_dt is None
    assert out[3].prd_end_dt is None and out[4].prd_end_dt is None  # same short key, different raw keys
    assert out[5].prd_end_dt == D(2024, 2, 29) and out[6].prd_end_dt is None  # tied starts
    assert out[7].prd_end_dt is None and out[8].prd_end_dt is None  # followed by a NULL start
    assert out[3].prd_key == "X" and out[3].cat_id == "AA_BB"


def test_close_versions_has_one_open_version_per_key(spark):
    rows = [(k % 5, ts(2020 + k // 5, 1 + k % 12, 1)) for k in range(40)]
    df = spark.createDataFrame(rows, "k int, s timestamp_ntz")
    out = close_versions(df, ["k"], "s", end_col="e").collect()
    opens = [r.k for r in out if r.e is None]
    assert sorted(opens) == [0, 1, 2, 3, 4]


def test_ranges_of_a_key_with_most_rows(spark):
    # Invented versions: one key holds most rows, with tied, repeated and NULL starts.
    rows = []
    for i in range(120):
        key = "HOT" if i % 4 else f"K{i % 7}"
        if i % 17 == 0:
            key = None
        start = None if i % 23 == 0 else ts(2020 + (i % 5), 1 + (i * 7) % 12, 1)
        rows.append((key, start, i % 50))
    expected = []
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or ts(1970, 1, 1), r[2]))
        for row, following in zip(own, [*own[1:], (None, None, None)]):
            expected.append((*row, following[1] and following[1].date() - dt.timedelta(days=1)))
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, n int").repartition(5)
    found = close_versions(df, ["k"], "s", end_col="e", tie_break=["n"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
