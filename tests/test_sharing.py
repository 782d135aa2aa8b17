"""The unnamed copy of the sales: its rows, its tokens, and what its files hold."""

import pytest
from pyspark.sql import functions as F

from strata.plans.gold import fact_sales
from strata.plans.sharing import SECRET_SETTING, SHARED_SALES_SQL, coarse_customers, share_pseudonymised_sales, token
from tests.oracle import duck, rows_of_duck, rows_of_spark

# Made up for the test.
SECRET = "made-up secret"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_matches_duckdb(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    spark.conf.set(SECRET_SETTING, SECRET)
    try:
        shared = share_pseudonymised_sales(spark, source)
        again = rows_of_spark(share_pseudonymised_sales(spark, source))
    finally:
        spark.conf.unset(SECRET_SETTING)
    assert rows_of_spark(shared) == again
    # The numbers behind the tokens, found with the secret.
    originals = fact_sales(spark, source)
    for name, purpose in [("order_number", "order"), ("customer_id", "customer")]:
        values = originals.select(F.col(name)).distinct()
        names = values.select(F.col(name), token(F.col(name), purpose, SECRET.encode()).alias("_token"))
        assert names.select("_token").distinct().count() == values.count()
        shared = shared.join(names, shared[f"{purpose}_token"].eqNullSafe(names["_token"])).drop("_token", f"{purpose}_token")
    columns = ["order_number", "customer_id", "country", "birth_decade", "product_key", "order_date", "sales", "quantity", "price"]
    assert rows_of_spark(shared.select(columns)) == rows_of_duck(duck(source), SHARED_SALES_SQL)


def test_tokens_need_the_secret(spark):
    values = spark.createDataFrame([("5",), ("5",), (None,), ("",)], "v string")
    made = lambda purpose, secret: [r[0] for r in values.select(token(F.col("v"), purpose, secret)).collect()]
    first = made("order", b"a")
    assert first[0] == first[1] != first[3] and first[2] is None and len(first[0]) == 32
    assert not {*first} & ({*made("order", b"b")} | {*made("customer", b"a")}) - {None}
    assert "made-up" not in values.select(token(F.col("v"), "order", SECRET.encode()))._jdf.queryExecution().toString()


def test_rare_customers_lose_country_and_decade(spark):
    records = spark.createDataFrame([(k, f"K{k}") for k in range(6)] + [(0, "K9"), (None, "K1")], "cst_id int, cst_key string")
    places = spark.createDataFrame([(f"K{k}", "Peru" if k < 3 else "Chad") for k in range(5)] + [("K9", "Fiji")], "cid string, cntry string")
    births = spark.createDataFrame([(f"K{k}", 1979 + (k != 2)) for k in range(5)], "cid string, y int").select(
        "cid", F.make_date("y", F.lit(12), F.lit(31)).alias("bdate"))
    found = {r.cst_id: (r.country, r.birth_decade) for r in coarse_customers(records, places, births, 2).collect()}
    none = (None, None)
    assert found == {0: none, 1: none, 2: none, 3: ("Chad", 1980), 4: ("Chad", 1980), 5: none}
