"""Appended sales, corrections, keyed star, erasure, duplicate people, repeat purchases, recommendations.

Names, keys and orders are made up for the tests.
"""

import datetime as dt
import itertools
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import corrections, erasure, gold, identity, jobs, keyed_star, repurchase
from strata.plans.silver import clean_sales
from strata.schemas import RAW
from strata.session import new_run_dir
from strata.sources.layers import Warehouse
from strata.sources.raw import read_all_raw, read_raw
from strata.streaming.sales import start_sales_to_silver
from tests.oracle import assert_same_rows, duck

SALES = RAW["crm_sales_details"]


def private_warehouse(spark):
    tag = uuid.uuid4().hex[:8]
    return Warehouse.for_session(spark, new_run_dir(spark, "test-jobs"), bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}")


def order_lines(spark, orders):
    return spark.createDataFrame([(o, "P1", 1, 20240101, 20240102, 20240103, 5, 1, 5) for o in orders], SALES)


def test_streamed_lines_join_the_stored_ones_in_the_sales_view(spark):
    wh = private_warehouse(spark)
    wh.full_refresh(clean_sales(order_lines(spark, ["SO0"])), "silver", "crm_sales_details")
    gold.publish_views(wh, ("fact_sales",))
    source = f"{wh.root}/arriving"
    for orders in (["SO1", "SO1", "SO2"], ["SO3"]):
        order_lines(spark, orders).coalesce(1).write.mode("append").parquet(source)
        start_sales_to_silver(wh, source, f"{wh.root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    found = [r.order_number for r in wh.table("gold", "fact_sales").collect()]
    assert sorted(found) == ["SO0", "SO1", "SO1", "SO2", "SO3"]
    assert wh.table("bronze", "crm_sales_details").count() == 4
    # A replayed batch replaces itself.
    stream = spark.read.json(f"{wh.root}/checkpoint/metadata").first()["id"]
    wh.append_batch(clean_sales(order_lines(spark, ["SO3"])), "silver", "crm_sales_details", f"lines-{stream}-1")
    assert wh.table("gold", "fact_sales").count() == 5


def test_the_highest_batch_decides_an_order(spark):
    wh = private_warehouse(spark)
    wh.full_refresh(clean_sales(order_lines(spark, ["A", "A", "B", "C", None])), "silver", "crm_sales_details")
    new = order_lines(spark, ["A", "B"]).withColumn("sls_quantity", F.lit(9)).withColumn("sls_sales", F.lit(45))
    named = new.select("sls_ord_num")
    corrections.apply_corrections(wh, named.where("sls_ord_num = 'B'"), new.limit(0), 5)
    for _ in range(2):
        corrections.apply_corrections(wh, named, new, 3)
    found = wh.table("silver", "crm_sales_details").select("sls_ord_num", "sls_quantity").collect()
    assert sorted(map(tuple, found), key=str) == [("A", 9), ("C", 1), (None, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_star_matches_duckdb_and_keeps_its_keys(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("folder not present")
    first = keyed_star.build_keyed_star(spark, path)
    assert first.where("customer_sk is null or product_sk is null").isEmpty()
    keys = {(r.customer_id, r.customer_sk) for r in first.select("customer_id", "customer_sk").distinct().collect()}
    again = keyed_star.build_keyed_star(spark, path)
    assert_same_rows(again.drop("customer_sk", "product_sk"), duck(path), keyed_star.KEYED_STAR_SQL)
    assert keys == {(r.customer_id, r.customer_sk) for r in again.select("customer_id", "customer_sk").distinct().collect()}
    assert len(keys) == len({sk for _, sk in keys})


def test_erased_customers_leave_no_file_behind(spark, sf0001):
    wh = private_warehouse(spark)
    raw = read_all_raw(spark, sf0001)
    wh.refresh_all(raw, "bronze")
    jobs.load_silver(wh)
    asked = raw["crm_cust_info"].select("cst_id").where("cst_id % 50 = 0")
    done = {(r.layer, r.table_name): r for r in erasure.erase_customers(wh, asked).collect()}
    assert done["bronze", "crm_cust_info"].rows_after < done["bronze", "crm_cust_info"].rows_before
    assert done["silver", "crm_sales_details"].rows_blanked > 0
    for layer, table in done:
        assert wh.older_versions(layer, table) == []
    assert wh.table("silver", "crm_cust_info").where("cst_id % 50 = 0").isEmpty()
    assert wh.table("silver", "crm_sales_details").where("sls_cust_id % 50 = 0").join(asked, F.col("sls_cust_id") == F.col("cst_id")).isEmpty()
    again = erasure.erase_customers(wh, asked).collect()
    assert all(r.rows_before == r.rows_after and r.rows_blanked == 0 for r in again)


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_duplicate_people_match_all_pairs(spark):
    names = ["ana", "anna", "ann", "anb", "bna", "", None, " Ana\t", "zoé", "zoe", "xanna", "aana"]
    days = [dt.date(1990, 1, 1), dt.date(1990, 1, 2), None]
    rows = [(i, f"K{i % 29}", names[i % len(names)], "li" if i % 5 else "lo", None, None, None) for i in range(80)]
    rows += [rows[3], (7, "K3", "ana", "li", None, None, None), (None, "K3", "ana", "li", None, None, None)]
    born = [(("nas" if k % 2 else "") + f"K{k}", days[k % 3], "M") for k in range(29)] + [("NASK3", days[1], "F"), (None, days[0], "F")]
    customers = spark.createDataFrame(rows, RAW["crm_cust_info"])
    found = identity.linked_customers(customers, spark.createDataFrame(born, RAW["erp_cust_az12"]))

    people = set()
    for i, key, first, last, *_ in rows:
        first = (first or "").strip().lower()
        for cid, day, _ in born:
            if i is not None and first and day and cid and cid.upper().removeprefix("NAS") == key:
                people.add((i, f"{first} {last}", day))
    group = {i: i for i, _, _ in people}
    for _ in range(len(group)):
        for (i, a, x), (j, b, y) in itertools.combinations(people, 2):
            if x == y and one_edit_apart(a, b):
                group[i] = group[j] = min(group[i], group[j])
    sizes = {g: sum(v == g for v in group.values()) for g in group.values()}
    want = sorted((i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1)
    assert sorted(map(tuple, found.collect())) == want and len(sizes) > 1


def ranking_quality(rows, score):
    """Share of (buyer, other) pairs in which the buyer scores higher."""
    ranked = sorted(rows, key=lambda r: r[score])
    total, below, buyers = 0.0, 0, 0
    for _, tied in itertools.groupby(ranked, key=lambda r: r[score]):
        tied = list(tied)
        yes = sum(r["bought"] for r in tied)
        total += yes * (below + (len(tied) - yes) / 2)
        below, buyers = below + len(tied) - yes, buyers + yes
    return total / (below * buyers)


def test_repeat_purchases_are_foreseen_from_the_past_alone(spark, sf001):
    fact = repurchase.fact_from_raw(spark, sf001)
    rows = repurchase.repurchase_scores(fact).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranking_quality(rows, "score") > ranking_quality(rows, "prior_orders") - 0.02
    past = repurchase.repurchase_scores(fact.where("order_date < '2024-07-01'")).collect()
    assert {r.customer_id: r.score for r in past} == {r.customer_id: r.score for r in rows}
