"""A stored star with integer keys, in which every sale meets one customer and one product version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ranking import prefix_aggregate
from strata.plans.silver import SILVER_CTES_SQL, cleansed
from strata.sources.layers import Warehouse

# The key of the member that stands for an unknown customer or product.
UNKNOWN = 0
CUSTOMERS, PRODUCTS, SALES = "keyed_customers", "keyed_products", "keyed_sales"


def refresh_dimension(wh: Warehouse, table: str, members: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Store ``members`` (one row per ``natural`` columns, NULL equal to NULL) under integer keys.

    Members that the table has keep their keys; new ones are numbered on from
    the highest.  Members that are gone stay, marked by ``is_current``.
    """
    if wh.exists("gold", table):
        held = wh.table("gold", table).filter(F.col(key) != UNKNOWN)
    else:
        layout = [*members.schema, T.StructField(key, T.LongType()), T.StructField("is_current", T.BooleanType())]
        held = wh.spark.createDataFrame([], T.StructType(layout))
    highest = held.agg(F.coalesce(F.max(key), F.lit(UNKNOWN))).first()[0]
    known = held.select(F.col(key), *[F.col(c).alias(f"_{c}") for c in natural])
    same = F.lit(True)
    for c in natural:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    matched = members.join(known, same, "left").drop(*[f"_{c}" for c in natural])
    new = matched.filter(F.col(key).isNull()).withColumn("_one", F.lit(1).cast("bigint"))
    numbered = prefix_aggregate(new, [F.col(c) for c in natural], "_one", "_place", inclusive=True)
    current = matched.filter(F.col(key).isNotNull()).unionByName(
        numbered.withColumn(key, F.col("_place") + highest).drop("_one", "_place"))
    gone = held.join(members.select(*[F.col(c).alias(f"_{c}") for c in natural]), same, "left_anti")
    unknown = wh.spark.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    rows = current.withColumn("is_current", F.lit(True)).unionByName(gone.withColumn("is_current", F.lit(False)))
    rows = rows.unionByName(unknown.withColumn("is_current", F.lit(True)), allowMissingColumns=True)
    return wh.full_refresh(rows, "gold", table)


def build_star(wh: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Store both dimensions and the sales that refer to them; return the stored sales.

    Takes cleansed tables.  A sale's product version is the latest that
    started on or before its order date; of several, the one with the largest
    id.  Sales without a customer or a version refer to the unknown member.
    """
    people = refresh_dimension(wh, CUSTOMERS, customers.filter("cst_id is not null"), ["cst_id"], "customer_sk")
    natural = ["prd_key", "prd_start_dt", "prd_id"]
    others = [c for c in products.columns if c not in natural]
    versions = products.groupBy(*natural).agg(F.max(F.struct(*others)).alias("_row")).select(*natural, "_row.*")
    versions = refresh_dimension(wh, PRODUCTS, versions, natural, "product_sk")

    # One version per product and start date, so a window holds no more rows than the calendar has days.
    starts = (
        versions.filter("is_current and prd_key is not null and prd_start_dt is not null")
        .groupBy("prd_key", F.col("prd_start_dt").alias("_from"))
        .agg(F.max(F.struct("prd_id", "product_sk")).alias("_best"))
        .withColumn("_until", F.lead("_from").over(Window.partitionBy("prd_key").orderBy("_from")))
        .select("prd_key", "_from", "_until", "_best.product_sk")
    )
    on_sale = (
        (F.col("sls_prd_key") == F.col("prd_key")) & (F.col("sls_order_dt") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("sls_order_dt") < F.col("_until"))))
    buyers = people.filter("is_current").select("cst_id", "customer_sk")
    keyed = sales.join(buyers, F.col("sls_cust_id") == F.col("cst_id"), "left").join(starts, on_sale, "left")
    return wh.full_refresh(keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.coalesce("customer_sk", F.lit(UNKNOWN)).cast("bigint").alias("customer_sk"),
        F.coalesce("product_sk", F.lit(UNKNOWN)).cast("bigint").alias("product_sk"),
    ), "gold", SALES)


def build_keyed_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the keyed star, and read every sale with the ids of the members it refers to."""
    wh = Warehouse.for_session(spark)
    tables = [cleansed(spark, source_dir, t) for t in ("crm_sales_details", "crm_cust_info", "crm_prd_info")]
    sales = build_star(wh, *tables)
    customers = wh.table("gold", CUSTOMERS).select("customer_sk", F.col("cst_id").alias("customer_id"))
    products = wh.table("gold", PRODUCTS).select("product_sk", F.col("prd_id").alias("product_id"))
    return sales.join(customers, "customer_sk").join(products, "product_sk").select(
        "order_number", "order_date", "sales", "quantity", "customer_sk", "product_sk", "customer_id", "product_id")


# DuckDB statement of the same rows without the keys, whose values are free.
KEYED_STAR_SQL = SILVER_CTES_SQL + """
, p AS (SELECT prd_key, prd_start_dt AS f, max(prd_id) AS prd_id,
               lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) AS u
        FROM s_products WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL GROUP BY prd_key, prd_start_dt)
SELECT sls_ord_num, sls_order_dt, sls_sales, sls_quantity, cst_id, prd_id
FROM s_sales LEFT JOIN s_customers ON sls_cust_id = cst_id
LEFT JOIN p ON sls_prd_key = prd_key AND sls_order_dt >= f AND (u IS NULL OR sls_order_dt < u)
"""
