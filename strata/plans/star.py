"""Sales star joins and the flagship sales report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import valid_version_condition
from strata.plans.gold import GOLD_CTES_SQL, star_from_raw

FACT_COLUMNS = [
    "order_number", "order_id", "customer_id", "order_date", "shipping_date", "due_date",
    "sales", "quantity", "price",
]
CUSTOMER_COLUMNS = ["customer_key", "country", "gender", "birth_date"]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_line", "product_cost", "category", "subcategory",
]


def sales_star(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    version: str = "current",
) -> DataFrame:
    """Join each sale to its customer and to one version of its product.

    ``version='current'`` takes open versions (NULL end date);
    ``version='as_of'`` takes the versions valid on the order date.  Both
    joins are left joins, so every sale survives; a repeated dimension key
    multiplies rows.  The product join is an equi-join on the key with the
    date range as an extra condition, so it stays a hash or sort-merge join.

    Dimensions grow with the data, so the join strategy follows their
    measured sizes.
    """
    cust = customers.select(F.col("customer_id").alias("_c_id"), *CUSTOMER_COLUMNS)
    prod = products.select(
        F.col("product_key").alias("_p_key"),
        F.col("start_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
        *PRODUCT_COLUMNS,
    )
    if version == "current":
        prod = prod.filter(F.col("_p_end").isNull())
        cond = F.col("order_id") == F.col("_p_key")
    elif version == "as_of":
        cond = (F.col("order_id") == F.col("_p_key")) & valid_version_condition(
            F.col("order_date"), F.col("_p_start"), F.col("_p_end")
        )
    else:
        raise ValueError("version must be 'current' or 'as_of'")
    joined = fact.join(cust, F.col("customer_id") == F.col("_c_id"), "left").join(prod, cond, "left")
    return joined.select(*FACT_COLUMNS, *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)


def with_order_year(df: DataFrame) -> DataFrame:
    return df.withColumn("order_year", F.year("order_date"))


DEFAULT_REPORT_KEYS = ("country", "category", "order_year")


def sales_report_of(star: DataFrame, by: Sequence[str] = DEFAULT_REPORT_KEYS) -> DataFrame:
    """Total sales, quantity, lines and distinct orders by the given attributes.

    Sums and counts combine map-side; the distinct order count is planned
    as a second aggregation keyed by (group, order number), so a large group
    is spread over many tasks.
    """
    df = with_order_year(star) if "order_year" in by else star
    return df.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_number").alias("order_count"),
    )


def star_current(spark: SparkSession, source_dir: str) -> DataFrame:
    g = star_from_raw(spark, source_dir)
    return sales_star(g["fact_sales"], g["dim_customer"], g["dim_product"], "current")


def star_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    g = star_from_raw(spark, source_dir)
    return sales_star(g["fact_sales"], g["dim_customer"], g["dim_product"], "as_of")


def sales_star_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_current(spark, source_dir)


def sales_star_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_as_of(spark, source_dir)


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: sales by customer country, product category and order year."""
    return sales_report_of(star_current(spark, source_dir))


_STAR_SELECT = """
SELECT f.order_number, f.order_id, f.customer_id, f.order_date, f.shipping_date, f.due_date,
       f.sales, f.quantity, f.price, c.customer_key, c.country, c.gender, c.birth_date,
       p.product_id, p.product_name, p.product_line, p.product_cost, p.category, p.subcategory
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
"""

# DuckDB statements of the two star joins and the report over the raw tables.
SALES_STAR_CURRENT_SQL = (
    GOLD_CTES_SQL
    + _STAR_SELECT
    + "LEFT JOIN (SELECT * FROM dim_product WHERE end_date IS NULL) p ON f.order_id = p.product_key"
)
SALES_STAR_AS_OF_SQL = (
    GOLD_CTES_SQL
    + _STAR_SELECT
    + "LEFT JOIN dim_product p ON f.order_id = p.product_key AND p.start_date <= f.order_date"
    + " AND (p.end_date IS NULL OR f.order_date <= p.end_date)"
)
STAR_CTES_SQL = (
    GOLD_CTES_SQL.rstrip()
    + ",\nstar_current AS ("
    + _STAR_SELECT
    + "LEFT JOIN (SELECT * FROM dim_product WHERE end_date IS NULL) p ON f.order_id = p.product_key),\n"
    + "star_as_of AS ("
    + _STAR_SELECT
    + "LEFT JOIN dim_product p ON f.order_id = p.product_key AND p.start_date <= f.order_date"
    + " AND (p.end_date IS NULL OR f.order_date <= p.end_date))\n"
)
SALES_REPORT_SQL = (
    STAR_CTES_SQL
    + """
SELECT country, category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count
FROM star_current
GROUP BY ALL
"""
)
