"""Distinct customers of months, countries and categories, and what categories share."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.analytics import fact_from_raw
from strata.plans.gold import GOLD_CTES_SQL, build_view
from strata.plans.silver import cleansed
from strata.plans.star import STAR_CTES_SQL, star_current
from strata.session import stored

# Sketches keep about 2**16 customers each: a standard error of 0.4 %, and exact counts below that size.
SKETCH_SIZE = 16
CUBE_COLUMNS = {"order_month": "date", "country": "string", "category": "string"}


def category_overlap_of(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated customers of every pair of categories: of each, of both, and of either.

    Each category's customers are summed up in a theta sketch, in one pass over
    the sales and without making customers distinct first.  Sketches of two
    categories can be united and intersected; a sketch takes half a megabyte at
    most.  Repeated lines and product versions change nothing.
    """
    current = products.where("end_date is null and category is not null").select("product_key", "category").distinct()
    lines = fact.where("customer_id is not null").select("customer_id", "order_id")
    sketches = stored(
        lines.join(current, F.col("order_id") == F.col("product_key")).groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch")), "category-customers")
    a = sketches.select(F.col("category").alias("category_a"), F.col("sketch").alias("a"))
    b = sketches.select(F.col("category").alias("category_b"), F.col("sketch").alias("b"))
    # One row per category on either side: the pairs are the result.
    pairs = a.join(b, F.col("category_a") < F.col("category_b"))
    customers = {
        "customers_a": F.col("a"), "customers_b": F.col("b"), "customers_both": F.theta_intersection("a", "b"),
        "customers_either": F.theta_union("a", "b", SKETCH_SIZE)}
    return pairs.select("category_a", "category_b", *(F.theta_sketch_estimate(s).alias(n) for n, s in customers.items()))


def category_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers each pair of product categories shares, to promote them together."""
    inputs = {t: cleansed(spark, source_dir, t) for t in ("crm_prd_info", "erp_px_cat_g1v2")}
    return category_overlap_of(fact_from_raw(spark, source_dir), build_view(spark, "dim_product", inputs))


def distinct_customers_of(star: DataFrame) -> DataFrame:
    """Distinct customers by month, country and category and at all seven levels of totals.

    Each customer's distinct combinations are gathered first (bounded by the
    calendar and the lookups, and combined before the shuffle).  The customer
    then counts once for each combination at each level, so the sales are read
    once and no level makes customers distinct again.
    """
    cell = F.struct(F.trunc("order_date", "month").alias("order_month"), "country", "category")
    customers = star.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(cell).alias("cells"))

    def seen_from(level: tuple[str, ...]) -> Callable[[Column], Column]:
        """A combination with only the columns of a level."""
        return lambda c: F.struct(
            F.lit("+".join(level) or "all").alias("level"),
            *((c[k] if k in level else F.lit(None).cast(kind)).alias(k) for k, kind in CUBE_COLUMNS.items()))

    levels = [level for n in range(4) for level in combinations(CUBE_COLUMNS, n)]
    at_levels = F.concat(*(F.array_distinct(F.transform("cells", seen_from(level))) for level in levels))
    counted = customers.select(F.explode(at_levels).alias("at"), F.lit(1).alias("n"))
    # The grand total is there even without customers.
    nobody = star.sparkSession.range(1).select(seen_from(())(F.lit(None)).alias("at"), F.lit(0).alias("n"))
    return counted.unionByName(nobody).groupBy("at").agg(F.sum("n").alias("customer_count")).select("at.*", "customer_count")


def distinct_customers_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers by month, country and category, which totals can't be added up from."""
    return distinct_customers_of(star_current(spark, source_dir))


# DuckDB statements over the raw tables; the overlap is stated exactly, its estimates lie close by.
CATEGORY_CUSTOMER_OVERLAP_SQL = GOLD_CTES_SQL + """
, c AS (SELECT DISTINCT p.category, f.customer_id FROM fact_sales f JOIN dim_product p ON f.order_id = p.product_key
        WHERE p.end_date IS NULL AND p.category IS NOT NULL AND f.customer_id IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM c GROUP BY 1),
both_of AS (SELECT a.category AS a, b.category AS b, count(*) AS n FROM c a JOIN c b USING (customer_id) WHERE a.category < b.category GROUP BY ALL)
SELECT x.category AS category_a, y.category AS category_b, x.n AS customers_a, y.n AS customers_b,
       coalesce(z.n, 0) AS customers_both, x.n + y.n - coalesce(z.n, 0) AS customers_either
FROM n x JOIN n y ON x.category < y.category LEFT JOIN both_of z ON z.a = x.category AND z.b = y.category
"""
DISTINCT_CUSTOMERS_CUBE_SQL = STAR_CTES_SQL + """
SELECT concat_ws('+', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       order_month, country, category, count(DISTINCT customer_id) AS customer_count
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, country, category, customer_id FROM star_current WHERE customer_id IS NOT NULL)
GROUP BY CUBE (order_month, country, category)
"""
DISTINCT_CUSTOMERS_CUBE_SQL = "SELECT coalesce(nullif(level, ''), 'all') AS level, * EXCLUDE (level) FROM (" + DISTINCT_CUSTOMERS_CUBE_SQL + ")"
