"""Star model: customer and product dimensions and the sales fact.

Each is defined once as Spark SQL text over named inputs.  The same text
publishes a catalog view over the stored cleansed tables (which then follows
every later refresh) and builds a lazy DataFrame over any cleansed
DataFrames.  Nothing is materialised.  The keys are source strings, not
surrogates; ``fact_sales.order_id`` carries the product key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.silver import SILVER_CTES_SQL, cleansed, build_silver
from strata.sources.layers import Warehouse
from strata.sources.raw import read_all_raw
from strata import AS_OF_DEFAULT

DIM_CUSTOMER_SQL = """
SELECT ci.cst_id AS customer_id,
       ci.cst_key AS customer_key,
       ci.cst_firstname AS firstname,
       ci.cst_lastname AS lastname,
       ci.cst_marital_status AS marital_status,
       CASE WHEN ci.cst_gndr = 'N/A' THEN ca.gen ELSE ci.cst_gndr END AS gender,
       la.cntry AS country,
       ca.bdate AS birth_date,
       ci.cst_create_date AS create_date
FROM {customers} ci
LEFT JOIN {demographics} ca ON ci.cst_key = ca.cid
LEFT JOIN {locations} la ON ci.cst_key = la.cid
"""

DIM_PRODUCT_SQL = """
SELECT pn.prd_id AS product_id,
       pn.prd_key AS product_key,
       pn.prd_nm AS product_name,
       pn.prd_cost AS product_cost,
       pn.prd_line AS product_line,
       pn.cat_id AS category_id,
       pc.cat AS category,
       pc.subcat AS subcategory,
       pn.prd_start_dt AS start_date,
       pn.prd_end_dt AS end_date,
       pc.maintenance AS maintenance
FROM {products} pn
LEFT JOIN {categories} pc ON pn.cat_id = pc.id
"""

FACT_SALES_SQL = """
SELECT sls_ord_num AS order_number,
       sls_prd_key AS order_id,
       sls_cust_id AS customer_id,
       sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date,
       sls_due_dt AS due_date,
       sls_sales AS sales,
       sls_quantity AS quantity,
       sls_price AS price
FROM {sales}
"""

# Gold view -> (SQL text, placeholder -> cleansed table).
VIEWS = {
    "dim_customer": (
        DIM_CUSTOMER_SQL,
        {"customers": "crm_cust_info", "demographics": "erp_cust_az12", "locations": "erp_loc_a101"},
    ),
    "dim_product": (DIM_PRODUCT_SQL, {"products": "crm_prd_info", "categories": "erp_px_cat_g1v2"}),
    "fact_sales": (FACT_SALES_SQL, {"sales": "crm_sales_details"}),
}


def build_view(spark: SparkSession, view: str, silver: dict[str, DataFrame]) -> DataFrame:
    """A gold view as a lazy DataFrame over cleansed DataFrames."""
    sql, inputs = VIEWS[view]
    return spark.sql(sql, **{ph: silver[t] for ph, t in inputs.items()})


def gold_frames(spark: SparkSession, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {v: build_view(spark, v, silver) for v in VIEWS}


def star_from_raw(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> dict[str, DataFrame]:
    """The three star inputs computed lazily from the raw extracts."""
    return gold_frames(spark, build_silver(read_all_raw(spark, source_dir), as_of))


def publish_views(wh: Warehouse, views=tuple(VIEWS)) -> None:
    """Create or replace the gold views over the stored cleansed tables."""
    for view in views:
        sql, inputs = VIEWS[view]
        wh.create_or_replace_view(
            "gold", view, sql.format(**{ph: wh.name("silver", t) for ph, t in inputs.items()})
        )


def _published(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    wh = Warehouse.for_session(spark)
    _, inputs = VIEWS[view]
    wh.refresh_all({t: cleansed(spark, source_dir, t) for t in inputs.values()}, "silver")
    publish_views(wh, (view,))
    return wh.table("gold", view)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the customer inputs, publish the view and read it by name."""
    return _published(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the product inputs, publish the view and read it by name."""
    return _published(spark, source_dir, "dim_product")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the sales input, publish the view and read it by name."""
    return _published(spark, source_dir, "fact_sales")


# DuckDB statements of the three views over the raw tables.
DIM_CUSTOMER_ORACLE_SQL = SILVER_CTES_SQL + DIM_CUSTOMER_SQL.format(
    customers="s_customers", demographics="s_demographics", locations="s_locations"
)
DIM_PRODUCT_ORACLE_SQL = SILVER_CTES_SQL + DIM_PRODUCT_SQL.format(
    products="s_products", categories="s_categories"
)
FACT_SALES_ORACLE_SQL = SILVER_CTES_SQL + FACT_SALES_SQL.format(sales="s_sales")

# The star inputs as a DuckDB WITH clause (extends the cleansed tables).
GOLD_CTES_SQL = (
    SILVER_CTES_SQL
    + ", dim_customer AS ("
    + DIM_CUSTOMER_SQL.format(customers="s_customers", demographics="s_demographics", locations="s_locations")
    + "),\ndim_product AS ("
    + DIM_PRODUCT_SQL.format(products="s_products", categories="s_categories")
    + "),\nfact_sales AS ("
    + FACT_SALES_SQL.format(sales="s_sales")
    + ")\n"
)
