"""Data-quality checks, reconciliation and audit of the cleansing layer.

Every check is one aggregation per table (a single scan) followed by an
unpivot; relationship checks join each child to the distinct keys of its
parent, so a repeated parent key never multiplies child rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions import cleansing as C
from strata.plans.gold import GOLD_CTES_SQL, star_from_raw
from strata.plans.silver import SILVER_CTES_SQL, build_silver, clean_products, clean_sales
from strata.schemas import RAW, TABLES
from strata.sources.layers import Warehouse
from strata.sources.raw import read_all_raw, read_raw


def _unpivot(agg: DataFrame, label: str, names: list[str], head: list[str]) -> DataFrame:
    """Turn one wide row of counts ``v0..vn`` into one row per name."""
    stack = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return agg.selectExpr(*head, f"stack({len(names)}, {stack}) AS ({label}, violations)")


def count_rule_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """``(rule, table_name, checked, violations)`` for boolean violation predicates.

    A predicate that evaluates to NULL does not count as a violation.
    """
    names = list(rules)
    agg = df.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"v{i}") for i, n in enumerate(names)],
    )
    out = _unpivot(agg, "rule", names, ["checked"])
    return out.select("rule", F.lit(table).alias("table_name"), "checked", "violations")


def sales_rules(as_of: dt.date = AS_OF_DEFAULT) -> dict[str, Column]:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        "order_date_valid": ~C.is_calendar_yyyymmdd("sls_order_dt"),
        "ship_date_valid": ~C.is_calendar_yyyymmdd("sls_ship_dt"),
        "due_date_valid": ~C.is_calendar_yyyymmdd("sls_due_dt"),
        "sales_equals_quantity_times_price": ~F.coalesce(s == q.cast("bigint") * p, F.lit(False)),
    }


def demographics_rules(as_of: dt.date = AS_OF_DEFAULT) -> dict[str, Column]:
    return {
        "no_id_prefix": F.upper(F.substring("cid", 1, 3)) == "NAS",
        "birth_date_not_future": F.col("bdate") > F.lit(as_of),
        "gender_standard": ~F.coalesce(F.col("gen").isin("Male", "Female", "N/A"), F.lit(False)),
    }


def location_rules() -> dict[str, Column]:
    c = F.col("cntry")
    return {
        "location_id_no_hyphen": F.col("cid").contains("-"),
        "country_standard": c.isNull() | (F.trim(c) == "") | c.isin("DE", "US", "USA"),
    }


def check_rules_of(raw: dict[str, DataFrame], as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    return (
        count_rule_violations(raw["crm_sales_details"], "crm_sales_details", sales_rules(as_of))
        .unionByName(count_rule_violations(raw["erp_cust_az12"], "erp_cust_az12", demographics_rules(as_of)))
        .unionByName(count_rule_violations(raw["erp_loc_a101"], "erp_loc_a101", location_rules()))
    )


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each stated rule of the sales, demographics and location extracts."""
    return check_rules_of(read_all_raw(spark, source_dir))


def key_uniqueness(df: DataFrame, key: str, key_name: str) -> DataFrame:
    """``checked, distinct_values, repeated_values, excess_rows`` of one key; NULLs left out."""
    per_value = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("n") > 1).alias("repeated_values"),
    )
    return agg.select(
        F.lit(key_name).alias("key_name"),
        "checked",
        "distinct_values",
        "repeated_values",
        (F.col("checked") - F.col("distinct_values")).alias("excess_rows"),
    )


def check_unique_of(silver: dict[str, DataFrame]) -> DataFrame:
    products_open = silver["crm_prd_info"].filter(F.col("prd_end_dt").isNull())
    parts = [
        key_uniqueness(silver["crm_cust_info"], "cst_id", "customers.cst_id"),
        key_uniqueness(silver["crm_cust_info"], "cst_key", "customers.cst_key"),
        key_uniqueness(silver["erp_cust_az12"], "cid", "demographics.cid"),
        key_uniqueness(silver["erp_loc_a101"], "cid", "locations.cid"),
        key_uniqueness(silver["erp_px_cat_g1v2"], "id", "categories.id"),
        key_uniqueness(products_open, "prd_key", "products.prd_key_open"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of every lookup key used by the star joins."""
    return check_unique_of(build_silver(read_all_raw(spark, source_dir), AS_OF_DEFAULT))


def flag_references(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, flag: str,
) -> DataFrame:
    """Add boolean ``flag``: the child's non-NULL key equals some parent key.

    The parent side is reduced to its distinct keys first, so the join never
    multiplies child rows.  Parent key lists grow with the data, so the join
    strategy follows measured sizes.
    """
    keys = parent.select(F.col(parent_key).alias(f"_{flag}_k")).filter(F.col(f"_{flag}_k").isNotNull()).distinct()
    keys = keys.withColumn(f"_{flag}_hit", F.lit(True))
    joined = child.join(keys, child[child_key] == F.col(f"_{flag}_k"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(
        f"_{flag}_k", f"_{flag}_hit"
    )


def count_orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    flagged = flag_references(child.select(child_key), child_key, parent, parent_key, "_found")
    k = F.col(child_key)
    return flagged.agg(
        F.lit(name).alias("relationship"),
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_if(k.isNotNull() & ~F.col("_found")).alias("orphans"),
    )


def check_references_of(silver: dict[str, DataFrame]) -> DataFrame:
    sales, cust, prd = silver["crm_sales_details"], silver["crm_cust_info"], silver["crm_prd_info"]
    parts = [
        count_orphans(sales, "sls_cust_id", cust, "cst_id", "sales_customer"),
        count_orphans(sales, "sls_prd_key", prd, "prd_key", "sales_product"),
        count_orphans(cust, "cst_key", silver["erp_cust_az12"], "cid", "customer_demographics"),
        count_orphans(cust, "cst_key", silver["erp_loc_a101"], "cid", "customer_location"),
        count_orphans(prd, "cat_id", silver["erp_px_cat_g1v2"], "id", "product_category"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows without a parent for each relationship of the model."""
    return check_references_of(build_silver(read_all_raw(spark, source_dir), AS_OF_DEFAULT))


def mapping_gaps_of(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw category codes of product versions without a row in the category lookup."""
    versions = products.select(
        C.trim_spaces("prd_key").alias("_key"), C.key_prefix("prd_key").alias("category_id")
    ).withColumn("raw_code", F.substring("_key", 1, 5))
    known = categories.select(F.col("id").alias("category_id")).distinct()
    return (
        versions.join(known, "category_id", "left_anti")
        .groupBy("raw_code", "category_id")
        .agg(F.count(F.lit(1)).alias("version_count"), F.count_distinct("_key").alias("product_count"))
    )


def category_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category codes to add to the lookup or to correct, with the product versions that need them."""
    return mapping_gaps_of(read_raw(spark, source_dir, "crm_prd_info"), read_raw(spark, source_dir, "erp_px_cat_g1v2"))


CATEGORY_MAPPING_GAPS_SQL = """
SELECT raw_code, replace(raw_code, '-', '_') AS category_id, count(*) AS version_count, count(DISTINCT k) AS product_count
FROM (SELECT trim(prd_key, ' ') AS k, substr(trim(prd_key, ' '), 1, 5) AS raw_code FROM crm_prd_info) p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE c.id = replace(raw_code, '-', '_'))
GROUP BY raw_code
"""


# -- quarantine ----------------------------------------------------------

REASONS = ("bad_order_date", "bad_amounts", "unknown_customer", "unknown_product")


def flag_sales(sales_raw: DataFrame, customers_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Raw order lines with ``reasons``: the broken rules, in a fixed order."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    flagged = flag_references(sales_raw, "sls_cust_id", customers_raw, "cst_id", "_cust_ok")
    flagged = flag_references(flagged, "sls_prd_key", clean_products(products_raw), "prd_key", "_prd_ok")
    reasons = F.array_compact(
        F.array(
            F.when(~C.is_calendar_yyyymmdd("sls_order_dt"), F.lit("bad_order_date")),
            F.when(~F.coalesce(s == q.cast("bigint") * p, F.lit(False)), F.lit("bad_amounts")),
            F.when(~F.col("_cust_ok"), F.lit("unknown_customer")),
            F.when(~F.col("_prd_ok"), F.lit("unknown_product")),
        )
    )
    return flagged.select(*sales_raw.columns, reasons.alias("reasons"))


def quarantine_split(
    wh: Warehouse, sales_raw: DataFrame, customers_raw: DataFrame, products_raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write quarantined lines (with reasons) and cleansed accepted lines.

    The flagged lines are written once, and both outputs are cut from that
    copy, so the checks run once.  Both tables are published together.
    """
    path, _ = wh.stage(flag_sales(sales_raw, customers_raw, products_raw), "silver", "_sales_checked")
    checked = wh.spark.read.parquet(path)
    bad = checked.filter(F.size("reasons") > 0)
    good = clean_sales(checked.filter(F.size("reasons") == 0).drop("reasons"))
    paths = wh.refresh_all({"crm_sales_quarantine": bad, "crm_sales_details": good}, "silver")
    return (
        wh.spark.read.parquet(paths["crm_sales_quarantine"]),
        wh.spark.read.parquet(paths["crm_sales_details"]),
    )


def quarantine_bad_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined raw order lines with their reasons (accepted lines go to silver)."""
    wh = Warehouse.for_session(spark)
    bad, _ = quarantine_split(
        wh,
        read_raw(spark, source_dir, "crm_sales_details"),
        read_raw(spark, source_dir, "crm_cust_info"),
        read_raw(spark, source_dir, "crm_prd_info"),
    )
    return bad


# -- reconciliation and audit ---------------------------------------------


def reconcile_of(raw: dict[str, DataFrame], silver: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in TABLES:
        r, c = raw[t], silver[t]
        if t == "crm_sales_details":
            ra = r.agg(F.count(F.lit(1)).alias("raw_rows"), F.sum("sls_sales").alias("raw_amount"))
            ca = c.agg(F.count(F.lit(1)).alias("clean_rows"), F.sum("sls_sales").alias("clean_amount"))
        else:
            ra = r.agg(F.count(F.lit(1)).alias("raw_rows"), F.lit(None).cast("bigint").alias("raw_amount"))
            ca = c.agg(F.count(F.lit(1)).alias("clean_rows"), F.lit(None).cast("bigint").alias("clean_amount"))
        parts.append(ra.crossJoin(ca).select(F.lit(t).alias("table_name"), "raw_rows", "clean_rows", "raw_amount", "clean_amount"))
    for v in ("dim_customer", "dim_product", "fact_sales"):
        amount = F.sum("sales") if v == "fact_sales" else F.lit(None).cast("bigint")
        parts.append(
            star[v].agg(
                F.lit(v).alias("table_name"),
                F.lit(None).cast("bigint").alias("raw_rows"),
                F.count(F.lit(1)).alias("clean_rows"),
                F.lit(None).cast("bigint").alias("raw_amount"),
                amount.cast("bigint").alias("clean_amount"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and sales amounts of the raw, cleansed and star layers side by side."""
    raw = read_all_raw(spark, source_dir)
    silver = build_silver(raw, AS_OF_DEFAULT)
    from strata.plans.gold import gold_frames

    return reconcile_of(raw, silver, gold_frames(spark, silver))


def _changed(before: Column, after: Column) -> Column:
    return ~before.eqNullSafe(after)


def _repair_rows(df: DataFrame, repairs: dict[str, tuple[Column, Column, bool]]) -> DataFrame:
    """One row per repair from one aggregation: changed rows and amounts."""
    aggs, names = [], list(repairs)
    for i, name in enumerate(names):
        before, after, is_amount = repairs[name]
        changed = _changed(before, after) if is_amount else (before.isNotNull() & after.isNull())
        aggs.append(F.count_if(changed).alias(f"n{i}"))
        if is_amount:
            aggs += [
                F.sum(F.when(changed, before)).cast("bigint").alias(f"b{i}"),
                F.sum(F.when(changed, after)).cast("bigint").alias(f"a{i}"),
            ]
        else:
            aggs += [F.lit(None).cast("bigint").alias(f"b{i}"), F.lit(None).cast("bigint").alias(f"a{i}")]
    agg = df.agg(*aggs)
    stack = ", ".join(f"'{n}', n{i}, b{i}, a{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {stack}) AS (repair, rows_changed, amount_before, amount_after)")


def repair_audit_of(sales: DataFrame, products: DataFrame, demographics: DataFrame, as_of=AS_OF_DEFAULT) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    sales_part = _repair_rows(
        sales,
        {
            "sales_amount": (s, C.repair_amount(s, q, p), True),
            "unit_price": (p, C.repair_price(s, q, p), True),
            "order_date_nulled": (F.col("sls_order_dt"), C.int_to_date("sls_order_dt"), False),
            "ship_date_nulled": (F.col("sls_ship_dt"), C.int_to_date("sls_ship_dt"), False),
            "due_date_nulled": (F.col("sls_due_dt"), C.int_to_date("sls_due_dt"), False),
        },
    )
    cost = F.col("prd_cost")
    product_part = _repair_rows(products, {"product_cost": (cost, C.fill_missing(cost, 0).cast("int"), True)})
    b = F.col("bdate")
    demo_part = _repair_rows(demographics, {"birth_date_nulled": (b, C.null_if_future(b, as_of), False)})
    return sales_part.unionByName(product_part).unionByName(demo_part)


def repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values each cleansing repair changed, with amounts before and after."""
    return repair_audit_of(
        read_raw(spark, source_dir, "crm_sales_details"),
        read_raw(spark, source_dir, "crm_prd_info"),
        read_raw(spark, source_dir, "erp_cust_az12"),
    )


def profile_of(df: DataFrame, table: str) -> DataFrame:
    """Nulls, exact distinct values and text lengths of every column.

    Two one-row aggregations: the exact distinct counts alone (Spark expands
    each row once per column for them), and every other statistic in a
    plain pass; mixing both in one aggregation makes the expanded rows carry
    all the other inputs too.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    distinct = df.agg(*[F.count_distinct(F.col(c)).alias(f"dis{i}") for i, c in enumerate(df.columns)])
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nul{i}"))
        if c in text_cols:
            aggs += [
                F.count_if(F.trim(col) == "").alias(f"emp{i}"),
                F.min(F.char_length(col)).alias(f"mnl{i}"),
                F.max(F.char_length(col)).alias(f"mxl{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("bigint").alias(f"emp{i}"),
                F.lit(None).cast("int").alias(f"mnl{i}"),
                F.lit(None).cast("int").alias(f"mxl{i}"),
            ]
    agg = df.agg(*aggs).crossJoin(distinct)  # one row each
    stack = ", ".join(f"'{c}', nul{i}, dis{i}, emp{i}, mnl{i}, mxl{i}" for i, c in enumerate(df.columns))
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(df.columns)}, {stack}) AS (column_name, null_count, distinct_count, empty_count, min_length, max_length)",
        "row_count",
    ).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count", "empty_count",
        F.col("min_length").cast("int").alias("min_length"), F.col("max_length").cast("int").alias("max_length"),
    )


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the six raw extracts."""
    parts = [profile_of(read_raw(spark, source_dir, t), t) for t in RAW]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalized_erp_id(col: Column) -> Column:
    """Remove every '-' and then a leading 'NAS' (any letter case) when present."""
    return C.drop_prefix(C.remove_chars(col, "-"), 3, only_if="NAS")


def key_match_rates_of(customers: DataFrame, erp_raw: dict[str, DataFrame], erp_clean: dict[str, DataFrame]) -> DataFrame:
    keyed = customers.select("cst_key").filter(F.col("cst_key").isNotNull())
    parts = []
    for table in ("erp_cust_az12", "erp_loc_a101"):
        clean = erp_clean[table].select(F.col("cid").alias("_k"))
        norm = erp_raw[table].select(normalized_erp_id(F.col("cid")).alias("_k"))
        m1 = flag_references(keyed, "cst_key", clean, "_k", "_m1")
        m2 = flag_references(m1, "cst_key", norm, "_k", "_m2")
        cust_counts = m2.agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("_m1").alias("matched_cleansed"),
            F.count_if("_m2").alias("matched_normalized"),
        )
        unmatched = (
            erp_clean[table]
            .select("cid")
            .join(keyed.select(F.col("cst_key").alias("cid")).distinct(), "cid", "left_anti")
            .agg(F.count(F.lit(1)).alias("erp_unmatched"))
        )
        parts.append(
            cust_counts.crossJoin(unmatched).select(
                F.lit(table).alias("erp_table"), "customers", "matched_cleansed", "matched_normalized", "erp_unmatched"
            )
        )
    return parts[0].unionByName(parts[1])


def customer_key_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers find their ERP rows, before and after a careful id normalisation."""
    raw = read_all_raw(spark, source_dir)
    silver = build_silver(raw, AS_OF_DEFAULT)
    return key_match_rates_of(silver["crm_cust_info"], raw, silver)


def duplicates_of(df: DataFrame) -> DataFrame:
    """Sets of identical rows (NULL equal to NULL) with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines that appear more than once."""
    return duplicates_of(read_raw(spark, source_dir, "crm_sales_details"))


# ---- DuckDB statements over the raw tables ----------------------------------

_VALID = "coalesce({c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NOT NULL, false)"

CHECK_ROW_RULES_SQL = f"""
SELECT 'order_date_valid' AS rule, 'crm_sales_details' AS table_name, count(*) AS checked,
       count(*) FILTER (WHERE NOT {_VALID.format(c='sls_order_dt')}) AS violations FROM crm_sales_details
UNION ALL SELECT 'ship_date_valid', 'crm_sales_details', count(*),
       count(*) FILTER (WHERE NOT {_VALID.format(c='sls_ship_dt')}) FROM crm_sales_details
UNION ALL SELECT 'due_date_valid', 'crm_sales_details', count(*),
       count(*) FILTER (WHERE NOT {_VALID.format(c='sls_due_dt')}) FROM crm_sales_details
UNION ALL SELECT 'sales_equals_quantity_times_price', 'crm_sales_details', count(*),
       count(*) FILTER (WHERE NOT coalesce(sls_sales = sls_quantity * sls_price, false)) FROM crm_sales_details
UNION ALL SELECT 'no_id_prefix', 'erp_cust_az12', count(*),
       count(*) FILTER (WHERE upper(substr(cid, 1, 3)) = 'NAS') FROM erp_cust_az12
UNION ALL SELECT 'birth_date_not_future', 'erp_cust_az12', count(*),
       count(*) FILTER (WHERE bdate > DATE '2025-01-01') FROM erp_cust_az12
UNION ALL SELECT 'gender_standard', 'erp_cust_az12', count(*),
       count(*) FILTER (WHERE NOT coalesce(gen IN ('Male', 'Female', 'N/A'), false)) FROM erp_cust_az12
UNION ALL SELECT 'location_id_no_hyphen', 'erp_loc_a101', count(*),
       count(*) FILTER (WHERE contains(cid, '-')) FROM erp_loc_a101
UNION ALL SELECT 'country_standard', 'erp_loc_a101', count(*),
       count(*) FILTER (WHERE cntry IS NULL OR trim(cntry, ' ') = '' OR cntry IN ('DE', 'US', 'USA'))
FROM erp_loc_a101
"""

_UNIQ = """SELECT '{name}' AS key_name, coalesce(sum(n), 0)::BIGINT AS checked, count(*) AS distinct_values,
       count(*) FILTER (WHERE n > 1) AS repeated_values, (coalesce(sum(n), 0) - count(*))::BIGINT AS excess_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {src} WHERE {key} IS NOT NULL GROUP BY {key}) g"""

CHECK_KEY_UNIQUENESS_SQL = SILVER_CTES_SQL + "\nUNION ALL\n".join(
    _UNIQ.format(name=n, key=k, src=s)
    for n, k, s in [
        ("customers.cst_id", "cst_id", "s_customers"),
        ("customers.cst_key", "cst_key", "s_customers"),
        ("demographics.cid", "cid", "s_demographics"),
        ("locations.cid", "cid", "s_locations"),
        ("categories.id", "id", "s_categories"),
        ("products.prd_key_open", "prd_key", "(SELECT * FROM s_products WHERE prd_end_dt IS NULL)"),
    ]
)

_ORPHANS = """SELECT '{name}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE {ck} IS NULL) AS null_keys,
       count(*) FILTER (WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS orphans
FROM {child}"""

CHECK_RELATIONSHIPS_SQL = SILVER_CTES_SQL + "\nUNION ALL\n".join(
    _ORPHANS.format(name=n, child=c, ck=ck, parent=p, pk=pk)
    for n, c, ck, p, pk in [
        ("sales_customer", "s_sales", "sls_cust_id", "s_customers", "cst_id"),
        ("sales_product", "s_sales", "sls_prd_key", "s_products", "prd_key"),
        ("customer_demographics", "s_customers", "cst_key", "s_demographics", "cid"),
        ("customer_location", "s_customers", "cst_key", "s_locations", "cid"),
        ("product_category", "s_products", "cat_id", "s_categories", "id"),
    ]
)

QUARANTINE_BAD_SALES_SQL = SILVER_CTES_SQL + f"""
SELECT * EXCLUDE (reasons), reasons FROM (
  SELECT s.*, list_filter([
      CASE WHEN NOT {_VALID.format(c='s.sls_order_dt')} THEN 'bad_order_date' END,
      CASE WHEN NOT coalesce(s.sls_sales = s.sls_quantity * s.sls_price, false) THEN 'bad_amounts' END,
      CASE WHEN s.sls_cust_id IS NULL OR s.sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
           THEN 'unknown_customer' END,
      CASE WHEN s.sls_prd_key IS NULL OR s.sls_prd_key NOT IN (SELECT prd_key FROM s_products WHERE prd_key IS NOT NULL)
           THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM crm_sales_details s) t
WHERE len(reasons) > 0
"""

RECONCILE_LAYERS_SQL = GOLD_CTES_SQL + """
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS raw_rows,
       (SELECT count(*) FROM s_customers) AS clean_rows, NULL::BIGINT AS raw_amount, NULL::BIGINT AS clean_amount
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_products), NULL, NULL
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales),
       (SELECT sum(sls_sales) FROM crm_sales_details)::BIGINT, (SELECT sum(sls_sales) FROM s_sales)::BIGINT
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM s_demographics), NULL, NULL
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM s_locations), NULL, NULL
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM s_categories), NULL, NULL
UNION ALL SELECT 'dim_customer', NULL, (SELECT count(*) FROM dim_customer), NULL, NULL
UNION ALL SELECT 'dim_product', NULL, (SELECT count(*) FROM dim_product), NULL, NULL
UNION ALL SELECT 'fact_sales', NULL, (SELECT count(*) FROM fact_sales), NULL, (SELECT sum(sales) FROM fact_sales)::BIGINT
"""

_AMOUNT_REPAIR = """SELECT '{name}' AS repair, count(*) FILTER (WHERE {b} IS DISTINCT FROM {a}) AS rows_changed,
       (sum({b}) FILTER (WHERE {b} IS DISTINCT FROM {a}))::BIGINT AS amount_before,
       (sum({a}) FILTER (WHERE {b} IS DISTINCT FROM {a}))::BIGINT AS amount_after FROM {src}"""
_DATE_REPAIR = """SELECT '{name}', count(*) FILTER (WHERE {b} IS NOT NULL AND {a} IS NULL), NULL::BIGINT, NULL::BIGINT FROM {src}"""

REPAIR_AUDIT_SQL = f"""
WITH pairs AS (
  SELECT r.sls_sales AS s0, c.sls_sales AS s1, r.sls_price AS p0, c.sls_price AS p1,
         r.sls_order_dt AS o0, c.sls_order_dt AS o1, r.sls_ship_dt AS h0, c.sls_ship_dt AS h1,
         r.sls_due_dt AS d0, c.sls_due_dt AS d1
  FROM (SELECT *, row_number() OVER () AS rid FROM crm_sales_details) r
  JOIN (SELECT *, row_number() OVER () AS rid FROM ({SILVER_CTES_SQL} SELECT * FROM s_sales)) c USING (rid)),
prd AS (SELECT prd_cost AS c0, coalesce(prd_cost, 0) AS c1 FROM crm_prd_info),
demo AS (SELECT bdate AS b0, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS b1 FROM erp_cust_az12)
{_AMOUNT_REPAIR.format(name='sales_amount', b='s0', a='s1', src='pairs')}
UNION ALL {_AMOUNT_REPAIR.format(name='unit_price', b='p0', a='p1', src='pairs')}
UNION ALL {_DATE_REPAIR.format(name='order_date_nulled', b='o0', a='o1', src='pairs')}
UNION ALL {_DATE_REPAIR.format(name='ship_date_nulled', b='h0', a='h1', src='pairs')}
UNION ALL {_DATE_REPAIR.format(name='due_date_nulled', b='d0', a='d1', src='pairs')}
UNION ALL {_AMOUNT_REPAIR.format(name='product_cost', b='c0', a='c1', src='prd')}
UNION ALL {_DATE_REPAIR.format(name='birth_date_nulled', b='b0', a='b1', src='demo')}
"""


def _profile_sql(table: str) -> str:
    parts = []
    for f in RAW[table].fields:
        c = f.name
        text = f.dataType.typeName() == "string"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
            + (
                f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS empty_count, "
                f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length "
                if text
                else "NULL::BIGINT AS empty_count, NULL::INTEGER AS min_length, NULL::INTEGER AS max_length "
            )
            + f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RAW)

_MATCH = """SELECT '{t}' AS erp_table,
  (SELECT count(*) FROM keyed) AS customers,
  (SELECT count(*) FROM keyed WHERE cst_key IN (SELECT cid FROM {clean})) AS matched_cleansed,
  (SELECT count(*) FROM keyed WHERE cst_key IN (
      SELECT CASE WHEN upper(substr(replace(cid, '-', ''), 1, 3)) = 'NAS' THEN substr(replace(cid, '-', ''), 4)
                  ELSE replace(cid, '-', '') END FROM {t})) AS matched_normalized,
  (SELECT count(*) FROM {clean} WHERE cid IS NULL OR cid NOT IN (SELECT cst_key FROM keyed)) AS erp_unmatched"""

CUSTOMER_KEY_MATCH_RATES_SQL = (
    SILVER_CTES_SQL
    + ", keyed AS (SELECT cst_key FROM s_customers WHERE cst_key IS NOT NULL)\n"
    + _MATCH.format(t="erp_cust_az12", clean="s_demographics")
    + "\nUNION ALL\n"
    + _MATCH.format(t="erp_loc_a101", clean="s_locations")
)

DUPLICATE_SALES_LINES_SQL = """
SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2
"""
