"""Sales analytics over the star: trends, rankings, customers and products.

Each report has a DataFrame function over its star inputs and a
``(spark, source_dir)`` form that builds those inputs lazily from the raw
extracts, so Catalyst plans the whole chain at once and prunes every column
the report does not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.operators.ranking import competition_rank, prefix_aggregate
from strata.plans.gold import build_view, star_from_raw
from strata.plans.silver import SILVER_CTES_SQL, clean_customers, clean_products, clean_sales
from strata.plans.star import STAR_CTES_SQL, star_as_of, star_current, with_order_year
from strata.session import cut_lineage
from strata.sources.raw import read_raw


def fact_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact over the cleansed sales lines, computed lazily."""
    return build_view(spark, "fact_sales", {"crm_sales_details": clean_sales(read_raw(spark, source_dir, "crm_sales_details"))})


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _month(col: str = "order_date") -> Column:
    return F.trunc(F.col(col), "month")


# -- trends ------------------------------------------------------------------


def monthly_sales_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy(_month().alias("order_month")).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity, lines, orders and buying customers per order month."""
    return monthly_sales_of(fact_from_raw(spark, source_dir))


def daily_sales_of(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(_sum0("sales").alias("daily_sales"))


def daily_running_total_of(fact: DataFrame) -> DataFrame:
    # One partition per calendar year: at most 366 rows each.
    w = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sales_of(fact).select("order_date", "daily_sales", F.sum("daily_sales").over(w).alias("ytd_sales"))


def daily_sales_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with its running total within each calendar year."""
    return daily_running_total_of(fact_from_raw(spark, source_dir))


def moving_average_of(fact: DataFrame) -> DataFrame:
    # The input is one row per calendar day, so this window is bounded by the
    # calendar, not by the number of sales lines.
    day = F.unix_date("order_date")
    w7 = Window.orderBy(day).rangeBetween(-6, 0)
    w28 = Window.orderBy(day).rangeBetween(-27, 0)
    return daily_sales_of(fact).select(
        "order_date",
        "daily_sales",
        (F.sum("daily_sales").over(w7) / 7.0).alias("avg_7d"),
        (F.sum("daily_sales").over(w28) / 28.0).alias("avg_28d"),
    )


def daily_sales_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven- and twenty-eight-day trailing averages of daily revenue."""
    return moving_average_of(fact_from_raw(spark, source_dir))


def shipping_performance_of(fact: DataFrame) -> DataFrame:
    days = F.datediff("shipping_date", "order_date")
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(_month().alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("shipping_date").alias("dated_lines"),
            F.avg(days).alias("avg_days_to_ship"),
            F.max(days).alias("max_days_to_ship"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
            F.count_if(F.col("shipping_date") < F.col("order_date")).alias("early_ship_lines"),
        )
    )


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly fulfilment: days to ship, late shipments, shipments before the order."""
    return shipping_performance_of(fact_from_raw(spark, source_dir))


# -- orders and customers ----------------------------------------------------------


def order_summary_of(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.max("shipping_date").alias("last_ship_date"),
            F.min("due_date").alias("first_due_date"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
        .withColumn("shipped_late", F.col("last_ship_date") > F.col("first_due_date"))
    )


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: customer, dates, lines, totals and late shipment."""
    return order_summary_of(fact_from_raw(spark, source_dir))


def lifetime_summary_of(fact: DataFrame) -> DataFrame:
    out = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            _sum0("sales").alias("total_sales"),
            _sum0("quantity").alias("total_quantity"),
        )
    )
    aov = F.when(F.col("order_count") > 0, F.col("total_sales") / F.col("order_count"))
    return out.withColumn("avg_order_value", aov.cast("double"))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, lines, revenue, average order value."""
    return lifetime_summary_of(fact_from_raw(spark, source_dir))


def top_customers_of(fact: DataFrame, customers: DataFrame, limit: int = 100) -> DataFrame:
    totals = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sum0("sales").alias("total_sales"),
            F.count_distinct("order_number").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    # A global top-k: each task keeps its own best ``limit`` rows before the merge.
    top = cut_lineage(totals.orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(limit))
    top_ids = F.broadcast(top.select(F.col("customer_id").alias("_id")))  # at most ``limit`` rows
    countries = (
        customers.join(top_ids, customers["customer_id"] == F.col("_id"), "left_semi")
        .groupBy("customer_id")
        .agg(F.min("country").alias("country"))
    )
    ranked = top.join(countries, "customer_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("customer_id")))
    )
    return ranked.select("rank", "customer_id", "country", "total_sales", "order_count", "line_count")


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the highest total sales, with their country."""
    g = star_from_raw(spark, source_dir)
    return top_customers_of(g["fact_sales"], g["dim_customer"])


def rfm_of(fact: DataFrame, as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("frequency"),
            _sum0("sales").alias("monetary"),
        )
    )
    # One row per customer, read by three rankings: materialise it once.
    per_customer = cut_lineage(per_customer)
    ranked = competition_rank(per_customer, "recency_days", "_rr", descending=True)
    ranked = competition_rank(ranked, "frequency", "_fr")
    ranked = competition_rank(ranked, "monetary", "_mr")
    n = per_customer.agg(F.count(F.lit(1)).alias("_n"))  # one row

    def score(r: str) -> Column:
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.col("_n")) + 1).cast("int")

    out = ranked.crossJoin(F.broadcast(n)).select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_rr").alias("r_score"),
        score("_fr").alias("f_score"),
        score("_mr").alias("m_score"),
    )
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores as of 2025-01-01."""
    return rfm_of(fact_from_raw(spark, source_dir))


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with the month's sales and the customer's first month.

    The window is per customer over its distinct months, which the calendar
    bounds, so a very active customer stays a small partition.
    """
    pairs = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", _month().alias("order_month"))
        .agg(_sum0("sales").alias("month_sales"))
    )
    return pairs.withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def cohort_retention_of(fact: DataFrame) -> DataFrame:
    cm = _customer_months(fact)
    active = cm.groupBy(
        F.col("first_month").alias("cohort_month"),
        F.months_between("order_month", "first_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    ).select("cohort_month", "months_since", "active_customers", "cohort_size", "retention")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts and how many of their customers buy in each later month."""
    return cohort_retention_of(fact_from_raw(spark, source_dir))


def new_vs_returning_of(fact: DataFrame) -> DataFrame:
    cm = _customer_months(fact)
    is_new = F.col("order_month") == F.col("first_month")
    return (
        cm.groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(is_new).alias("new_customers"),
            F.coalesce(F.sum(F.when(is_new, F.col("month_sales"))), F.lit(0)).cast("bigint").alias("new_sales"),
            F.coalesce(F.sum(F.when(~is_new, F.col("month_sales"))), F.lit(0)).cast("bigint").alias("returning_sales"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
        .select("order_month", "active_customers", "new_customers", "returning_customers", "new_sales", "returning_sales")
    )


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: first-time and returning buyers and their sales."""
    return new_vs_returning_of(fact_from_raw(spark, source_dir))


def reorder_intervals_of(fact: DataFrame) -> DataFrame:
    days = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.avg("gap").alias("avg_gap_days"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter(F.col("order_days") >= 2)
    )


def reorder_interval_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the gaps in days between consecutive order days."""
    return reorder_intervals_of(fact_from_raw(spark, source_dir))


def activity_status_of(customers: DataFrame, fact: DataFrame, as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    last = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    base = customers.filter(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id"))
    days = F.datediff(F.lit(as_of), F.col("last_order_date"))
    status = (
        F.when(F.col("last_order_date").isNull(), "never")
        .when(days <= 180, "active")
        .when(days <= 365, "lapsed")
        .otherwise("churned")
    )
    return base.join(last, "customer_id", "left").select(
        "customer_id", "last_order_date", days.alias("days_since"), status.alias("status")
    )


def customer_activity_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer as active, lapsed, churned or never-buying as of 2025-01-01."""
    return activity_status_of(
        clean_customers(read_raw(spark, source_dir, "crm_cust_info")), fact_from_raw(spark, source_dir)
    )


def late_orders_of(orders: DataFrame, min_days: int = 7) -> DataFrame:
    """Orders dated more than ``min_days`` before a lower-numbered order.

    Order numbers compare as whole numbers of any length: by digit count
    after leading zeros, then by text.  The running maximum over the order
    numbers is a distributed prefix, not a single-task window.
    """
    digits = F.regexp_extract("order_number", r"\ASO([0-9]+)\z", 1)
    core = F.regexp_replace(digits, r"^0+", "")
    eligible = orders.filter(F.col("order_number").rlike(r"\ASO[0-9]+\z") & F.col("order_date").isNotNull())
    # Read twice below (per number, then joined back): materialise it once.
    keyed = cut_lineage(
        eligible.select("order_number", "order_date", "total_sales", F.length(core).alias("_len"), core.alias("_num"))
    )
    # Orders sharing a number are not "before" each other: reduce to one row per number.
    per_number = keyed.groupBy("_len", "_num").agg(F.max("order_date").alias("_max_date"))
    per_number = per_number.withColumn("_day", F.unix_date("_max_date"))
    prior = prefix_aggregate(
        per_number, [F.col("_len"), F.col("_num")], "_day", "_prior_day", "max"
    ).select("_len", "_num", F.date_from_unix_date("_prior_day").alias("max_prior_date"))
    out = keyed.join(prior, ["_len", "_num"], "inner")
    late = F.datediff("max_prior_date", "order_date")
    return out.filter(late > min_days).select(
        "order_number", "order_date", "max_prior_date", late.alias("days_late"), "total_sales"
    )


def late_entered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders back-dated more than a week before orders numbered earlier."""
    return late_orders_of(order_summary_of(fact_from_raw(spark, source_dir)))


def customer_360_of(customers: DataFrame, fact: DataFrame) -> DataFrame:
    profile = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("customer_key").alias("customer_key"),
            F.min("firstname").alias("firstname"),
            F.min("lastname").alias("lastname"),
            F.min("marital_status").alias("marital_status"),
            F.min("gender").alias("gender"),
            F.min("create_date").alias("create_date"),
            F.min("country").alias("country"),
            F.min("birth_date").alias("birth_date"),
            F.count(F.lit(1)).alias("erp_rows"),
        )
    )
    life = lifetime_summary_of(fact).select(
        "customer_id", "first_order_date", "last_order_date", "order_count", "total_sales"
    )
    # Both sides are keyed by customer_id, so the join reuses their partitioning.
    out = profile.join(life, "customer_id", "left")
    return out.select(
        "customer_id", "customer_key", "firstname", "lastname", "marital_status", "gender", "create_date",
        "country", "birth_date", "first_order_date", "last_order_date",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
        "erp_rows",
    )


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per customer with lifetime purchase totals."""
    g = star_from_raw(spark, source_dir)
    return customer_360_of(g["dim_customer"], g["fact_sales"])


def age_band(birth: Column, as_of: dt.date = AS_OF_DEFAULT) -> Column:
    """Decade of the whole-year age on ``as_of``: '0-9', '10-19', ..., '100+'."""
    a = F.lit(as_of)
    before_birthday = (F.month(a) < F.month(birth)) | ((F.month(a) == F.month(birth)) & (F.dayofmonth(a) < F.dayofmonth(birth)))
    age = F.year(a) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    decade = F.floor(age / 10) * 10
    return F.when(birth.isNull(), F.lit(None)).when(decade >= 100, F.lit("100+")).otherwise(
        F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    )


def sales_by_age_gender_of(star: DataFrame, as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    return star.groupBy(age_band(F.col("birth_date"), as_of).alias("age_band"), "gender").agg(
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def sales_by_age_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by customer age band and gender."""
    return sales_by_age_gender_of(star_current(spark, source_dir))


# -- products and categories ---------------------------------------------------


def top_products_of(star: DataFrame, k: int = 10) -> DataFrame:
    per_product = (
        with_order_year(star.filter(F.col("order_date").isNotNull() & F.col("sales").isNotNull()))
        .groupBy("category", "order_year", F.col("order_id").alias("product_key"))
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    )
    w = Window.partitionBy("category", "order_year").orderBy(F.desc("total_sales"), F.col("product_key").asc_nulls_last())
    # row_number <= k lets Spark keep only k rows per group before the shuffle.
    ranked = per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category", "order_year", "rank", "product_key", "total_sales", "line_count")


def top_products_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by revenue within each category and year."""
    return top_products_of(star_as_of(spark, source_dir))


def product_line_mix_of(star: DataFrame) -> DataFrame:
    per_line = (
        with_order_year(star.filter(F.col("order_date").isNotNull()))
        .groupBy("order_year", "product_line")
        .agg(_sum0("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    )
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return per_line.withColumn("share", F.when(year_total != 0, F.col("total_sales") / year_total))


def product_line_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product line's share of yearly sales (version valid on the order date)."""
    return product_line_mix_of(star_as_of(spark, source_dir))


def cost_history_of(products: DataFrame) -> DataFrame:
    dated = products.filter(F.col("prd_start_dt").isNotNull())
    first = F.min(F.struct(F.col("prd_start_dt"), (-F.col("prd_cost").cast("bigint")).alias("neg_cost")))
    last = F.max(F.struct(F.col("prd_start_dt"), F.col("prd_cost")))
    out = dated.groupBy(F.col("prd_key").alias("product_key")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
        (-first["neg_cost"]).cast("int").alias("first_cost"),
        last["prd_cost"].alias("last_cost"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("open_versions"),
    )
    return out.select(
        "product_key", "versions", "first_start", "last_start", "first_cost", "last_cost",
        (F.col("last_cost") - F.col("first_cost")).alias("cost_change"), "open_versions",
    )


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product key: versions, first and latest cost and start dates."""
    return cost_history_of(clean_products(read_raw(spark, source_dir, "crm_prd_info")))


def gross_margin_of(star: DataFrame) -> DataFrame:
    costed = F.col("quantity").isNotNull() & F.col("product_cost").isNotNull()
    line_cost = F.col("quantity").cast("bigint") * F.col("product_cost").cast("bigint")
    out = (
        with_order_year(star.filter(F.col("order_date").isNotNull()))
        .groupBy("category", "order_year")
        .agg(
            _sum0("sales").alias("revenue"),
            F.count_if(costed).alias("costed_lines"),
            F.coalesce(F.sum(F.when(costed, line_cost)), F.lit(0)).cast("bigint").alias("cost"),
        )
    )
    margin = F.col("revenue") - F.col("cost")
    return out.select(
        "category", "order_year", "revenue", "costed_lines", "cost", margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_rate"),
    )


def gross_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost of goods and margin by category and year."""
    return gross_margin_of(star_as_of(spark, source_dir))


def year_over_year_of(star: DataFrame) -> DataFrame:
    per_year = (
        with_order_year(star.filter(F.col("order_date").isNotNull()))
        .groupBy("category", "order_year")
        .agg(_sum0("sales").alias("total_sales"))
    )
    # One row per category and year; the year before counts only if it is the calendar year before.
    years = Window.partitionBy("category").orderBy("order_year")
    adjacent = F.lag("order_year").over(years) == F.col("order_year") - 1
    joined = per_year.withColumn("prev_sales", F.when(adjacent, F.lag("total_sales").over(years)))
    growth = F.when(F.col("prev_sales") != 0, (F.col("total_sales") - F.col("prev_sales")) / F.col("prev_sales"))
    return joined.select("category", "order_year", "total_sales", "prev_sales", growth.alias("growth"))


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per category."""
    return year_over_year_of(star_as_of(spark, source_dir))


def rollup_of(star: DataFrame) -> DataFrame:
    out = star.rollup("country", "category").agg(
        F.grouping_id().alias("_gid"), _sum0("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count")
    )
    level = F.when(F.col("_gid") == 0, "country_category").when(F.col("_gid") == 1, "country").otherwise("all")
    return out.select(level.alias("level"), "country", "category", "total_sales", "line_count")


def sales_rollup_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by country and category with country subtotals and a grand total."""
    return rollup_of(star_current(spark, source_dir))


def dormant_of(products: DataFrame, fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    in_window = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end))
    per_key = fact.groupBy(F.col("order_id").alias("_key")).agg(
        F.max("order_date").alias("last_order_date"), F.count_if(in_window).alias("_recent")
    )
    current = products.filter(F.col("end_date").isNull())
    joined = current.join(per_key, current["product_key"] == per_key["_key"], "left")
    return joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "product_id", "product_key", "product_name", "category", "last_order_date"
    )


def dormant_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product versions without a sale in 2024, with their last sale date."""
    g = star_from_raw(spark, source_dir)
    return dormant_of(g["dim_product"], g["fact_sales"], dt.date(2024, 1, 1), dt.date(2024, 12, 31))


PIVOT_YEARS = (2021, 2022, 2023, 2024)


def pivot_of(star: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """One pass: a conditional sum per year plus the total, grouped by category."""
    rows = with_order_year(star).filter(F.col("order_year").isin(*years))
    return rows.groupBy("category").agg(
        *[F.sum(F.when(F.col("order_year") == y, F.col("sales"))).alias(f"y{y}") for y in years],
        F.sum("sales").alias("total"),
    )


def sales_pivot_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue pivot: one row per category, one column per year 2021 to 2024."""
    return pivot_of(star_as_of(spark, source_dir))


# ---- DuckDB statements over the raw tables ----------------------------------


MONTHLY_SALES_SQL = STAR_CTES_SQL + """
SELECT date_trunc('month', order_date)::DATE AS order_month, sum(sales)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact_sales GROUP BY 1
"""

TOP_PRODUCTS_BY_CATEGORY_YEAR_SQL = STAR_CTES_SQL + """
SELECT category, order_year, rank, product_key, total_sales, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category, order_year
                               ORDER BY total_sales DESC, product_key ASC NULLS LAST)::INTEGER AS rank
  FROM (SELECT category, year(order_date)::INTEGER AS order_year, order_id AS product_key,
               sum(sales)::BIGINT AS total_sales, count(*) AS line_count
        FROM star_as_of WHERE order_date IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3) g) r
WHERE rank <= 10
"""

TOP_CUSTOMERS_SQL = STAR_CTES_SQL + """
SELECT rank, customer_id, country, total_sales, order_count, line_count FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC, customer_id ASC)::INTEGER AS rank, *
  FROM (SELECT customer_id, coalesce(sum(sales), 0)::BIGINT AS total_sales,
               count(DISTINCT order_number) AS order_count, count(*) AS line_count
        FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1) t) r
LEFT JOIN (SELECT customer_id AS cid, min(country) AS country FROM dim_customer GROUP BY 1) c
  ON r.customer_id = c.cid
WHERE rank <= 100
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = STAR_CTES_SQL + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_number) AS order_count, count(*) AS line_count,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       CASE WHEN count(DISTINCT order_number) > 0
            THEN coalesce(sum(sales), 0)::DOUBLE / count(DISTINCT order_number) END AS avg_order_value
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1
"""

RFM_SCORES_SQL = STAR_CTES_SQL + """
, per AS (
  SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
         count(DISTINCT order_number) AS frequency, coalesce(sum(sales), 0)::BIGINT AS monetary
  FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency ASC) AS fr,
         rank() OVER (ORDER BY monetary ASC) AS mr, count(*) OVER () AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rr - 1) / n))::INTEGER AS r_score, (1 + floor(5 * (fr - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (mr - 1) / n))::INTEGER AS m_score,
       (1 + floor(5 * (rr - 1) / n))::INTEGER::VARCHAR || (1 + floor(5 * (fr - 1) / n))::INTEGER::VARCHAR
         || (1 + floor(5 * (mr - 1) / n))::INTEGER::VARCHAR AS rfm
FROM ranked
"""

COHORT_RETENTION_SQL = STAR_CTES_SQL + """
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM fact_sales
         WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
co AS (SELECT customer_id, min(m) AS cohort_month FROM cm GROUP BY 1),
act AS (SELECT cohort_month, (date_diff('month', cohort_month, m))::INTEGER AS months_since,
               count(*) AS active_customers FROM cm JOIN co USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT cohort_month, months_since, active_customers, cohort_size,
       active_customers::DOUBLE / cohort_size AS retention
FROM act JOIN sz USING (cohort_month)
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = STAR_CTES_SQL + """
, l AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, sales,
               date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS fm
        FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT m AS order_month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE m = fm) AS new_customers,
       count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE m = fm) AS returning_customers,
       coalesce(sum(sales) FILTER (WHERE m = fm), 0)::BIGINT AS new_sales,
       coalesce(sum(sales) FILTER (WHERE m <> fm), 0)::BIGINT AS returning_sales
FROM l GROUP BY 1
"""

ORDER_SUMMARY_SQL = STAR_CTES_SQL + """
SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date,
       max(shipping_date) AS last_ship_date, min(due_date) AS first_due_date, count(*) AS line_count,
       sum(sales)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       max(shipping_date) > min(due_date) AS shipped_late
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1
"""

SHIPPING_PERFORMANCE_SQL = STAR_CTES_SQL + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(shipping_date) AS dated_lines, avg(shipping_date - order_date)::DOUBLE AS avg_days_to_ship,
       max(shipping_date - order_date)::INTEGER AS max_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_ship_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

_AGE = ("(2025 - year(birth_date) - CASE WHEN 1 < month(birth_date) OR (month(birth_date) = 1 AND 1 < day(birth_date))"
        " THEN 1 ELSE 0 END)")

SALES_BY_AGE_GENDER_SQL = STAR_CTES_SQL + f"""
SELECT CASE WHEN birth_date IS NULL THEN NULL WHEN floor({_AGE} / 10) * 10 >= 100 THEN '100+'
            ELSE (floor({_AGE} / 10) * 10)::INTEGER::VARCHAR || '-' || (floor({_AGE} / 10) * 10 + 9)::INTEGER::VARCHAR
       END AS age_band, gender, sum(sales)::BIGINT AS total_sales, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count
FROM star_current GROUP BY 1, 2
"""

PRODUCT_LINE_MIX_SQL = STAR_CTES_SQL + """
SELECT order_year, product_line, total_sales, line_count,
       CASE WHEN sum(total_sales) OVER (PARTITION BY order_year) <> 0
            THEN total_sales / sum(total_sales) OVER (PARTITION BY order_year) END AS share
FROM (SELECT year(order_date)::INTEGER AS order_year, product_line, coalesce(sum(sales), 0)::BIGINT AS total_sales,
             count(*) AS line_count FROM star_as_of WHERE order_date IS NOT NULL GROUP BY 1, 2) g
"""

PRODUCT_COST_HISTORY_SQL = SILVER_CTES_SQL.replace("WITH ", "WITH ", 1) + """
SELECT prd_key AS product_key, count(*) AS versions, min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       arg_min(prd_cost, (prd_start_dt, -prd_cost)) AS first_cost, arg_max(prd_cost, (prd_start_dt, prd_cost)) AS last_cost,
       arg_max(prd_cost, (prd_start_dt, prd_cost)) - arg_min(prd_cost, (prd_start_dt, -prd_cost)) AS cost_change,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
FROM s_products WHERE prd_start_dt IS NOT NULL GROUP BY 1
"""

GROSS_MARGIN_BY_CATEGORY_SQL = STAR_CTES_SQL + """
SELECT category, order_year, revenue, costed_lines, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue END AS margin_rate
FROM (SELECT category, year(order_date)::INTEGER AS order_year, coalesce(sum(sales), 0)::BIGINT AS revenue,
             count(*) FILTER (WHERE quantity IS NOT NULL AND product_cost IS NOT NULL) AS costed_lines,
             coalesce(sum(quantity::BIGINT * product_cost::BIGINT), 0)::BIGINT AS cost
      FROM star_as_of WHERE order_date IS NOT NULL GROUP BY 1, 2) g
"""

DAILY_SALES_RUNNING_TOTAL_SQL = STAR_CTES_SQL + """
SELECT order_date, daily_sales,
       sum(daily_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date)::BIGINT AS ytd_sales
FROM (SELECT order_date, coalesce(sum(sales), 0)::BIGINT AS daily_sales FROM fact_sales
      WHERE order_date IS NOT NULL GROUP BY 1) d
"""

DAILY_SALES_MOVING_AVERAGE_SQL = STAR_CTES_SQL + """
SELECT order_date, daily_sales,
       sum(daily_sales) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d,
       sum(daily_sales) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) / 28.0 AS avg_28d
FROM (SELECT order_date, coalesce(sum(sales), 0)::BIGINT AS daily_sales FROM fact_sales
      WHERE order_date IS NOT NULL GROUP BY 1) d
"""

CATEGORY_YEAR_OVER_YEAR_SQL = STAR_CTES_SQL + """
, g AS (SELECT category, year(order_date)::INTEGER AS order_year, coalesce(sum(sales), 0)::BIGINT AS total_sales
        FROM star_as_of WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales)::DOUBLE / b.total_sales END AS growth
FROM g a LEFT JOIN g b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

SALES_ROLLUP_COUNTRY_CATEGORY_SQL = STAR_CTES_SQL + """
SELECT 'country_category' AS level, country, category, coalesce(sum(sales), 0)::BIGINT AS total_sales,
       count(*) AS line_count FROM star_current GROUP BY 2, 3
UNION ALL SELECT 'country', country, NULL, coalesce(sum(sales), 0)::BIGINT, count(*) FROM star_current GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, coalesce(sum(sales), 0)::BIGINT, count(*) FROM star_current
"""

DORMANT_PRODUCTS_SQL = STAR_CTES_SQL + """
SELECT p.product_id, p.product_key, p.product_name, p.category,
       (SELECT max(order_date) FROM fact_sales f WHERE f.order_id = p.product_key) AS last_order_date
FROM dim_product p
WHERE p.end_date IS NULL AND NOT EXISTS (
  SELECT 1 FROM fact_sales f WHERE f.order_id = p.product_key
   AND f.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
"""

CUSTOMER_ACTIVITY_STATUS_SQL = STAR_CTES_SQL + """
SELECT c.cst_id AS customer_id, l.last_order_date, (DATE '2025-01-01' - l.last_order_date)::INTEGER AS days_since,
       CASE WHEN l.last_order_date IS NULL THEN 'never' WHEN DATE '2025-01-01' - l.last_order_date <= 180 THEN 'active'
            WHEN DATE '2025-01-01' - l.last_order_date <= 365 THEN 'lapsed' ELSE 'churned' END AS status
FROM s_customers c
LEFT JOIN (SELECT customer_id, max(order_date) AS last_order_date FROM fact_sales GROUP BY 1) l
  ON c.cst_id = l.customer_id
WHERE c.cst_id IS NOT NULL
"""

LATE_ENTERED_ORDERS_SQL = STAR_CTES_SQL + """
, os AS (SELECT order_number, min(order_date) AS order_date, sum(sales)::BIGINT AS total_sales
         FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1),
o AS (SELECT order_number, order_date, total_sales, ltrim(substr(order_number, 3), '0') AS core
      FROM os WHERE regexp_full_match(order_number, 'SO[0-9]+') AND order_date IS NOT NULL),
n AS (SELECT length(core) AS len, core, max(order_date) AS d FROM o GROUP BY 1, 2),
p AS (SELECT len, core, max(d) OVER (ORDER BY len, core ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS max_prior_date FROM n)
SELECT o.order_number, o.order_date, p.max_prior_date, (p.max_prior_date - o.order_date)::INTEGER AS days_late,
       o.total_sales
FROM o JOIN p ON length(o.core) = p.len AND o.core = p.core
WHERE p.max_prior_date - o.order_date > 7
"""

REORDER_INTERVAL_STATS_SQL = STAR_CTES_SQL + """
SELECT customer_id, count(*) AS order_days, avg(gap)::DOUBLE AS avg_gap_days, min(gap)::INTEGER AS min_gap_days,
       max(gap)::INTEGER AS max_gap_days
FROM (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM fact_sales
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) d) g
GROUP BY 1 HAVING count(*) >= 2
"""

SALES_PIVOT_CATEGORY_YEAR_SQL = STAR_CTES_SQL + """
SELECT category,
       (sum(sales) FILTER (WHERE year(order_date) = 2021))::BIGINT AS y2021,
       (sum(sales) FILTER (WHERE year(order_date) = 2022))::BIGINT AS y2022,
       (sum(sales) FILTER (WHERE year(order_date) = 2023))::BIGINT AS y2023,
       (sum(sales) FILTER (WHERE year(order_date) = 2024))::BIGINT AS y2024,
       sum(sales)::BIGINT AS total
FROM star_as_of WHERE year(order_date) BETWEEN 2021 AND 2024 GROUP BY 1
"""

CUSTOMER_360_SQL = STAR_CTES_SQL + """
SELECT d.customer_id, d.customer_key, d.firstname, d.lastname, d.marital_status, d.gender, d.create_date,
       d.country, d.birth_date, l.first_order_date, l.last_order_date,
       coalesce(l.order_count, 0) AS order_count, coalesce(l.total_sales, 0)::BIGINT AS total_sales, d.erp_rows
FROM (SELECT customer_id, min(customer_key) AS customer_key, min(firstname) AS firstname, min(lastname) AS lastname,
             min(marital_status) AS marital_status, min(gender) AS gender, min(create_date) AS create_date,
             min(country) AS country, min(birth_date) AS birth_date, count(*) AS erp_rows
      FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1) d
LEFT JOIN (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
                  count(DISTINCT order_number) AS order_count, coalesce(sum(sales), 0) AS total_sales
           FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1) l USING (customer_id)
"""
