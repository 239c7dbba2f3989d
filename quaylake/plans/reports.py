"""Analyst reports over the curated tables.

Every ``*_of`` function takes curated DataFrames and returns the report; the
same-named job function without the suffix takes ``(spark, folder)``, derives
the curated tables from that folder's raw feeds and runs the report.
Aggregates are partial-then-final, windows run over already aggregated rows
(one per day, shopper or product), and per-group top-k filters let Spark cut
each group down before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.money import exact_sum
from quaylake.plans.curated import replays
from quaylake.plans.rules_sql import not_nan
from quaylake.plans.loads import (
    VALID_ORDER_WINNERS_SQL,
    CURATED_ORDER_ITEMS_SQL,
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
)

# DuckDB statements of the revenue and catalogue reports over the curated tables.
REVENUE_BY_DAY_SQL = (
    f"SELECT date, count(*) AS orders, CASE WHEN count(*) FILTER (WHERE isnan(total_amount)) > 0 "
    "THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(CASE WHEN NOT isnan(total_amount) "
    "THEN CAST(total_amount AS DECIMAL(38,2)) END) AS DOUBLE) END AS revenue "
    f"FROM ({CURATED_ORDERS_SQL}) GROUP BY date ORDER BY date")
PRODUCTS_BY_DEPARTMENT_SQL = (
    f"SELECT department, count(*) AS n FROM ({CURATED_PRODUCTS_SQL}) GROUP BY department "
    "ORDER BY n DESC, department ASC")
_ORDERS = f"({CURATED_ORDERS_SQL})"
_ITEMS = f"({CURATED_ORDER_ITEMS_SQL})"
_PRODUCTS = f"({CURATED_PRODUCTS_SQL})"
_EXACT_SPEND = ("CASE WHEN count(*) FILTER (WHERE isnan(total_amount)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE "
                "CAST(sum(CASE WHEN NOT isnan(total_amount) THEN CAST(total_amount AS DECIMAL(38,2)) END) AS DOUBLE) END")
SHOPPER_TOTALS_SQL = (f"SELECT user_id, count(*) AS orders, {_EXACT_SPEND} AS spend, min(order_timestamp) AS first_order, "
                      f"max(order_timestamp) AS last_order FROM {_ORDERS} GROUP BY user_id")
ORDERS_BY_WEEKDAY_HOUR_SQL = (
    "SELECT CAST(isodow(order_timestamp) AS INT) AS weekday, CAST(hour(order_timestamp) AS INT) AS hour, "
    f"count(*) AS orders FROM {_ORDERS} GROUP BY 1, 2")
NEW_AND_RETURNING_SQL = (
    f"WITH o AS (SELECT DISTINCT date, user_id FROM {_ORDERS}), "
    f"f AS (SELECT user_id, min(date) AS first_day FROM {_ORDERS} GROUP BY user_id) "
    "SELECT o.date, count(*) FILTER (WHERE o.date = f.first_day) AS new_shoppers, "
    "count(*) FILTER (WHERE o.date > f.first_day) AS returning_shoppers "
    "FROM o JOIN f ON o.user_id = f.user_id GROUP BY o.date")
COHORT_RETENTION_SQL = (
    f"WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM {_ORDERS}), "
    "c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id), "
    "s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week) "
    "SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) // 7 AS INT) AS week_offset, "
    "s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention "
    "FROM w JOIN c ON w.user_id = c.user_id JOIN s ON c.cohort_week = s.cohort_week "
    "GROUP BY c.cohort_week, week_offset, s.cohort_size")
TOP_THREE_SPENDERS_SQL = (
    "WITH s AS (SELECT date, user_id, CAST(sum(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE) AS spend "
    f"FROM {_ORDERS} WHERE {not_nan('total_amount')} GROUP BY date, user_id) "
    "SELECT * FROM (SELECT date, user_id, spend, CAST(dense_rank() OVER (PARTITION BY date ORDER BY spend DESC) AS INT) "
    "AS spend_rank FROM s) WHERE spend_rank <= 3")
RUNNING_REVENUE_SQL = (
    "SELECT date, revenue, CASE WHEN max(CASE WHEN isnan(revenue) THEN 1 ELSE 0 END) OVER w > 0 "
    "THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(CASE WHEN NOT isnan(revenue) THEN CAST(revenue AS DECIMAL(38,2)) END) "
    f"OVER w AS DOUBLE) END AS running_revenue FROM ({REVENUE_BY_DAY_SQL}) "
    "WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
TRAILING_WEEK_REVENUE_SQL = (
    "SELECT date, CASE WHEN max(CASE WHEN isnan(revenue) THEN 1 ELSE 0 END) OVER w > 0 THEN CAST('NaN' AS DOUBLE) "
    "ELSE CAST(sum(CASE WHEN NOT isnan(revenue) THEN CAST(revenue AS DECIMAL(38,2)) END) OVER w AS DOUBLE) / 7 END "
    f"AS avg_7d, CAST(count(*) OVER w AS INT) AS days_present FROM ({REVENUE_BY_DAY_SQL}) "
    "WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)")
ABOVE_DAILY_P99_SQL = (
    f"WITH a AS (SELECT order_id, date, total_amount FROM {_ORDERS} WHERE {not_nan('total_amount')}), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_amount) AS rn, "
    "count(*) OVER (PARTITION BY date) AS n FROM a), "
    "p AS (SELECT date, total_amount AS p99 FROM r WHERE rn = (99 * n + 99) // 100) "
    "SELECT a.order_id, a.date, a.total_amount, p.p99 FROM a JOIN p ON a.date = p.date WHERE a.total_amount > p.p99")
WIDE_ITEMS_SQL = (
    "SELECT i.id, i.order_id, i.product_id, i.add_to_cart_order, i.reordered, i.date, o.user_id AS order_user_id, "
    f"o.total_amount, p.department, p.product_name FROM {_ITEMS} i LEFT JOIN {_ORDERS} o ON i.order_id = o.order_id "
    f"LEFT JOIN {_PRODUCTS} p ON i.product_id = p.product_id")
ITEMS_BY_DEPARTMENT_DAY_SQL = (
    "SELECT date, department, count(*) AS items, count(*) FILTER (WHERE reordered = 1) AS reordered_items "
    f"FROM ({WIDE_ITEMS_SQL}) GROUP BY date, department")
TEN_BUSIEST_PRODUCTS_SQL = (
    f"WITH c AS (SELECT product_id, count(*) AS items FROM {_ITEMS} GROUP BY product_id), "
    "t AS (SELECT *, row_number() OVER (ORDER BY items DESC, product_id ASC) AS rn FROM c) "
    f"SELECT CAST(t.rn AS INT) AS rank, t.product_id, p.product_name, t.items FROM t LEFT JOIN {_PRODUCTS} p "
    "ON t.product_id = p.product_id WHERE t.rn <= 10 ORDER BY rank")
REORDER_SHARE_SQL = (f"SELECT product_id, count(*) AS items, avg(reordered) AS reorder_rate FROM {_ITEMS} "
                     "GROUP BY product_id HAVING count(*) >= 50")
BASKET_SIZES_SQL = (f"SELECT basket_size, count(*) AS orders FROM (SELECT order_id, count(*) AS basket_size "
                    f"FROM {_ITEMS} GROUP BY order_id) GROUP BY basket_size")
LOADED_ORDERS_WITHOUT_ITEMS_SQL = (
    f"SELECT o.order_id, o.date, o.user_id FROM {_ORDERS} o WHERE o.order_id IN (SELECT order_id FROM "
    f"({VALID_ORDER_WINNERS_SQL})) AND o.order_id NOT IN (SELECT order_id FROM {_ITEMS})")
PAIRS_IN_100_BASKETS_SQL = (
    f"WITH b AS (SELECT DISTINCT order_id, product_id FROM {_ITEMS}) "
    "SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 100")


# --- revenue -----------------------------------------------------------------

def daily_revenue_of(orders: DataFrame) -> DataFrame:
    """Orders and revenue per day; revenue summed exactly, NaN poisons its day."""
    return (orders.groupBy("date")
            .agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue"))
            .orderBy("date"))


def cumulative_revenue_of(daily: DataFrame) -> DataFrame:
    """Running revenue by day.  One row per day, so a single ordered window is small."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", "revenue", exact_sum(F.col("revenue"), w).alias("running_revenue")).orderBy("date")


def revenue_moving_average_of(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day calendar average; absent days count as zero revenue."""
    w = (Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0))
    avg = exact_sum(F.col("revenue"), w) / F.lit(float(days))
    return (daily.select("date", avg.alias(f"avg_{days}d"),
                         F.count(F.lit(1)).over(w).cast("int").alias("days_present"))
            .orderBy("date"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_of(replays(spark, folder).orders.curated)


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue_of(daily_revenue(spark, folder))


def revenue_moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_moving_average_of(daily_revenue(spark, folder), 7)


# --- products ------------------------------------------------------------------

def products_per_department_of(products: DataFrame) -> DataFrame:
    """Products per department string exactly as stored, largest first."""
    return (products.groupBy("department").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("department")))


def products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return products_per_department_of(replays(spark, folder).products.curated)


# --- shoppers and calendar -------------------------------------------------------------

def shopper_summary_of(orders: DataFrame) -> DataFrame:
    """Per shopper: orders, exact spend, first and last order time."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("spend"),
        F.min("order_timestamp").alias("first_order"), F.max("order_timestamp").alias("last_order"))


def hourly_order_profile_of(orders: DataFrame) -> DataFrame:
    """Orders by weekday (1 = Monday .. 7 = Sunday) and UTC hour."""
    return (orders.groupBy((F.weekday("order_timestamp") + 1).cast("int").alias("weekday"),
                           F.hour("order_timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def new_vs_returning_shoppers_of(orders: DataFrame) -> DataFrame:
    """Per day: shoppers on their first day, and shoppers who ordered on an earlier day."""
    days = orders.select("date", "user_id").distinct()
    first = orders.groupBy("user_id").agg(F.min("date").alias("_first"))
    return (days.join(first, "user_id")
            .groupBy("date")
            .agg(F.count_if(F.col("date") == F.col("_first")).alias("new_shoppers"),
                 F.count_if(F.col("date") > F.col("_first")).alias("returning_shoppers")))


def weekly_cohort_retention_of(orders: DataFrame) -> DataFrame:
    """Share of each first-order week's shoppers active in each later week (Monday weeks)."""
    weeks = orders.select("user_id", F.date_trunc("week", "date").cast("date").alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(cohort, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def order_amount_outliers_of(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Orders above their day's nearest-rank 99th percentile (NaN amounts ignored).

    Exact, without sorting whole days.  An approximate quantile at
    0.99 - 3/accuracy has a rank error of at most n/accuracy, so it always
    lies below the exact nearest rank ceil(0.99 n); only rows at or above it
    (about 1% of a day) are ranked, offset by the exact count of rows beneath.
    """
    amounts = orders.filter(~F.isnan("total_amount")).select("order_id", "date", "total_amount")
    stats = amounts.groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("total_amount", 0.99 - 3.0 / accuracy, accuracy).alias("_floor"))
    stats = stats.withColumn("_k", F.expr("(99 * _n + 99) div 100"))
    marked = amounts.join(stats, "date")
    below = (marked.filter(F.col("total_amount") < F.col("_floor"))
             .groupBy("date").agg(F.count(F.lit(1)).alias("_below")))
    top = marked.filter(F.col("total_amount") >= F.col("_floor")).join(below, "date", "left")
    rank = F.row_number().over(Window.partitionBy("date").orderBy("total_amount"))
    p99 = (top.withColumn("_pos", F.coalesce(F.col("_below"), F.lit(0)) + rank)
           .filter(F.col("_pos") == F.col("_k"))
           .select("date", F.col("total_amount").alias("p99")))
    return (amounts.join(p99, "date").filter(F.col("total_amount") > F.col("p99"))
            .select("order_id", "date", "total_amount", "p99"))


def top_shoppers_daily_of(orders: DataFrame, top: int = 3) -> DataFrame:
    """Per day, the shoppers with the ``top`` highest exact spends, ties sharing a rank."""
    spend = (orders.filter(~F.isnan("total_amount"))
             .groupBy("date", "user_id")
             .agg(exact_sum(F.col("total_amount")).alias("spend")))
    rank = F.dense_rank().over(Window.partitionBy("date").orderBy(F.desc("spend")))
    return (spend.withColumn("spend_rank", rank.cast("int"))
            .filter(F.col("spend_rank") <= top))


def shopper_summary(spark: SparkSession, folder: str) -> DataFrame:
    return shopper_summary_of(replays(spark, folder).orders.curated)


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_order_profile_of(replays(spark, folder).orders.curated)


def new_vs_returning_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_shoppers_of(replays(spark, folder).orders.curated)


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_cohort_retention_of(replays(spark, folder).orders.curated)


def order_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return order_amount_outliers_of(replays(spark, folder).orders.curated)


def top_shoppers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return top_shoppers_daily_of(replays(spark, folder).orders.curated)


# --- items ---------------------------------------------------------------------------------

def enriched_order_items_of(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per item: its order's shopper and amount, its product's names."""
    o = orders.select("order_id", F.col("user_id").alias("order_user_id"), "total_amount")
    p = products.select("product_id", "department", "product_name")
    return (items.join(o, "order_id", "left").join(p, "product_id", "left")
            .select("id", "order_id", "product_id", "add_to_cart_order", "reordered", "date",
                    "order_user_id", "total_amount", "department", "product_name"))


def department_daily_items_of(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("date", "department")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.col("reordered") == 1).alias("reordered_items")))


def top_products_of(items: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by item count, ties by product id; names from the catalogue."""
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    leaders = counts.orderBy(F.desc("items"), F.asc("product_id")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("items"), F.asc("product_id"))).cast("int"))
    names = products.select("product_id", "product_name")
    return (ranked.join(names, "product_id", "left")
            .select("rank", "product_id", "product_name", "items").orderBy("rank"))


def reorder_rate_by_product_of(items: DataFrame, min_items: int = 50) -> DataFrame:
    return (items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("items"), F.avg("reordered").alias("reorder_rate"))
            .filter(F.col("items") >= min_items))


def basket_size_distribution_of(items: DataFrame) -> DataFrame:
    return (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))
            .groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders")))


def orders_without_items_of(orders: DataFrame, loaded_order_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Orders among ``loaded_order_ids`` with no item row carrying their id."""
    return (orders.join(loaded_order_ids.select("order_id").distinct(), "order_id", "left_semi")
            .join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "date", "user_id"))


def enriched_order_items(spark: SparkSession, folder: str) -> DataFrame:
    r = replays(spark, folder)
    return enriched_order_items_of(r.order_items.curated, r.orders.curated, r.products.curated)


def items_with_department(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched items, replayed with only the columns that tell their day, department and reorders.

    The other columns are left out before the loads are replayed, so they are not shuffled.
    """
    r = replays(spark, folder)
    items = r.order_items.curated_columns("order_id", "product_id", "reordered", "date")
    orders, products = r.orders.curated_columns(), r.products.curated_columns("department")
    return (items.join(orders, "order_id", "left").join(products, "product_id", "left")
            .select("date", "department", "reordered"))


def department_daily_items(spark: SparkSession, folder: str) -> DataFrame:
    return department_daily_items_of(items_with_department(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    r = replays(spark, folder)
    return top_products_of(r.order_items.curated, r.products.curated)


def reorder_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_rate_by_product_of(replays(spark, folder).order_items.curated)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution_of(replays(spark, folder).order_items.curated)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    r = replays(spark, folder)
    return orders_without_items_of(r.orders.curated, r.orders.valid, r.order_items.curated)


# --- approximate summaries -------------------------------------------------------------------

def approx_distinct_shoppers_daily_of(raw_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct shoppers per valid date text, estimated with HyperLogLog++."""
    from quaylake.functions.rules import parse_date
    return (raw_orders.filter(F.col("user_id").isNotNull())
            .withColumn("_d", parse_date(F.col("date"))).filter(F.col("_d").isNotNull())
            .groupBy(F.col("_d").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("shoppers")))


def approx_amount_quantiles_of(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, median and 95th percentile with rank error at most n/accuracy."""
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (orders.filter(~F.isnan("total_amount")).groupBy("date").agg(q.alias("_q"))
            .select("date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_products_of(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the item rows with a product id.

    One scan: a partial hash aggregate per task and one shuffle of per-product
    counts, whose sum is the row total.
    Counts are exact, so every reported ``est_rows`` meets any error bound.
    """
    rows = raw_items.filter(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.withColumn("_total", F.sum("est_rows").over(Window.partitionBy()))
            .filter(F.col("est_rows") >= F.lit(share) * F.col("_total")).drop("_total"))


def approx_distinct_shoppers_daily(spark: SparkSession, folder: str) -> DataFrame:
    from quaylake.sources.tables import Tables
    return approx_distinct_shoppers_daily_of(Tables(spark, folder).raw("orders"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_amount_quantiles_of(replays(spark, folder).orders.curated)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    from quaylake.sources.tables import Tables
    return heavy_products_of(Tables(spark, folder).raw("order_items"))


# --- review sample ---------------------------------------------------------------------------

def review_sample_of(rejects: DataFrame, per_reason: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``per_reason`` rejects per reason text, pseudo-random but reproducible.

    Rows are ranked by a seeded hash of their content; the rank filter lets
    Spark keep only the first rows of each reason in every task before the
    shuffle, so a reason holding most rejects costs no more than a small one.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in rejects.columns])
    order = [key] + [F.col(c).asc_nulls_last() for c in rejects.columns]
    rank = F.row_number().over(Window.partitionBy("reject_reasons").orderBy(*order))
    return (rejects.withColumn("_rank", rank).filter(F.col("_rank") <= per_reason)
            .select("reject_reasons", "order_id", "source_file", "order_timestamp", "total_amount"))


def reject_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    return review_sample_of(replays(spark, folder).orders.rejects)
