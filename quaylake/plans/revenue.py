"""Revenue by department, and how reported revenue changed as files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.datasets import ORDERS
from quaylake.functions.money import MONEY, to_cents
from quaylake.plans.curated import replays
from quaylake.plans.loads import (
    CURATED_ORDER_ITEMS_SQL,
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
    VALID_ORDER_WINNERS_SQL,
)
from quaylake.plans.replay import Replay, replay
from quaylake.plans.rules_sql import date_of, not_nan
from quaylake.sources.tables import Tables

REVENUE_BY_DEPARTMENT_DAY_SQL = (
    f"WITH i AS (SELECT i.id, i.order_id, p.department FROM ({CURATED_ORDER_ITEMS_SQL}) i "
    f"LEFT JOIN ({CURATED_PRODUCTS_SQL}) p ON i.product_id = p.product_id), "
    "n AS (SELECT order_id, count(*) AS n FROM i GROUP BY order_id), "
    f"o AS (SELECT order_id, date, CASE WHEN {not_nan('total_amount')} THEN total_amount ELSE 0 END AS amount "
    f"FROM ({CURATED_ORDERS_SQL})) "
    "SELECT o.date, i.department, count(i.id) AS items, count(DISTINCT o.order_id) AS orders, "
    "sum(o.amount / coalesce(n.n, 1)) AS revenue "
    "FROM o LEFT JOIN n ON o.order_id = n.order_id LEFT JOIN i ON o.order_id = i.order_id GROUP BY o.date, i.department")
# Every report computed anew from the table as it stood, then compared with the one before.
RESTATED_DAYS_SQL = (
    "WITH reports AS (SELECT CAST(NULL AS DATE) AS reported_on UNION ALL "
    "SELECT DISTINCT CAST(file_time AS DATE) FROM raw_orders), "
    "written AS (SELECT order_id, date, total_amount, NULL AS file_time, '' AS source_file FROM stored_orders UNION ALL "
    f"SELECT order_id, {date_of('date')}, total_amount, file_time, source_file FROM ({VALID_ORDER_WINNERS_SQL})), "
    "standing AS (SELECT r.reported_on, w.* FROM reports r JOIN written w "
    "ON w.file_time IS NULL OR CAST(w.file_time AS DATE) <= r.reported_on "
    "QUALIFY row_number() OVER (PARTITION BY r.reported_on, w.order_id "
    "ORDER BY w.file_time DESC NULLS LAST, w.source_file DESC) = 1), "
    "figures AS (SELECT d.date, r.reported_on, count(s.order_id) AS orders, "
    f"coalesce(sum(CASE WHEN {not_nan('s.total_amount')} THEN CAST(s.total_amount AS DECIMAL(38,2)) END), 0) AS revenue "
    "FROM (SELECT DISTINCT date FROM standing) d CROSS JOIN reports r LEFT JOIN standing s "
    "ON s.date = d.date AND s.reported_on IS NOT DISTINCT FROM r.reported_on GROUP BY d.date, r.reported_on), "
    "changes AS (SELECT *, orders - coalesce(lag(orders) OVER w, 0) AS more, revenue - coalesce(lag(revenue) OVER w, 0) AS change "
    "FROM figures WINDOW w AS (PARTITION BY date ORDER BY reported_on NULLS FIRST)) "
    "SELECT date, reported_on, orders, CAST(revenue AS DOUBLE) AS revenue, CAST(change AS DOUBLE) AS revenue_change "
    "FROM changes WHERE more <> 0 OR change <> 0")


def department_revenue_of(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders and revenue per order date and department.

    Items carry no price, so an order's amount is split evenly over its items.  An
    order without items counts under the NULL department with its whole amount; a NaN
    amount brings no revenue.  A day's revenue thus adds up to that of its orders.
    """
    # One row per order and department: few for each order, however large the basket.
    parts = (items.select("order_id", "product_id").join(products.select("product_id", "department"), "product_id", "left")
             .groupBy("order_id", "department").agg(F.count("*").alias("items")))
    parts = parts.withColumn("share", F.col("items") / F.sum("items").over(Window.partitionBy("order_id")))
    amount = F.nanvl("total_amount", F.lit(0.0))
    return (orders.select("order_id", "date", amount.alias("amount")).join(parts, "order_id", "left")
            .groupBy("date", "department")
            .agg(F.coalesce(F.sum("items"), F.lit(0)).alias("items"), F.count("*").alias("orders"),
                 F.sum(F.col("amount") * F.coalesce("share", F.lit(1.0))).alias("revenue")))


def department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    r = replays(spark, folder)
    return department_revenue_of(r.orders.curated, r.order_items.curated, r.products.curated)


def restatements_of(orders: Replay) -> DataFrame:
    """Order dates whose reported orders or revenue changed, per report that changed them.

    The first report (``reported_on`` NULL) covers the stored orders; another follows
    each day on which files landed.  NaN amounts, and those too large for two-decimal
    fixed point, bring no revenue.

    Only what a day's files changed is summed: the row an order had leaves its date,
    the row it got joins one.  Running totals then give each report's figures.
    """
    landed = orders.valid.select("order_id", F.to_date("file_time").alias("reported_on"), F.struct("file_time", "source_file").alias("version"),
                                 F.struct("date", to_cents(F.col("total_amount")).alias("cents")).alias("row"))
    states = landed.groupBy("order_id", "reported_on").agg(F.max_by("row", "version").alias("row"))
    if orders.stored is not None:
        states = states.unionByName(orders.stored.select(
            "order_id", F.lit(None).cast("date").alias("reported_on"),
            F.struct("date", to_cents(F.col("total_amount")).alias("cents")).alias("row")))
    before = F.lag("row").over(Window.partitionBy("order_id").orderBy(F.asc_nulls_first("reported_on")))
    moves = states.withColumn("before", before).select("reported_on", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), "row"), F.struct(F.lit(-1).alias("n"), F.col("before").alias("row")))).alias("move"))
    none = F.lit(0).cast(MONEY)
    changes = (moves.filter("move.row is not null")
               .groupBy(F.col("move.row.date").alias("date"), "reported_on")
               .agg(F.sum("move.n").alias("more"),
                    F.sum(F.when(F.col("move.n") > 0, F.coalesce("move.row.cents", none)).otherwise(-F.coalesce("move.row.cents", none)))
                    .alias("change"))
               .filter("more <> 0 or change <> 0"))
    so_far = Window.partitionBy("date").orderBy(F.asc_nulls_first("reported_on")).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("date", "reported_on", F.sum("more").over(so_far).alias("orders"),
                          F.sum("change").over(so_far).cast("double").alias("revenue"),
                          F.col("change").cast("double").alias("revenue_change"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return restatements_of(replay(ORDERS, t.raw("orders"), t.stored("orders")))
