"""Single operators applied to a whole raw feed, for inspection and audits.

Each job treats all rows of a raw table as one batch and applies one step of
the load on its own: the row rules, a dedupe, a parent-key check or the typed
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.datasets import ORDER_ITEMS, ORDERS, PRODUCTS, VERSION_COLUMNS, Dataset
from quaylake.operators.dedupe import keep_first
from quaylake.operators.integrity import first_missing, matched, orphans, parent_keys, union_keys, with_presence
from quaylake.operators.validate import split_valid_rejected
from quaylake.plans.rules_sql import (
    ITEM_REASONS,
    ORDER_REASONS,
    PRODUCT_REASONS,
    date_of,
    timestamp_of,
)
from quaylake.sources.tables import Tables

# DuckDB statements of the same results, over views named like the tables.
REJECTED_PRODUCT_ROWS_SQL = (f"SELECT * FROM (SELECT *, {PRODUCT_REASONS} AS reject_reasons FROM raw_products) "
                             "WHERE reject_reasons IS NOT NULL")
REJECTED_ORDER_ROWS_SQL = (f"SELECT * FROM (SELECT *, {ORDER_REASONS} AS reject_reasons FROM raw_orders) "
                           "WHERE reject_reasons IS NOT NULL")
REJECTED_ITEM_ROWS_SQL = (f"SELECT * FROM (SELECT *, {ITEM_REASONS} AS reject_reasons FROM raw_order_items) "
                          "WHERE reject_reasons IS NOT NULL")
LATEST_ORDER_PER_KEY_SQL = (
    "SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "
    "order_timestamp DESC NULLS LAST, order_num ASC NULLS LAST, user_id ASC NULLS LAST, "
    "total_amount ASC NULLS LAST, date ASC NULLS LAST, source_file ASC NULLS LAST, file_time ASC NULLS LAST) = 1")
FIRST_PRODUCT_PER_KEY_SQL = (
    "SELECT * FROM raw_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY "
    "department_id ASC NULLS LAST, department ASC NULLS LAST, product_name ASC NULLS LAST, "
    "source_file ASC NULLS LAST, file_time ASC NULLS LAST) = 1")
DUPLICATE_ITEM_LOSERS_SQL = (
    "SELECT * EXCLUDE (_rn), 'duplicate:id' AS reject_reasons FROM (SELECT *, row_number() OVER ("
    "PARTITION BY id ORDER BY order_timestamp DESC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST, "
    "days_since_prior_order ASC NULLS LAST, product_id ASC NULLS LAST, add_to_cart_order ASC NULLS LAST, "
    "reordered ASC NULLS LAST, date ASC NULLS LAST, source_file ASC NULLS LAST, file_time ASC NULLS LAST) AS _rn "
    "FROM raw_order_items) WHERE _rn > 1")
_KNOWN_ORDERS = ("SELECT order_id FROM stored_orders WHERE order_id IS NOT NULL "
                 "UNION SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL")
_KNOWN_PRODUCTS = ("SELECT product_id FROM stored_products WHERE product_id IS NOT NULL "
                   "UNION SELECT product_id FROM raw_products WHERE product_id IS NOT NULL")
ITEMS_WITHOUT_KNOWN_ORDER_SQL = (
    "SELECT id, order_id, product_id, source_file, file_time, 'unknown_order_id' AS reject_reasons "
    f"FROM raw_order_items WHERE order_id IS NOT NULL AND order_id NOT IN ({_KNOWN_ORDERS})")
ITEMS_WITH_KNOWN_ORDER_SQL = f"SELECT * FROM raw_order_items WHERE order_id IN ({_KNOWN_ORDERS})"
ITEM_FIRST_MISSING_PARENT_SQL = (
    "SELECT id, order_id, product_id, source_file, file_time, CASE "
    f"WHEN order_id NOT IN ({_KNOWN_ORDERS}) THEN 'unknown_order_id' "
    f"WHEN product_id NOT IN ({_KNOWN_PRODUCTS}) THEN 'unknown_product_id' ELSE 'ok' END AS parent_status "
    "FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL")
VALID_ORDER_ROWS_TYPED_SQL = (
    f"SELECT order_num, order_id, user_id, {timestamp_of('order_timestamp')} AS order_timestamp, total_amount, "
    f"{date_of('date')} AS date, source_file, file_time FROM raw_orders WHERE {ORDER_REASONS} IS NULL")


def _rejected(ds: Dataset, raw: DataFrame) -> DataFrame:
    _, rejected = split_valid_rejected(raw, ds.rules)
    return rejected


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product rows failing any product rule, with their reasons."""
    return _rejected(PRODUCTS, Tables(spark, folder).raw("products"))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows failing any order rule, with their reasons."""
    return _rejected(ORDERS, Tables(spark, folder).raw("orders"))


def validate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item rows failing any item row rule, with their reasons."""
    return _rejected(ORDER_ITEMS, Tables(spark, folder).raw("order_items"))


def _whole_feed_order(ds: Dataset):
    """The load's dedupe order, then the version columns, for a feed read as one batch."""
    return ds.dedupe_order() + [F.col(c).asc_nulls_last() for c in VERSION_COLUMNS]


def dedupe_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One raw order row per order_id: the latest timestamp text wins."""
    raw = Tables(spark, folder).raw("orders")
    kept, _ = keep_first(raw, ["order_id"], _whole_feed_order(ORDERS))
    return kept.select(*raw.columns)


def dedupe_first_products(spark: SparkSession, folder: str) -> DataFrame:
    """One raw product row per product_id by a fixed content order."""
    raw = Tables(spark, folder).raw("products")
    kept, _ = keep_first(raw, ["product_id"], _whole_feed_order(PRODUCTS))
    return kept.select(*raw.columns)


def duplicate_item_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw item row that loses the per-id dedupe, labelled duplicate:id."""
    raw = Tables(spark, folder).raw("order_items")
    _, losers = keep_first(raw, ["id"], _whole_feed_order(ORDER_ITEMS))
    return losers.select(*raw.columns, "reject_reasons")


def known_orders(t: Tables) -> DataFrame:
    """Order keys of the stored table and of any raw order row."""
    return union_keys(parent_keys(t.stored("orders"), "order_id"), parent_keys(t.raw("orders"), "order_id"))


def known_products(t: Tables) -> DataFrame:
    return union_keys(parent_keys(t.stored("products"), "product_id"),
                      parent_keys(t.raw("products"), "product_id"))


def item_order_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item rows naming an order that exists nowhere."""
    t = Tables(spark, folder)
    found = orphans(t.raw("order_items"), known_orders(t), "order_id", "unknown_order_id")
    return found.select("id", "order_id", "product_id", "source_file", "file_time", "reject_reasons")


def item_order_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item rows whose order exists, each kept as often as it occurs."""
    t = Tables(spark, folder)
    return matched(t.raw("order_items"), known_orders(t), "order_id")


def item_parent_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw item checked against both parents; only the first missing one is named."""
    t = Tables(spark, folder)
    items = (t.raw("order_items").filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("id", "order_id", "product_id", "source_file", "file_time"))
    items = with_presence(items, known_orders(t), "order_id", "_order_ok")
    items = with_presence(items, known_products(t), "product_id", "_product_ok")
    status = F.coalesce(first_missing([(F.col("_order_ok"), "unknown_order_id"),
                                       (F.col("_product_ok"), "unknown_product_id")]), F.lit("ok"))
    return items.select("id", "order_id", "product_id", "source_file", "file_time",
                        status.alias("parent_status"))


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows passing every order rule, with timestamp and date parsed."""
    raw = Tables(spark, folder).raw("orders")
    valid, _ = split_valid_rejected(raw, ORDERS.rules)
    return valid.select(*ORDERS.typed_columns(), *VERSION_COLUMNS)
