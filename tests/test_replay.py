"""The set-based replay equals loading file versions one by one (brute force)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from quaylake.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from quaylake.plans.loads import judge_feeds, load_feeds
from quaylake.plans.replay import batch_id, replay_all
from quaylake.sources.store import Lakehouse

from builders import versions

T = [datetime(2025, 2, d, 12) for d in range(1, 8)]


def feeds(spark):
    products = versions(spark, PRODUCTS, [
        ("raw/products/p1.csv", T[0], [(1, 1, "Dairy", "Milk"), (2, 1, "Dairy", "Cheese"), (2, 1, "Dairy", "Brie"),
                                      (3, None, "Bakery", "Bread")]),
        ("raw/products/p2.csv", T[4], [(3, 2, "Bakery", "Bread"), (1, 1, "dairy", "Milk")]),
    ])
    orders = versions(spark, ORDERS, [
        ("raw/orders/o1.csv", T[1], [(1, 100, 7, "2025-01-05T10:00:00", 10.0, "2025-01-05"),
                                    (1, 100, 7, "2025-01-05T11:00:00", 12.0, "2025-01-05"),
                                    (2, 101, 8, "junk", 3.0, "2025-01-06"),
                                    (2, 101, 8, "2025-01-06T10:00:00", 3.0, "2025-01-06"),
                                    (3, 102, 9, "2025-01-07T10:00:00", -1.0, "2025-01-07")]),
        ("raw/orders/o2.csv", T[3], [(1, 100, 7, "2025-01-04T09:00:00", 5.0, "2025-01-09"),
                                    (4, 103, 9, "2025-01-08T10:00:00", float("nan"), "2025-01-08")]),
        ("raw/orders/o3.csv", T[5], [(None, 104, 9, "2025-01-10T10:00:00", 1.0, "2025-01-10")]),
        # A file with no valid rows: quarantined, then failed.
        ("raw/orders/o4.csv", T[6], [(None, None, None, None, None, None)]),
    ])
    items = versions(spark, ORDER_ITEMS, [
        # Arrives before orders 103/104: those rows are orphans and are never retried.
        ("raw/order_items/i1.csv", T[2], [
            (1, 100, 7, None, 1, 1, 0, "2025-01-05T11:00:00", "2025-01-05"),
            (2, 103, 9, None, 1, 1, 0, "2025-01-08T10:00:00", "2025-01-08"),
            (3, 100, 7, 2, 3, 1, 1, "2025-01-05T11:00:00", "2025-01-05"),
            (4, 999, 7, 2, 999, 1, 1, "2025-01-05T11:00:00", "2025-01-05"),
            (5, 100, 7, 2, 999, 1, 1, "2025-01-05T11:00:00", "2025-01-05"),
            (5, 100, 7, 2, 1, 1, 1, "2025-01-05T10:00:00", "2025-01-05")]),
        ("raw/order_items/i2.csv", T[6], [
            (2, 103, 9, None, 1, 1, 0, "2025-01-08T10:00:00", "2025-01-08"),
            (6, 104, 9, 1, 3, 2, 1, "2025-01-10T10:00:00", "2025-01-10")]),
    ])
    stored_products = spark.createDataFrame([(9, 3, "Frozen", "Peas")], PRODUCTS.raw_schema)
    return {"products": products, "orders": orders, "order_items": items}, {"products": stored_products}


def as_set(df):
    return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=repr)


def test_reasons_and_precedence(spark):
    raw, stored = feeds(spark)
    r = replay_all(raw, {"products": stored["products"], "orders": None, "order_items": None})
    items = {(x.id, x.source_file[-6:]): x.reject_reasons for x in r.order_items.rejects.collect()}
    assert items == {(2, "i1.csv"): "unknown_order_id", (4, "i1.csv"): "unknown_order_id",
                     (5, "i1.csv"): "duplicate:id", (3, "i1.csv"): "unknown_product_id"}
    orders = sorted((x.order_id, x.order_timestamp, x.reject_reasons) for x in r.orders.rejects.collect()
                    if x.order_id is not None)
    assert orders == [(100, "2025-01-05T10:00:00", "duplicate:order_id"),
                      (101, "2025-01-06T10:00:00", "duplicate:order_id"),
                      (101, "junk", "invalid_order_timestamp"),
                      (102, "2025-01-07T10:00:00", "negative_total_amount")]
    final = {x.order_id: (x.total_amount, str(x.date)) for x in r.orders.curated.collect()}
    # The later file wins even with an older timestamp; NaN passes.
    assert final[100] == (5.0, "2025-01-09") and final[103][0] != final[103][0]
    counts = {x.source_file[-6:]: x.status for x in r.orders.batch_counts().collect()}
    assert counts["o4.csv"] == "failed_no_valid_rows" and counts["o1.csv"] == "loaded"


def test_absent_parent_skips_and_empty_parent_rejects(spark):
    from quaylake.plans.replay import ParentIndex, replay
    raw, _ = feeds(spark)
    items = raw["order_items"]
    skipped = replay(ORDER_ITEMS, items, None, {})
    assert skipped.rejects.filter(F.col("reject_reasons").startswith("unknown")).count() == 0
    empty = spark.createDataFrame([], "order_id long")
    none_known = replay(ORDER_ITEMS, items, None, {"orders": ParentIndex.always(empty, "order_id")})
    assert none_known.valid.count() == 0
    assert batch_id() is not None


def test_second_pass_reuses_tags_like_a_full_replay(spark):
    from quaylake.plans.loads import _second_pass
    from quaylake.plans.replay import ParentIndex, replay
    raw, stored = feeds(spark)
    r = replay_all(raw, {"products": stored["products"], "orders": None, "order_items": None})
    parents = {"orders": ParentIndex.always(r.orders.curated, "order_id"),
               "products": ParentIndex.always(r.products.curated, "product_id")}
    fast = _second_pass(r.order_items, parents)
    full = replay(ORDER_ITEMS, raw["order_items"], r.order_items.curated, parents).curated
    assert as_set(fast) == as_set(full)
    # Item 3's product loaded after it, so only the second pass finds it; item 2
    # already loaded from the later file, and order 999 never exists.
    assert {x.id for x in fast.collect()} - {x.id for x in r.order_items.curated.collect()} == {3}


def test_item_partition_moves_follow_the_upserts(spark, tmp_path):
    from quaylake.plans.loads import _key_history
    raw, stored = feeds(spark)
    moved = versions(spark, ORDER_ITEMS, [
        ("raw/order_items/i3.csv", T[6] + (T[1] - T[0]), [
            (6, 104, 9, 1, 3, 2, 1, "2025-01-11T10:00:00", "2025-01-11")])])
    raw["order_items"] = raw["order_items"].unionByName(moved)
    r = replay_all(raw, {"products": stored["products"], "orders": None, "order_items": None})
    hist = _key_history(r.order_items)
    rows = hist.filter(F.col("_prev").isNotNull() & ~F.col("date").eqNullSafe(F.col("_prev.date"))).collect()
    assert [(x.id, str(x._prev.date), str(x.date)) for x in rows] == [(6, "2025-01-10", "2025-01-11")]


def test_bulk_load_reports_the_file_without_valid_rows_and_loads_the_others(spark, tmp_root):
    raw, stored = feeds(spark)
    lake = Lakehouse(spark, f"{tmp_root}/lake")
    load_feeds(raw, {"products": stored["products"], "orders": None, "order_items": None}, lake, ("orders",))
    failed = lake.failed_files(ORDERS).collect()
    assert "raw/orders/o4.csv" in {r.source_file for r in failed}
    assert all(r.valid_rows == 0 and r.raw_rows == r.rejected_rows for r in failed)
    assert lake.table(ORDERS).count() > 0


def test_reports_shuffle_only_the_columns_they_name(spark):
    raw, stored = feeds(spark)
    items = replay_all(raw, stored).order_items
    some = items.curated_columns("product_id", "date")
    assert some.columns == ["id", "product_id", "date"]
    assert sorted(some.collect()) == sorted(items.curated.select("id", "product_id", "date").collect())
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert not any("max(" in line and "add_to_cart_order" in line for line in plan.splitlines())


def test_loads_read_a_parquet_copy_of_the_judged_rows(spark):
    raw, stored = feeds(spark)
    judged = judge_feeds(raw, stored)
    assert all(judged[name].rows.inputFiles() for name in judged)
