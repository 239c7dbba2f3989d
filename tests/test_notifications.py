"""Loads driven by a stream of upload notifications."""

from __future__ import annotations

import os
from datetime import datetime

from quaylake.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from quaylake.sources.store import Lakehouse
from quaylake.streaming.notifications import run_notified_load_stream

from builders import versions

DAY = [datetime(2025, 2, d) for d in range(1, 9)]


def test_corrected_file_loads_again_and_repeats_change_nothing(spark, tmp_root):
    """Made-up uploads: a corrected file, an item before its order, a retry that succeeds, and repeated or stray events."""
    def order(amount):
        return [(1, 40, 7, "2025-02-01T09:00:00", amount, "2025-02-01")]

    item = (1, 40, 7, None, 3, 1, 0, "2025-02-01T09:00:00", "2025-02-01")
    files = {
        "products": versions(spark, PRODUCTS, [("raw/products/p.csv", DAY[0], [(3, 1, "Tea", "Green")])]),
        "orders": versions(spark, ORDERS, [("raw/orders/o.csv", DAY[1], order(5.0)), ("raw/orders/o.csv", DAY[4], order(6.0)),
                                           ("raw/orders/silent.csv", DAY[1], order(99.0))]),
        "order_items": versions(spark, ORDER_ITEMS, [("raw/order_items/i.csv", DAY[0], [item])]),
    }
    events = [("e1", "raw/products/p.csv", DAY[0]), ("e2", "raw/order_items/i.csv", DAY[1]), ("e3", "raw/orders/o.csv", DAY[2]),
              ("e3", "raw/orders/o.csv", DAY[2]), ("e4", "raw/order_items/i.csv", DAY[3]), ("e5", "raw/orders/o.csv", DAY[3]),
              ("e6", "raw/Orders/o.csv", DAY[3]), ("e7", "raw/orders/o.csv", DAY[5]), ("e7", "raw/orders/o.csv", DAY[5]), ("e8", "raw/orders/none.csv", DAY[5])]
    schema = "event_id string, object_key string, event_time timestamp"
    lake = Lakehouse(spark, f"{tmp_root}/lake")
    # Without an orders table, items would not be checked at all.
    lake.replace(ORDERS, spark.createDataFrame([], ORDERS.typed_schema()))
    os.mkdir(f"{tmp_root}/events")
    stream = spark.readStream.schema(schema).parquet(f"{tmp_root}/events")
    for part, amount, writer in ((events[:7], 5.0, "e3"), (events[7:], 6.0, "e7"), (events[2:4], 6.0, "e7")):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_root}/events")
        rows = {(r.dataset, r.key_value): r for r in run_notified_load_stream(stream, files, lake, f"{tmp_root}/checkpoint").collect()}
        assert set(rows) == {("products", 3), ("orders", 40), ("order_items", 1)}
        assert (rows["orders", 40].total_amount, rows["orders", 40].event_id) == (amount, writer)
        assert rows["order_items", 1].event_id == "e4"
    assert {(r.source_file, r.file_time) for r in lake.rejects(ORDER_ITEMS).collect()} == {("raw/order_items/i.csv", DAY[0])}
    assert os.path.isdir(f"{tmp_root}/lake/notified")
