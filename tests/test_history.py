"""History, lineage and item reports on a tiny folder written by the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaylake.datasets import ORDERS
from quaylake.plans import loads, reports

from test_replay import feeds


@pytest.fixture()
def folder(spark, tmp_path):
    raw, stored = feeds(spark)
    root = str(tmp_path / "data")
    raw["products"].write.parquet(f"{root}/raw_products.parquet")
    raw["orders"].write.parquet(f"{root}/raw_orders.parquet")
    raw["order_items"].write.parquet(f"{root}/raw_order_items.parquet")
    stored["products"].write.parquet(f"{root}/stored_products.parquet")
    spark.createDataFrame([(9, 99, 5, dt.datetime(2025, 1, 5, 8), 4.0, dt.date(2025, 1, 5))],
                          ORDERS.typed_schema()).write.parquet(f"{root}/stored_orders.parquet")
    return root


def test_product_history_opens_versions_on_change_only(spark, folder):
    got = sorted((r.product_id, r.department_id, r.department, str(r.valid_from)[:10], r.valid_to is None, r.is_current)
                 for r in loads.product_change_history(spark, folder).collect())
    # Product 1: loaded, then re-sent with a lower-case department (a change);
    # product 2: loaded once; product 3: first valid in the second file; 9: stored only.
    assert got == [(1, 1, "Dairy", "2025-02-01", False, False), (1, 1, "dairy", "2025-02-05", True, True),
                   (2, 1, "Dairy", "2025-02-01", True, True), (3, 2, "Bakery", "2025-02-05", True, True),
                   (9, 3, "Frozen", "2025-01-01", True, True)]


def test_upsert_counts_lineage_and_as_of(spark, folder):
    counts = {r.source_file[-6:]: (r.inserted, r.updated, r.unchanged)
              for r in loads.upsert_change_counts(spark, folder).collect()}
    assert counts == {"o1.csv": (1, 0, 0), "o2.csv": (1, 1, 0), "o3.csv": (1, 0, 0)}
    lineage = {r.order_id: (r.source_file and r.source_file[-6:]) for r in loads.order_row_lineage(spark, folder).collect()}
    assert lineage == {99: None, 100: "o2.csv", 103: "o2.csv", 104: "o3.csv"}
    as_of = {r.order_id: r.total_amount for r in loads.orders_as_of(spark, folder, "2025-02-03 00:00:00").collect()}
    assert as_of == {99: 4.0, 100: 12.0}
    moves = [(r.order_id, str(r.old_date), str(r.new_date)) for r in loads.order_partition_moves(spark, folder).collect()]
    assert moves == []
    assert [(str(r.date), r.rows_before) for r in loads.emptied_partitions(spark, folder).collect()] == []


def test_item_reports(spark, folder):
    late = [(r.id, r.order_id) for r in loads.late_children(spark, folder).collect()]
    assert late == [(2, 103)]
    # Order 103's item was an orphan in its first file but loads from a later one.
    assert reports.orders_without_items(spark, folder).count() == 0
    enriched = {r.id: (r.order_user_id, r.department) for r in reports.enriched_order_items(spark, folder).collect()}
    assert enriched == {1: (7, "dairy"), 2: (9, "dairy"), 6: (9, "Bakery")}
    top = [(r.rank, r.product_id, r.items) for r in reports.top_products(spark, folder).collect()]
    assert top == [(1, 1, 2), (2, 3, 1)]
    sizes = sorted((r.basket_size, r.orders) for r in reports.basket_size_distribution(spark, folder).collect())
    assert sizes == [(1, 3)]
    hourly = sorted(tuple(r) for r in reports.hourly_order_profile(spark, folder).collect())
    # 2025-01-04 is a Saturday (6), 2025-01-05 a Sunday (7), 2025-01-08 a Wednesday (3), 2025-01-10 a Friday (5).
    assert hourly == [(3, 10, 1), (5, 10, 1), (6, 9, 1), (7, 8, 1)]
