"""Curated upserts, partition moves, emptied partitions and the quarantine store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quaylake.datasets import ORDERS, PRODUCTS
from quaylake.sources.folders import FolderLists
from quaylake.sources.store import Lakehouse


def orders(spark, rows):
    return spark.createDataFrame(
        [(n, k, u, dt.datetime.fromisoformat(t), a, dt.date.fromisoformat(d)) for n, k, u, t, a, d in rows],
        ORDERS.typed_schema())


def test_products_update_and_insert(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    lake.upsert(PRODUCTS, spark.createDataFrame([(1, 1, "A", "a"), (2, 1, "A", "b")], PRODUCTS.raw_schema))
    lake.upsert(PRODUCTS, spark.createDataFrame([(1, 2, "B", "a2"), (3, 1, "A", "c")], PRODUCTS.raw_schema))
    got = sorted(tuple(r) for r in lake.table(PRODUCTS).collect())
    assert got == [(1, 2, "B", "a2"), (2, 1, "A", "b"), (3, 1, "A", "c")]


def test_date_change_moves_row_and_removes_emptied_partition(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    lake.upsert(ORDERS, orders(spark, [(1, 10, 5, "2025-01-01T10:00:00", 1.0, "2025-01-01"),
                                       (1, 11, 5, "2025-01-02T10:00:00", 2.0, "2025-01-02")]))
    # Order 11 moves to 2025-01-05, leaving 2025-01-02 empty; NULLs overwrite values.
    lake.upsert(ORDERS, orders(spark, [(None, 11, 5, "2025-01-05T10:00:00", 3.0, "2025-01-05")]))
    got = sorted((r.order_id, r.order_num, str(r.date)) for r in lake.table(ORDERS).collect())
    assert got == [(10, 1, "2025-01-01"), (11, None, "2025-01-05")]
    assert sorted(lake.partitions(ORDERS)) == ["date=2025-01-01", "date=2025-01-05"]
    assert spark.sql(f"SELECT count(*) FROM {lake.table_name(ORDERS)} WHERE date = '2025-01-05'").first()[0] == 1


def test_upsert_twice_equals_once(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    base = orders(spark, [(1, 10, 5, "2025-01-01T10:00:00", 1.0, "2025-01-01")])
    batch = orders(spark, [(2, 10, 5, "2025-01-03T10:00:00", 9.0, "2025-01-03"),
                           (1, 12, 6, "2025-01-03T11:00:00", 4.0, "2025-01-03")])
    lake.upsert(ORDERS, base)
    lake.upsert(ORDERS, batch)
    once = sorted(tuple(r) for r in lake.table(ORDERS).collect())
    lake.upsert(ORDERS, batch)
    assert sorted(tuple(r) for r in lake.table(ORDERS).collect()) == once


@pytest.mark.parametrize("ds", [PRODUCTS, ORDERS], ids=["whole table", "partitions"])
@pytest.mark.parametrize("step", ["add", "_register"])
def test_stopped_upsert_shows_the_old_or_the_new_table(spark, tmp_root, monkeypatch, ds, step):
    lake = Lakehouse(spark, tmp_root)
    if ds is PRODUCTS:
        old = spark.createDataFrame([(i, 1, "A", "a") for i in range(10)], ds.raw_schema)
        new = spark.createDataFrame([(9, 2, "A", "b"), (10, 1, "A", "b")], ds.raw_schema)
    else:
        old = orders(spark, [(1, i, 5, "2025-01-01T10:00:00", 1.0, "2025-01-01") for i in range(10)])
        new = orders(spark, [(1, i, 5, "2025-01-02T11:00:00", 2.0, "2025-01-02") for i in (9, 10)])
    lake.upsert(ds, old)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(FolderLists if step == "add" else Lakehouse, step, stopped)
        # The first read of the table happens before the stop.
        patched.setattr(Lakehouse, "with_batches", lambda self, ds: spark.table(f"{self.table_name(ds)}_1"))
        with pytest.raises(RuntimeError, match="stopped"):
            lake.upsert(ds, new)
    wanted = range(10) if step == "add" else range(11)
    assert sorted(r[0] for r in lake.keys(ds).collect()) == list(wanted)
    assert sorted(r[ds.key[0]] for r in Lakehouse(spark, tmp_root).table(ds).collect()) == list(wanted)
    lake.upsert(ds, new)
    assert sorted(r[ds.key[0]] for r in lake.table(ds).collect()) == list(range(11))


def test_open_report_reads_the_table_it_opened(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    lake.upsert(ORDERS, orders(spark, [(1, i, 5, f"2025-01-0{i}T10:00:00", 1.0, f"2025-01-0{i}") for i in (1, 2)]))
    opened = lake.table(ORDERS)
    lake.upsert(ORDERS, orders(spark, [(1, 1, 5, "2025-01-02T10:00:00", 9.0, "2025-01-02")]))
    assert {(r.order_id, r.total_amount) for r in opened.collect()} == {(1, 1.0), (2, 1.0)}
    assert {(r.order_id, r.total_amount) for r in lake.table(ORDERS).collect()} == {(1, 9.0), (2, 1.0)}
    # Files that no state needs any more go with the last replaced state.
    lake.remove_replaced(ORDERS)
    folders = {os.path.dirname(p) for p, _, names in os.walk(f"{tmp_root}/tables/orders") if any(n.endswith(".parquet") for n in names)}
    assert len(folders) == 1 and lake.table(ORDERS).count() == 2


def test_second_writer_fails_without_damage(spark, tmp_root, monkeypatch):
    lake, other = Lakehouse(spark, tmp_root), Lakehouse(spark, tmp_root)
    row = spark.createDataFrame([(1, 1, "A", "a")], PRODUCTS.raw_schema)
    stale = other.lists.newest(PRODUCTS.name)
    lake.upsert(PRODUCTS, row)
    monkeypatch.setattr(other.lists, "newest", lambda table: stale)
    with pytest.raises(RuntimeError, match="another writer"):
        other.replace(PRODUCTS, row)
    assert lake.table(PRODUCTS).count() == 1


def test_compacted_tables_hold_the_same_rows_in_fewer_files(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    days = ("2025-01-01", "2025-01-02")
    rows = [(1, i, 5, f"{days[i % 2]}T10:00:00", float(i), days[i % 2]) for i in range(40)]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    try:
        lake.replace(ORDERS, orders(spark, rows))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    before = sorted(map(tuple, lake.table(ORDERS).collect()))
    files = {str(r.partition_date): (r.row_count, r.files_before, r.files_after) for r in lake.compact(ORDERS).collect()}
    assert files == {d: (20, 5, 1) for d in days}
    assert sorted(map(tuple, lake.table(ORDERS).collect())) == before
    assert {(r.files_before, r.files_after) for r in lake.compact(ORDERS).collect()} == {(1, 1)}
    assert lake.lists.newest("orders")[0] == 2  # the second run wrote nothing


def test_repeated_source_keys_are_refused(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    with pytest.raises(ValueError, match="ambiguous"):
        lake.upsert(PRODUCTS, spark.createDataFrame([(1, 1, "A", "a"), (1, 1, "A", "b")], PRODUCTS.raw_schema))


def test_quarantine_counts_tags_and_replays(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    rejects = spark.createDataFrame([(1, "null_x"), (2, "null_x")], "product_id long, reject_reasons string")
    assert lake.write_rejects(PRODUCTS, rejects, "b1") == 2
    assert lake.write_rejects(PRODUCTS, rejects, "b1") == 2
    assert lake.write_rejects(PRODUCTS, rejects.limit(1), "b2") == 1
    stored = lake.rejects(PRODUCTS)
    assert sorted((r.product_id, r._batch_id) for r in stored.collect()) == [(1, "b1"), (1, "b2"), (2, "b1")]


def test_empty_rejects_write_nothing(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    empty = spark.createDataFrame([], "product_id long, reject_reasons string")
    assert lake.write_rejects(PRODUCTS, empty, "b1") == 0
    assert lake.rejects(PRODUCTS) is None


def test_later_batches_may_add_columns(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    lake.write_rejects(PRODUCTS, spark.createDataFrame([(1, "r")], "product_id long, reject_reasons string"), "001")
    lake.write_rejects(PRODUCTS, spark.createDataFrame([(2, "r", "x")],
                                                       "product_id long, reject_reasons string, note string"), "002")
    stored = lake.rejects(PRODUCTS)
    assert "note" in stored.columns
    got = sorted((r.product_id, r.note, r._batch_id) for r in stored.collect())
    assert got == [(1, None, "001"), (2, "x", "002")]
    assert dict(stored.dtypes)["_batch_id"] == "string"


def test_merge_by_key_replaces_inserts_and_ignores_null_keys(spark):
    from quaylake.operators.merge import cardinality_violations, merge_by_key
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k long, v string")
    got = sorted((tuple(r) for r in merge_by_key(target, source, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")], key=repr)
    src = spark.createDataFrame([(1, "f1"), (1, "f1"), (2, "f1"), (2, "f2"), (2, "f2"), (5, "f1"), (5, "f2")],
                                "order_id long, source_file string")
    stored = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    got = sorted(tuple(r) for r in cardinality_violations(stored, src, "order_id").collect())
    assert got == [(1, 2, 1), (2, 3, 2)]


def test_keys_of_a_missing_table_are_none_and_distinct_otherwise(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    assert lake.keys(PRODUCTS) is None
    lake.replace(PRODUCTS, spark.createDataFrame([(1, 1, "A", "a"), (1, 1, "A", "a"), (2, 1, "A", "b")],
                                                 PRODUCTS.raw_schema))
    assert sorted(r.product_id for r in lake.keys(PRODUCTS).collect()) == [1, 2]


def test_presence_reports_a_missing_table_without_failing(spark, tmp_root):
    from quaylake.plans.loads import presence_of
    lake = Lakehouse(spark, tmp_root)
    lake.replace(PRODUCTS, spark.createDataFrame([(1, 1, "A", "a")], PRODUCTS.raw_schema))
    got = {r.table_name: r.row_count for r in presence_of(lake).collect()}
    assert got == {"products": 1, "orders": None, "order_items": None}


def test_a_long_history_of_lists_is_looked_through_once(spark, tmp_root):
    lists = FolderLists(spark, tmp_root)
    for number in range(1, 4):
        lists.add("orders", number, {"": f"folder{number}"})
    assert lists.newest("orders") == (3, {"": "folder3"})
    lists.inside = None  # may not be needed again
    FolderLists(spark, tmp_root).add("orders", 4, {"": "folder4"})
    assert lists.newest("orders") == (4, {"": "folder4"})


def test_a_refused_first_upsert_leaves_no_table_and_no_files(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    twice = spark.createDataFrame([(1, 1, "A", "a"), (1, 1, "A", "b")], PRODUCTS.raw_schema)
    with pytest.raises(ValueError):
        lake.upsert(PRODUCTS, twice)
    assert not lake.exists(PRODUCTS) and not lake.lists.inside(f"{tmp_root}/tables/products")
