"""Dedupe: winner order, NULL keys, exact copies, and the salted hot-group path."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quaylake.datasets import ORDERS
from quaylake.operators.dedupe import FIRST, flag_first, keep_first
from quaylake.operators.merge import latest_per_key


def test_products_without_an_order_keep_the_first_by_content(spark):
    rows = [(5, 9, "Tea", "green"), (5, 3, "tea", "black"), (5, 3, "Tea", None), (5, 3, "Tea", "Oolong"), (None, 1, "Jam", "fig"), (None, None, "Jam", "fig")]
    df = spark.createDataFrame(rows, "product_id long, department_id long, department string, product_name string")
    kept, losers = keep_first(df, ["product_id"], [])
    assert {tuple(r) for r in kept.select(df.columns).collect()} == {rows[3], rows[4]}
    assert losers.count() == 4


def test_order_winner_follows_text_order_then_the_other_columns(spark):
    """Every order's winner is found again in plain Python from shuffled rows with many ties."""
    rng = random.Random(11)
    texts = [None, "", "2025-02-01T09:00:00", "2025-02-01T09:00:00Z", "pending"]
    rows = [(rng.choice([None, 1, 2]), rng.randrange(12), rng.choice([None, 7, 8]), rng.choice(texts), rng.choice([None, 1.5, 2.5]), None)
            for _ in range(200)]
    kept, losers = keep_first(spark.createDataFrame(rows, ORDERS.raw_schema), ["order_id"], ORDERS.dedupe_order())

    def place(row):
        latest = [-ord(c) for c in row[3]] + [1] if row[3] is not None else [2]
        return latest, [(row[i] is None, row[i] or 0) for i in (0, 2, 4)]

    wanted = {key: min((r for r in rows if r[1] == key), key=place) for key in {r[1] for r in rows}}
    assert {r.order_id: tuple(r) for r in kept.collect()} == wanted
    assert losers.count() == len(rows) - len(wanted)


def test_null_keys_form_one_group_and_copies_lose(spark):
    df = spark.createDataFrame([(None, "x")] * 4 + [(7, "y")] * 3, "id long, v string")
    kept, losers = keep_first(df, ["id"], [])
    assert kept.count() == 2 and losers.count() == 5


def test_composite_key_label(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c")], "a long, b long, v string")
    _, losers = keep_first(df, ["a", "b"], [])
    assert [r.reject_reasons for r in losers.collect()] == ["duplicate:a,b"]


def test_salted_path_equals_plain_window(spark):
    rng = random.Random(5)
    # Made-up rows: a few keys (one of them NULL) repeated many times, with copies.
    rows = []
    for _ in range(3000):
        key = rng.choice([None, 1, 2, 3, 4, 5])
        rows.append((key, rng.choice(["t1", "t2", None, "junk"]), rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k long, ts string, v long")
    order = [F.col("ts").desc_nulls_last()]
    salted = flag_first(df, ["k"], order, hot_group_rows=10, bucket_rows=70)
    winners = {(r.k, r.ts, r.v) for r in salted.filter("_first").collect()}
    plain = (df.withColumn("_rn", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_last(), F.col("k").asc_nulls_last(),
                                        F.col("ts").asc_nulls_last(), F.col("v").asc_nulls_last())))
             .filter("_rn = 1"))
    assert winners == {(r.k, r.ts, r.v) for r in plain.collect()}
    counts = salted.groupBy("k").agg(F.count_if("_first").alias("n")).collect()
    assert all(r.n == 1 for r in counts)
    assert salted.count() == 3000


def test_groups_are_counted_only_where_a_hash_is_frequent(spark):
    rows = spark.range(2_000).selectExpr("if(id < 1500, 0, id) AS k", "id AS v")
    flagged = flag_first(rows, ["k"], [F.col("v").desc()], hot_group_rows=500, bucket_rows=100)
    assert "LeftSemi" in flagged._jdf.queryExecution().optimizedPlan().toString()
    first = {r.k: r.v for r in flagged.filter(FIRST).collect()}
    assert first == {0: 1499, **{i: i for i in range(1500, 2000)}}


def test_latest_row_is_settled_by_all_columns(spark):
    rows = spark.createDataFrame([(1, 5, "b"), (1, 5, "c"), (1, 5, "a"), (1, 4, "z"), (None, 1, None)], "k int, at int, v string")
    for order in ("v", "-ascii(v)"):
        latest = latest_per_key(rows.coalesce(1).sortWithinPartitions(F.expr(order)), ["k"], ["at"])
        assert {tuple(r) for r in latest.collect()} == {(1, 5, "c"), (None, 1, None)}
