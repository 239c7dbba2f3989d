"""Basket mining and models: brute force on made-up baskets, held-out quality on real tables."""

from __future__ import annotations

import itertools
import random
from pyspark.sql import functions as F

from quaylake.plans import baskets, reports
from quaylake.sources.tables import Tables


def brute_counts(rows, size):
    out = {}
    for b in rows:
        for combo in itertools.combinations(sorted(set(b)), size):
            out[combo] = out.get(combo, 0) + 1
    return out


def made_up_baskets(spark):
    rng = random.Random(11)
    rows = [[rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(1, 5))] for _ in range(400)]
    items = spark.createDataFrame([(o, p) for o, b in enumerate(rows) for p in b], "order_id long, product_id long")
    return rows, baskets.baskets_of(items)


def test_frequent_itemsets_match_brute_force(spark):
    rows, b = made_up_baskets(spark)
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets_of(b, 0.05).collect()}
    expected = {}
    for size in (1, 2, 3, 4, 5):
        expected.update({k: v for k, v in brute_counts(rows, size).items() if v >= 0.05 * len(rows)})
    assert got == expected


def test_pairs_and_rules_match_brute_force(spark):
    rows, b = made_up_baskets(spark)
    got = {(r.product_a, r.product_b): r.orders for r in baskets.pair_counts_of(b, 40).collect()}
    assert got == {k: v for k, v in brute_counts(rows, 2).items() if v >= 40}
    singles = brute_counts(rows, 1)
    pairs = brute_counts(rows, 2)
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift)
             for r in baskets.association_rules_of(b, 0.05, 0.2).collect()}
    n = len(rows)
    for (a, c), (conf, lift) in rules.items():
        if len(a) == 1:
            both = pairs[tuple(sorted((a[0], c)))]
            assert abs(conf - both / singles[a]) < 1e-9
            assert abs(lift - conf / (singles[(c,)] / n)) < 1e-9
    assert rules


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = Tables(spark, folder).raw("orders")
    approx = {r.date: r.shoppers for r in reports.approx_distinct_shoppers_daily_of(raw).collect()}
    exact = {r.date: r.n for r in raw.filter(F.col("user_id").isNotNull())
             .withColumn("d", F.try_to_date("date", "yyyy-MM-dd")).filter(F.col("d").isNotNull())
             .groupBy(F.col("d").alias("date")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    items = Tables(spark, folder).raw("order_items")
    heavy = {r.product_id: r.est_rows for r in reports.heavy_products_of(items).collect()}
    total = items.filter(F.col("product_id").isNotNull()).count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect() if r.product_id}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= heavy.keys()
    assert all(counts[p] >= 0.005 * total and counts[p] <= e <= counts[p] + 0.001 * total for p, e in heavy.items())
