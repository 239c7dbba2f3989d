"""Market-basket mining over the curated order items.

A basket is the set of distinct products of one order.  Frequent sets of any
size and rules come from Spark ML's parallel FP-Growth.  Pairs alone are counted
directly, without growing larger sets first.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.plans.curated import replays


def baskets_of(items: DataFrame) -> DataFrame:
    """``order_id``, ``items``: the sorted distinct products of each order."""
    return (items.filter(F.col("product_id").isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def _model(baskets: DataFrame, min_count: float, total: int, min_confidence: float = 0.0):
    # FP-Growth keeps sets seen in at least ceil(minSupport * total) baskets;
    # half a basket below the wanted count keeps that ceiling exact.
    support = max(min_count - 0.5, 0.5) / max(total, 1)
    return FPGrowth(itemsCol="items", minSupport=min(support, 1.0),
                    minConfidence=min_confidence).fit(baskets)


def frequent_itemsets_of(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set in at least ``min_support`` of all baskets."""
    total = baskets.count()
    min_count = math.ceil(min_support * total - 1e-9)
    model = _model(baskets, min_count, total)
    return (model.freqItemsets
            .select(F.array_sort(F.col("items").cast("array<bigint>")).alias("items"),
                    F.col("freq").alias("baskets"),
                    (F.col("freq") / F.lit(total)).alias("support"))
            .filter(F.col("baskets") >= min_count))


def association_rules_of(baskets: DataFrame, min_support: float = 0.01,
                         min_confidence: float = 0.2) -> DataFrame:
    """Rules A -> b among frequent sets: confidence and lift (single-item consequents)."""
    total = baskets.count()
    min_count = math.ceil(min_support * total - 1e-9)
    model = _model(baskets, min_count, total, min_confidence)
    return (model.associationRules
            .select(F.array_sort(F.col("antecedent").cast("array<bigint>")).alias("antecedent"),
                    F.col("consequent")[0].cast("bigint").alias("consequent"),
                    "confidence", "lift")
            .filter(F.col("confidence") >= min_confidence))


def pair_counts_of(baskets: DataFrame, min_baskets: int = 100) -> DataFrame:
    """Unordered product pairs found together in at least ``min_baskets`` baskets.

    A pair is at most as frequent as its rarer product, so rare products leave
    their baskets before pairs are listed.
    """
    bought = baskets.select("order_id", F.explode("items").alias("product_id"))
    common = bought.groupBy("product_id").count().filter(F.col("count") >= min_baskets).select("product_id")
    left = (bought.join(common, "product_id", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items")))
    firsts = left.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_baskets))


def curated_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets of the curated items, checkpointed: mining reads them several times."""
    return baskets_of(replays(spark, folder).order_items.curated).checkpoint(eager=True)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_itemsets_of(curated_baskets(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return association_rules_of(curated_baskets(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pair_counts_of(curated_baskets(spark, folder))
