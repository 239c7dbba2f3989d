"""Reports against brute-force computations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from quaylake.datasets import ORDERS
from quaylake.plans import reports
from quaylake.session import prepare_session


def orders(spark, rows):
    return spark.createDataFrame(
        [(1, k, u, dt.datetime(2025, 1, d, h), a, dt.date(2025, 1, d)) for k, u, d, h, a in rows],
        ORDERS.typed_schema())


def test_daily_revenue_is_exact_and_nan_poisons_its_day(spark):
    df = orders(spark, [(1, 1, 1, 10, 0.1), (2, 1, 1, 11, 0.2), (3, 2, 2, 9, float("nan")), (4, 2, 2, 9, 1.0)])
    got = {str(r.date): (r.orders, r.revenue) for r in reports.daily_revenue_of(df).collect()}
    assert got["2025-01-01"] == (2, 0.3)
    assert got["2025-01-02"][0] == 2 and math.isnan(got["2025-01-02"][1])
    running = [r.running_revenue for r in reports.cumulative_revenue_of(reports.daily_revenue_of(df)).collect()]
    assert running[0] == 0.3 and math.isnan(running[1])


def test_moving_average_counts_missing_days_as_zero(spark):
    df = orders(spark, [(1, 1, 1, 10, 7.0), (2, 1, 3, 10, 14.0), (3, 1, 9, 10, 70.0)])
    got = {str(r.date): (round(r.avg_7d, 6), r.days_present)
           for r in reports.revenue_moving_average_of(reports.daily_revenue_of(df)).collect()}
    assert got == {"2025-01-01": (1.0, 1), "2025-01-03": (3.0, 2), "2025-01-09": (12.0, 2)}


def test_outliers_match_nearest_rank(spark):
    rng = random.Random(3)
    rows = []
    for d in range(1, 5):
        n = rng.choice([1, 7, 100, 413])
        for i in range(n):
            rows.append((d * 10000 + i, 1, d, 10, float(rng.choice([rng.randint(1, 50), rng.randint(1, 5000)]))))
    rows.append((999999, 1, 1, 10, float("nan")))
    got = {(r.order_id, r.p99) for r in reports.order_amount_outliers_of(orders(spark, rows)).collect()}
    expected = set()
    for d in range(1, 5):
        amounts = sorted(a for k, u, dd, h, a in rows if dd == d and not math.isnan(a))
        k = math.ceil(0.99 * len(amounts) - 1e-9)
        p99 = amounts[k - 1]
        expected |= {(key, p99) for key, u, dd, h, a in rows if dd == d and not math.isnan(a) and a > p99}
    assert got == expected


def test_top_shoppers_keep_ties(spark):
    rows = [(1, 1, 1, 10, 5.0), (2, 2, 1, 10, 5.0), (3, 3, 1, 10, 4.0), (4, 4, 1, 10, 3.0), (5, 5, 1, 10, 2.0),
            (6, 6, 1, 10, float("nan"))]
    got = sorted((r.user_id, r.spend_rank) for r in reports.top_shoppers_daily_of(orders(spark, rows)).collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_cohorts_and_new_shoppers(spark):
    # 2025-01-06 is a Monday.
    rows = [(1, 1, 6, 10, 1.0), (2, 1, 14, 10, 1.0), (3, 2, 7, 10, 1.0), (4, 3, 13, 10, 1.0), (5, 3, 13, 11, 1.0)]
    df = orders(spark, rows)
    got = sorted((str(r.cohort_week), r.week_offset, r.cohort_size, r.active)
                 for r in reports.weekly_cohort_retention_of(df).collect())
    assert got == [("2025-01-06", 0, 2, 2), ("2025-01-06", 1, 2, 1), ("2025-01-13", 0, 1, 1)]
    nv = {str(r.date): (r.new_shoppers, r.returning_shoppers)
          for r in reports.new_vs_returning_shoppers_of(df).collect()}
    assert nv == {"2025-01-06": (1, 0), "2025-01-07": (1, 0), "2025-01-13": (1, 0), "2025-01-14": (0, 1)}


def test_review_sample_is_bounded_and_reproducible(spark):
    rej = spark.createDataFrame([("r1" if i % 10 else "r2", i, "f", "t", 1.0) for i in range(200)],
                                "reject_reasons string, order_id long, source_file string, "
                                "order_timestamp string, total_amount double")
    a = sorted(tuple(r) for r in reports.review_sample_of(rej).collect())
    b = sorted(tuple(r) for r in reports.review_sample_of(rej).collect())
    assert a == b
    assert sum(1 for r in a if r[0] == "r1") == 20 and sum(1 for r in a if r[0] == "r2") == 20


def test_exact_sum_survives_amounts_too_large_for_fixed_point(spark):
    df = orders(spark, [(1, 1, 1, 10, 1e300), (2, 1, 1, 11, 1.0), (3, 1, 2, 10, 2.5)])
    got = {str(r.date): r.revenue for r in reports.daily_revenue_of(df).collect()}
    assert got == {"2025-01-01": 1e300, "2025-01-02": 2.5}


def test_partitions_follow_the_data(spark):
    """A session with few shuffle partitions still sorts a large table in many small tasks."""
    prepare_session(spark)
    rows = spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        dealt = rows.repartition("id").sortWithinPartitions("id")
        assert dealt.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
