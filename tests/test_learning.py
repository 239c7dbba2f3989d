"""Forecasts and recommendations on small made-up histories; sums of very large amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quaylake.functions.rules import parse_date, parse_timestamp
from quaylake.plans.reports import cumulative_revenue_of, revenue_moving_average_of


def test_very_large_revenue_is_not_left_out(spark):
    rows = [(dt.date(2025, 1, i + 1), x) for i, x in enumerate([1.0, 1e36, 2.0])]
    daily = spark.createDataFrame(rows, "date date, revenue double")
    assert [r.running_revenue for r in cumulative_revenue_of(daily).collect()] == [1.0, 1e36, 1e36]
    assert [r.avg_7d for r in revenue_moving_average_of(daily).collect()] == [1 / 7, 1e36 / 7, 1e36 / 7]


def test_signed_years_are_no_dates(spark):
    texts = spark.createDataFrame([("-2025-03-01",), ("+12025-03-01",), ("2025-03-01\n",)], "d string")
    stamp = F.concat("d", F.lit("T10:00:00"))
    assert texts.filter(parse_date(F.col("d")).isNotNull() | parse_timestamp(stamp).isNotNull()).isEmpty()
