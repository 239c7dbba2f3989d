"""Properties of the replay on random small feeds (Hypothesis)."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaylake.datasets import ORDERS
from quaylake.plans.replay import replay

from builders import raw_schema

texts = st.sampled_from([None, "2025-01-01T10:00:00", "2025-01-01T11:00:00", "junk", "2025-02-30T00:00:00"])
dates = st.sampled_from([None, "2025-01-01", "2025-01-02", "2025/01/03"])
amounts = st.sampled_from([None, -1.0, 0.0, 5.5, float("nan")])
row = st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 7]),
                texts, amounts, dates, st.integers(0, 2))


def bag(df):
    return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_every_row_is_loaded_or_rejected_once(spark, rows):
    base = datetime(2025, 2, 1)
    data = [r[:6] + (f"raw/orders/f{r[6]}.csv", base + timedelta(days=r[6])) for r in rows]
    raw = spark.createDataFrame(data, raw_schema(ORDERS))
    state = replay(ORDERS, raw, None)
    tagged = state.rows
    assert tagged.count() == len(rows)
    winners = tagged.filter(F.col("reject_reasons").isNull())
    assert winners.groupBy("source_file", "order_id").count().filter("count > 1").count() == 0
    assert state.curated.groupBy("order_id").count().filter("count > 1").count() == 0
    shuffled = replay(ORDERS, raw.repartition(3, "total_amount"), None, hot_group_rows=1, bucket_rows=1)
    assert bag(shuffled.curated) == bag(state.curated)
    assert bag(shuffled.rejects) == bag(state.rejects)
