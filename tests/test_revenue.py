"""Revenue by department, restated reports and repurchases on small made-up tables."""

from __future__ import annotations

import datetime as dt

from quaylake.datasets import ORDERS
from quaylake.plans.replay import replay
from quaylake.plans.revenue import department_revenue_of, restatements_of

from builders import versions

DAY = dt.date(2025, 1, 5)


def test_department_shares_add_up_to_the_amount(spark):
    orders = spark.createDataFrame([(1, DAY, 9.0), (2, DAY, 5.0), (3, DAY, float("nan"))], "order_id long, date date, total_amount double")
    items = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (3, 8)], "order_id long, product_id long")
    products = spark.createDataFrame([(7, "tea"), (8, "jam"), (9, "oil")], "product_id long, department string")
    found = {r.department: (r["items"], r.orders, r.revenue) for r in department_revenue_of(orders, items, products).collect()}
    assert found == {"tea": (2, 1, 6.0), "jam": (2, 2, 3.0), None: (0, 1, 5.0)}


def test_a_moved_order_restates_both_days(spark):
    def order(key, day, amount):
        return (1, key, 4, f"2025-01-{day:02}T10:00:00", amount, f"2025-01-{day:02}")

    stored = spark.createDataFrame([(1, 1, 4, dt.datetime(2025, 1, 5, 10), 2.5, DAY)], ORDERS.typed_schema())
    files = versions(spark, ORDERS, [
        ("a.csv", dt.datetime(2025, 2, 1, 9), [order(2, 5, 0.1)]),
        ("b.csv", dt.datetime(2025, 2, 1, 10), [order(2, 5, 0.2)]),  # the day's report sees the last version only
        ("b.csv", dt.datetime(2025, 2, 2, 10), [order(2, 5, 0.2)]),  # loaded again: nothing changes
        ("c.csv", dt.datetime(2025, 2, 3, 10), [order(1, 6, 2.5), order(3, 6, float("nan"))])])
    found = sorted((r.date.day, str(r.reported_on), r.orders, r.revenue, r.revenue_change)
                   for r in restatements_of(replay(ORDERS, files, stored)).collect())
    assert found == [(5, "2025-02-01", 2, 2.7, 0.2), (5, "2025-02-03", 1, 0.2, -2.5), (5, "None", 1, 2.5, 2.5),
                     (6, "2025-02-03", 2, 2.5, 2.5)]
