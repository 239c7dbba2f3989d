"""The curated tables of a data folder, as the loads leave them.

Reports take the curated products, orders and items as DataFrames.  Here they
are derived lazily from a data folder by replaying every raw file version onto
the stored tables, so each report is one plan from the raw scans to its
result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.datasets import DATASETS
from quaylake.plans.replay import Replays, replay_all
from quaylake.sources.tables import Tables

ALL_COLUMNS = ["product_id", "department_id", "department", "product_name", "order_num", "order_id", "user_id",
               "order_timestamp", "total_amount", "date", "days_since_prior_order", "add_to_cart_order", "reordered"]


def replays(spark: SparkSession, folder: str, **dedupe_options) -> Replays:
    """Replay all raw versions of all three datasets in ``folder``."""
    t = Tables(spark, folder)
    return replay_all(t.raw_all(), t.stored_all(), **dedupe_options)


def as_one_table(tables: dict[str, DataFrame], *more: str) -> DataFrame:
    """The curated tables as one: ``dataset``, ``key_value``, the united columns, then those in ``more``.

    Columns that a dataset lacks are NULL; an item's own key is its key_value.
    """
    parts = [table.withColumns({"dataset": F.lit(name), "key_value": F.col(DATASETS[name].key[0])}) for name, table in tables.items()]
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return united.select("dataset", "key_value", *ALL_COLUMNS, *more)
