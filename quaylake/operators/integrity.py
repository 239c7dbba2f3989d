"""Foreign-key checks between child rows and parent key sets.

Parent key sets are one-column DataFrames, deduplicated with a partial
aggregate before they meet the children, so repeated parent keys never
multiply child rows.  Joins are left to the planner: adaptive execution
broadcasts a parent set only after measuring it, and splits a child key that
holds a large share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_keys(df: DataFrame | None, key: str) -> DataFrame | None:
    """Distinct non-NULL keys of a parent table, or None when there is no table."""
    if df is None:
        return None
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def union_keys(*frames: DataFrame | None) -> DataFrame | None:
    """Distinct union of several one-column key sets (None entries skipped)."""
    present = [f for f in frames if f is not None]
    if not present:
        return None
    return reduce(lambda a, b: a.unionByName(b), present).distinct()


def orphans(child: DataFrame, keys: DataFrame, column: str, label: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent, labelled ``label``."""
    return (child.filter(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .select(*child.columns)
            .withColumn("reject_reasons", F.lit(label)))


def matched(child: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Child rows whose ``column`` has a parent, in the child's column order."""
    return child.join(keys, column, "left_semi").select(*child.columns)


def with_presence(child: DataFrame, keys: DataFrame | None, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``column`` is among ``keys``.

    An absent parent (``keys`` is None) skips the check: every row passes.
    The child keeps its columns and column order.
    """
    if keys is None:
        return child.withColumn(flag, F.lit(True))
    marked = keys.select(F.col(column).alias("_pk")).withColumn("_hit", F.lit(True))
    joined = child.join(marked, child[column] == marked["_pk"], "left")
    return joined.select(*[child[c] for c in child.columns],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def first_missing(checks: list[tuple[Column, str]]) -> Column:
    """Label of the first failed check in order, or NULL when all pass."""
    out = F.lit(None).cast("string")
    for present, label in reversed(checks):
        out = F.when(~present, F.lit(label)).otherwise(out)
    return out
