"""Keep the first row per group in a given order, and label the rest.

A plain ``row_number`` window sends every row of a group to one task, so a
flood of rows sharing one key (NULL keys form one group) would pin a third of
the data on a single core.  ``flag_first`` therefore finds hot groups by counting
rows, first by a hash of the group and then, where a hash is frequent, by group.
It spreads each hot group over as many tasks as its size asks for by a hash of
the whole row, ranks inside each bucket, and settles the bucket winners in a
second, tiny window.  Identical rows hash alike, so exact copies
always meet in one bucket and exactly one of them wins.

The order is total up to identical rows (callers append every remaining
column), so the result never depends on partitioning or on which task ran.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group with more rows than this is split across tasks.
HOT_GROUP_ROWS = 1_000_000
# Rows of a hot group that one task ranks.
BUCKET_ROWS = 250_000
# So many of the largest hot groups are split.  Any further one holds at most a
# ten-thousandth of all rows, which one task ranks.
HOT_GROUPS = 10_000
# Hash values by which rows are counted first.  Each task passes on one count for each at most.
SLOTS = 1 << 16

FIRST = "_first"


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[prefix + c]) for c in cols])


def flag_first(df: DataFrame, group_cols: list[str], order: list[Column], *,
               hot_group_rows: int | None = HOT_GROUP_ROWS,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add boolean ``_first``: true on exactly one row of each group.

    ``order`` lists sort expressions, winner first.  All columns are appended
    ascending as a final tie-break.  NULL group values form one group.  Callers that
    know that no group is hot, as in a small file, pass None for ``hot_group_rows``,
    which saves the count.
    """
    data_cols = df.columns
    full_order = order + [F.col(c).asc_nulls_last() for c in data_cols]
    if hot_group_rows is None:
        return df.withColumn(FIRST, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*full_order)) == 1)
    row_hash = F.xxhash64(*[F.col(c) for c in data_cols])

    # A hot group makes its slot busy, so the groups of all other slots need no count.
    slot = F.pmod(F.xxhash64(*group_cols), F.lit(SLOTS)).alias("_slot")
    busy = df.groupBy(slot).count().filter(F.col("count") > hot_group_rows).select("_slot")
    # Only the largest groups are listed, so the broadcast set has a fixed bound.
    prefix = "_hot_"
    hot_keys = (df.select(*group_cols, slot).join(F.broadcast(busy), "_slot", "left_semi").groupBy(*group_cols).count()
                .filter(F.col("count") > hot_group_rows)
                .orderBy(F.desc("count")).limit(HOT_GROUPS)
                .select(*[F.col(c).alias(prefix + c) for c in group_cols],
                        F.ceil(F.col("count") / bucket_rows).alias("_buckets")))
    hot_rows = (df.join(F.broadcast(hot_keys), _null_safe_match(df, hot_keys, group_cols, prefix))
                .drop(*[prefix + c for c in group_cols])
                .withColumn("_salt", F.pmod(row_hash, F.col("_buckets"))))
    in_bucket = Window.partitionBy(*group_cols, "_salt").orderBy(*full_order)
    across = Window.partitionBy(*group_cols).orderBy(*full_order)
    winner_salt = (hot_rows.withColumn("_rn", F.row_number().over(in_bucket))
                   .filter(F.col("_rn") == 1)
                   .withColumn("_rn", F.row_number().over(across))
                   .filter(F.col("_rn") == 1)
                   .select(*[F.col(c).alias(prefix + c) for c in group_cols],
                           "_buckets", F.col("_salt").alias("_winner_salt")))

    tagged = (df.join(F.broadcast(winner_salt),
                      _null_safe_match(df, winner_salt, group_cols, prefix), "left")
              .drop(*[prefix + c for c in group_cols]))
    salt = F.when(F.col("_winner_salt").isNotNull(),
                  F.pmod(row_hash, F.col("_buckets"))).otherwise(F.lit(0))
    tagged = tagged.withColumn("_salt", salt)
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*full_order))
    first = (rank == 1) & (F.col("_winner_salt").isNull()
                           | (F.col("_salt") == F.col("_winner_salt")))
    return tagged.withColumn(FIRST, first).drop("_salt", "_buckets", "_winner_salt")


def keep_first(df: DataFrame, group_cols: list[str], order: list[Column],
               reason: str | None = None, **kw) -> tuple[DataFrame, DataFrame]:
    """Split into (kept, losers); losers carry ``reject_reasons`` = ``reason``.

    ``reason`` defaults to ``duplicate:`` followed by the comma-joined group
    column names.
    """
    flagged = flag_first(df, group_cols, order, **kw)
    label = reason or "duplicate:" + ",".join(group_cols)
    kept = flagged.filter(F.col(FIRST)).drop(FIRST)
    losers = (flagged.filter(~F.col(FIRST)).drop(FIRST)
              .withColumn("reject_reasons", F.lit(label)))
    return kept, losers
