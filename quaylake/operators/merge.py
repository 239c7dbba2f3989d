"""Key-based merges expressed as DataFrame operations.

``merge_by_key`` is the result of an upsert: target rows whose key the source
does not hold, plus every source row, replacing matched rows whole.  NULL keys
never match (``=`` semantics), and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_by_key(target: DataFrame, source: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Upsert result in the target's column order."""
    cols = target.columns
    src_keys = source.select(*key).filter(_all_not_null(key))
    kept = target.join(src_keys, list(key), "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def _all_not_null(key) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(rows: DataFrame, key: list[str] | tuple[str, ...], by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``by`` tuple.

    The grouped maximum aggregates partially before the shuffle, so a key with
    many versions never lands whole on one task, and every column is shuffled once.
    ``by`` decides; rows that are equal in it are ranked by their other columns.
    """
    rest = [c for c in rows.columns if c not in key and c not in by]
    picked = rows.groupBy(*key).agg(F.max(F.struct(*by, *rest)).alias("_r"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in rows.columns])


def cardinality_violations(target_keys: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target keys matched by two or more source rows, which a merge must refuse.

    Returns ``key``, ``source_rows`` and ``source_files`` (distinct
    ``source_file`` values among the matching rows).
    """
    counts = (source.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("source_rows"),
                   F.count_distinct("source_file").alias("source_files"))
              .filter(F.col("source_rows") >= 2))
    return counts.join(target_keys.select(key).distinct(), key, "left_semi")
