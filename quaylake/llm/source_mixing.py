"""Mixing sources to target weights by fitting each source's word budget.

Each source gets a target number of words.  Documents are counted by exact
length; most of a budget is dealt out to the lengths in proportion, and the
rest is hit exactly, where the lengths allow it, by a bounded-knapsack dynamic
program over the documents still free.  Which documents of a length are taken
is settled by a seeded hash, so a rerun takes the same ones.

Only one row per (source, length) reaches the budget fitting.  No group of
documents is ever gathered: equal lengths are ranked in hashed shards whose
number follows the group's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.tables import WORD, numbered, read_table, stored

# Rows that one shard of equally long documents holds, about.
SHARD_ROWS = 50_000


def cycled_targets(sized: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Target words per source: ``share`` of all words, dealt by weight.

    Sources take the ``weights`` in turn, by code point with NULL last.  No
    target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  With the sources ordered by the level (words per unit of
    weight) at which they are full, the common level is the highest of the
    levels that result when all sources before one are full.

    Takes columns source and size, returns source, source_size and target.
    Its windows see one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(most))))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (weighted
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - filled) / open_weight)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words sum to ``budget``.

    ``sizes`` are distinct and positive.  The sum is the budget, or the nearest
    sum below it that the second step can reach.
    """
    sizes, counts = sizes.astype(np.int64), counts.astype(np.int64)
    everything = int(sizes @ counts)
    if budget >= everything or not len(sizes):
        return counts
    # Deal out all but one largest document's worth in proportion, shortest
    # first, carrying what rounding leaves over to the next length.
    taken = np.zeros_like(counts)
    share = max(0, budget - int(sizes.max())) / everything
    due = 0.0
    for i in np.argsort(sizes):
        due += share * sizes[i] * counts[i]
        taken[i] = min(counts[i], int(due // sizes[i]))
        due -= taken[i] * sizes[i]
    rest = budget - int(sizes @ taken)
    # Bounded knapsack: parts of 1, 2, 4, ... free documents of a length; for
    # each sum, remember the part that first reached it.
    parts: list[tuple[int, int]] = []
    first = np.full(rest + 1, -1, np.int64)
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    for i in np.argsort(sizes):
        free, step = int(min(counts[i] - taken[i], rest // sizes[i])), 1
        while free > 0 and not reached[rest]:
            n = min(step, free)
            words = n * int(sizes[i])
            new = np.flatnonzero(reached[:rest + 1 - words] & ~reached[words:]) + words
            first[new], reached[new] = len(parts), True
            parts.append((i, n))
            free, step = free - n, step * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = parts[first[at]]
        taken[i] += n
        at -= n * int(sizes[i])
    return taken


def _fit_source(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole passes over a source, and the extra copies of each size."""
    cells = cells.sort_values("size", ignore_index=True)
    total = int((cells["size"] * cells["n"]).sum())
    passes = int(cells["target"].iloc[0] // total) if total else 0
    budget = round(cells["target"].iloc[0]) - passes * total
    cells["passes"] = passes
    cells["extra"] = fit_budget(cells["size"].to_numpy(), cells["n"].to_numpy(), budget)
    return cells[["place", "size", "n", "passes", "extra"]]


def mix_to_targets(sized: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Choose how often each document enters the mix.

    ``sized`` has doc_id, source and size (its words); ``targets`` has one row
    per source with source_size and target.  Returns doc_id, size, source_size,
    target and taken (copies times size), one row per input row.  A document
    enters at most once more than its source's whole passes; which ones do depends on
    doc_id, or on column ``drawn_by`` if there is one.  Empty documents
    take nothing; repeated rows are documents of their own.
    """
    numbered = targets.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sized = sized.alias("s").join(F.broadcast(numbered).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "size", "source_size", "target", "place",
        F.xxhash64(F.lit(seed), "drawn_by" if "drawn_by" in sized.columns else "doc_id").alias("draw"))
    cells = (sized.filter("size > 0").groupBy("place", "size")
             .agg(F.count("*").alias("n"), F.first("target").alias("target")))
    picks = cells.groupBy("place").applyInPandas(_fit_source, "place int, size long, n long, passes int, extra long")
    picks = stored(picks, "mix-picks")
    dealt = (sized.join(picks, ["place", "size"], "left")
             .fillna(0, ["n", "passes", "extra"])
             .withColumn("shard", F.when(F.col("extra").between(F.lit(1), F.col("n") - 1),
                                         F.pmod("draw", F.ceil(F.col("n") / SHARD_ROWS)))))
    # Shards are taken whole in order until the number due is reached; only the
    # shard in which that happens needs its documents ranked.
    shards = dealt.filter("shard is not null").groupBy("place", "size", "shard").agg(F.count("*").alias("held"))
    before = Window.partitionBy("place", "size").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held")
    rank = F.row_number().over(Window.partitionBy("place", "size", "shard").orderBy("draw", "doc_id"))
    partly = (dealt.filter("shard is not null").join(shards, ["place", "size", "shard"])
              .withColumn("more", (rank + F.col("before") <= F.col("extra")).cast("int")))
    wholly = dealt.filter("shard is null").withColumn("more", (F.col("extra") > 0).cast("int"))
    columns = ["doc_id", "size", "source_size", "target",
               ((F.col("passes") + F.col("more")) * F.col("size")).cast("long").alias("taken")]
    return partly.select(*columns).unionByName(wholly.select(*columns))


def document_sizes(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, source, the columns in ``more``, and size: the number of words of the text (NULL: 0)."""
    return docs.select("doc_id", "source", *more,
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed(sized: DataFrame) -> DataFrame:
    """Mix with the standard weights: sources weigh 3, 1, 2 in turn and share 150% of
    all words, none above twice its own size."""
    sized = stored(sized, "mix-sizes")
    targets = stored(cycled_targets(sized, [3, 1, 2], share=1.5, most=2.0), "mix-targets")
    return mix_to_targets(sized, targets)


def mixed_copies(docs: DataFrame) -> DataFrame:
    """The documents, each as often as the mix takes it, with columns as they were.

    NULL and empty texts are never taken.  The choice depends on ids and texts, not on
    the order of the rows, so a rerun over other partitions takes the same documents.
    """
    rows = numbered(docs)
    drawn_by = F.xxhash64(*[f"row.{c}" for c in ("doc_id", "text") if c in docs.columns]).alias("drawn_by")
    sized = document_sizes(rows.select(F.col("row_id").alias("doc_id"), "row.source", "row.text", drawn_by), "drawn_by")
    taken = mixed(sized).filter("taken > 0").select(F.col("doc_id").alias("row_id"), (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return (rows.join(taken, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the standard mix."""
    return mixed(document_sizes(read_table(spark, folder, "documents")))
