"""Connected groups: components of a graph in Spark, and links found without all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach: id, component.

    ``edges`` has columns a and b, in any direction; loops and repeats are fine.
    Rounds of large and small stars: every node sends its larger neighbours,
    then its smaller ones, to the smallest it knows, until all groups are
    stars.  Each round is stored, so a lost executor costs one round at most.
    """
    down = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = stored(down, "edges"), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = mark
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = stored(small, "edges")


def spanning_links(n: int, similarity: Callable[[int, np.ndarray], np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that connect all of ``n`` items which pairs of ``least`` similarity connect.

    ``similarity(i, others)`` must be one minus a metric distance.  An item is
    compared with all others left.  Those linked to it are connected by that,
    and by the triangle inequality only items nearly as close can be linked to
    one of them; once these are compared, the whole cluster is done.  Tight
    groups thus take a few comparisons per member, not all pairs.
    Items that are connected already get no further link, so there are fewer
    links than items.
    """
    links: list[tuple[int, int]] = []
    group = np.arange(n)

    def connect(item: int, others: np.ndarray) -> None:
        new, first = np.unique(group[others], return_index=True)
        apart = new != group[item]
        if apart.any():
            links.extend((int(item), int(o)) for o in others[first[apart]])
            group[np.isin(group, new[apart])] = group[item]

    left = np.arange(n)
    while len(left) > 1:
        leader, others = left[0], left[1:]
        found = similarity(leader, others)
        linked = found >= least
        members = others[linked]
        connect(leader, members)
        if len(members):
            near = others[~linked & (found >= found[linked].min() - (1 - least) - 1e-9)]
            near = near[group[near] != group[leader]]
            if len(near) <= len(members):
                for item in near:
                    connect(item, members[similarity(item, members) >= least])
            else:
                for item in members:
                    connect(item, near[similarity(item, near) >= least])
                    near = near[group[near] != group[leader]]
        left = others[~linked]
    return links
