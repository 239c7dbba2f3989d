"""Near copies of embedding vectors by counting collisions of projections.

Vectors that point nearly the same way lie close together on every line they are
projected to.  Each cell's vectors are sorted along many random lines; every vector
collects the others inside a window around itself, and pairs that collide on
enough lines are verified by their cosine.  The count is set so that a pair at the
threshold passes with a chance of at least 99.9%.

Cells keep the sorted lists short: a table cuts the space into cells by a few
projections of its own, and several independent tables bring a pair at the
threshold together with a chance above 99% (closer pairs, higher).  A pair is
counted in the first table in which it meets, so pairs never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.byte_text import mix
from quaylake.llm.components import components
from quaylake.llm.tables import read_table, stored

TABLES, CUTS, CELL_WIDTH = 28, 14, 2.0
LINES = 64
WINDOW = 2.0  # half a window, in deviations of a threshold pair's distance on a line
PIECE = 1_500  # vectors that a task compares at once: many small cells, or a piece of a large one


def directions(dimensions: int, n: int, seed: int) -> np.ndarray:
    """``n`` random directions, the same for every task."""
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, n))


def least_collisions(lines: int, window: float, recall: float = 0.999) -> int:
    """The highest count that a pair at the threshold reaches with chance ``recall``."""
    p, chance = erf(window / sqrt(2)), 0.0
    for count in range(lines, -1, -1):
        chance += comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        if chance >= recall:
            return count
    return 0


def unit_vectors(column: pa.Array | list) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in column])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each vector in every table."""
    for batch in batches:
        vectors, ids = batch.column("vector").to_numpy(zero_copy_only=False), batch.column("id").to_numpy()
        lengths = np.array([len(v) for v in vectors], np.int64)
        for dimensions in np.unique(lengths):
            rows = np.flatnonzero(lengths == dimensions)
            shift = np.random.default_rng(3).uniform(0, CELL_WIDTH, TABLES * CUTS)
            steps = np.floor((unit_vectors(vectors[rows]) @ directions(dimensions, TABLES * CUTS, 1) + shift) / CELL_WIDTH)
            steps = steps.astype(np.int64).view(np.uint64).reshape(len(rows), TABLES, CUTS)
            cell = np.tile(np.arange(TABLES, dtype=np.uint64) + np.uint64(dimensions << 8), (len(rows), 1))
            for cut in range(CUTS):
                cell = mix(cell + steps[:, :, cut])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(list(cell.view(np.int64)), pa.list_(pa.int64()))], ["id", "cells"])


def colliding_pairs(points: np.ndarray, window: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``window`` of each other on at least ``least`` of the lines (columns)."""
    n, found = len(points), []
    order = np.argsort(points, axis=0)
    for first in range(0, n, 256):
        queries = np.arange(first, min(n, first + 256))
        counts = np.zeros(len(queries) * n, np.int32)
        for line in range(points.shape[1]):
            ranked = points[order[:, line], line]
            low = np.searchsorted(ranked, points[queries, line] - window)
            lengths = np.searchsorted(ranked, points[queries, line] + window, "right") - low
            at = np.arange(lengths.sum()) + np.repeat(low - np.cumsum(lengths) + lengths, lengths)
            counts[np.repeat(np.arange(len(queries)) * n, lengths) + order[at, line]] += 1
        hits = np.flatnonzero(counts >= least)
        found.append((queries[hits // n], hits % n))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a[a < b], b[a < b]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over the pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(cosine: float):
    window = WINDOW * sqrt(2 - 2 * cosine)
    least = least_collisions(LINES, WINDOW)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, table = group["id"].to_numpy(), group["table"].to_numpy()
        lengths = group["vector"].map(len).to_numpy()
        found = [(np.zeros(0, np.int64),) * 2]  # a task may hold no link
        for dimensions in np.unique(lengths):
            rows = np.flatnonzero(lengths == dimensions)
            vectors = unit_vectors(group["vector"].iloc[rows])
            # Cells lie far apart on every line, so no window reaches another one.
            number = np.unique(group["cell"].to_numpy()[rows], return_inverse=True)[1]
            points = vectors @ directions(dimensions, LINES, 2) + 1000.0 * number[:, None]
            a, b = colliding_pairs(points, window, least)
            for i in range(0, len(a), 100_000):
                x, y = a[i:i + 100_000], b[i:i + 100_000]
                linked = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine
                found.append((rows[x[linked]], rows[y[linked]]))
        a, b = (np.concatenate(x) for x in zip(*found))
        reach = smallest_reachable(len(ids), a, b)
        # Count a pair only in the first table where it shares a cell, and of a
        # cell in pieces only where two different pieces meet, or one by itself.
        cells, own = np.stack(group["cells"]), group["piece"].to_numpy()
        new = ~((cells[a] == cells[b]) & (np.arange(TABLES) < table[a, None])).any(axis=1)
        new &= (own[a] != own[b]) | group["alone"].to_numpy()[a]
        copies = group["copies"].to_numpy()
        links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
        some = (links > 0) | (reach != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "reach": ids[reach[some]]})
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors of at least ``cosine``: id, n_links and component_id.

    ``vectors`` has id (long) and vector (an array of numbers).  NULL and zero
    vectors and those with NULL or non-finite components have no links; nor have
    vectors of different lengths.  Equal vectors are compared once.  Repeated rows
    are vectors of their own under one id; rows without an id have no component.
    """
    usable = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    vectors = vectors.select("id", "vector", F.coalesce(usable, F.lit(False)).alias("usable"))
    # Negative and positive zero are equal numbers with different bits.
    classed = vectors.filter("usable and id is not null").withColumn("vector", F.transform("vector", lambda x: x + 0))
    classes = stored(classed.groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    heads = classes.select(F.col("class").alias("id"), "vector", "copies")
    cells = stored(heads.select("id", "vector").mapInArrow(_cells, "id long, cells array<long>"), "vector-cells")
    placed = cells.select("id", F.posexplode("cells").alias("table", "cell"))
    shared = placed.groupBy("table", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    placed = placed.join(shared, ["table", "cell"]).withColumn("piece", F.pmod(F.xxhash64("id", "table"), pieces).cast("int"))
    placed = stored(placed.withColumn("pieces", pieces), "vector-places")
    tasks = max(1, placed.count() // PIECE)
    pair = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    task = F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("table", "cell"), F.lit(tasks))).otherwise(
        F.xxhash64("table", "cell", F.least("piece", "other"), F.greatest("piece", "other")))
    found = (placed.withColumn("other", pair).withColumn("alone", F.col("piece") == F.col("other")).withColumn("task", task)
             .join(cells, "id").join(heads, "id")
             .groupBy("task").applyInPandas(_compare(cosine), "id long, links long, reach long"))
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (classes.select(F.col("class").alias("id"), "vector", "copies").join(counts, "id", "left").join(groups, "id", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = classed.join(by_class, "vector").select("id", "n_links", "component_id")
    alone = vectors.filter("not usable or id is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)


def near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all embeddings of cosine 0.95 or more; one of each group is kept."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return similar_vectors(vectors).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                           F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
