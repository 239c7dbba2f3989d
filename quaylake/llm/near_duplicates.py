"""Near copies of documents: a chosen-path similarity join on word shingles.

A text is the set of its distinct shingles of ``k`` words.  Equal sets form a
class at once.  Each class has a MinHash signature; several independent trees
split all classes by the value at chosen positions of it, and nodes that are
still large split again by further positions.  A large node splits by 1/0.8
positions on average, so that a pair of similarity 0.8 meets again in one child on
average, and the number of rows hardly grows with the levels.  The members of small nodes, and
of nodes too alike to split, are compared by signature; what may be linked ends
up in one candidate group.  Only there the full sets meet, each shipped once, and
decide which links hold.

Links between members of a group are implied, never listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.byte_text import byte_slices, lower_ascii, mix, words
from quaylake.llm.components import components, spanning_links
from quaylake.llm.tables import numbered, read_table, stored

POSITIONS = 64  # values of a signature
TREES = 12  # a pair of similarity 0.8 shares no root node with a chance of 0.2 ** 12
EXTRA = 4  # every so many large nodes split by two positions, the others by one
LEAF = 300  # members of a node that needs no split
LEVELS = 4
TASK_ROWS = 20_000  # signatures that a task compares: many small nodes, or a piece of a large one
TASK_BYTES = 24 << 20  # full sets that a task compares: many small groups, or a piece of a large one
# Agreement of two signatures, three deviations below the similarity sought.
SLACK = 0.16


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case.

    A text of fewer than ``k`` words is one shingle; without words it has none.
    """
    for first, end, data, bounds in byte_slices(texts):
        hashes, at = words(lower_ascii(data), bounds)
        rolled = np.zeros(max(len(hashes) - k + 1, 0), np.uint64)
        for i in range(k):
            rolled = mix(rolled + hashes[i:i + len(rolled)])
        for a, b in zip(at, at[1:]):
            if b - a >= k:
                yield np.unique(rolled[a:b - k + 1])
            else:
                yield np.array([mix(np.cumsum(hashes[a:b]) + np.uint64(b - a))[-1]] if b > a else [], np.uint64)


def _signatures(k: int):
    multipliers = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), k))
            rows = []
            for s in sets:
                least = [(s[i:i + 8192, None] * multipliers >> np.uint64(32)).min(axis=0) for i in range(0, len(s), 8192)]
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                             np.minimum.reduce(least).astype(np.uint32).tobytes() if least else b""))
            n, low, high, signature = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(signature, pa.binary())], ["id", "n_shingles", "low", "high", "signature"])
    return run


def _branch(positions_of_root: bool):
    """Children of each row's node: node hashes from values at chosen positions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, POSITIONS).astype(np.uint64)
            if positions_of_root:
                node = np.zeros(len(signature), np.uint64)
                chosen = np.tile(np.arange(TREES), (len(signature), 1))
            else:
                node = batch.column("node").to_numpy().view(np.uint64)
                chosen = np.stack([mix(node + np.uint64(i + 1)) % np.uint64(POSITIONS) for i in range(2)], 1).astype(np.int64)
            value = np.take_along_axis(signature, chosen, 1)
            child = mix(mix(node[:, None] + chosen.astype(np.uint64)) ^ value)
            # Members of the node that splits, to tell whether splitting helps.
            parent = np.zeros(len(node), np.int64) if positions_of_root else batch.column("n").to_numpy()
            used = np.ones(child.shape, bool)
            if not positions_of_root:
                used[:, 1] = mix(node) % np.uint64(EXTRA) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(child[used].view(np.int64)),
                 *(pa.array(np.repeat(x, used.sum(axis=1))) for x in (batch.column("id").to_numpy(), parent))], ["node", "id", "parent"])
    return run


def _alike(least: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node", "id"], ignore_index=True)
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, POSITIONS)
        ids, links = rows["id"].to_numpy(), []
        for first, end in _runs(rows["node"].to_numpy()):
            node = signatures[first:end]
            found = spanning_links(len(node), lambda i, others: (node[others] == node[i]).mean(axis=1), least)
            links.extend((ids[first + a], ids[first + b]) for a, b in found)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64").drop_duplicates()
    return run


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return zip(starts.tolist(), [*starts[1:].tolist(), len(keys)])


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links a, b that connect all pairs whose signatures agree well enough.

    ``classes`` has id and signature.  A node that no position splits may have any
    size: it is cut into pieces, and each task compares two of them.
    """
    leaves = None
    nodes = classes.select("id", "signature").mapInArrow(_branch(True), "node long, id long, parent long")
    for level in range(LEVELS):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        sized = stored(nodes.join(sizes, "node"), "nodes")
        last = level == LEVELS - 1
        # A child with most of its parent's members is a group of near copies:
        # comparing them is cheap, splitting them further is not.
        splits = (F.col("n") > LEAF) & ((F.col("parent") == 0) | (2 * F.col("n") <= F.col("parent"))) & F.lit(not last)
        small = sized.filter(~splits)
        leaves = small if leaves is None else leaves.unionByName(small)
        large = sized.filter(splits)
        if last or large.isEmpty():
            break
        nodes = large.join(classes, "id").select("id", "node", "n", "signature").mapInArrow(
            _branch(False), "node long, id long, parent long")
    tasks = max(1, leaves.count() // TASK_ROWS)
    pieces = F.ceil(F.col("n") / TASK_ROWS)
    own = F.pmod(F.xxhash64("node", "id"), pieces)
    task = F.when(F.col("n") <= TASK_ROWS, F.pmod(F.xxhash64("node"), F.lit(tasks))).otherwise(
        F.xxhash64("node", F.least(own, "other"), F.greatest(own, "other")))
    return (leaves.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).withColumn("task", task)
            .join(classes.select("id", "signature"), "id")
            .groupBy("task").applyInPandas(_alike(similarity - SLACK), "a long, b long").distinct())


def _full_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), k)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "component", "pieces")), pa.array(sets, pa.binary())],
                ["id", "component", "pieces", "shingles"])
    return run


def _jaccard(sets: list[np.ndarray]):
    """Similarity of set i to others, as a function."""
    sizes = np.array([len(s) for s in sets])

    def similarity(i: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return np.zeros(0)
        elements = np.concatenate([sets[o] for o in others])
        held = sets[i][np.minimum(np.searchsorted(sets[i], elements), sizes[i] - 1)] == elements
        shared = np.add.reduceat(held.astype(np.int64), np.r_[0, np.cumsum(sizes[others])[:-1]])
        return shared / (sizes[i] + sizes[others] - shared)
    return similarity


def _linked(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["component", "id"], ignore_index=True)
        ids, links = rows["id"].to_numpy(), []
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        for first, end in _runs(rows["component"].to_numpy()):
            links.extend((ids[first + a], ids[first + b]) for a, b in spanning_links(end - first, _jaccard(sets[first:end]), percent / 100))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def near_copies(texts: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets share at least ``percent`` of their union.

    ``texts`` has id (long) and text.  Returns one row per input row: id,
    n_shingles and component_id, the smallest id that links reach.  Rows with one
    id count as one document.  NULL and blank texts are linked with nothing;
    without an id a text is not compared and has no component.
    """
    texts = texts.select("id", "text")
    signed = stored(texts.mapInArrow(_signatures(k), "id long, n_shingles long, low long, high long, signature binary"), "signatures")
    full = signed.filter("n_shingles > 0 and id is not null")
    classes = full.groupBy("low", "high", "n_shingles").agg(F.min("id").alias("class"))
    classed = stored(full.join(classes, ["low", "high", "n_shingles"]).select("id", "class", "low", "high", "n_shingles"), "classes")
    heads = classed.filter("id = class").select("id", "low", "high").distinct()
    heads = stored(full.join(heads, ["id", "low", "high"]).dropDuplicates(["id"]).select("id", "n_shingles", "signature"), "class-heads")
    groups = components(candidate_links(heads, percent / 100))
    # A group whose sets exceed one piece is compared piece by piece with itself.
    weights = heads.join(groups, "id").groupBy("component").agg(F.ceil(F.sum("n_shingles") * 8 / TASK_BYTES).cast("int").alias("pieces"))
    members = stored(groups.join(weights, "component"), "candidates")
    sets = (texts.join(members, "id").select("id", "component", "pieces", "text")
            .mapInArrow(_full_sets(k), "id long, component long, pieces int, shingles binary"))
    tasks = max(1, (members.join(heads, "id").agg(F.sum("n_shingles")).first()[0] or 0) * 8 // TASK_BYTES)
    own = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    task = F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")))
    links = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumn("task", task)
             .groupBy("task").applyInPandas(_linked(percent), "a long, b long"))
    # Different texts under one id are one document.
    same = classed.groupBy("id").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a <> b").select("id", "a")
    same = classed.join(same, "id").select("a", F.col("class").alias("b"))
    linked = components(links.unionByName(same)).select(F.col("id").alias("class"), "component")
    found = classed.select("id", "class").distinct().join(linked, "class", "left").groupBy("id").agg(
        F.min(F.coalesce("component", "class")).alias("component_id"))
    return signed.select("id", "n_shingles").join(found, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80%), columns as they were."""
    rows = numbered(docs)
    found = near_copies(rows.select(F.col("row_id").alias("id"), F.col("row.text").alias("text")))
    kept = found.filter("id = component_id").select(F.col("id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles; one of each is kept."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_copies(docs, k=2).select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
