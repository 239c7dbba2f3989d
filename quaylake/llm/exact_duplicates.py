"""Exact copies of texts, found with counting quotient filters.

Every task packs the fingerprints of its texts into counting quotient filters:
the upper bits of a fingerprint (its quotient) pick a run, the lower ones (its
remainder) are stored in the run in order, with a count.  Filters over the same
range of fingerprints merge without loss, as a merge of sorted runs that adds the
counts.  A fingerprint that occurs once in the merged filters belongs to a text
without copies, so only the other texts are compared, by all their bytes.

Texts are never gathered by group: equal ones are counted inside the tasks before
they are shuffled, so a text that a third of all rows hold costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import numbered, read_table, stored

RANGE_TEXTS = 1 << 20  # texts whose fingerprints one merged filter holds, about
HELD = 1 << 22  # fingerprints that a task packs at a time
FILTER = "part long, n long, runs binary, remainders binary, counts binary"


def packed(prints: np.ndarray, counts: np.ndarray, free: int) -> tuple[int, bytes, bytes, bytes]:
    """The quotient filter of sorted distinct fingerprints that differ in their lower ``free`` bits.

    There are about as many quotients as fingerprints, so that runs are short.
    """
    low = free - max(1, len(prints).bit_length() - 1)
    own = prints & np.uint64((1 << free) - 1)
    runs = np.bincount((own >> np.uint64(low)).astype(np.int64), minlength=1 << (free - low))
    remainders = (own & np.uint64((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return len(prints), runs.astype("<u4").tobytes(), remainders[:, :-(-low // 8)].tobytes(), counts.astype("<i8").tobytes()


def unpacked(part: int, free: int, n: int, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    runs = np.frombuffer(runs, "<u4")
    low = free - (len(runs).bit_length() - 1)
    own = np.zeros((n, 8), np.uint8)
    own[:, :-(-low // 8)] = np.frombuffer(remainders, np.uint8).reshape(n, -1)
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    return own.view("<u8")[:, 0] | quotients << np.uint64(low) | np.uint64(part << free), np.frombuffer(counts, "<i8")


def _filters(free: int):
    """Filters of a task's fingerprints, one for each range that has any."""
    def of(prints: np.ndarray) -> pa.RecordBatch:
        prints, counts = np.unique(prints, return_counts=True)
        parts = prints >> np.uint64(free)
        starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        rows = [(int(parts[a]), *packed(prints[a:b], counts[a:b], free)) for a, b in zip(starts, [*starts[1:], len(prints)])]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["part", "n", "runs", "remainders", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column("print").to_numpy().view(np.uint64))
            if sum(map(len, held)) >= HELD:
                yield of(np.concatenate(held))
                held = []
        if sum(map(len, held)):
            yield of(np.concatenate(held))
    return run


def _repeated(free: int):
    """Merge the filters of one range; the fingerprints that occur more than once."""
    def run(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(*row) for row in zip(filters["part"], [free] * len(filters), filters["n"], filters["runs"],
                                               filters["remainders"], filters["counts"])]
        prints, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(prints, kind="stable")  # merges runs that are sorted already
        prints, counts = prints[order], counts[order]
        starts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
        return pd.DataFrame({"print": prints[starts[np.add.reduceat(counts, starts) > 1]].view(np.int64)})
    return run


def equal_texts(texts: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group texts that are identical once A-Z are in lower case.

    ``texts`` has id (long) and text.  Returns one row per input row: id, keep_id
    (the largest id of its group), group_size (rows of the group), kept and
    text_sha256, the digest of the lower-case text.  NULL counts as an empty text,
    and all empty texts are equal.  Repeated rows count one by one, and all rows
    with the largest id are kept.  A row without an id is never kept.
    """
    upper = "".join(map(chr, range(65, 91)))
    normal = texts.select("id", F.translate(F.coalesce("text", F.lit("")), upper, upper.lower()).alias("text"))
    printed = normal.withColumn("print", fingerprint(F.col("text")))
    # Ranges are told apart by the upper bits of a fingerprint; the others are free.
    free = 63 - (texts.count() // RANGE_TEXTS).bit_length()
    repeated = stored(printed.select("print").mapInArrow(_filters(free), FILTER).groupBy("part")
                      .applyInPandas(_repeated(free), "print long"), "repeated-prints")
    groups = (printed.join(repeated, "print", "left_semi").groupBy("text")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (normal.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
            .select("id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with columns as they were."""
    rows = numbered(docs)
    kept = equal_texts(rows.select(F.col("row_id").alias("id"), "row.text")).filter("kept").select(F.col("id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equal texts stays and how many there are."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return equal_texts(docs).withColumnRenamed("id", "doc_id")
