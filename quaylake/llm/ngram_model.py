"""Scores of texts under an interpolated modified Kneser-Ney model of word pairs.

Tasks count the word pairs of their texts and deal them out by the pair's hash, so
no frequent word gathers in one place.  The merged counts are written to the shared
folder as sorted arrays of hashes, one file per bucket; scoring tasks map these
files into memory and look up only what their texts hold.  The model keeps every
pair and grows with the corpus.

Words are 48-bit hashes; two words in some millions may share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.byte_text import byte_slices, lower_ascii, mix, words
from quaylake.llm.hash_tables import MappedTable, bucket_of, pack, summed, unpack, write_table
from quaylake.llm.tables import read_table
from quaylake.session import new_run_dir

START, END = np.uint64(1), np.uint64(2)
BUCKET_BYTES = 12 << 20  # text whose pairs fill one bucket, about
MOST_PAIRS = 1_000_000  # pairs that a task holds before it passes them on
# Fields of the model's tables: hashes first, then numbers per hash.
PAIRS = {"key": "u8", "count": "u4"}
CONTEXTS = {"key": "u8", "total": "u8", "ones": "u4", "twos": "u4", "more": "u4"}
WORDS = {"key": "u8", "count": "u8", "contexts": "u4"}
TABLES = {"pairs": PAIRS, "contexts": CONTEXTS, "words": WORDS}
PARTS = "table string, bucket int, data binary, path string"


def token_pairs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and token at every token of a slice, and each row's bounds among them.

    Each text ends in an end token; the first token's context is the start.
    """
    hashes, at = words(lower_ascii(data), bounds)
    tokens = np.insert(hashes >> np.uint64(16), at[1:], END)
    at = at + np.arange(len(at))
    contexts = np.r_[START, tokens[:-1]]
    contexts[at[:-1]] = START
    return contexts, tokens, at


def pair_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(contexts) + tokens)


def _dealt(table: str, rows: np.ndarray, target: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(target, kind="stable")
    rows, target = rows[:, order], target[order]
    starts = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else []
    for a, b in zip(starts, [*starts[1:], len(target)]):
        yield table, int(target[a]), pack(list(rows[:, a:b])), None


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on() -> pa.RecordBatch:
            rows = summed(np.concatenate(held, axis=1), 2)
            parts = list(_dealt("pairs", rows, bucket_of(pair_keys(rows[0], rows[1]), buckets)))
            return pa.RecordBatch.from_pandas(pd.DataFrame(parts, columns=["table", "bucket", "data", "path"]).astype({"bucket": "int32"}),
                                              schema=pa.schema([("table", pa.string()), ("bucket", pa.int32()), ("data", pa.binary()), ("path", pa.string())]))

        for batch in batches:
            for _, _, data, bounds in byte_slices(batch.column("text")):
                contexts, tokens, _ = token_pairs(data, bounds)
                held.append(summed(np.stack([contexts, tokens, np.ones_like(tokens)]), 2))
                size += held[-1].shape[1]
                if size > MOST_PAIRS:
                    yield passed_on()
                    held, size = [], 0
        if held:
            yield passed_on()
    return run


def _merge_pairs(folder: str, buckets: int):
    """Write a bucket's pairs; pass on what they say of their contexts and words."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        context, token, count = summed(np.concatenate([unpack(d, 3) for d in group["data"]], axis=1), 2)
        keys = pair_keys(context, token)
        order = np.argsort(keys)
        rows = [("pairs", -1, None, write_table(folder, PAIRS, [keys[order], count[order]]))]
        times = [(count == 1), (count == 2), (count > 2)]
        contexts = summed(np.stack([context, count, *(t.astype(np.uint64) for t in times)]), 1)
        tokens = summed(np.stack([token, count, np.ones_like(count)]), 1)
        for table, found in (("contexts", contexts), ("words", tokens)):
            rows.extend(_dealt(table, found, bucket_of(found[0] << np.uint64(16), buckets)))
        rows.append(("pair_counts", -1, pack([np.bincount(np.minimum(count, 5).astype(np.int64), minlength=6)[1:5].astype(np.uint64)]), None))
        return pd.DataFrame(rows, columns=["table", "bucket", "data", "path"])
    return run


def _merge_hashes(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        if group["bucket"].iloc[0] < 0:
            return group[["table", "bucket", "data", "path"]]
        table = group["table"].iloc[0]
        fields = TABLES[table]
        columns = summed(np.concatenate([unpack(d, len(fields)) for d in group["data"]], axis=1), 1)
        totals = None
        if table == "words":
            counts = np.bincount(np.minimum(columns[2], 5).astype(np.int64), minlength=6)[1:5]
            totals = pack([np.array([columns[1].sum(), len(columns[0]), columns[2].sum(), *counts, (columns[2] > 2).sum()], np.uint64)])
        return pd.DataFrame([(table, group["bucket"].iloc[0], totals, write_table(folder, fields, list(columns)))],
                            columns=["table", "bucket", "data", "path"])
    return run


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (max(float(x), 1.0) for x in n)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def train(texts: DataFrame) -> dict:
    """Count the pairs of all texts (NULL: empty) and write the model.

    Returns where its files are and its totals; the session's driver sees one row
    for each file.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "ngram-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)
    merged = (texts.select("text").mapInArrow(_count(buckets), PARTS)
              .groupBy("bucket").applyInPandas(_merge_pairs(folder, buckets), PARTS))
    # Files already written pass by in groups of their own.
    alone = F.when(F.col("bucket") < 0, F.xxhash64("path", "data"))
    found = merged.groupBy("table", "bucket", alone).applyInPandas(
        _merge_hashes(folder), PARTS).collect()
    totals = sum((unpack(bytes(r["data"]), 1)[0] for r in found if r["table"] == "words"), np.zeros(8, np.uint64))
    counts = sum((unpack(bytes(r["data"]), 1)[0] for r in found if r["table"] == "pair_counts"), np.zeros(4, np.uint64))
    off = discounts(totals[3:7])
    freed = float(off[1] * totals[3] + off[2] * totals[4] + off[3] * totals[7]) / max(int(totals[2]), 1)
    return {"files": {table: [r["path"] for r in found if r["table"] == table and r["path"]] for table in TABLES},
            "tokens": int(totals[0]), "words": int(totals[1]), "pairs": int(totals[2]),
            "word_discounts": off, "freed": freed, "pair_discounts": discounts(counts)}


def _score(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {name: MappedTable(files, TABLES[name]) for name, files in model["files"].items()}
        size = model["words"] + 1  # one more for all unknown words
        for batch in batches:
            for first, end, data, bounds in byte_slices(batch.column("text")):
                context, token, at = token_pairs(data, bounds)
                count, contexts = (x.astype(float) for x in tables["words"].look_up(token))
                pair, = (x.astype(float) for x in tables["pairs"].look_up(pair_keys(context, token)))
                total, *times = (x.astype(float) for x in tables["contexts"].look_up(context))
                # Words by how many different contexts they follow; what the
                # discounts free goes to all words alike.
                off = model["word_discounts"]
                pairs = max(model["pairs"], 1)
                taken = off[np.minimum(contexts, 3).astype(int)]
                freed = model["freed"] if model["pairs"] else 1.0
                chance = np.maximum(contexts - taken, 0) / pairs + freed / size
                # Pairs; what their discounts free goes to the words.
                off = model["pair_discounts"]
                known = np.maximum(total, 1)
                freed = np.where(total > 0, (off[1] * times[0] + off[2] * times[1] + off[3] * times[2]) / known, 1.0)
                chance = np.maximum(pair - off[np.minimum(pair, 3).astype(int)], 0) / known + freed * chance
                base = np.log10((count + 1) / (model["tokens"] + size))
                sums = [np.add.reduceat(x, at[:-1]) for x in (count > 0, np.log10(chance), base)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(np.diff(at)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "n_tokens", "n_known", "score", "base_score"])
    return run


def score(docs: DataFrame, model: dict) -> DataFrame:
    """log10 probability of each whole text (NULL: empty): doc_id, n_tokens, n_known,
    score, and base_score, the same under single word counts plus one.

    Perplexity is 10 ** (-score / n_tokens).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), f"doc_id {kind}, n_tokens long, n_known long, score double, base_score double")


def scores_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of those that are not held out (one in seven, by hash)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
