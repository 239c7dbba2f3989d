"""Removing passages that an earlier document holds already, by suffix sorting.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document
with a smaller id.  Sorting every suffix of a corpus would move it many times over,
so the work is dealt out first: each string contains an anchor, the stretch with the
lowest hash in it, and equal strings have equal anchors.

1. Anchors are counted; those of a single document are set aside.
2. The passages around the others go to tasks by anchor, each distinct passage once
   with the smallest id that holds it.  A task sorts all suffixes of its passages by
   a difference cover: it sorts and names the triples at two of three positions,
   recurses on the names, sorts the remaining suffixes by a byte and the rank after
   it, and merges both.  Equal strings are now neighbours and share their smallest id.
   An anchor in very many places, as in a common footer, may have a new passage in
   each document; its strings go to tasks one by one, by their own hash, instead.
3. Every document looks up its passages and drops what a smaller id holds.

Steps exchange sums per distinct anchor or passage, never the places of a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.byte_text import byte_slices, mix
from quaylake.llm.hash_tables import MappedTable, bucket_of, pack, unpack, write_table
from quaylake.llm.tables import read_table
from quaylake.session import new_run_dir

LENGTH = 50  # bytes of a string that must not repeat
ANCHOR = 20  # bytes of an anchor; every string holds LENGTH - ANCHOR + 1 of them
BUCKET_BYTES = 12 << 20  # text behind one bucket, about
HELD = 400_000  # anchors or passage bytes (by 16) that a task holds before it passes them on
SLICE = 1 << 18  # bytes of text handled at once, unless one text has more
SORTED = 1 << 18  # bytes of passages sorted at once
MOST_PLACES = SORTED // (2 * LENGTH - ANCHOR)  # of an anchor whose passages are sorted; they fit SORTED
BASE = 0x9E3779B97F4A7C15
SIGN = np.uint64(1 << 63)  # makes the order of signed ids that of unsigned numbers
ANCHORS = {"key": "u8", "kind": "u1"}
WHOLE, SINGLE = 1, 2  # kinds of anchors: passages stay whole, or go string by string
PASSAGES = {"key": "u8", "length": "u4", "least": "u8"}
PARTS = "bucket int, data binary, texts binary, path string"


def stretch_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes from each position on."""
    def joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        return left[:len(right)] * np.uint64(pow(BASE, width, 1 << 64)) + right

    one = data.astype(np.uint64) + np.uint64(1)
    two = joined(one, one[1:], 1)
    four = joined(two, two[2:], 2)
    eight = joined(four, four[4:], 4)
    return mix(joined(joined(eight, eight[8:], 8), four[16:], 4))


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: the anchor's hash, first and last start, and row."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = stretch_hashes(data)
    # The lowest hash, and of equal ones the leftmost: the position fills the lower bits.
    low = hashes >> np.uint64(31) << np.uint64(31) | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, 15):  # windows of 2, 4, 8, 16 and 31 stretches
        low = np.minimum(low[:-step], low[step:])
    anchor = (low & np.uint64((1 << 31) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= bounds[row + 1]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])] & inside
    last = np.r_[(anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[1:], True] & inside
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    # Anchors have low hashes; mixed anew, they spread over all buckets.
    return mix(hashes[anchor[first]]), first, last, row[first]


def passage_keys(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch of bytes, wherever it stands."""
    powers = np.full(len(data) + 1, np.uint64(BASE))
    powers[:1] = 1
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], dtype=np.uint64)]
    powers[1:] = pow(BASE, -1, 1 << 64)
    return mix((sums[end] - sums[first]) * np.cumprod(powers)[first] + (end - first).astype(np.uint64))


def gathered(data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data``, one after another; about a megabyte is copied at once."""
    ends = np.r_[0, np.cumsum(lengths)]
    out, a = np.empty(ends[-1], data.dtype), 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + (1 << 20), "right")) - 1)
        out[ends[a]:ends[b]] = data[np.arange(ends[b] - ends[a]) + np.repeat(first[a:b] - ends[a:b] + ends[a], lengths[a:b])]
        a = b
    return out


def names(columns: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Rank of each row among the distinct rows, from 1 on, and their number."""
    rank = columns[0]
    for column in columns[1:]:
        distinct, rank = np.unique(rank * (int(column.max(initial=0)) + 1) + column, return_inverse=True)
    return rank + 1, len(distinct)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (positive integers), in order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.r_[text, 0, 0, 0].astype(np.int64)
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.r_[one, two]
    rank, distinct = names([s[sample], s[sample + 1], s[sample + 2]])
    if distinct < len(sample):
        order = suffix_order(rank)
        rank = np.empty(len(sample), np.int64)
        rank[order] = np.arange(1, len(sample) + 1)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = rank
    many = len(sample) + 2
    sampled = sample[np.argsort(rank)]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * many + ranks[rest + 1], kind="stable")]

    # How many sampled suffixes precede each of the rest: against either class of
    # positions there is an offset at which both sides have a rank.
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(s[ones] * many + ranks[ones + 1], s[rest] * many + ranks[rest + 1])
    pair = names([s[:-1], s[1:]])[0]
    before = before + np.searchsorted(pair[twos] * many + ranks[twos + 2], pair[rest] * many + ranks[rest + 2])
    merged = np.empty(n, np.int64)
    free = np.ones(n, bool)
    merged[before + np.arange(len(rest))] = rest
    free[before + np.arange(len(rest))] = False
    merged[free] = sampled
    return merged


def least_ids(data: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string of the passages (in order of place): the smallest id of a passage that holds it."""
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    is_start = np.arange(len(data)) + LENGTH <= ends[owner]
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[is_start[order]]
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    differs = np.zeros(len(order), bool)
    differs[:1] = True
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = np.ascontiguousarray(words[order + offset]).view("<u8")[:, 0]
        differs[1:] |= word[1:] != word[:-1]
    groups = np.flatnonzero(differs)
    least = np.repeat(np.minimum.reduceat(ids[owner[order]], groups), np.diff(np.r_[groups, len(order)]))
    found = np.empty(len(data), np.uint64)
    found[order] = least
    return found[is_start]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "data", "texts", "path"]).astype({"bucket": "int32"})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(_frame(rows), preserve_index=False, schema=pa.schema(
        [("bucket", pa.int32()), ("data", pa.binary()), ("texts", pa.binary()), ("path", pa.string())]))


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the few runs of equal keys."""
    starts = _starts(keys).tolist()
    return list(zip(starts, [*starts[1:], len(keys)]))


def _extremes(rows: np.ndarray) -> np.ndarray:
    """Key, smallest and largest id of the rows with each key, sorted, and the sums of further numbers."""
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = _starts(rows[0])
    if not len(first):
        return rows
    return np.stack([rows[0, first], np.minimum.reduceat(rows[1], first), np.maximum.reduceat(rows[2], first),
                     *np.add.reduceat(rows[3:], first, axis=1)])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Slices of the texts that have an id, with the ids as ordered numbers."""
    for batch in batches:
        for first, end, data, bounds in byte_slices(batch.column("text"), SLICE):
            yield data, bounds, batch.column("id")[first:end].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ SIGN


def _count_anchors(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on() -> pa.RecordBatch:
            rows = _extremes(np.concatenate(held, axis=1))
            at = bucket_of(rows[0], buckets)
            return _batch([(at[x], pack(list(rows[:, x:y])), None, None) for x, y in _runs(at)])

        for data, bounds, ids in _texts(batches):
            anchor, _, _, row = passages(data, bounds)
            held.append(_extremes(np.stack([anchor, ids[row], ids[row], np.ones(len(row), np.uint64)])))
            size += held[-1].shape[1]
            if size > HELD:
                yield passed_on()
                held, size = [], 0
        if size:
            yield passed_on()
    return run


def _shared_anchors(folder: str, most_places: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        key, least, most, places = _extremes(np.concatenate([unpack(d, 4) for d in group["data"]], axis=1))
        kind = np.where(places > most_places, SINGLE, WHOLE)
        return _frame([(0, None, None, write_table(folder, ANCHORS, [key[least != most], kind[least != most]]))])
    return run


def _shared_passages(anchors: MappedTable, data: np.ndarray, bounds: np.ndarray):
    """The passages of a slice whose anchor more than one document has.

    Those of SINGLE anchors are cut into their strings, marked in the last array.
    """
    anchor, first, last, row = passages(data, bounds)
    kind = anchors.look_up(anchor)[0]
    shared = np.flatnonzero(kind)
    parts = np.where(kind[shared] == SINGLE, last[shared] - first[shared] + 1, 1)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    shared = np.repeat(shared, parts)
    single, first = kind[shared] == SINGLE, first[shared] + number
    last = np.where(single, first, last[shared])
    return anchor[shared], first, last, row[shared], passage_keys(data, first, last + LENGTH), single


def _deal_passages(files: list[str], buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, held, size = MappedTable(files, ANCHORS), [], 0

        def passed_on() -> pa.RecordBatch:
            rows, texts = _distinct([x for x, _, _ in held], [t for _, t, _ in held])
            at, ends = bucket_of(rows[0], buckets), np.r_[0, np.cumsum(rows[3].astype(np.int64))]
            whole = [(at[x], pack(list(rows[:, x:y])), texts[ends[x]:ends[y]].tobytes(), None) for x, y in _runs(at)]
            strings = _extremes(np.concatenate([s for _, _, s in held], axis=1))
            at = bucket_of(strings[0], buckets)
            return _batch(whole + [(at[x], pack(list(strings[:, x:y])), None, None) for x, y in _runs(at)])

        for data, bounds, ids in _texts(batches):
            anchor, first, last, row, key, single = _shared_passages(anchors, data, bounds)
            strings = _extremes(np.stack([key[single], ids[row[single]], ids[row[single]]]))
            anchor, first, last, row, key = (x[~single] for x in (anchor, first, last, row, key))
            lengths = last - first + LENGTH
            held.append((np.stack([anchor, key, ids[row], lengths.astype(np.uint64)]), gathered(data, first, lengths), strings))
            size += len(held[-1][1]) // 16 + strings.shape[1]
            if size > HELD:
                yield passed_on()
                held, size = [], 0
        if size:
            yield passed_on()
    return run


def _distinct(rows: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each passage once, by anchor: anchor, key, smallest id and length, and the bytes."""
    rows, texts = np.concatenate(rows, axis=1), np.concatenate(texts)
    starts = np.cumsum(rows[3].astype(np.int64)) - rows[3].astype(np.int64)
    order = np.lexsort((rows[2], rows[1], rows[0]))
    rows, starts = rows[:, order], starts[order]
    first = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)][:rows.shape[1]]
    rows, starts = rows[:, first], starts[first]
    return rows, gathered(texts, starts, rows[3].astype(np.int64))


def _sort_passages(buckets: int):
    """Smallest ids of a bucket's strings: for each passage, runs of strings with one smallest id.

    A string that came by itself is a run of one, and left out if a single document has it.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["texts"].notna()
        rows, texts = _distinct([np.zeros((4, 0), np.uint64), *(unpack(d, 4) for d in group["data"][whole])],
                                [np.zeros(0, np.uint8), *(np.frombuffer(t, np.uint8) for t in group["texts"][whole])])
        key, low, high = _extremes(np.concatenate([np.zeros((3, 0), np.uint64), *(unpack(d, 3) for d in group["data"][~whole])], axis=1))
        held = low != high
        lengths = rows[3].astype(np.int64)
        # Where an anchor has one passage, its strings stand nowhere else: they need no sorting.
        of_anchor = np.diff(np.r_[_starts(rows[0]), len(lengths)])
        alone = np.repeat(of_anchor == 1, of_anchor)
        found = [np.stack([mix(key[held]), np.ones(held.sum(), np.uint64), low[held]]),
                 np.stack([mix(rows[1, alone]), rows[3, alone] - np.uint64(LENGTH - 1), rows[2, alone]])]
        texts = gathered(texts, (np.cumsum(lengths) - lengths)[~alone], lengths[~alone])
        rows, lengths = rows[:, ~alone], lengths[~alone]
        ends, first = np.r_[0, np.cumsum(lengths)], 0
        anchors = np.r_[_starts(rows[0]), len(lengths)]
        while first < len(lengths):
            # As many whole anchors as fit, one at least.
            fitting = np.searchsorted(ends[anchors], ends[first] + SORTED, "right") - 1
            end = int(anchors[max(fitting, np.searchsorted(anchors, first, "right"))])
            least = least_ids(texts[ends[first]:ends[end]], lengths[first:end], rows[2, first:end])
            starts = lengths[first:end] - LENGTH + 1
            owner = np.repeat(np.arange(first, end), starts)
            new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])])
            # The runs of a passage are keyed by its hash and their number.
            number = np.arange(len(new)) - np.searchsorted(owner[new], owner[new])
            found.append(np.stack([mix(rows[1, owner[new]] + number.astype(np.uint64)), np.diff(np.r_[new, len(least)]).astype(np.uint64), least[new]]))
            first = end
        runs = np.concatenate(found, axis=1)
        runs = runs[:, np.argsort(runs[0])]
        at = bucket_of(runs[0], buckets)
        return _frame([(at[x], pack(list(runs[:, x:y])), None, None) for x, y in _runs(at)])
    return run


def _write_runs(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        runs = np.concatenate([unpack(d, 3) for d in group["data"]], axis=1)
        return _frame([(0, None, None, write_table(folder, PASSAGES, list(runs[:, np.argsort(runs[0])])))])
    return run


def _cut(anchor_files: list[str], passage_files: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, table = MappedTable(anchor_files, ANCHORS), MappedTable(passage_files, PASSAGES)
        for batch in batches:
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("id").fill_null(0).to_numpy().view(np.uint64) ^ SIGN
            for top, end, data, bounds in byte_slices(batch.column("text"), SLICE):
                _, first, last, row, key, _ = _shared_passages(anchors, data, bounds)
                edges = np.zeros(len(data) + 1, np.int64)
                number, own = np.uint64(0), ids[top:end][row]
                while len(first):
                    length, least = table.look_up(mix(key + number))
                    length = length.astype(np.int64)
                    gone = (least < own) & known[top:end][row] & (length > 0)
                    np.add.at(edges, first[gone], 1)
                    np.add.at(edges, first[gone] + length[gone] - 1 + LENGTH, -1)
                    first, number = first + length, number + np.uint64(1)
                    more = (length > 0) & (first <= last)
                    first, last, row, key, own = first[more], last[more], row[more], key[more], own[more]
                removed = np.cumsum(edges[:-1]) > 0
                rows = []
                for a, b in zip(bounds, bounds[1:]):
                    out = removed[a:b]
                    starts = np.flatnonzero(out & ~np.r_[False, out[:-1]])
                    ends = np.flatnonzero(out & ~np.r_[out[1:], False]) + 1
                    rows.append((data[a:b][~out].tobytes(), list(zip(starts.tolist(), ends.tolist())), int(b - a)))
                kept, spans, size = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[top:end], pa.array(size, pa.int64()), pa.array(kept, pa.binary()),
                     pa.array([[{"start": x, "end": y} for x, y in s] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["id", "n_bytes", "kept", "spans"])
    return run


def cut_repeats(texts: DataFrame, most_places: int = MOST_PLACES) -> DataFrame:
    """Remove repeated passages: id, n_bytes, kept (the bytes left) and spans (removed runs).

    ``texts`` has id (long) and text (NULL: empty), read as UTF-8 bytes.  A removed
    run may begin or end within a character.  Rows with one id do not affect each
    other; a text without an id neither loses nor removes anything.  Strings around
    an anchor in more than ``most_places`` places are compared one by one.
    """
    texts = texts.select("id", "text")
    known = texts.filter("id is not null")
    folder = new_run_dir(texts.sparkSession, "passages")
    buckets = max(1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)

    def files(found: DataFrame) -> list[str]:
        return [r["path"] for r in found.select("path").collect()]

    anchors = files(known.mapInArrow(_count_anchors(buckets), PARTS).groupBy("bucket").applyInPandas(_shared_anchors(folder, most_places), PARTS))
    runs = (known.mapInArrow(_deal_passages(anchors, buckets), PARTS).groupBy("bucket").applyInPandas(_sort_passages(buckets), PARTS)
            .groupBy("bucket").applyInPandas(_write_runs(folder), PARTS))
    return texts.mapInArrow(_cut(anchors, files(runs)), "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as counts and a digest."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return cut_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
