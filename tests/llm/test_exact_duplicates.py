"""Exact copies against grouping in plain Python, and filters that merge without loss."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaylake.llm import exact_duplicates

# Odd rows: copies by case, NULL and empty texts, an Ä that stays apart from ä, a repeated row, rows without an id.
TEXTS = [(1, "Tea"), (2, "tEA"), (3, "tea "), (4, None), (5, ""), (6, "Ä"), (7, "ä"), (8, "x" * 200_000), (9, "X" * 200_000),
         (10, "one"), (10, "one"), (None, "ONE"), (None, "alone")] + [(i, "copy") for i in range(20, 60)]


@pytest.mark.parametrize("bits", [64, 3, 0])
def test_equal_texts(spark, bits):
    """With few bits, different texts share a fingerprint and only their bytes tell them apart."""
    docs = spark.createDataFrame(TEXTS, "id long, text string").repartition(5)
    found = exact_duplicates.equal_texts(docs, F.xxhash64 if bits == 64 else lambda text: F.pmod(F.xxhash64(text), F.lit(1 << bits)))
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[(text or "").replace("Ä", "\0").lower().replace("\0", "Ä")].append(i)
    want = [(i, keep := max((j for j in ids if j is not None), default=None), len(ids), i is not None and i == keep,
             hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_dropped_copies_leave_one_row_each_and_all_columns(spark):
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in TEXTS], "id long, text string, row_id int, keep_id string")
    kept = exact_duplicates.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 9
    assert exact_duplicates.drop_exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("free", [63, 40])
def test_filters_keep_every_fingerprint(free):
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 3000):
        prints = np.unique(rng.integers(0, 1 << free, n, dtype=np.uint64)) | np.uint64(1 << free)
        counts = rng.integers(1, 9, len(prints))
        again = exact_duplicates.unpacked(1, free, *exact_duplicates.packed(prints, counts, free))
        assert (again[0] == prints).all() and (again[1] == counts).all()
