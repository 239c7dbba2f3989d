"""Near copies and repeated passages on texts with many links, against plain comparisons."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quaylake.llm import near_duplicates, source_mixing


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: 60 originals, each with copies in which up to a tenth of the words differ."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    out = []
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(20, 90))
        for changes in (0, 1, 2, 4):
            copy = list(base)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = rng.choice(words)
            out.append(" ".join(copy))
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("leaf, task_rows", [(near_duplicates.LEAF, near_duplicates.TASK_ROWS), (3, 2)])
def test_near_copies_equal_all_comparisons(spark, texts, monkeypatch, leaf, task_rows):
    monkeypatch.setattr(near_duplicates, "LEAF", leaf)
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", task_rows)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts}
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = near_duplicates.near_copies(spark.createDataFrame(texts, "id long, text string"), k=2).collect()
    assert {r["id"]: r["component_id"] for r in found} == component
    assert len(set(component.values())) < len(component)


def test_mix_takes_the_same_documents_in_any_partitions(spark, texts):
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts], "doc_id long, text string, source string")
    one, other = (sorted(r["doc_id"] for r in source_mixing.mixed_copies(d).collect()) for d in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).repartition(7)))
    assert one == other and len(one) > len(set(one))
