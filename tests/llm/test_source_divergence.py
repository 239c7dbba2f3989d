"""Distances between sources against plain Python integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from quaylake.llm import source_divergence

WORDS = ["Tea", "tea", "milk", "über", "Über", "x1y", "漢字", "rare"]


def documents():
    """Made-up rows: NULL in every column, sources without terms, ties, repeated rows and a language without kept terms."""
    rows = [("en" if i % 3 else None, f"s{i % 7}" if i % 7 else None,
             " ".join(WORDS[(i * k) % 7] for k in range(1, i % 9)) + (" rare-" if i < 4 else "")) for i in range(90)]
    return rows + rows[:5] + [("en", "empty", None), ("en", "empty", "1 2"), ("de", "a", "selten"), ("de", "b", "einmal")]


def expected(rows, least, most):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: {t for t, n in found.items() if n >= least} for lang, found in docs.items()}
    whole = defaultdict(Counter)
    for (lang, _), found in uses.items():
        whole[lang].update(found)

    def shares(found, terms):
        total = sum(found[t] for t in terms) + 5 * len(terms)
        return {t: 1 + 1_000_000_000 * (found[t] + 5) // total for t in terms}

    out = set()
    for (lang, source), found in uses.items():
        own, all_of_it = shares(found, kept[lang]), shares(whole[lang], kept[lang])
        pairs = []
        for (l, s), other in uses.items():
            if l == lang and s != source:
                theirs = shares(other, kept[lang])
                pairs.append((s, sum(abs(own[t] - theirs[t]) for t in own)))
        terms = [(t, own[t] - all_of_it[t]) for t in own if found[t] and own[t] > all_of_it[t]]
        for part, items, end in (("pair", pairs, None), ("term", terms, most)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:end]
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sources, terms, most", [(64, 2048, 50), (2, 2, 1)])
def test_divergence(spark, monkeypatch, sources, terms, most):
    monkeypatch.setattr(source_divergence, "SOURCES", sources)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    docs = spark.createDataFrame([(*r, 1, "x") for r in documents()], "lang string, source string, text string, term int, share string")
    found = source_divergence.divergence(docs.repartition(3), 5, most).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(documents(), 5, most)


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
