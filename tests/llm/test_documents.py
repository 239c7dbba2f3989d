"""The corpus operators on small made-up texts, against plain implementations."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quaylake.llm import (bpe, host_quality, license_scan, near_duplicates, ngram_model, repeated_passages, secret_scan,
                          source_mixing, url_filter, vector_duplicates)
from quaylake.llm.url_samples import labelled_urls

# Made-up words and texts; odd rows are empty, NULL, repeated, or hold one long word.
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ba", "do", "fi", "gu", "pe", "sa")]


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = text(1, 120)
    near = base.split(" ")
    near[60] = "other"
    shared = text(2, 15)
    return [(1, base), (2, " ".join(near)), (3, base), (3, base), (4, None), (5, ""), (6, " \n "), (7, "one"), (8, "ONE"),
            (9, text(3, 80) + shared + "é"), (10, text(4, 90) + shared + text(5, 9)), (11, "x" * 3000), (12, text(6, 3000)), (None, base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s" if i else None) for i, t in texts], "doc_id long, text string, source string")


def test_near_copies(docs):
    found = {(r["id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_copies(
        docs.select(F.col("doc_id").alias("id"), "text"), k=2).collect()}
    component = {i: c for i, _, c in found}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12, None: None}
    assert (4, 0, 4) in found and (7, 1, 7) in found


def test_drop_near_copies_keeps_columns(docs):
    clashing = docs.withColumn("row", F.lit(1)).withColumn("id", F.lit("x")).withColumn("row_id", F.lit(0))
    kept = near_duplicates.drop_near_copies(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == 9  # the base text and its copies leave one row, "one" and "ONE" another


@pytest.mark.parametrize("most_places", [repeated_passages.MOST_PLACES, 3, 0])
def test_repeated_passages(docs, texts, most_places):
    found = {(r["id"], bytes(r["kept"])) for r in repeated_passages.cut_repeats(
        docs.select(F.col("doc_id").alias("id"), "text"), most_places).collect()}
    want = set()
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if i is not None and any(j is not None and j < i and data[p:p + 50] in (u or "").encode() for j, u in texts):
                gone[p:p + 50] = b"\1" * 50
        want.add((i, bytes(c for c, g in zip(data, gone) if not g)))
    assert found == want


def test_common_footer_is_sorted_in_bounded_pieces(tmp_path, monkeypatch):
    # The steps run without Spark here, so that the pieces can be measured.
    sizes, sort = [], repeated_passages.least_ids
    monkeypatch.setattr(repeated_passages, "least_ids", lambda data, *rest: sizes.append(len(data)) or sort(data, *rest))
    batch = pa.RecordBatch.from_pydict({"id": list(range(8000)), "text": [text(i, 20) + text(7, 40) for i in range(8000)]})
    counted = pd.concat(b.to_pandas() for b in repeated_passages._count_anchors(1)([batch]))
    files = repeated_passages._shared_anchors(str(tmp_path), repeated_passages.MOST_PLACES)(counted)["path"].tolist()
    repeated_passages._sort_passages(1)(pd.concat(b.to_pandas() for b in repeated_passages._deal_passages(files, 1)([batch])))
    assert sizes and max(sizes) <= repeated_passages.SORTED


def test_suffix_order():
    rng = np.random.default_rng(5)
    for n in (*range(12), 40, 301):
        for letters in (1, 2, 30):
            s = rng.integers(1, letters + 1, n)
            assert repeated_passages.suffix_order(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_ngram_scores(docs, texts):
    model = ngram_model.train(docs)
    scored = ngram_model.score(docs, model).collect()
    tokens = [[*(t or "").lower().split(), None] for _, t in texts]
    counts = Counter(w for ws in tokens for w in ws)
    assert (model["tokens"], model["words"]) == (counts.total(), len(counts))
    base = Counter(round(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws), 6) for ws in tokens)
    assert Counter(round(r["base_score"], 6) for r in scored) == base
    # All words and the unknown one share the probability of what follows "one".
    spark = docs.sparkSession
    following = [*(w for w in counts if w), "unheard"]
    pairs = {r["doc_id"]: r["score"] for r in ngram_model.score(spark.createDataFrame(
        [(i, f"one {w}") for i, w in enumerate(following)] + [(-1, "one")], "doc_id long, text string"), model).collect()}
    ends = {r["doc_id"]: r["score"] for r in ngram_model.score(spark.createDataFrame(
        [(i, f"zz {w}") for i, w in enumerate(following)] + [(-1, "zz")], "doc_id long, text string"), model).collect()}
    assert all(score < 0 for score in (*pairs.values(), *ends.values()))


def test_ngram_scores_without_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_model.score(nothing, ngram_model.train(nothing)).count() == 0


def test_bpe_equals_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    odd = [*(t or "" for _, t in texts), "a<|endoftext|>b", "ΑΣ don't 12", "aaaa aaaaa", "tab\x1cin", "日本 é"]
    frame = docs.sparkSession.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for row in bpe.encode(frame, path, decoded=True).collect():
        ids = library.encode(odd[row["doc_id"]], add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_mixing_meets_targets(spark):
    rows = [(i, s, (i * 7) % 90) for i, s in enumerate(["a"] * 300 + ["b"] * 200 + [None] * 100)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mixing.mixed(sized)
    assert mixed.count() == len(rows)
    for row in mixed.groupBy("target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(row["taken"] - row["target"]) <= 1
    assert mixed.filter("taken > 2 * size").isEmpty()
    assert mixed.exceptAll(source_mixing.mixed(sized)).isEmpty()


def test_budget_is_met_exactly():
    sizes, counts = np.array([2, 3, 50]), np.array([3, 5, 10])
    for budget in (0, 2, 3, 57, 103, 521):
        taken = source_mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and sizes @ taken == budget
    assert sizes @ source_mixing.fit_budget(sizes, counts, 1) == 0


def test_quality_measures(spark):
    lines = "a b c\na b c\n\nx # y"
    row = host_quality.measure(spark.createDataFrame([(lines, "s"), (None, None)], "text string, source string")).orderBy(F.desc("n_words")).collect()
    assert [row[0][c] for c in host_quality.MEASURES] == [9, 9, 1, 1, 6]
    assert [row[1][c] for c in host_quality.MEASURES] == [0] * 5


def test_bad_hosts_lose_all_documents(spark):
    rows = [("good", text(i, 100)) for i in range(60)] + [("bad", "short")] * 60 + [("bad", text(99, 100)), ("small", "short"), ("small", text(98, 100))]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, "source string, text string"))
    assert Counter(r["source"] for r in kept.collect()) == {"good": 60, "small": 1}


def test_secrets(spark):
    # Made-up credentials.
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(1, f"é password: 'hunter2hunter2' {key}"), (2, f"{digits} token=short token= longenough"), (3, None), (4, "plain words")]
    frame = spark.createDataFrame(rows, "row_id long, text string")
    found = {r["row_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in secret_scan.find_secrets(frame).collect()}
    assert found == {1: [("assign", 2, 27), ("access", 29, 49)], 2: [("hex", 0, 32), ("assign", 45, 62)], 3: [], 4: []}
    masked = {r["row_id"]: r["text"] for r in secret_scan.mask_secrets(frame).collect()}
    assert masked[1] == "é [SECRET]' [SECRET]" and masked[3] is None and masked[4] == "plain words"


def test_many_secrets_in_one_text(spark):
    # Made-up keys: 32 hexadecimal digits each, so many that quadratic work would take minutes.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    docs = spark.createDataFrame([(1, "é " + " ".join(keys)), (2, None)], "doc_id long, text string")
    samples = spark.createDataFrame([("kQ7xZp2vRt9LmW4sYb8N", 1), ("ordinary_name_of_things", 0)], "value string, label int")
    found = secret_scan.find_secrets(docs.select(F.col("doc_id").alias("row_id"), "text"), samples).filter("row_id = 1").first()
    assert [(s["start"], s["end"], s["kind"]) for s in found["spans"]] == [(2 + 33 * i, 34 + 33 * i, "hex") for i in range(len(keys))]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, mask="*").collect()}
    assert masked == {1: "é " + " ".join("*" * len(keys)), 2: None}


def test_overlapping_secrets(spark):
    # Made-up texts in which strings touch, hold or follow a pattern's match.
    base, free = "0123456789abcdef" * 2, "A1b2C3d4E5f6G7h8I9j0K1l2"
    texts = [f"{free} {base} {free}", f"XY{base}YX {free}", f"token={free} {free}", f"secret: {base}", free]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "row_id int, text string")).orderBy("row_id").collect()
    others = [[(o["start"], o["end"]) for o in r["others"]] for r in rows]
    assert others == [[(0, 24), (58, 82)], [(37, 61)], [(31, 55)], [], [(0, 24)]]


def test_random_strings_stand_out(spark):
    # Made-up strings: random ones and joined words, half of them held out.
    rng = np.random.default_rng(8)
    letters = list(secret_scan.ALPHABET[:62])
    samples = [("".join(rng.choice(letters, 30)), 1) for _ in range(400)] + [("".join(rng.choice(WORDS, 7)), 0) for _ in range(400)]
    frame = spark.createDataFrame(samples, "value string, label int")
    model = secret_scan.train(spark.createDataFrame(samples[::2], "value string, label int"))
    held_out = spark.createDataFrame(samples[1::2], "value string, label int")
    flagged = held_out.join(secret_scan.random_strings(held_out, model), "value")
    assert frame.count() == 800 and flagged.filter("label = 1").count() > 190 and flagged.filter("label = 0").isEmpty()


def test_random_strings_of_every_alphabet_are_found(spark):
    # Made-up random strings and identifiers; the default model has seen neither.
    rng = np.random.default_rng(11)
    letters = {"base62": secret_scan.ALPHABET[:62], "base64": secret_scan.ALPHABET[:64], "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
               "lower": "abcdefghijklmnopqrstuvwxyz0123456789", "upper_hex": "0123456789ABCDEF"}
    keys = [(kind, "".join(rng.choice(list(chosen), n))) for kind, chosen in letters.items() for n in (24, 31, 40) for _ in range(20)]
    names = ["get_user_profile_by_email_address", "/usr/local/share/applications/default", "calculateMonthlyRevenueReport",
             "AbstractSingletonProxyFactoryBean", "MAX_CONCURRENT_DOWNLOADS_PER_HOST", "how-to-bake-sourdough-bread-at-home",
             "internationalization", "x86_64-unknown-linux-gnu", "wp-content/uploads/2019/07/sunset-beach", "=" * 40, "x" * 3000]
    rows = [(i, f"see {s} here") for i, s in enumerate([*(k for _, k in keys), *names])]
    found = {r["row_id"] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "row_id long, text string")).filter("size(spans) > 0").collect()}
    by_kind = Counter(kind for i, (kind, _) in enumerate(keys) if i in found)
    assert all(by_kind[kind] >= 58 for kind in letters)
    assert not [rows[i] for i in found if i >= len(keys)]


def test_url_rules(spark):
    urls = ["https://www.example.com/en/1", "http://A.Example.COM/en/2?x", "http://b.com/fr", "http://c.net/es/1", "http://c.net", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.EXAMPLE_RULES).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert found[2][2:] == ("com/", "allow") and found[3][2:] == ("net/es/", "block")
    assert found[4] == ("c.net", "", None, "allow") and found[5] == found[6] == ("", "", None, "allow")


def test_new_urls_are_told_apart(spark):
    held_out = labelled_urls(500, seed=2)
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(held_out)], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] == "block" for r in url_filter.judge_urls(pages, {}).collect()}
    for label in (0, 1):
        right = [found[i] == bool(label) for i, (_, kind) in enumerate(held_out) if kind == label]
        assert sum(right) >= 0.95 * len(right)


def test_one_repeated_url_does_not_fill_the_examples(spark):
    labelled = spark.createDataFrame([("http://good.org/a", 0)] * 500 + [("http://casino.org/b", 1)], "url string, label int")
    pages = spark.createDataFrame([(1, "http://casino.org/c")], "page_id long, url string")
    assert url_filter.judge_urls(pages, {}, labelled, most_labelled=2).first()["verdict"] == "block"


def test_license_notices(spark):
    lines = [text(i, 12) for i in range(60)]
    rows = [(1, "\n".join([*lines[:30], "Released under the MIT License."])), (2, "\n".join(lines[30:])), (3, None)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "row_id long, text string")).collect()
    assert [(r["row_id"], r["family"]) for r in found] == [(1, "MIT")]


# Standard notices as source files carry them, wrapped and with comment marks.
HEADERS = {
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}
# Ordinary sentences with words that licences use too.
NO_NOTICES = [
    "The museum is free of charge on Mondays.", "Her fishing license expires in June.",
    "The committee granted permission to use the hall for any purpose.", "You can copy the key at the shop around the corner.",
    "The general public was not allowed to modify the terms of the sale.", "A new version of the song was released in May."]


def test_license_headers_of_every_family(spark):
    ordinary = [text(i, 12) + "." for i in range(80)]
    rows = []
    for i, header in enumerate(HEADERS.values()):
        flat = " ".join(line.lstrip("#/* ") for line in header.split("\n"))
        within = f"{text(100 + i, 70)} {flat} {text(200 + i, 90)}"
        rows += [(3 * i + j, "\n".join([*ordinary[:9], notice, *ordinary[9:12]])) for j, notice in enumerate((header, flat, within))]
    rows += [(100, "\n".join(ordinary)), (101, "\n".join(NO_NOTICES)), (102, None), (103, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "row_id long, text string")).collect()
    assert sorted((r["row_id"], r["family"]) for r in found) == [(i, list(HEADERS)[i // 3]) for i in range(3 * len(HEADERS))]
    assert found and all("\x0b" not in r["text"] for r in found)


def test_no_licenses_without_documents(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], "row_id long, text string")).isEmpty()


def test_license_classifier_learns_from_all_documents(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(license_scan, "stored", lambda df, label: kept.setdefault(label, df.cache()))
    docs = spark.range(5000).select(F.col("id").alias("row_id"), F.concat(
        F.lit("the software of house "), "id", F.lit(".\nwir gehen mit dem Hund")).alias("text"))
    assert license_scan.find_licenses(docs).isEmpty()
    assert kept["ordinary-windows"].agg(F.sum("windows")).first()[0] == 10_000


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    points = np.concatenate([centres[i % 20] + rng.standard_normal(16) * 0.12 for i in range(200)]).reshape(-1, 16)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(200, points[0].tolist()), (201, None), (202, [0.0] * 16), (203, [math.nan] * 16), (204, [None, 1.0])]
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates.similar_vectors(
        spark.createDataFrame(rows, "id long, vector array<double>")).collect()}
    known = np.concatenate([points, points[:1]])
    unit = known / np.linalg.norm(known, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(found[i][0] for i in range(201)) >= 0.9 * links.sum() and all(found[i][0] <= links[i] for i in range(201))
    assert all(found[i] == (0, i) for i in range(201, 205))


def test_vectors_close_but_not_linked(spark):
    rows = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate((0.0, 0.35, 0.7))]
    found = vector_duplicates.similar_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    assert sorted(map(tuple, found)) == [(i, 0, i) for i in range(3)]


def test_bpe_digest_of_real_texts(spark, data_dir):
    found = bpe.encoded_documents(spark, os.path.join(data_dir, "sf0.001"))
    assert found.filter("n_tokens = 0").select("ids_sha256").distinct().count() <= 1
    assert found.filter(F.length("ids_sha256") != len(hashlib.sha256().hexdigest())).isEmpty()
