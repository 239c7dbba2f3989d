"""Finding licence notices: a trained paragraph classifier, confirmed by templates.

A logistic regression names the licence family of each paragraph, or none.  It
looks at telling words, those of the templates below that are no stop words, and at
their pairs.  It learns from the templates, cut in various ways and set among other
words, and from the telling words of all paragraphs of the corpus.  A prediction
counts above a probability that hardly any ordinary paragraph held out from training
reaches; it names the family if the paragraph also holds most words of one of its
templates, and an unknown licence if it holds some of them.

Notices are often wrapped over several lines, so a line that ends in the middle of
a sentence is joined with the next one.  Long paragraphs are judged in overlapping
windows, so that a notice counts as much there as in a short one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.tables import WORD, read_table, stored

# Notices by which texts name their licence: standard headers by sentence, and short forms.
TEMPLATES = {
    "AGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License v3.0.",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        "SPDX-License-Identifier: Apache-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA": [
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0."],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Dedicated to the public domain under CC0 1.0."],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC"],
    "LGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
        " the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
        "Released under the MIT License.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: MIT"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
}
# Sentences that share words with licences without being one.
ORDINARY = [
    "He lost his driving license and had to take the test again.",
    "The restaurant was granted a license to sell wine under the new law.",
    "Permission to build the bridge was granted by the city after a public hearing.",
    "You can use this recipe with or without sugar, and modify it to your taste.",
    "The software is free for students, and a copy of the manual is in the library.",
    "All copies of the book were sold, and the author kept the copyright.",
    "The general public may visit the foundation on Sundays, free of charge.",
    "The terms of the contract were published in the version of the file that we received.",
    "This program is about the source of the river and the people who work there.",
    "The following conditions apply to all persons who distribute food at the market.",
    "They released a new version of the game under a different name.",
    "The work of the commons committee is subject to the approval of the members.",
    "She asked for permission to leave the room at the end of the hour.",
    "You can copy the text by hand or use the machine in the hall.",
    "His licence to practise ends in the spring of next year.",
    "The key to the garden is kept at the shop around the corner.",
    "It was one of the best songs that they had written for any film.",
    "There is no reason to think that the weather will change before the weekend.",
    "In the morning we walked to the old town and bought bread for the journey.",
    "The committee met twice to talk about the use of the hall.",
    "When you are at the station, call me and I will pick you up with the car.",
    "The company said that it would follow the rules and pay the fee.",
]
FAMILIES = ["none", *TEMPLATES]
UNKNOWN = "unknown"
# A line that ends in the middle of a sentence, before another line with words.
WRAPPED = r"([\p{L}\p{N},;()\"'/-])[ \t\r]*\n(?=[^\n]*[\p{L}\p{N}])"
WINDOW = 80  # words judged at once; windows overlap by half
RARELY = 1e-5  # share of ordinary windows that may look like an unknown licence


def normal_words(text: Column) -> Column:
    """Lower-case words without their outer punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda w: w != "")


def word_features(words: Column) -> Column:
    """The words and their neighbouring pairs."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def template_table(spark: SparkSession) -> DataFrame:
    """family, label (its place in FAMILIES) and words of each template."""
    rows = [(family, float(FAMILIES.index(family)), text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, label double, text string").select(
        "family", "label", normal_words(F.col("text")).alias("words"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """row_id, place and text of every paragraph with a word.

    A paragraph is a line, with those after it for as long as a sentence goes on.
    """
    joined = F.regexp_replace("text", WRAPPED, "$1\x0b")
    return docs.select("row_id", F.posexplode(F.split(joined, "\n")).alias("place", "text")).filter(F.col("text").rlike(WORD))


def windowed_words(text: Column) -> Column:
    """The words of a text in overlapping windows; up to WINDOW words are one."""
    half = WINDOW // 2

    def windows(words: Column) -> Column:
        last = F.greatest(F.ceil(F.size(words) / half).cast("int") - 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i * half + 1, F.lit(WINDOW)))

    # The lambda holds the words, so that a text is split once and not at each of their uses.
    return F.transform(F.array(normal_words(text)), windows)[0]


def telling_words(templates: list[list[list[str]]]) -> list[str]:
    """The words of the templates that are no stop words: without any of them, nothing is a notice."""
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    return sorted({w for family in templates for words in family for w in words} - stop)


def telling_paragraphs(docs: DataFrame, telling: list[str]) -> DataFrame:
    """The paragraphs with a telling word, and the telling words of each of their windows, in order."""
    windows = F.transform(windowed_words(F.col("text")), lambda words: F.filter(words, lambda w: w.isin(*telling)))
    return paragraphs(docs).withColumn("windows", windows).filter(F.exists("windows", lambda w: F.size(w) > 0))


def training_examples(ordinary: DataFrame, telling: list[str]) -> DataFrame:
    """label and words: notices cut and set among other words, and ordinary text; telling words only."""
    spark = ordinary.sparkSession
    # Templates as they stand, and without up to two words at either end.
    cuts = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda c: F.slice(
        "words", (c % 3).cast("int") + 1, F.greatest(F.size("words") - (c % 3 + F.floor(c / 3)).cast("int"), F.lit(1))))
    notices = template_table(spark).select("label", F.posexplode(cuts).alias("cut", "words")).select(
        "label", "cut", F.filter("words", lambda w: w.isin(*telling)).alias("words")).filter(F.size("words") > 0)
    plain = spark.createDataFrame([(i, t) for i, t in enumerate(ORDINARY)], "turn int, text string").select(
        "turn", F.filter(normal_words(F.col("text")), lambda w: w.isin(*telling)).alias("others"))
    turn = F.pmod(F.xxhash64("label", "cut", "words"), F.lit(len(ORDINARY))).cast("int")
    amid = notices.withColumn("turn", turn).join(F.broadcast(plain), "turn").select("label", F.concat(
        F.slice("others", 1, 2), "words", F.slice("others", 3, 4)).alias("words"))
    return notices.select("label", "words").unionByName(amid).unionByName(
        plain.select(F.lit(0.0).alias("label"), F.col("others").alias("words"))).unionByName(
        ordinary.select(F.lit(0.0).alias("label"), "words"))


def train(parts: DataFrame, hashing: HashingTF, templates: list[list[list[str]]]) -> tuple[LogisticRegressionModel, float, float]:
    """The classifier, and the probabilities from which a family and an unknown licence count.

    ``parts`` are the telling paragraphs of all documents.  Windows with the same telling
    words are one example; half of these are learned from, and the other half sets the
    probability that an unknown licence must exceed.  That for a family is lower, as
    templates confirm it.  Windows that hold more than half of the telling words of a
    template may be notices and are left out of both.
    """
    telling = telling_words(templates)
    known = [[w for w in dict.fromkeys(words) if w in telling] for family in templates for words in family]
    notice = F.exists(_nested(known), lambda t: 2 * F.size(F.array_intersect(t, "words")) > F.size(t))
    seen = stored(parts.select(F.explode("windows").alias("words")).groupBy("words").agg(F.count("*").alias("windows"))
                  .filter((F.size("words") > 0) & ~notice), "ordinary-windows")
    half = F.pmod(F.xxhash64("words"), F.lit(2))
    examples = training_examples(seen.filter(half == 0), telling)
    n_notices, n_ordinary = examples.agg(F.count(F.when(F.col("label") > 0, 1)), F.count(F.when(F.col("label") == 0, 1))).first()
    # Ordinary text weighs three times as much as all notices, however much there is of it.
    weight = F.when(F.col("label") == 0, 3 * n_notices / n_ordinary).otherwise(1.0)
    model = LogisticRegression(maxIter=40, regParam=3e-4, family="multinomial", weightCol="weight").fit(
        hashing.transform(examples.select("label", weight.alias("weight"), word_features(F.col("words")).alias("grams"))))
    held_out = model.transform(hashing.transform(seen.filter(half == 1).select("windows", word_features(F.col("words")).alias("grams"))))
    reached = F.ceil(10_000 * (1 - vector_to_array("probability")[0])) / 10_000
    highest = held_out.agg(F.percentile(reached, 1 - RARELY, F.col("windows"))).first()[0] or 0.0
    return model, min(max(highest, 0.5), 0.9), max(highest, 0.9)


def find_licenses(docs: DataFrame, least_shared: float = 0.75, least_related: float = 0.35) -> DataFrame:
    """Licence notices in every text: row_id, family and text of each such paragraph.

    ``docs`` has a unique row_id and text.  A paragraph that names several families
    has a row for each.  A family needs ``least_shared`` of the words of one of its
    templates in the paragraph; with fewer, but ``least_related`` and several telling
    words, it is ``unknown``.
    NULL and blank texts have no paragraphs; repeated paragraphs each count.
    """
    templates = _template_words(docs.sparkSession)
    hashing = HashingTF(numFeatures=1 << 14, inputCol="grams", outputCol="features", binary=True)
    parts = stored(telling_paragraphs(docs.select("row_id", "text"), telling_words(templates)), "telling-paragraphs")
    model, least, least_unknown = train(parts, hashing, templates)
    windows = parts.select("row_id", "place", "text", F.posexplode("windows").alias("window", "telling")).filter(F.size("telling") > 0)
    scored = model.transform(hashing.transform(windows.withColumn("grams", word_features(F.col("telling")))))
    likely = (scored.withColumn("notice", 1 - vector_to_array("probability")[0]).filter(F.col("notice") >= least)
              .withColumn("best", F.array_max(F.transform(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)),
                                                          lambda p, i: F.struct(p, i.alias("i"))))["i"])
              .withColumn("words", F.get(windowed_words(F.col("text")), F.col("window"))))
    template = F.array(*[_nested(found) for found in templates])
    shared = F.array_max(F.transform(F.get(template, F.col("best")), lambda words: F.size(F.array_intersect(words, "words"))
                                     / F.size(F.array_distinct(words))))
    family = F.when(shared >= least_shared, F.get(F.array(*map(F.lit, TEMPLATES)), F.col("best")))
    named = (likely.withColumn("family", family)
             .filter(F.col("family").isNotNull() | ((F.col("notice") > least_unknown) & (shared >= least_related)
                                                    & (F.size(F.array_distinct("telling")) > 1))))
    # Windows that cut a notice say less than the one that holds it whole.
    known = F.max("family").over(Window.partitionBy("row_id", "place"))
    return (named.withColumn("known", known).filter("family is not null or known is null").dropDuplicates(["row_id", "place", "family"])
            .select("row_id", F.coalesce("family", F.lit(UNKNOWN)).alias("family"), F.translate("text", "\x0b", "\n").alias("text")))


def _nested(lists: list[list[str]]) -> Column:
    """The lists of words as one constant."""
    return F.array(*[F.array(*map(F.lit, words)) for words in lists])


def _template_words(spark: SparkSession) -> list[list[list[str]]]:
    """The words of each family's templates, in the order of TEMPLATES."""
    rows = template_table(spark).collect()
    return [[r["words"] for r in rows if r["family"] == family] for family in TEMPLATES]


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: licences (distinct families, comma-joined), number of notices and of unknown ones."""
    docs = read_table(spark, folder, "documents").select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    notices = find_licenses(docs).groupBy("row_id").agg(
        F.array_join(F.array_sort(F.collect_set("family")), ",").alias("licenses"),
        F.count("*").alias("n_notices"), F.count(F.when(F.col("family") == UNKNOWN, 1)).alias("n_unknown"))
    return docs.join(notices, "row_id", "left").select(
        "doc_id", F.coalesce("licenses", F.lit("")).alias("licenses"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_notices", "n_unknown")])
