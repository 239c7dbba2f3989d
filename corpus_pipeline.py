"""From raw documents to token ids for language-model training.

Five stages run one after another: quality rules drop poor documents, one document
of each group of near copies stays, secrets are masked, sources are mixed to their
target weights, and the rest is encoded.  Every stage is written to the shared
folder before the next one reads it, so a stopped run loses one stage at most.

What a stage keeps on disk while it works is removed when the next stage begins: by
then its result must be written, as ``run`` does.  All stages take NULL and empty
texts, repeated rows and further columns as their operators do; of equal rows, the
near-copy stage keeps one.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaylake.llm import bpe, host_quality, near_duplicates, secret_scan, source_mixing
from quaylake.llm.tables import noting_folders, read_table, stored
from quaylake.sources.folders import remove_folders

# Folders of the stage that ran last.
_used: list[str] = []


def stage(work: Callable) -> Callable:
    """A stage that first removes what the one before it kept on disk for itself."""
    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_folders(spark, _used)
        _used.clear()
        with noting_folders() as made:
            try:
                return work(spark, docs, folder)
            finally:
                _used.extend(made)
    return run_stage


@stage
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from a trusted source."""
    return host_quality.keep_good_documents(docs)


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_copies(docs)


@stage
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and random strings masked."""
    return secret_scan.mask_secrets(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's word budget takes them."""
    return source_mixing.mixed_copies(docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of each document, by the vocabulary in TOKENIZER_DIR."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", drop_copies),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stored(apply(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
