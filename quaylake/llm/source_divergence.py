"""How differently the sources of a language write, and in which words.

A group is the documents of one source in one language.  Its term shares are
compared with those of every other source of the language, and with the language as
a whole.  The comparison of all sources over all terms is a cube: sources by
sources by terms.  It is cut into cells of two blocks of sources and one block of
terms.  Each cell gets the shares it needs, copied from the counts, and adds up the
part of every distance that lies in its terms; the parts are then summed along the
terms.  No task holds more than a cell, however many sources or terms there are.

Shares are whole numbers of billionths, so sums are exact in any order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.tables import read_table, stored

SOURCES = 64  # in a block, about
TERMS = 2048  # in a block, about
HELD = 500_000  # distinct terms that a task tallies before it sends them on

# Letters and all bytes of non-ASCII characters, with A-Z as a-z; the rest separates terms.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in groups.items():
            # The first row stands for the group itself, which may have no terms.
            n = len(uses) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array([None, *uses], pa.binary()).cast(pa.string()), pa.array([0, *uses.values()], pa.int64()),
                 pa.array([0, *(docs[t] for t in uses)], pa.int64())], ["lang", "source", "term", "uses", "docs"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_LETTERS).split()
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in groups.values()) > HELD:
            yield from rows()
    yield from rows()


def _share(uses: str, total: str, terms: str) -> F.Column:
    """1 + the smoothed share in billionths, rounded down; NULL without terms."""
    return F.expr(f"cast(1 + cast(1000000000 as decimal(10,0)) * cast({uses} + 5 as decimal(19,0)) "
                  f"div nullif(cast({total} + 5 * {terms} as decimal(20,0)), 0) as long)")


def _distances(cell: pd.DataFrame) -> pd.DataFrame:
    """The part of each distance between sources of two blocks that lies in one block of terms."""
    # Rows without a term give each source's share of a term that it never uses.
    unused = cell[cell["term"].isna()].sort_values(["block", "source"], ignore_index=True)
    used = cell[cell["term"].notna()]
    terms, found = pd.factorize(used["term"])
    places = pd.Series(unused.index, unused["source"])
    base = unused["share"].to_numpy(np.int64)
    shares = np.repeat(base[:, None], len(found), axis=1)
    shares[places[used["source"]].to_numpy(), terms] = used["share"]
    rest = int(unused["terms"].iloc[0]) - len(found)
    one, other = cell["one"].iloc[0], cell["other"].iloc[0]
    end = int((unused["block"] == one).sum())
    parts = []
    for i in range(end):
        to = slice(i + 1 if one == other else end, len(unused))
        sums = np.abs(shares[to] - shares[i]).sum(axis=1) + rest * np.abs(base[to] - base[i])
        parts.append(pd.DataFrame({"source": unused["source"][i], "item": unused["source"][to], "value": sums}))
    return pd.concat(parts).assign(lang=cell["lang"].iloc[0])[["lang", "source", "item", "value"]] if parts else pd.DataFrame(
        {"lang": [], "source": [], "item": [], "value": np.zeros(0, np.int64)})


def divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their terms.

    ``docs`` has text, lang and source, where NULL counts as empty; other columns are
    not used, and repeated rows are documents of their own.  Terms are runs of letters
    and non-ASCII characters; those in fewer than ``least_docs`` documents of a language
    are left out there.  Returns lang, source, part, item, value and rank:

    * part ``pair``: every other source of the language with its distance, in
      billionths, largest first;
    * part ``term``: up to ``most_terms`` terms that the source uses more than the
      language does, with the excess.

    Equal values rank by item.  Sources without terms are compared as well; where a
    language keeps no terms, all distances are 0.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    tallies = stored(texts.mapInArrow(_tally, "lang string, source string, term string, uses long, docs long")
                     .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "term-tallies")
    used = tallies.filter("term is not null")
    kept = stored(used.groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"), F.sum("docs").alias("docs"))
                  .filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    uses = used.drop("docs").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = tallies.filter("term is null").select("lang", "source")
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).alias("n_blocks"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(blocks, "lang")
                    .fillna(0, ["total", "n_terms", "lang_total"])
                    .withColumn("block", F.pmod(F.xxhash64("source"), "n_blocks"))
                    .withColumn("n_slices", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS))), "groups")

    shares = uses.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "total", "n_terms"))
    excess = (F.col("share") - _share("all_uses", "lang_total", "n_terms")).alias("value")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess).filter("value > 0")

    in_slice = F.pmod(F.xxhash64("term"), "n_slices").alias("slice")
    slices = (kept.join(groups.select("lang", "n_slices").distinct(), "lang").groupBy("lang", in_slice)
              .agg(F.count("*").alias("terms")))
    unused = (groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)))
              .join(slices, ["lang", "slice"], "left")
              .select("lang", "source", "block", "n_blocks", "slice", F.lit(None).cast("string").alias("term"),
                      F.coalesce(_share("0", "total", "n_terms"), F.lit(0).cast("long")).alias("share"),
                      F.coalesce("terms", F.lit(0).cast("long")).alias("terms")))
    sliced = shares.select("lang", "source", "block", "n_blocks", in_slice, "term", "share", F.lit(0).cast("long").alias("terms"))
    cells = (sliced.unionByName(unused).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
             .select("lang", "source", "block", "slice", "term", "share", "terms",
                     F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")))
    distances = (cells.groupBy("lang", "one", "other", "slice")
                 .applyInPandas(_distances, "lang string, source string, item string, value long")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = distances.select("lang", both.alias("pair"), "value").select(
        "lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= most_terms))


def divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return divergence(read_table(spark, folder, "documents"))
