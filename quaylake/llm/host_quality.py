"""Quality rules judged per document and per host.

Each document is measured and checked against simple rules.  A host whose
documents fail too often is distrusted as a whole, but the failure rate of a
small host is mostly chance: it is shrunk towards the rate of all hosts by a beta
prior that is fitted to the hosts themselves.  The verdict on the host then joins
back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import WHITE_SPACE, WORD, read_table, stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A document fails a rule where the expression is true.
RULES = {
    "short": "n_words < 50",
    "repeating": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "same_lines": "n_dup_lines > 0 and 5 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}
# Failing one of these rejects the document by itself.
OWN_RULES = ["short", "repeating"]


def _repeated_words(windows: Column) -> Column:
    """Words covered by those windows of three words that occur twice or more.

    ``windows`` is a sorted array of (hash of the window, its position).
    """
    def repeats(window: Column, i: Column) -> Column:
        same = [F.get(windows, i + step)["window"] == window["window"] for step in (-1, 1)]
        return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

    starts = F.array_sort(F.transform(F.filter(windows, repeats), lambda w: w["at"]))
    # A window adds the words up to the next one's start, three at most.
    gaps = F.zip_with(starts, F.slice(starts, F.lit(2), F.greatest(F.size(starts), F.lit(1))),
                      lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text (NULL: no words) and n_lines to the documents.

    n_dup_lines counts lines with a word that equal an earlier line, and
    n_repeat_words the words in windows of three that the text has twice.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = (docs
             .withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
             .withColumn("_lines", lines)
             .withColumn("word_chars", F.length(F.translate(text, WHITE_SPACE, "")).cast("long"))
             .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")))
    words = F.col("_words")
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))
    hashed = (split.withColumn("n_words", F.size(words).cast("long"))
              .withColumn("n_lines", F.size("_lines").cast("long"))
              .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
              .withColumn("_windows", windows).drop("_words", "_lines"))
    # Most texts repeat no window; only the others need theirs sorted.
    repeating = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = hashed.withColumn("_windows", F.when(repeating, F.sort_array(F.transform(
        "_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))
    return (placed.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("_windows")), F.lit(0)).cast("long"))
            .drop("_windows"))


def host_verdicts(measured: DataFrame, host: str = "source", most_failing: float = 0.5) -> DataFrame:
    """One row per host: n_docs, the shrunk failure rate of its worst rule and whether it is trusted.

    The prior is fitted by the method of moments: the less the hosts' rates
    differ beyond chance, the more a host is judged like all others.  NULL is a
    host of its own.
    """
    hosts = stored(measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"),
        *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]), "host-failures")
    sums = hosts.agg(F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"), *[x for name in RULES for x in (
        F.sum(name).alias(name),
        F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias(f"{name}_square"))]).first()
    rates = []
    for name in RULES:
        mean = (sums[name] or 0) / max(sums["docs"] or 0, 1)
        # Variance between hosts beyond the binomial one, weighted by size.
        spread = (sums[f"{name}_square"] or 0.0) / max(sums["docs"] or 0, 1) - mean * mean
        chance = mean * (1 - mean) * (sums["hosts"] or 0) / max(sums["docs"] or 0, 1)
        between = max(spread - chance, 1e-6)
        strength = min(max(mean * (1 - mean) / between - 1, 2.0), 1e4)
        rates.append((F.col(name) + mean * strength) / (F.col("n_docs") + strength))
    return hosts.withColumn("failure_rate", F.greatest(*rates)).select(
        "host", "n_docs", "failure_rate", (F.col("failure_rate") <= most_failing).alias("trusted"))


def judge_documents(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Add base_failed and kept to measured documents; keeps all other columns.

    A document is kept if it passes its own rules and its host is trusted.
    """
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in OWN_RULES))
    trust = hosts.select(F.col("host").alias("_host"), F.col("trusted").alias("_trusted"))
    return (measured.join(trust, measured[host].eqNullSafe(trust["_host"]), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce("_trusted", F.lit(True)))
            .drop("_host", "_trusted"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    named = docs.select(F.struct("*").alias("_row"), "text", "source")
    measured = stored(measure(named).drop("text"), "measured-documents")
    return judge_documents(measured, host_verdicts(measured)).filter("kept").select("_row.*")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; hosts are the document sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).drop("text"), "measured-documents")
    return judge_documents(measured, host_verdicts(measured)).select("doc_id", *MEASURES, "base_failed", "kept")
