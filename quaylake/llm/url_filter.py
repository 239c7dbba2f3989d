"""Allow or block web pages by their URL: host rules first, a classifier for the rest.

A logistic regression over hashed character n-grams of host and path decides the
URLs that no rule fits.  It learns from a small table of labelled URLs, by default
that of ``url_samples``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read_table
from quaylake.llm.url_samples import labelled_urls

# Verdict of each rule; a rule is a host and the start of a path.
EXAMPLE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for NULL and for text without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From after the host to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Meant for lists short enough to stand in one expression.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def character_ngrams(host: Column, path: Column, n: int) -> Column:
    """All n-grams of host and path, marked by the part they come from."""
    def ngrams(mark: str, part: Column) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))

    return F.concat(ngrams("host ", host), ngrams("path ", path))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, n: int = 4,
               features: int = 1 << 14, most_labelled: int = 20_000) -> DataFrame:
    """Verdict on the url of every page.

    Returns page_id, host, path, rule, verdict (allow or block) and score, the
    classifier's probability of a block (NULL where a rule decides).  ``labelled``
    has url and label (1: block); at most ``most_labelled`` distinct ones train the
    classifier, taken by hash.  Where all labels are the same, that is the verdict of
    the rest; where there are none, the rest is allowed.  URLs without a host (NULL,
    or no ``://``) say nothing and are allowed.  Repeated pages each have a row.
    """
    def parts(rows: DataFrame, *kept: str) -> DataFrame:
        return rows.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(labelled_urls(), "url string, label int")
    hashing = HashingTF(numFeatures=features, inputCol="ngrams", outputCol="features", binary=True)
    ngrams = character_ngrams(F.col("host"), F.col("path"), n)
    examples = (parts(labelled, "label").withColumn("label", F.col("label").cast("double")).distinct()
                .orderBy(F.xxhash64("host", "path"), "label").limit(most_labelled))
    judged = parts(pages, "page_id").withColumn("rule", rule_for(F.col("host"), F.col("path"), list(rules)))
    blocked, known = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if 0 < blocked < known:
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(hashing.transform(examples.withColumn("ngrams", ngrams)))
        judged = model.transform(hashing.transform(judged.withColumn("ngrams", ngrams)))
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(1.0 if blocked else 0.0)
    score = F.when(F.col("host") == "", 0.0).otherwise(score)
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None).cast("map<string,string>")
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdicts[F.col("rule")], F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), score).alias("score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page with the example rules."""
    return judge_urls(read_table(spark, folder, "pages"), EXAMPLE_RULES)
