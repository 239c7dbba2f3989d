"""Finding secrets in texts: fixed patterns, and random-looking strings.

The patterns find assignments to secret names, access keys and long hexadecimal
strings.  Other long strings are compared under two Markov models of characters,
one of random strings and one of ordinary identifiers; a string counts as a secret
where the first explains it much better.  Both models learn from the labelled
strings of ``string_samples``, and the second also from long words of the texts.
They are two tables of character pairs; everything runs in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.string_samples import labelled_strings
from quaylake.llm.tables import numbered, read_table, stored

# Pattern, group that holds the value, and its least length; in order of kind.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
# Strings long enough to tell random ones from words.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
SPAN = "struct<start:int,place:int,end:int,kind:string,value:string>"


def in_blocks(items: Column, size: int = 256) -> Column:
    """An array as an array of blocks."""
    return F.transform(F.array(items), lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(every), F.lit(1)) - 1) / size).cast("int")),
        lambda i: F.slice(every, i * size + 1, F.lit(size))))[0]


def running(items: Column, at: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives for each item of an array, one after the other.

    ``step`` takes a running value, which begins with ``at``, and an item; it returns
    the next running value and a result of type ``kind``.  Results are gathered in
    blocks, so that long arrays are not copied once for each item.
    """
    def add(state: Column, item: Column) -> Column:
        after, result = step(state["at"], item)
        return F.struct(after.alias("at"), F.concat(state["done"], F.array(result)).alias("done"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("done"))
        return F.aggregate(block, start, add, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["done"], F.array(s["done"])).alias("done")))

    start = F.struct(at.alias("at"), F.array().cast(f"array<array<{kind}>>").alias("done"))
    return F.aggregate(in_blocks(items), start, add_block, lambda state: F.flatten(state["done"]))


def matches(text: Column, kind: str, place: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost, non-overlapping matches whose value is long enough, as spans.

    Spans count code points, ends excluded.  SQL functions give the matches and
    the text between them; their lengths add up to the positions.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("length"), values.alias("value"))

    def span(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + piece["gap"]
        end = begin + F.coalesce(piece["length"], F.lit(0))
        return end, F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"),
                             piece["value"].alias("value"))

    found = F.filter(running(pieces, F.lit(0), span, SPAN), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def untouched(others: Column, base: Column) -> Column:
    """The spans of ``others`` that overlap none of ``base``: one pass looks back, one ahead."""
    marked = f"struct<span:{SPAN},free:boolean>"

    def mark(span: Column, free: Column) -> Column:
        return F.struct(span.alias("span"), free.alias("free"))

    def look_back(furthest: Column, span: Column) -> tuple[Column, Column]:
        other = span["place"] == len(PATTERNS)
        return F.when(other, furthest).otherwise(F.greatest(furthest, span["end"])), mark(span, other & (span["start"] >= furthest))

    def look_ahead(nearest: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        return (F.when(span["place"] == len(PATTERNS), nearest).otherwise(F.least(nearest, span["start"])),
                mark(span, item["free"] & (span["end"] <= nearest)))

    back = running(F.sort_array(F.concat(base, others)), F.lit(0), look_back, marked)
    ahead = running(F.reverse(back), F.lit(2**31 - 1), look_ahead, marked)
    free = F.reverse(F.transform(F.filter(ahead, lambda m: m["free"]), lambda m: m["span"]))
    return F.when((F.size(base) == 0) | (F.size(others) == 0), others).otherwise(free)


def scan(rows: DataFrame) -> DataFrame:
    """The rows with base (spans of the patterns) and others (long strings that
    touch none of them) in place of their text."""
    text = F.coalesce("text", F.lit(""))
    base = [matches(text, kind, i, *rule) for i, (kind, rule) in enumerate(PATTERNS.items())]
    kept = [c for c in rows.columns if c != "text"]
    found = F.transform(F.array(F.struct(F.sort_array(F.concat(*base)).alias("base"),
                                         matches(text, RANDOM, len(PATTERNS), LONG_STRING, 0, 20).alias("others"))),
                        lambda f: F.struct(f["base"].alias("base"), untouched(f["others"], f["base"]).alias("others")))[0]
    return rows.select(*kept, found.alias("found")).select(*kept, "found.base", "found.others")


def labelled_samples(scanned: DataFrame, most: int = 4_000) -> DataFrame:
    """value and label: random strings (1), and ordinary ones (0) with long words of the texts.

    At most ``most`` distinct words of letters alone, taken by hash, so that they
    do not outweigh identifiers with digits and signs.  What the patterns caught is
    left out: it is mostly hexadecimal, or a name that was assigned.
    """
    made = scanned.sparkSession.createDataFrame(labelled_strings(), "value string, label int")
    plain = scanned.select(F.explode("others.value").alias("value")).filter(F.col("value").rlike("^[A-Z]?[a-z]+$"))
    return made.unionByName(plain.distinct().orderBy(F.xxhash64("value")).limit(most).withColumn("label", F.lit(0)))


def character_pairs(strings: DataFrame) -> DataFrame:
    """Each string once for each of its neighbouring characters, as pair."""
    return strings.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))), lambda i: F.substr("value", i, F.lit(2)))))


def train(samples: DataFrame) -> DataFrame:
    """pair and ratio: log-likelihood ratio of the second character after the first.

    A character's rate after another one leans on its rate overall, so rare and
    unseen pairs have a ratio too.
    """
    spark = samples.sparkSession
    letters = F.split(F.lit(ALPHABET), "")
    every = spark.range(1).select(F.explode(letters).alias("first")).select(
        "first", F.explode(letters).alias("second")).withColumn("pair", F.concat("first", "second"))
    counts = character_pairs(samples).groupBy("pair").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("random"), F.count(F.when(F.col("label") == 0, 1)).alias("plain"))
    rates = every.join(counts, "pair", "left").fillna(0)
    for kind in ("random", "plain"):
        after, overall = (F.sum(kind).over(Window.partitionBy(c)) for c in ("first", "second"))
        share = (overall + 0.5) / (F.sum(kind).over(Window.partitionBy()) + 0.5 * len(ALPHABET))
        rates = rates.withColumn(f"{kind}_rate", (F.col(kind) + 5 * share) / (after + 5))
    return rates.select("pair", F.log(F.col("random_rate") / F.col("plain_rate")).alias("ratio"))


def random_strings(values: DataFrame, model: DataFrame, least_ratio: float = 12.0) -> DataFrame:
    """The distinct strings of ``value`` whose log-likelihood ratio is at least ``least_ratio``."""
    return (character_pairs(values.select("value").distinct()).join(F.broadcast(model), "pair")
            .groupBy("value").agg(F.sum("ratio").alias("ratio")).filter(F.col("ratio") >= least_ratio))


def find_secrets(rows: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Secrets of every text: the rows with base and spans in place of their text.

    ``rows`` has a unique row_id and text (NULL: empty).  ``base`` holds the
    patterns' spans and ``spans`` those and the random strings', sorted.
    Without ``samples`` (value, label) the models learn from ``labelled_samples``.
    """
    scanned = stored(scan(rows), "secret-scan")
    model = stored(train(samples if samples is not None else labelled_samples(scanned)), "secret-model")
    others = scanned.select("row_id", F.explode("others").alias("span"))
    secret = random_strings(others.select("span.value"), model).select("value")
    more = (others.withColumn("value", F.col("span.value")).join(secret, "value")
            .groupBy("row_id").agg(F.collect_list("span").alias("more")))
    both = F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    return scanned.join(more, "row_id", "left").withColumn("spans", both).drop("others", "more")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in text replaced by ``mask``.

    Spans that overlap are masked together; n_chars, if there is one, follows the text.
    """
    rows = numbered(docs)
    found = find_secrets(rows.select("row_id", F.col("row.text").alias("text"))).filter(F.size("spans") > 0)
    text = F.col("row.text")

    def clear(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.struct(
            at.alias("from"), F.greatest(at, span["start"]).alias("to"), (span["start"] >= at).alias("new"))

    def cut(block: Column) -> Column:
        """The clear text of a block of spans, each piece with a mask behind it."""
        first = block[0]["from"]
        part = F.substr(text, first + 1, F.element_at(block, -1)["to"] - first)
        return F.transform(F.array(part), lambda p: F.array_join(F.transform(block, lambda c: F.when(
            c["new"], F.concat(F.substr(p, c["from"] - first + 1, c["to"] - c["from"]), F.lit(mask))).otherwise("")), ""))[0]

    pieces = running(F.col("spans"), F.lit(0), clear, "struct<from:int,to:int,new:boolean>")
    masked = F.concat(F.array_join(F.transform(in_blocks(pieces), cut), ""), F.substr(text, F.array_max("spans.end") + 1))
    joined = rows.join(found.select("row_id", "spans"), "row_id", "left").withColumn(
        "masked", F.when(F.col("spans").isNotNull(), masked).otherwise(text))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("masked").cast(kind))
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and digest of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
