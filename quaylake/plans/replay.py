"""Load many raw file versions at once, with the result of loading them one by one.

A file version is one ``(source_file, file_time)``; versions load in
``file_time``, then ``source_file`` order.  Loading them one at a time is a
driver loop of thousands of small jobs, so this module states the same result
as one plan:

* Dedupe, rules and the no-valid-rows gate only look inside a version, so they
  run for all versions together, grouped by version and key.
* The curated table only grows and a later version replaces a key whole, so
  the final row of a key is the valid winner of the latest version holding
  one, or else the stored row: one grouped maximum.
* A parent key, once loaded, stays.  A child row in version ``v`` therefore
  finds its parent exactly when the parent key was stored before loading or
  first loaded by a version ordered before ``v``.  The first-load version per
  key is one grouped ``min``, joined to the children.

The per-batch path in ``quaylake.plans.batch`` (used by streams) and this
replay give the same tables; the tests check that by brute force.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylake.datasets import DATASETS, VERSION_COLUMNS, Dataset
from quaylake.functions.rules import reasons
from quaylake.operators.dedupe import FIRST, flag_first
from quaylake.operators.integrity import first_missing
from quaylake.operators.merge import latest_per_key

REASONS = "reject_reasons"
SINCE = "_since"


def before_all_versions() -> Column:
    """Marks keys known before any file version: sorts below every real version."""
    return F.struct(F.lit("0001-01-01 00:00:00").cast("timestamp").alias("file_time"),
                    F.lit("").alias("source_file"))


def version_of(prefix: str = "") -> Column:
    """The landing-order tuple of a row: (file_time, source_file)."""
    return F.struct(F.col(prefix + "file_time").alias("file_time"),
                    F.col(prefix + "source_file").alias("source_file"))


def batch_id() -> Column:
    """Quarantine batch id of a version: its file key and landing instant."""
    return F.concat_ws("@", F.col("source_file"),
                       F.date_format("file_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


@dataclass(frozen=True)
class ParentIndex:
    """Keys of a parent dataset with the version that first made each known.

    ``since`` has columns ``_pk`` and ``_since`` (a (file_time, source_file)
    struct, ``before_all_versions()`` for stored keys).
    """

    since: DataFrame

    @staticmethod
    def build(key: str, stored: DataFrame | None, loaded: DataFrame | None) -> "ParentIndex":
        parts = []
        if stored is not None:
            parts.append(stored.select(F.col(key).alias("_pk"))
                         .filter(F.col("_pk").isNotNull())
                         .withColumn(SINCE, before_all_versions()))
        if loaded is not None:
            parts.append(loaded.select(F.col(key).alias("_pk"), version_of().alias(SINCE)))
        if not parts:
            raise ValueError("a parent index needs stored or loaded keys")
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return ParentIndex(union.groupBy("_pk").agg(F.min(SINCE).alias(SINCE)))

    @staticmethod
    def always(keys: DataFrame, key: str) -> "ParentIndex":
        """Every key known from the start (used when all parents are loaded)."""
        return ParentIndex(keys.select(F.col(key).alias("_pk")).filter(F.col("_pk").isNotNull())
                           .distinct().withColumn(SINCE, before_all_versions()))


@dataclass
class Replay:
    """All raw rows of a dataset, tagged as they would be by loading each version.

    ``rows`` keeps every raw column, the version columns and ``reject_reasons``
    (NULL exactly for the rows that load).  ``loading`` may give those rows by a
    plan of their own, which leaves out the others before it looks for parents.
    """

    dataset: Dataset
    rows: DataFrame
    stored: DataFrame | None
    loading: DataFrame | None = None

    @cached_property
    def rejects(self) -> DataFrame:
        """The quarantine rows: raw values, version, reasons.  A bag."""
        cols = self.dataset.columns + list(VERSION_COLUMNS) + [REASONS]
        return self.rows.filter(F.col(REASONS).isNotNull()).select(*cols)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid winners, typed, with their version columns."""
        loading = self.rows.filter(F.col(REASONS).isNull()) if self.loading is None else self.loading
        return loading.select(*self.dataset.typed_columns(), *VERSION_COLUMNS)

    @cached_property
    def written(self) -> DataFrame:
        """Per key, the valid winner of the latest version: what the upserts left."""
        return latest_per_key(self.valid, self.dataset.key, ["file_time", "source_file"])

    @cached_property
    def curated(self) -> DataFrame:
        """The final curated table: stored rows no version replaced, plus ``written``.

        Stored rows and valid winners meet in one grouped maximum per key,
        ranked (stored first, then versions in landing order): one shuffle,
        partially aggregated, and no join back.
        """
        return self.curated_columns(*self.dataset.columns)

    def curated_columns(self, *columns: str) -> DataFrame:
        """The final curated table with only these columns and its key.

        The maximum of whole rows hides from Spark which columns are used, so a report
        over a few of them names them here and the others are never shuffled.  A key has
        one valid winner in a version, and stored rows of one key are copies, so the
        columns left out never decide which row stays.
        """
        cols = [c for c in self.dataset.columns if c in columns or c in self.dataset.key]
        valid = self.valid.select(*cols, F.struct(F.lit(1).alias("p"), version_of().alias("v")).alias("_rank"))
        if self.stored is None:
            return latest_per_key(valid, self.dataset.key, ["_rank"]).select(*cols)
        stored = self.stored.select(*cols, F.struct(F.lit(0).alias("p"), before_all_versions().alias("v"))
                                    .alias("_rank"))
        return latest_per_key(stored.unionByName(valid), self.dataset.key, ["_rank"]).select(*cols)

    @cached_property
    def lineage(self) -> DataFrame:
        """Per final key, the version that last wrote it (NULLs: the stored row)."""
        key = list(self.dataset.key)
        writers = self.written.select(*key, *VERSION_COLUMNS)
        return self.curated.select(*key).join(writers, key, "left")

    def first_loaded(self) -> DataFrame:
        """Per loaded key, the first version whose valid winner held it."""
        key = list(self.dataset.key)
        return (self.valid.groupBy(*key)
                .agg(F.min(version_of()).alias(SINCE))
                .select(*key, F.col(f"{SINCE}.file_time").alias("file_time"),
                        F.col(f"{SINCE}.source_file").alias("source_file")))

    def parent_index(self) -> ParentIndex:
        key = self.dataset.key[0]
        return ParentIndex.build(key, self.stored, self.valid)

    def batch_counts(self) -> DataFrame:
        """Per version: raw, rejected and valid rows, and the gate status."""
        return (self.rows.groupBy(*VERSION_COLUMNS)
                .agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.count_if(F.col(REASONS).isNotNull()).alias("rejected_rows"),
                     F.count_if(F.col(REASONS).isNull()).alias("valid_rows"))
                .withColumn("status", F.when(F.col("valid_rows") == 0, F.lit("failed_no_valid_rows"))
                            .otherwise(F.lit("loaded"))))


def tag_versions(ds: Dataset, raw: DataFrame, parents: dict[str, ParentIndex] | None = None,
                 **dedupe_options) -> DataFrame:
    """Tag every raw row with its reasons, as per-version loading would.

    Order of judgement per row: lost the dedupe (``duplicate:<keys>`` alone);
    else the failed row rules; else the first missing parent.  A parent index
    of None skips that check (absent parent table).
    """
    return check_parents(ds, tag_rows(ds, raw, **dedupe_options), parents)


def tag_rows(ds: Dataset, raw: DataFrame, **dedupe_options) -> DataFrame:
    """Tag every raw row with the reasons found in its own version: lost the dedupe, or failed rules."""
    group = list(VERSION_COLUMNS) + list(ds.key)
    flagged = flag_first(raw.select(*ds.columns, *VERSION_COLUMNS), group, ds.dedupe_order(),
                         **dedupe_options)
    row_reasons = F.when(~F.col(FIRST), F.lit(ds.duplicate_label)).otherwise(reasons(ds.rules))
    return flagged.withColumn(REASONS, row_reasons).drop(FIRST)


def _checks(ds: Dataset, parents: dict[str, ParentIndex] | None) -> list:
    """The parents to look for, in order, with their keys; absent tables skip."""
    checks = [(fk, (parents or {}).get(fk.parent)) for fk in ds.parents]
    return [(fk, idx) for fk, idx in checks if idx is not None]


def with_parents(ds: Dataset, tagged: DataFrame, parents: dict[str, ParentIndex] | None) -> DataFrame:
    """The rows without reasons whose parents were all known before their own version."""
    rows = tagged.filter(F.col(REASONS).isNull())
    for fk, idx in _checks(ds, parents):
        since = idx.since.select(F.col("_pk").alias("_k"), F.col(SINCE).alias("_s"))
        rows = rows.join(since, (F.col(fk.column) == F.col("_k")) & (F.col("_s") < version_of())).select(*tagged.columns)
    return rows


def check_parents(ds: Dataset, tagged: DataFrame, parents: dict[str, ParentIndex] | None) -> DataFrame:
    """Give rows without reasons the label of their first missing parent.

    Each parent check is a left join of the children with the parent's keys
    and their first-load versions; a key counts only if it was known before
    the child's own version.
    """
    checks = _checks(ds, parents)
    if not checks:
        return tagged
    present_cols = []
    for i, (fk, idx) in enumerate(checks):
        alias = f"_p{i}"
        since = idx.since.select(F.col("_pk").alias(alias + "_k"), F.col(SINCE).alias(alias + "_s"))
        needs = F.col(REASONS).isNull()
        tagged = tagged.join(since, needs & (F.col(fk.column) == F.col(alias + "_k")), "left")
        known = F.col(alias + "_s").isNotNull() & (F.col(alias + "_s") < version_of())
        tagged = tagged.withColumn(alias, known).drop(alias + "_k", alias + "_s")
        present_cols.append((F.col(alias), fk.label))
    missing = first_missing(present_cols)
    out = tagged.withColumn(REASONS, F.when(F.col(REASONS).isNull(), missing).otherwise(F.col(REASONS)))
    return out.drop(*[f"_p{i}" for i in range(len(checks))])


def recheck_parents(state: "Replay", parents: dict[str, ParentIndex]) -> DataFrame:
    """The tagged rows of ``state`` judged again against other parent keys.

    Dedupe and row rules look only inside a version, so a second judgement
    can change only the parent labels: rows carrying one are cleared and
    checked again; every other reason stands.
    """
    labels = [fk.label for fk in state.dataset.parents]
    rows = state.rows
    if labels:
        rows = rows.withColumn(REASONS, F.when(F.col(REASONS).isin(*labels), F.lit(None).cast("string"))
                               .otherwise(F.col(REASONS)))
    return check_parents(state.dataset, rows, parents)


def replay(ds: Dataset, raw: DataFrame, stored: DataFrame | None,
           parents: dict[str, ParentIndex] | None = None, **dedupe_options) -> Replay:
    """Replay every version of ``raw`` onto ``stored`` (None: start empty)."""
    tagged = tag_rows(ds, raw, **dedupe_options)
    return Replay(ds, check_parents(ds, tagged, parents), stored, with_parents(ds, tagged, parents))


@dataclass
class Replays:
    products: Replay
    orders: Replay
    order_items: Replay

    def __getitem__(self, name: str) -> Replay:
        return getattr(self, name)


def replay_all(raw: dict[str, DataFrame], stored: dict[str, DataFrame | None],
               **dedupe_options) -> Replays:
    """Replay all three datasets; items see parents as they stood on arrival."""
    products = replay(DATASETS["products"], raw["products"], stored.get("products"), **dedupe_options)
    orders = replay(DATASETS["orders"], raw["orders"], stored.get("orders"), **dedupe_options)
    parents = {"orders": orders.parent_index(), "products": products.parent_index()}
    items = replay(DATASETS["order_items"], raw["order_items"], stored.get("order_items"),
                   parents, **dedupe_options)
    return Replays(products, orders, items)
