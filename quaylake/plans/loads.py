"""Load jobs over whole raw feeds, and the audits derived from them.

``load_all`` replays every landed file version of the three datasets (see
``quaylake.plans.replay``), stores each version's rejects under its batch id,
writes the curated tables and registers them in the catalog.  The remaining
functions answer questions about such a load; most of them need only the lazy
replay and never write.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.datasets import DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS, VERSION_COLUMNS
from quaylake.operators.dedupe import keep_first
from quaylake.operators.merge import cardinality_violations
from quaylake.operators.validate import split_valid_rejected
from quaylake.plans.curated import replays
from quaylake.plans.replay import (
    REASONS,
    ParentIndex,
    Replay,
    batch_id,
    recheck_parents,
    replay,
    replay_all,
)
from quaylake.plans.rules_sql import (
    ITEM_ORDER,
    ITEM_REASONS,
    ORDER_ORDER,
    ORDER_REASONS,
    PRODUCT_ORDER,
    PRODUCT_REASONS,
    date_of,
    tagged_versions,
    timestamp_of,
)
from quaylake.session import new_run_dir, written_once
from quaylake.sources.store import BATCH_ID, Lakehouse
from quaylake.sources.tables import Tables

ALL = ("products", "orders", "order_items")
LOG = logging.getLogger(__name__)

# DuckDB statements of the load results, over views named like the tables:
# tag every raw row per version, keep each key's latest valid winner, and
# keep stored rows no version replaced.  Items see parents as of arrival.
_TAGGED_PRODUCTS = tagged_versions("raw_products", "product_id", PRODUCT_ORDER, PRODUCT_REASONS)
_TAGGED_ORDERS = tagged_versions("raw_orders", "order_id", ORDER_ORDER, ORDER_REASONS)
_TAGGED_ITEM_ROWS = tagged_versions("raw_order_items", "id", ITEM_ORDER, ITEM_REASONS)
PRODUCT_REJECTS_SQL = f"SELECT * FROM ({_TAGGED_PRODUCTS}) WHERE reject_reasons IS NOT NULL"
ORDER_REJECTS_SQL = f"SELECT * FROM ({_TAGGED_ORDERS}) WHERE reject_reasons IS NOT NULL"
CURATED_PRODUCTS_SQL = (
    f"WITH w AS (SELECT * FROM ({_TAGGED_PRODUCTS}) WHERE reject_reasons IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_time DESC, source_file DESC) = 1) "
    "SELECT product_id, department_id, department, product_name FROM w UNION ALL "
    "SELECT product_id, department_id, department, product_name FROM stored_products "
    "WHERE product_id NOT IN (SELECT product_id FROM w)")
CURATED_ORDERS_SQL = (
    f"WITH w AS (SELECT * FROM ({_TAGGED_ORDERS}) WHERE reject_reasons IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_time DESC, source_file DESC) = 1) "
    f"SELECT order_num, order_id, user_id, {timestamp_of('order_timestamp')} AS order_timestamp, total_amount, "
    f"{date_of('date')} AS date FROM w UNION ALL "
    "SELECT order_num, order_id, user_id, CAST(order_timestamp AS TIMESTAMP), total_amount, date FROM stored_orders "
    "WHERE order_id NOT IN (SELECT order_id FROM w)")
VALID_ORDER_WINNERS_SQL = f"SELECT * FROM ({_TAGGED_ORDERS}) WHERE reject_reasons IS NULL"
_VALID_PRODUCT_WINNERS = f"SELECT * FROM ({_TAGGED_PRODUCTS}) WHERE reject_reasons IS NULL"
ITEMS_JUDGED_AT_ARRIVAL = (
    f"ti AS ({_TAGGED_ITEM_ROWS}), "
    "tagged AS (SELECT ti.* REPLACE (CASE WHEN ti.reject_reasons IS NOT NULL THEN ti.reject_reasons "
    f"WHEN NOT (ti.order_id IN (SELECT order_id FROM stored_orders) OR EXISTS (SELECT 1 FROM ({VALID_ORDER_WINNERS_SQL}) o "
    "WHERE o.order_id = ti.order_id AND (o.file_time < ti.file_time OR (o.file_time = ti.file_time "
    "AND o.source_file < ti.source_file)))) THEN 'unknown_order_id' "
    "WHEN NOT (ti.product_id IN (SELECT product_id FROM stored_products) OR EXISTS (SELECT 1 FROM "
    f"({_VALID_PRODUCT_WINNERS}) p "
    "WHERE p.product_id = ti.product_id AND (p.file_time < ti.file_time OR (p.file_time = ti.file_time "
    "AND p.source_file < ti.source_file)))) THEN 'unknown_product_id' END AS reject_reasons) FROM ti)")
ORDER_ITEM_REJECTS_SQL = f"WITH {ITEMS_JUDGED_AT_ARRIVAL} SELECT * FROM tagged WHERE reject_reasons IS NOT NULL"
CURATED_ORDER_ITEMS_SQL = (
    f"WITH {ITEMS_JUDGED_AT_ARRIVAL} SELECT id, order_id, user_id, days_since_prior_order, product_id, "
    f"add_to_cart_order, reordered, {timestamp_of('order_timestamp')} AS order_timestamp, {date_of('date')} AS date "
    "FROM tagged WHERE reject_reasons IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_time DESC, source_file DESC) = 1")
STORED_ORDER_KEYS_SQL = "SELECT DISTINCT order_id FROM stored_orders WHERE order_id IS NOT NULL"
_ALL_TAGGED = (
    f"{ITEMS_JUDGED_AT_ARRIVAL}, allrows AS ("
    f"SELECT 'products' AS dataset, source_file, file_time, reject_reasons FROM ({_TAGGED_PRODUCTS}) UNION ALL "
    f"SELECT 'orders', source_file, file_time, reject_reasons FROM ({_TAGGED_ORDERS}) UNION ALL "
    "SELECT 'order_items', source_file, file_time, reject_reasons FROM tagged)")
VERSION_COUNTS_SQL = (
    f"WITH {_ALL_TAGGED} SELECT dataset, source_file, file_time, count(*) AS raw_rows, "
    "count(reject_reasons) AS rejected_rows, count(*) - count(reject_reasons) AS valid_rows, "
    "CASE WHEN count(*) = count(reject_reasons) THEN 'failed_no_valid_rows' ELSE 'loaded' END AS status "
    "FROM allrows GROUP BY dataset, source_file, file_time")
REJECTS_BY_VERSION_AND_REASON_SQL = (
    f"WITH {_ALL_TAGGED} SELECT dataset, source_file, file_time, reject_reasons, count(*) AS rows "
    "FROM allrows WHERE reject_reasons IS NOT NULL GROUP BY dataset, source_file, file_time, reject_reasons")
REJECT_LABELS_SQL = (
    f"WITH {_ALL_TAGGED} SELECT dataset, label, count(*) AS rows FROM (SELECT dataset, unnest(CASE WHEN "
    "starts_with(reject_reasons, 'duplicate:') THEN [reject_reasons] ELSE string_split(reject_reasons, ',') END) "
    "AS label FROM allrows WHERE reject_reasons IS NOT NULL) GROUP BY dataset, label")
ORDER_VERSION_REJECTS_SQL = (
    "SELECT source_file, file_time, count(reject_reasons) AS rejected, count(reject_reasons) > 0 AS written "
    f"FROM ({_TAGGED_ORDERS}) GROUP BY source_file, file_time")
MOVED_ORDERS_SQL = (
    f"SELECT s.order_id, s.date AS old_date, c.date AS new_date FROM stored_orders s JOIN ({CURATED_ORDERS_SQL}) c "
    "ON s.order_id = c.order_id WHERE s.date IS DISTINCT FROM c.date")
EMPTIED_DATES_SQL = (
    "SELECT date, count(*) AS rows_before FROM stored_orders "
    f"WHERE date NOT IN (SELECT date FROM ({CURATED_ORDERS_SQL})) GROUP BY date")
LATE_ORPHANS_SQL = (
    f"WITH {ITEMS_JUDGED_AT_ARRIVAL}, fl AS (SELECT order_id, min(file_time) AS order_loaded_time "
    f"FROM ({VALID_ORDER_WINNERS_SQL}) GROUP BY order_id) "
    "SELECT t.id, t.order_id, t.source_file, t.file_time AS item_file_time, fl.order_loaded_time FROM tagged t "
    "JOIN fl ON t.order_id = fl.order_id WHERE t.reject_reasons = 'unknown_order_id' "
    f"AND t.order_id IN (SELECT order_id FROM ({CURATED_ORDERS_SQL}))")
LAST_WRITER_SQL = (
    f"WITH w AS (SELECT * FROM ({_TAGGED_ORDERS}) WHERE reject_reasons IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_time DESC, source_file DESC) = 1) "
    f"SELECT c.order_id, w.source_file, w.file_time FROM ({CURATED_ORDERS_SQL}) c LEFT JOIN w ON c.order_id = w.order_id")

MULTI_MATCHED_STORED_ORDERS_SQL = (
    "SELECT order_id, count(*) AS source_rows, count(DISTINCT source_file) AS source_files "
    f"FROM raw_orders WHERE {ORDER_REASONS} IS NULL AND order_id IN (SELECT order_id FROM stored_orders) "
    "GROUP BY order_id HAVING count(*) >= 2")


# --- running the load ------------------------------------------------------------

def load_all(spark: SparkSession, folder: str, lake: Lakehouse,
             datasets: tuple[str, ...] = ALL) -> dict[str, Replay]:
    """Load every raw version of ``datasets`` from ``folder`` into ``lake``."""
    t = Tables(spark, folder)
    return load_feeds(t.raw_all(), t.stored_all(), lake, datasets)


def judge_feeds(raw: dict[str, DataFrame], stored: dict[str, DataFrame | None], datasets: tuple[str, ...] = ALL) -> dict[str, Replay]:
    """Judge every version of the raw feeds, written once per dataset into the shared folder.

    Items are judged against the written parents, so their feeds are judged too.
    """
    needed = set(datasets) | ({"orders", "products"} if "order_items" in datasets else set())
    done: dict[str, Replay] = {}
    for name in (n for n in ALL if n in needed):
        ds = DATASETS[name]
        parents = {fk.parent: done[fk.parent].parent_index() for fk in ds.parents}
        done[name] = Replay(ds, written_once(replay(ds, raw[name], stored.get(name), parents).rows, "judged"), stored.get(name))
    return done


def load_feeds(raw: dict[str, DataFrame], stored: dict[str, DataFrame | None], lake: Lakehouse,
               datasets: tuple[str, ...] = ALL) -> dict[str, Replay]:
    """Load every version of the raw feeds onto the stored tables, into ``lake``.

    Rejects, counts and the rows to upsert are all read from one judged copy of the
    feeds.  A file without valid rows is quarantined and reported in
    ``lake.failed_files``; the others load.
    """
    done = judge_feeds(raw, stored, datasets)
    for name in datasets:
        state = done[name]
        ds = state.dataset
        lake.write_rejects(ds, state.rejects, batch_id())
        lake.report_failed(ds, state.batch_counts().filter(F.col("status") != "loaded").withColumn("batch_id", batch_id()))
        if not lake.exists(ds) and state.stored is not None:
            lake.replace(ds, state.stored.dropDuplicates(list(ds.key)))
        lake.upsert(ds, state.written.withColumn(BATCH_ID, batch_id()))
    return done


def _loaded_lake(spark: SparkSession, folder: str, datasets: tuple[str, ...]) -> Lakehouse:
    lake = Lakehouse(spark, new_run_dir(spark, "lake"))
    load_all(spark, folder, lake, datasets)
    return lake


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load all product files onto the stored catalogue; the curated table by name."""
    return _loaded_lake(spark, folder, ("products",)).table(PRODUCTS)


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load all order files onto the stored orders; the curated table by name."""
    return _loaded_lake(spark, folder, ("orders",)).table(ORDERS)


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three feeds, items judged against parents at arrival; items by name."""
    return _loaded_lake(spark, folder, ALL).table(ORDER_ITEMS)


def presence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each curated table, read by name after loading.

    The check is best effort: a table that cannot be read is reported with
    no count, and the load it follows stays in place.
    """
    lake = _loaded_lake(spark, folder, ALL)
    return presence_of(lake)


def presence_of(lake: Lakehouse) -> DataFrame:
    """One row per curated table: its name and row count (NULL if it cannot be read)."""
    rows = []
    for n in ALL:
        try:
            rows.append((n, lake.table(DATASETS[n]).count()))
        except Exception as err:  # reported as a missing count; the load is not undone
            rows.append((n, None))
            LOG.warning("presence check of %s failed: %s", n, err)
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint")


def catalog_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each curated table's partitions and row counts, as the catalog shows them."""
    lake = _loaded_lake(spark, folder, ALL)
    parts = []
    for n in ALL:
        ds = DATASETS[n]
        table = lake.table(ds)
        part = F.col("date") if ds.partition_by else F.lit(None).cast("date")
        parts.append(table.groupBy(part.alias("partition_date"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(n).alias("table_name"), "partition_date", "row_count"))
    return reduce(DataFrame.unionByName, parts)


# --- rejects and counts --------------------------------------------------------------

def products_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).products.rejects


def orders_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).orders.rejects


def order_items_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).order_items.rejects


def _tag(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("dataset"), *df.columns)


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and file version: raw, rejected, valid rows and gate status."""
    r = replays(spark, folder)
    return reduce(DataFrame.unionByName, [_tag(r[n].batch_counts(), n) for n in ALL])


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day and dataset: files, raw rows, rejected rows, reject share, failed files.

    A monitoring view of the load: a sudden rise in the reject share or in
    failed files points at a broken upstream export.
    """
    counts = batch_counts(spark, folder)
    return (counts.groupBy(F.to_date("file_time").alias("landing_date"), "dataset")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("raw_rows").alias("raw_rows"),
                 F.sum("rejected_rows").alias("rejected_rows"),
                 F.count_if(F.col("status") != "loaded").alias("failed_files"))
            .withColumn("reject_share", F.col("rejected_rows") / F.col("raw_rows"))
            .select("landing_date", "dataset", "files", "raw_rows", "rejected_rows", "reject_share",
                    "failed_files"))


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order file version: rejects the quarantine append writes, and whether it writes."""
    counts = replays(spark, folder).orders.batch_counts()
    return counts.select("source_file", "file_time", F.col("rejected_rows").alias("rejected"),
                         (F.col("rejected_rows") > 0).alias("written"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: every raw row is rejected or valid; stored rows before and after.

    Each figure is its own aggregate; the figures meet by a union and one
    grouped sum, so no join is needed to put them on one row.
    """
    r = replays(spark, folder)
    figures = ["source_rows", "rejected_rows", "valid_rows", "stored_before", "stored_after", "new_keys"]

    def part(n: str, df: DataFrame, **exprs: Column) -> DataFrame:
        return df.agg(*[e.alias(k) for k, e in exprs.items()]).select(
            F.lit(n).alias("dataset"),
            *[(F.col(f) if f in exprs else F.lit(0)).cast("bigint").alias(f) for f in figures])

    parts = []
    for n in ALL:
        state = r[n]
        key = state.dataset.key[0]
        parts.append(part(n, state.rows, source_rows=F.count(F.lit(1)),
                          rejected_rows=F.count_if(F.col(REASONS).isNotNull()),
                          valid_rows=F.count_if(F.col(REASONS).isNull())))
        new = state.curated_columns()
        parts.append(part(n, new, stored_after=F.count(F.lit(1))))
        if state.stored is not None:
            parts.append(part(n, state.stored, stored_before=F.count(F.lit(1))))
            new = new.join(state.stored.select(key), key, "left_anti")
        parts.append(part(n, new, new_keys=F.count_distinct(key)))
    return (reduce(DataFrame.unionByName, parts).groupBy("dataset")
            .agg(*[F.sum(f).cast("bigint").alias(f) for f in figures]))


def all_rejects(r) -> DataFrame:
    """The three quarantines as one bag, columns unioned by name, tagged by dataset."""
    frames = [_tag(r[n].rejects, n) for n in ALL]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    order = ["dataset", "product_id", "department_id", "department", "product_name", "order_num",
             "order_id", "user_id", "order_timestamp", "total_amount", "date", "id",
             "days_since_prior_order", "add_to_cart_order", "reordered", "source_file", "file_time",
             "reject_reasons"]
    return merged.select(*order)


def quarantine_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return all_rejects(replays(spark, folder))


def reject_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per dataset, file version and full reason text."""
    r = replays(spark, folder)
    frames = [_tag(r[n].rejects.select(*VERSION_COLUMNS, REASONS), n) for n in ALL]
    return (reduce(DataFrame.unionByName, frames)
            .groupBy("dataset", "source_file", "file_time", REASONS)
            .agg(F.count(F.lit(1)).alias("rows")))


def reject_labels(reasons: Column) -> Column:
    """Single rule labels of a reason text; a ``duplicate:`` label stays whole."""
    return F.when(reasons.startswith("duplicate:"), F.array(reasons)).otherwise(F.split(reasons, ","))


def reject_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each single label fired per dataset."""
    r = replays(spark, folder)
    frames = [_tag(r[n].rejects.select(REASONS), n) for n in ALL]
    return (reduce(DataFrame.unionByName, frames)
            .select("dataset", F.explode(reject_labels(F.col(REASONS))).alias("label"))
            .groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows")))


def late_children(spark: SparkSession, folder: str) -> DataFrame:
    """Item rejects for a missing order whose order loads in a later version."""
    r = replays(spark, folder)
    orphans = r.order_items.rejects.filter(F.col(REASONS) == "unknown_order_id")
    final_keys = r.orders.curated.select("order_id")
    loaded = r.orders.first_loaded().select("order_id", F.col("file_time").alias("order_loaded_time"))
    return (orphans.join(final_keys, "order_id", "left_semi")
            .join(loaded, "order_id")
            .select("id", "order_id", "source_file", F.col("file_time").alias("item_file_time"),
                    "order_loaded_time"))


# --- history of the curated tables --------------------------------------------------

def order_row_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per curated order, the file version that last wrote it (NULL: stored row)."""
    return replays(spark, folder).orders.lineage


def orders_as_of(spark: SparkSession, folder: str, instant: str = "2025-03-01 00:00:00") -> DataFrame:
    """The curated orders as they stood at ``instant`` (UTC): versions landed by then."""
    t = Tables(spark, folder)
    raw = t.raw("orders").filter(F.col("file_time") <= F.lit(instant).cast("timestamp"))
    return replay(ORDERS, raw, t.stored("orders")).curated


def _same_row(cols: list[str], left: str, right: str) -> Column:
    """Null-safe, NaN-equal comparison of two rows' columns."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def _key_history(state: Replay) -> DataFrame:
    """Per key, the stored row (if any) then every valid winner in landing order.

    Columns: the typed data columns, ``source_file``, ``file_time`` (NULL for
    the stored row) and ``_prev``, the struct of the row it replaced (NULL for
    an insert).
    """
    ds = state.dataset
    cols = ds.columns
    rows = state.valid.select(*cols, *VERSION_COLUMNS)
    if state.stored is not None:
        stored = state.stored.select(*cols, F.lit(None).cast("string").alias("source_file"),
                                     F.lit(None).cast("timestamp").alias("file_time"))
        rows = stored.unionByName(rows)
    w = Window.partitionBy(*ds.key).orderBy(F.col("file_time").asc_nulls_first(),
                                           F.col("source_file").asc_nulls_first())
    return rows.withColumn("_row", F.struct(*cols)).withColumn("_prev", F.lag("_row").over(w))


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order file version with a valid winner: keys inserted, updated, unchanged."""
    state = replays(spark, folder).orders
    hist = _key_history(state).filter(F.col("file_time").isNotNull())
    cols = ORDERS.columns
    same = _same_row(cols, "_row", "_prev")
    return (hist.groupBy(*VERSION_COLUMNS)
            .agg(F.count_if(F.col("_prev").isNull()).alias("inserted"),
                 F.count_if(F.col("_prev").isNotNull() & ~same).alias("updated"),
                 F.count_if(F.col("_prev").isNotNull() & same).alias("unchanged")))


def product_change_history(spark: SparkSession, folder: str,
                           stored_from: str = "2025-01-01 00:00:00") -> DataFrame:
    """Type-2 history of product attributes across loaded product files."""
    state = replays(spark, folder).products
    attrs = ["department_id", "department", "product_name"]
    valid = state.valid.select("product_id", *attrs, F.col("file_time").alias("valid_from"),
                               "source_file")
    stored = state.stored.select("product_id", *attrs,
                                 F.lit(stored_from).cast("timestamp").alias("valid_from"),
                                 F.lit("").alias("source_file"))
    seq = stored.unionByName(valid)
    w = Window.partitionBy("product_id").orderBy("valid_from", "source_file")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(a).eqNullSafe(F.lag(a).over(w)) for a in attrs])
    opened = (seq.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_changed", changed)
              .filter(F.col("_first") | F.col("_changed")))
    # Two changes landing at the same instant: the later file's row stands.
    same_instant = Window.partitionBy("product_id", "valid_from").orderBy(F.desc("source_file"))
    opened = opened.withColumn("_rn", F.row_number().over(same_instant)).filter(F.col("_rn") == 1)
    nxt = Window.partitionBy("product_id").orderBy("valid_from")
    return opened.select("product_id", *attrs, "valid_from",
                         F.lead("valid_from").over(nxt).alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def item_partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Item upserts that moved a row to another date partition, with the file that moved it.

    Each valid winner that replaced an item row with a different date is one
    move: the item's id, the date it left, the date it moved to, and the file
    version that wrote it.  Moves like these are what empty a partition.
    """
    hist = _key_history(replays(spark, folder).order_items)
    moved = hist.filter(F.col("_prev").isNotNull() & ~F.col("date").eqNullSafe(F.col("_prev.date")))
    return moved.select("id", F.col("_prev.date").alias("old_date"), F.col("date").alias("new_date"),
                        "source_file", "file_time")


def order_partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose date partition changed between the stored and loaded tables."""
    state = replays(spark, folder).orders
    old = state.stored.select("order_id", F.col("date").alias("old_date"))
    new = state.curated.select("order_id", F.col("date").alias("new_date"))
    return old.join(new, "order_id").filter(~F.col("old_date").eqNullSafe(F.col("new_date")))


def emptied_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Date partitions with stored rows before loading and none after."""
    state = replays(spark, folder).orders
    before = state.stored.groupBy("date").agg(F.count(F.lit(1)).alias("rows_before"))
    after = state.curated.select("date").distinct()
    return before.join(after, "date", "left_anti")


# --- upsert of one combined batch ---------------------------------------------------------

def orders_batch_source(raw: DataFrame) -> DataFrame:
    """All raw order rows as one batch: latest per key, rules applied, typed."""
    kept, _ = keep_first(raw.select(*ORDERS.columns, *VERSION_COLUMNS), ["order_id"],
                         ORDERS.dedupe_order() + [F.col(c).asc_nulls_last() for c in VERSION_COLUMNS])
    valid, _ = split_valid_rejected(kept, ORDERS.rules)
    return valid.select(*ORDERS.typed_columns())


def upsert_orders_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw orders, as one batch, into a table holding stored_orders."""
    t = Tables(spark, folder)
    lake = Lakehouse(spark, new_run_dir(spark, "upsert"))
    lake.replace(ORDERS, t.stored("orders"))
    lake.upsert(ORDERS, orders_batch_source(t.raw("orders")))
    return lake.table(ORDERS)


def upsert_cardinality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order keys that two or more valid raw rows would merge into."""
    t = Tables(spark, folder)
    valid, _ = split_valid_rejected(t.raw("orders"), ORDERS.rules)
    return cardinality_violations(t.stored("orders").select("order_id"), valid, "order_id")


def parent_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order keys of the stored orders table, for the item parent check."""
    t = Tables(spark, folder)
    return t.stored("orders").select("order_id").filter(F.col("order_id").isNotNull()).distinct()


# --- reload ----------------------------------------------------------------------------

def _second_pass(state: Replay, parents: dict[str, ParentIndex] | None) -> DataFrame:
    """The curated table after replaying every version again on top of itself.

    Only parent checks can judge a row differently the second time, so the
    first pass's tagged rows are reused with their parent labels re-judged.
    """
    rows = recheck_parents(state, parents or {})
    return Replay(state.dataset, rows, state.curated).curated


def changes_by_key(name: str, key: str, cols: list[str], before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("_a"))
    j = b.join(a, "_k", "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_a").isNull(), F.lit("removed"))
              .when(~_same_row(cols, "_b", "_a"), F.lit("changed")))
    return (j.select(F.lit(name).alias("dataset"), F.col("_k").alias("key_value"), change.alias("change"))
            .filter(F.col("change").isNotNull()))


def reload_converges(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose curated row differs after reloading every file a second time."""
    t = Tables(spark, folder)
    r = replay_all(t.raw_all(), t.stored_all())
    parents = {"orders": ParentIndex.always(r.orders.curated, "order_id"),
               "products": ParentIndex.always(r.products.curated, "product_id")}
    out = []
    for n in ALL:
        state = r[n]
        after = _second_pass(state, parents if n == "order_items" else None)
        out.append(changes_by_key(n, state.dataset.key[0], state.dataset.columns, state.curated, after))
    return reduce(DataFrame.unionByName, out)
