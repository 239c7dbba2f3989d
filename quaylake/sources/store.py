"""Curated tables, quarantine tables and their catalog entries.

Layout under one root folder (any Hadoop-compatible URI)::

    <root>/tables/<table>/<write>  Parquet files of one write, partitioned; never changed later
    <root>/lists/<table>           which folders make up the table (``quaylake.sources.folders``)
    <root>/staging/<write>         rows on their way into an upsert; removed after it
    <root>/failed_files/<dataset>  file versions that failed a load gate

Every write puts its rows into new folders and then adds a list that names them
next to the folders it left alone.  Until the list is there, nothing has changed;
from then on, everything has.  A stopped write therefore needs no repair, and a
reader sees the table before or after it, never in between.

In the session catalog, ``<database>.<dataset>`` is a view of the newest list, whose
partitions are registered with their folders.  A DataFrame opened earlier keeps
reading the folders it was opened on; the last ``KEPT`` states of a table stay.
There may be one writer per table; a second one fails without damage.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quaylake.datasets import Dataset
from quaylake.session import dynamic_partition_overwrite
from quaylake.sources.folders import FolderLists

BATCH_ID = "_batch_id"
KEPT = 10  # replaced states of a table that open readers may still use
TARGET_BYTES = 128 << 20  # of a data file


def _balanced(df: DataFrame, part: str | None) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    A ``rebalance`` lets adaptive execution split a partition value holding a
    large share of the rows over several tasks (and files), instead of one
    task writing it all as ``repartition`` would.
    """
    return df.hint("rebalance", part) if part else df.hint("rebalance")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Lakehouse:
    """Curated and quarantine tables under ``root``.

    A lakehouse opened again on the same root, in this session or another, finds
    its tables there.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "quaylake_" + uuid.uuid4().hex[:10]
        self.lists = FolderLists(spark, f"{self.root}/lists")
        self._registered: dict[str, int] = {}
        self._made: set[str] = set()
        self._replaced: list[tuple[str, int, set[str]]] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    # --- reading -------------------------------------------------------------
    def table_name(self, ds: Dataset) -> str:
        return f"{self.database}.{ds.name}"

    def exists(self, ds: Dataset) -> bool:
        return self.lists.newest(ds.name)[0] > 0

    def table(self, ds: Dataset) -> DataFrame:
        """The curated table, opened by name as it stands now."""
        self._register(ds)
        return self.spark.table(self.table_name(ds))

    def with_batches(self, ds: Dataset) -> DataFrame:
        """The curated table with the batch that last wrote each row (NULL: stored before any batch)."""
        return self.spark.table(self._register(ds))

    def partitions(self, ds: Dataset) -> dict[str, str]:
        """Folder of each partition, by its name; one unnamed partition if there is no partition column."""
        return self.lists.newest(ds.name)[1]

    def keys(self, ds: Dataset, among: DataFrame | None = None) -> DataFrame | None:
        """Distinct keys of the curated table, or None when it does not exist yet.

        ``among`` (one column of candidate keys, such as a batch's foreign
        keys) limits the result to keys a batch can use: the table is then
        scanned and semi-joined with the small candidate set rather than
        shuffled whole.
        """
        if not self.exists(ds):
            return None
        key = ds.key[0]
        keys = self.table(ds).select(key).filter(F.col(key).isNotNull())
        if among is not None:
            wanted = among.select(F.col(among.columns[0]).alias(key)).filter(F.col(key).isNotNull()).distinct()
            keys = keys.join(wanted, key, "left_semi")
        return keys.distinct()

    # --- curated writes ----------------------------------------------------
    def replace(self, ds: Dataset, df: DataFrame) -> None:
        """Write ``df`` as the whole table (first load, or a full rebuild)."""
        self._publish(ds, self._write(ds.name, self._physical(ds, df), self._part(ds)))

    def upsert(self, ds: Dataset, source: DataFrame, delete_keys: DataFrame | None = None) -> None:
        """Merge ``source`` (unique keys, typed) into the table by key.

        Replaces matched rows whole and inserts new keys.  Rows whose key is
        in ``delete_keys`` and not in ``source`` are removed; nothing else is
        deleted.  Only partitions that gain, lose or change rows are
        rewritten, and none is left empty.  ``source`` may name its batch in a
        column ``_batch_id``.
        """
        key, part = list(ds.key), self._part(ds)
        if delete_keys is None and not self.exists(ds):
            self._first_load(ds, self._physical(ds, source))
            return
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        rows = self._physical(ds, source)
        rows.write.parquet(staging)
        try:
            src = self.spark.read.schema(rows.schema).parquet(staging)
            if not part or not self.exists(ds):
                if not self._most_per_key(ds, src) and delete_keys is None:
                    return
                if not self.exists(ds):
                    self._publish(ds, self._write(ds.name, src, part))
                    return
            replaced = src.select(*key)
            if delete_keys is not None:
                replaced = replaced.unionByName(delete_keys.select(*key)).distinct()
            before, kept = self.with_batches(ds), {}
            if part:
                # Partitions that receive source rows, plus those holding a replaced key now.
                # The same job finds the most source rows of a key.
                found = (src.groupBy(*key).agg(F.count("*").alias("rows"), F.min(part).alias(part))
                         .unionByName(before.join(replaced, key, "left_semi").select(*key, F.lit(0).cast("long").alias("rows"), part))
                         .groupBy(part).agg(F.max("rows")).collect())
                if not self._unambiguous(ds, max((r[1] for r in found), default=0)) and delete_keys is None:
                    return
                touched = [r[0] for r in found]
                before = before.filter(F.col(part).isin(touched))
                names = {f"{part}={value}" for value in touched}
                kept = {name: folder for name, folder in self.partitions(ds).items() if name not in names}
            merged = before.join(replaced, key, "left_anti").select(*rows.columns).unionByName(src)
            self._publish(ds, kept | self._write(ds.name, merged, part))
        finally:
            self.lists.delete(staging)

    def _first_load(self, ds: Dataset, rows: DataFrame) -> None:
        """Write the rows of a first upsert where they stay, and make them the table once they are checked."""
        folders = self._write(ds.name, rows, self._part(ds))
        try:
            if folders and self._most_per_key(ds, self.spark.read.schema(rows.select(*ds.key).schema).parquet(*folders.values())):
                self._publish(ds, folders)
                folders = {}
        finally:
            for folder in folders.values():  # not part of any table
                self.lists.delete(folder)

    def _most_per_key(self, ds: Dataset, source: DataFrame) -> int:
        """The most rows that share a key, which is 1 unless there are none; several are refused."""
        return self._unambiguous(ds, source.groupBy(*ds.key).count().agg(F.max("count")).first()[0] or 0)

    @staticmethod
    def _unambiguous(ds: Dataset, most: int) -> int:
        if most > 1:
            raise ValueError(f"several source rows have the same {', '.join(ds.key)}: the merge into {ds.name} is ambiguous")
        return most

    def compact(self, ds: Dataset, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Rewrite partitions that lie in more files than their size needs.

        The rows are compared with the old ones before the table switches to the new
        files.  Returns table_name, partition_date, row_count, files_before and
        files_after for every partition.
        """
        part, folders = self._part(ds), self.partitions(ds)
        sizes = {name: [n for f, n in self.lists.inside(folder).items() if f.endswith(".parquet")] for name, folder in folders.items()}
        needed = {name: max(1, math.ceil(sum(files) / target_bytes)) for name, files in sizes.items()}
        scattered = {name for name, files in sizes.items() if len(files) > needed[name]}
        if scattered:
            name = F.concat(F.lit(f"{part}="), F.col(part).cast("string")) if part else F.lit("")
            rows = self.with_batches(ds)
            rows = rows.filter(name.isin(*scattered))
            large = {n: needed[n] for n in scattered if needed[n] > 1}
            file = F.lit(0).cast("long")
            if large:
                files = F.element_at(F.create_map(*[F.lit(x) for item in large.items() for x in item]), name)
                file = F.pmod(F.xxhash64(*ds.key), F.coalesce(files, F.lit(1)))
            new = self._write(ds.name, rows.withColumn("_file", file), part, spread=["_file"])
            rows = rows.drop(part or "")
            again = self.spark.read.schema(rows.schema).parquet(*new.values())
            if set(new) != scattered or self._content(again) != self._content(rows):
                raise RuntimeError(f"{ds.name} changed while its files were rewritten")
            self._publish(ds, folders | new)
        after = {n: sum(f.endswith(".parquet") for f in self.lists.inside(folder)) for n, folder in self.partitions(ds).items()}
        files = self.spark.createDataFrame([(n, len(sizes[n]), after[n]) for n in after], "name string, files_before long, files_after long")
        day = F.col(part) if part else F.lit(None).cast("date")
        counts = self.table(ds).groupBy(day.alias("partition_date")).agg(F.count("*").alias("row_count"))
        named = F.coalesce(F.concat(F.lit(f"{part}="), F.col("partition_date").cast("string")), F.lit(""))
        return counts.withColumn("name", named).join(files, "name").select(
            F.lit(ds.name).alias("table_name"), "partition_date", "row_count", "files_before", "files_after")

    @staticmethod
    def _content(rows: DataFrame) -> tuple:
        """Number of rows and a sum of their hashes, whatever their order."""
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())

    @staticmethod
    def _part(ds: Dataset) -> str | None:
        return ds.partition_by[0] if ds.partition_by else None

    @staticmethod
    def _physical(ds: Dataset, rows: DataFrame) -> DataFrame:
        """The stored columns: the dataset's, and the batch that wrote the row."""
        batch = F.col(BATCH_ID) if BATCH_ID in rows.columns else F.lit(None).cast("string")
        return rows.select(*ds.columns, batch.alias(BATCH_ID))

    def _write(self, table: str, rows: DataFrame, part: str | None, spread: list[str] | None = None) -> dict[str, str]:
        """Write rows to a new folder; the folders of its partitions by name."""
        folder = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        if spread:  # one file for each value, in each partition
            rows = rows.repartition(*filter(None, [part, *spread])).drop(*spread)
        else:
            rows = _balanced(rows, part)
        (rows.write.partitionBy(part) if part else rows.write).parquet(folder)
        made = {n: f"{folder}/{n}" for n in self.lists.inside(folder) if n.startswith(f"{part}=")} if part else {"": folder}
        self._made |= set(made.values())
        return made

    def _publish(self, ds: Dataset, folders: dict[str, str]) -> None:
        """Make these folders the table, and let go of states no reader should need."""
        number, before = self.lists.newest(ds.name)
        self.lists.add(ds.name, number + 1, folders)
        self._register(ds)
        self._replaced.append((ds.name, number, set(before.values()) - set(folders.values())))
        self.remove_replaced(ds, KEPT)

    def remove_replaced(self, ds: Dataset, keep: int = 0) -> None:
        """Drop all but the last ``keep`` replaced states of a table, once no reader needs them.

        Removes the files that this lakehouse object wrote itself; folders left by
        earlier runs are for the storage's own clean-up.
        """
        newest = {table: self.lists.newest(table)[0] for table in (ds.name, self._quarantine(ds))}
        for entry in list(self._replaced):
            table, number, folders = entry
            if table in newest and number < newest[table] - keep:
                if table == ds.name:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(ds)}_{number}")
                for folder in folders & self._made:
                    self.lists.delete(folder)
                self._replaced.remove(entry)

    # --- catalog -------------------------------------------------------------
    def _register(self, ds: Dataset) -> str:
        """Bring the catalog up to the newest list: its table, partitions and the view over them."""
        number, folders = self.lists.newest(ds.name)
        state = f"{self.table_name(ds)}_{number}"
        if self._registered.get(ds.name, 0) == number:  # also where there is no table yet
            return state
        part = self._part(ds)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ds.typed_schema().add(BATCH_ID, StringType()).fields)
        location = f"{self.root}/tables/{ds.name}" if part else folders.get("", "")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {state} ({schema}) USING parquet "
                       f"{f'PARTITIONED BY ({part})' if part else ''} LOCATION '{location}'")
        names = sorted(folders) if part else []
        for i in range(0, len(names), 1000):
            added = " ".join(f"PARTITION ({part} = '{n.partition('=')[2]}') LOCATION '{folders[n]}'" for n in names[i:i + 1000])
            self.spark.sql(f"ALTER TABLE {state} ADD IF NOT EXISTS {added}")
        columns = ", ".join(f"`{c}`" for c in ds.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(ds)} AS SELECT {columns} FROM {state}")
        self._registered[ds.name] = number
        return state

    # --- quarantine ----------------------------------------------------------
    def write_rejects(self, ds: Dataset, rejects: DataFrame, batch_id: str | Column, count: int | None = None) -> int:
        """Store rejects tagged with their batch id and return how many there were.

        ``batch_id`` is a string or a Column (one batch per distinct value).
        Each batch's rows replace that batch's earlier rows, so replaying a
        batch never doubles its rejects; new batches add.  Nothing is written,
        and no table created, when there are no rejects.
        """
        tagged = rejects.withColumn(BATCH_ID, F.lit(batch_id) if isinstance(batch_id, str) else batch_id)
        count = tagged.count() if count is None else count
        if count:
            self._replace_rejects(ds, tagged)
        return count

    def _replace_rejects(self, ds: Dataset, tagged: DataFrame, emptied: set[str] = frozenset()) -> None:
        """Store whole batches, and drop the folders in ``emptied`` that get no rows."""
        table = self._quarantine(ds)
        number, before = self.lists.newest(table)
        after = {n: f for n, f in before.items() if n not in emptied} | self._write(
            table, tagged.withColumn("batch", self._batch_folder()), "batch")
        self.lists.add(table, number + 1, after)
        self._replaced.append((table, number, set(before.values()) - set(after.values())))
        self.remove_replaced(ds, KEPT)

    @staticmethod
    def _quarantine(ds: Dataset) -> str:
        return f"{ds.name}_quarantine"

    @staticmethod
    def _batch_folder() -> Column:
        """A name for the batch that needs no escaping."""
        return F.substring(F.sha2(BATCH_ID, 256), 1, 32)

    def remove_rejects(self, ds: Dataset, mark: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Take rows out of the quarantine; returns them, or None if there is no quarantine.

        ``mark`` adds a boolean column ``unwanted`` to the rejects.  Only batches that
        lose rows are written again.
        """
        rejects = self.rejects(ds)
        if rejects is None:
            return None
        removed = mark(rejects).filter("unwanted").select(*rejects.columns).checkpoint(eager=True)
        names = {f"batch={r[0]}" for r in removed.select(self._batch_folder()).distinct().collect()}
        if names:
            left = mark(rejects).filter(~F.coalesce("unwanted", F.lit(False))).join(
                removed.select(BATCH_ID).distinct(), BATCH_ID, "left_semi")
            self._replace_rejects(ds, left.select(*rejects.columns), names)
        return removed

    def rejects(self, ds: Dataset) -> DataFrame | None:
        """All stored rejects of a dataset, batches' columns merged by name."""
        folders = self.lists.newest(self._quarantine(ds))[1]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders.values()) if folders else None

    def report_failed(self, ds: Dataset, versions: DataFrame) -> None:
        """Note file versions that failed a load gate, one row per ``batch_id``."""
        with dynamic_partition_overwrite(versions.sparkSession):
            (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{self.root}/failed_files/{ds.name}"))

    def failed_files(self, ds: Dataset) -> DataFrame | None:
        """File versions that failed a load gate, with their row counts."""
        return read_if_present(self.spark, f"{self.root}/failed_files/{ds.name}",
                               "source_file string, file_time timestamp, raw_rows long, rejected_rows long, "
                               "valid_rows long, status string, batch_id string")
