"""Spark session settings that the load semantics depend on.

Timestamps are zone-less text read as UTC, failed parses must give NULL under
ANSI mode, and adaptive execution re-plans joins and splits skewed partitions at
run time.  ``prepare_session`` applies the SQL settings to any session, so jobs
behave the same on a session someone else built.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the rules and reports rely on.
SEMANTIC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}

# Execution settings: adaptive re-planning, runtime broadcast only of measured
# small sides, and skew splitting for joins.
EXECUTION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Shuffles start with at least so many partitions, and with one for so much Parquet of the largest
# table that was read; adaptive execution joins small ones.  With a fixed number, the rows that
# one task sorts would grow with the tables.
FIRST_PARTITIONS = 128
TABLE_BYTES_PER_PARTITION = 4 << 20
FIRST_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# So much of a Parquet file is read by one task, unless the session was built with another size.
# Spark's own 128 MB hold up to ten million rows of order items, which one task would group or sort.
SPLIT_BYTES = "32m"
SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Partitions are joined up to so many shuffled bytes, unless the session was built with another size.
# Rows take about seven times as much memory when a task sorts them.
JOINED_BYTES = "16m"
JOINED_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str = "local[*]", app_name: str = "quaylake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the UI off and the engine settings on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false"))
    settings = {**SEMANTIC_SETTINGS, **EXECUTION_SETTINGS}
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the semantic and execution SQL settings to an existing session,
    and make sure reliable checkpoints have a folder to go to."""
    for key, value in {**SEMANTIC_SETTINGS, **EXECUTION_SETTINGS}.items():
        spark.conf.set(key, value)
    if not spark.conf.get(FIRST_PARTITIONS_KEY, None):
        spark.conf.set(FIRST_PARTITIONS_KEY, str(max(FIRST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    if spark.conf.get(SPLIT_BYTES_KEY) in ("128MB", "134217728b"):  # as Spark sets it
        spark.conf.set(SPLIT_BYTES_KEY, SPLIT_BYTES)
    if spark.conf.get(JOINED_BYTES_KEY) in ("64MB", "67108864b"):  # as Spark sets it
        spark.conf.set(JOINED_BYTES_KEY, JOINED_BYTES)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return spark


def allow_for_table(spark: SparkSession, size: int) -> None:
    """Let shuffles start with enough partitions for a table of ``size`` bytes; a larger number stays."""
    wanted = size // TABLE_BYTES_PER_PARTITION
    if wanted > int(spark.conf.get(FIRST_PARTITIONS_KEY)):
        spark.conf.set(FIRST_PARTITIONS_KEY, str(wanted))


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the shared, fault-tolerant location the operator
    configured; without one, jobs there would lose data with an executor, so a
    missing setting is an error.  A local session gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quaylake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The path of a fresh, never reused folder under the shared scratch root.

    Spark's writers create the folder when they first write to it.
    """
    return f"{scratch_root(spark)}/quaylake/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, computed now and read from a Parquet copy in the shared scratch folder.

    Like a reliable checkpoint it is never computed again, but it takes a fraction of
    the disk, and later steps read only the columns that they use.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite only the partitions a write produces, then restore the setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
