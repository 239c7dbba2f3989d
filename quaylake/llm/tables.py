"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.session import new_run_dir

# A word is a run of bytes other than ASCII white space (Java regex syntax).
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Lists that note the folders written while they are open.
_open_notes: list[list[str]] = []


@contextmanager
def noting_folders() -> Iterator[list[str]]:
    """A list of the folders that ``stored`` writes inside the ``with`` block, to remove them in time."""
    made: list[str] = []
    _open_notes.append(made)
    try:
        yield made
    finally:
        _open_notes.remove(made)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor
    instead of computing the rows again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    for made in _open_notes:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as stored rows with a unique row_id; other columns in struct row."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered")
