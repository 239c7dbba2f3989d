"""Readers for the raw feeds and stored tables of a data folder.

A data folder holds one Parquet table per name: ``raw_<dataset>`` are the rows
of the landed raw files (read by position with the dataset schema, with
``source_file`` and ``file_time`` naming each file version), ``stored_<dataset>``
the curated state before those files, ``upload_lines`` the text of hand
uploaded CSV files and ``upload_events`` the landing bucket's notifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quaylake.session import allow_for_table, prepare_session
from quaylake.sources.folders import stored_bytes

STORED = {"products": "stored_products", "orders": "stored_orders"}


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table; zone-less timestamps become UTC ``timestamp`` values.

        Each table is listed and its schema resolved once per ``Tables``.
        """
        if name not in self._frames:
            path = f"{self.folder}/{name}.parquet"
            self._frames[name] = as_utc_timestamps(self.spark.read.parquet(path))
            allow_for_table(self.spark, stored_bytes(self.spark, path))
        return self._frames[name]

    def raw(self, dataset: str) -> DataFrame:
        return self.read(f"raw_{dataset}")

    def stored(self, dataset: str) -> DataFrame | None:
        """The stored curated table, or None for a dataset that starts empty."""
        name = STORED.get(dataset)
        return self.read(name) if name else None

    def raw_all(self) -> dict[str, DataFrame]:
        return {d: self.raw(d) for d in ("products", "orders", "order_items")}

    def stored_all(self) -> dict[str, DataFrame | None]:
        return {d: self.stored(d) for d in ("products", "orders", "order_items")}


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``, reading wall-clock values as UTC.

    Times are UTC throughout; one timestamp type keeps parsed text, stored
    values and file times comparable.  The session zone must be UTC
    (``prepare_session`` sets it).
    """
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                       else F.col(f.name) for f in df.schema.fields])
