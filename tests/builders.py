"""Small inputs built by the tests: raw rows of a dataset with their file version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from quaylake.datasets import Dataset


def raw_schema(ds: Dataset) -> StructType:
    return StructType(ds.raw_schema.fields + [StructField("source_file", StringType(), True),
                                              StructField("file_time", TimestampType(), True)])


def raw_rows(spark: SparkSession, ds: Dataset, rows: list[tuple],
             source_file: str = "raw/x/f1.csv", file_time: datetime = datetime(2025, 2, 1, 10)) -> DataFrame:
    """Rows of ``ds``'s raw columns, all in one file version."""
    return spark.createDataFrame([tuple(r) + (source_file, file_time) for r in rows], raw_schema(ds))


def versions(spark: SparkSession, ds: Dataset, batches: list[tuple[str, datetime, list[tuple]]]) -> DataFrame:
    """Several file versions: (source_file, file_time, rows)."""
    data = [tuple(r) + (f, t) for f, t, rows in batches for r in rows]
    return spark.createDataFrame(data, raw_schema(ds))
