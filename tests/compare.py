"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("stored_products", "stored_orders", "raw_products", "raw_orders", "raw_order_items",
          "upload_lines", "upload_events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None or v is pd.NaT or v is pd.NA:
        return ("0null",)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 6))
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("4time", (v.tz_convert(None) if v.tzinfo else v).isoformat())
    if hasattr(v, "isoformat"):
        return ("4time", pd.Timestamp(v).isoformat())
    return ("6str", str(v))


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def duck_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_bag(spark_df, expected: tuple[list[str], list[tuple]], columns: bool = True) -> None:
    names, rows = expected
    if columns:
        assert spark_df.columns == names, (spark_df.columns, names)
    a, b = rows_of(tuple(r) for r in spark_df.collect()), rows_of(rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
