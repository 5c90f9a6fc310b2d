"""Helpers to compare Spark results with DuckDB or with plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def normalize(value):
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def bag(df) -> Counter:
    """The rows of a DataFrame as a multiset of plain tuples."""
    return Counter(normalize(tuple(r)) for r in df.collect())


def duckdb_bag(table_dir: str, sql: str) -> Counter:
    """Run SQL in DuckDB over every Parquet table of a folder, registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(normalize(tuple(r)) for r in con.execute(sql).fetchall())


def lines_df(spark, lines, file=None):
    """A ``line`` table (with ``file`` when given) from Python strings."""
    if file is None:
        return spark.createDataFrame([(x,) for x in lines], "line string")
    return spark.createDataFrame([(file, x) for x in lines], "file string, line string")
