"""Running a DuckDB statement over a folder of Parquet tables, for comparison with Spark."""

from __future__ import annotations

import datetime
import glob
import os
from collections import Counter

import duckdb


def normal(value):
    """One value in a form both engines agree on: aware times as naive UTC."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def sql_bag(data_dir: str, sql: str) -> Counter:
    """The rows of a statement over every table of the folder, registered as views by name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.sql(sql).fetchall()
    con.close()
    return Counter(tuple(normal(v) for v in r) for r in rows)


def frame_bag(df) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in df.collect())
