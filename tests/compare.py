"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("report_lines", "file_log", "place_lookup", "continent_lookup")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    rel = con.sql(sql)
    want = rows(rel.fetchall())
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
