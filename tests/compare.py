"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["post_listings", "post_messages", "stored_posts", "model_outputs", "fake_labels", "seen_ids",
          "communities", "watch_terms"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out, names


def assert_same(spark_df, con, sql):
    """Same columns and the same multiset of rows, doubles rounded to 6 places."""
    cols = spark_df.columns
    expected, names = rows_of_duck(con, sql, cols) if set(cols) <= set(con.sql(sql).columns) else (None, None)
    assert expected is not None, f"columns differ: spark {cols} vs sql {con.sql(sql).columns}"
    actual = rows_of_spark(spark_df, cols)
    a, e = Counter(map(repr, actual)), Counter(map(repr, expected))
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; only in sql: {list(missing.items())[:3]}; "
        f"only in spark: {list(extra.items())[:3]}"
    )
