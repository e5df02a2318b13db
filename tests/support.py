"""Helpers of the tests: the data folder, and comparing rows with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "campaign_details",
    "user_details",
    "email_sent_events",
    "email_open_events",
    "email_click_events",
    "email_unsubscribe_events",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*TABLES, "campaign_exports", "planned_sends"):
        path = os.path.join(tables_dir, f"{t}.parquet")
        if not os.path.exists(path):  # a test may write only the tables it needs
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, tables_dir: str, sql: str):
    """``df`` holds exactly the rows (as a multiset) and columns the statement returns."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = df.collect()
    assert df.columns == cols
    e, g = normalized(expected), normalized(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
