"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "line_arrivals", "campaigns", "campaign_responses")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(want.values())
