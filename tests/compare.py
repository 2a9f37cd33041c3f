"""Compare a Spark DataFrame with DuckDB rows as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("crm_accounts", "crm_subscriptions", "crm_churn_events", "crm_feature_usage",
          "crm_support_tickets", "ticket_reviews")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # relative rounding: compare to ~`places` significant digits
        return v + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def diff(spark_df, data_dir: str, sql: str, rel: float = 1e-9, absolute: float = 1e-6) -> str | None:
    """None when equal as multisets (floats within tolerance); else a short description."""
    cols, rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    s_rows = sorted((tuple(_norm(r[c]) for c in spark_df.columns) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel, absolute) for x, y in zip(a, b)):
            return f"first differing rows: spark {a} duckdb {b}"
    return None
