"""Small helpers for building test rows and comparing results."""

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ["feed_a", "feed_b", "locations", "installations", "devices", "contracts", "meters",
          "billing_reads", "endpoint_types", "read_schedule", "connection_contracts", "alerts_audit"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def multiset(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
