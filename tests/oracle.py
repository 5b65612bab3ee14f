"""Compare a Spark result with a DuckDB statement over the same Parquet
tables, as bags of rows with normalised values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["billing_events", "account_snapshot", "billing_csv_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[int, int, list]:
    """(extra rows in Spark, missing rows in Spark, a few examples)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = bag(got), bag(expected)
    extra, missing = a - b, b - a
    examples = list(extra.items())[:3] + list(missing.items())[:3]
    return sum(extra.values()), sum(missing.values()), examples
