"""Small hand-made inputs (invented rows, not real customers) and helpers
to build DataFrames from them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revledger.schemas import BILLING_EVENTS_SCHEMA, SNAPSHOT_SCHEMA


def d(s):
    return dt.date.fromisoformat(s) if s else None


def m(s):
    return Decimal(s) if s not in (None, "") else None


def events_df(spark, rows, ingested=None):
    """rows: (id, customer, plan, amount, previous, status, start, end[, ingested_at])."""
    out = []
    for r in rows:
        sid, cid, plan, amt, prev, status, start, end = r[:8]
        ts = r[8] if len(r) > 8 else None
        if ts is None:
            ts = dt.datetime.combine(d(start) or dt.date(2019, 1, 1), dt.time(12)) if start else dt.datetime(2019, 1, 1)
        out.append((sid, cid, None, plan, m(amt), m(prev), status, d(start), d(end), ts))
    return spark.createDataFrame(out, BILLING_EVENTS_SCHEMA)


def snapshot_df(spark, rows):
    """rows: (customer_id, tenure, contract, monthly_charges, churn)."""
    out = []
    for cid, tenure, contract, charge, churn in rows:
        rec = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
        rec.update(customer_id=cid, tenure=tenure, contract=contract, monthly_charges=m(charge), churn=churn)
        out.append(tuple(rec[f.name] for f in SNAPSHOT_SCHEMA.fields))
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)


# The worked example: twelve billing events of four customers and four
# snapshot customers.
WORKED_EVENTS = [
    ("e01", "A", "starter", "99", None, "active", "2019-01-31", None),
    ("e02", "B", "pro", "299", None, "active", "2019-01-10", None),
    ("e03", "A", "pro", "299", "99", "active", "2019-02-05", None),
    ("e04", "B", "pro", "299", "299", "active", "2019-02-10", None),
    ("e05", "C", "growth", "499", None, "active", "2019-02-20", None),
    ("e06", "B", "pro", "299", "299", "cancelled", "2019-03-15", "2019-03-15"),
    ("e07", "C", "pro", "299", "499", "active", "2019-03-01", None),
    ("e08", "A", "pro", "299", "299", "cancelled", "2019-05-30", "2019-05-30"),
    ("e09", "B", "starter", "99", None, "reactivation", "2019-05-02", None),
    ("e10", "B", "starter", "99", "99", "cancelled", "2019-08-12", "2019-08-12"),
    ("e11", "C", "growth", "499", "299", "active", "2019-09-09", None),
    ("e12", "D", "starter", "99", None, "active", "2019-10-01", None),
]
WORKED_SNAPSHOT = [
    ("P", 2, "Month-to-month", "50.00", "Yes"),
    ("Q", 3, "One year", "70.50", "No"),
    ("R", 0, "Two year", "20.25", "No"),
    ("Z", 5, "Month-to-month", "0.00", "Yes"),
]


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
