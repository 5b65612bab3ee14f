"""Periods, close restatements and CSV events in the ledger, on made-up rows and
replayed over the test tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from fixtures import d, events_df

from revledger.operators.csv_ledger import add_csv_events
from revledger.operators.customers import customer_month_mrr
from revledger.operators.history import month_close_restatements, subscription_periods
from revledger.operators.staging import classify_billing_events
from revledger.plans.jobs import Inputs
from revledger.schemas import EVENT_COLUMNS


def test_periods_of_one_customer(spark):
    rows = [
        ("e1", "A", "pro", "299", None, "active", "2020-01-05", None),
        ("e2", "A", "pro", "299", "299", "active", "2020-02-05", None),  # a renewal
        ("e3", "A", "growth", "499", "299", "active", "2020-03-01", None),  # replaced the same day
        ("e4", "A", "starter", "99", "499", "active", "2020-03-01", None),
        ("e5", "A", "starter", "99", "99", " Cancelled ", "2020-04-10", "2020-04-10"),
        ("e6", "A", "starter", "99", None, "reactivation", "2020-06-01", None),
    ]
    got = [tuple(r) for r in subscription_periods(events_df(spark, rows)).orderBy("valid_from").collect()]
    assert got == [
        ("A", d("2020-01-05"), d("2020-02-29"), "pro", Decimal(299)),
        ("A", d("2020-03-01"), d("2020-04-09"), "starter", Decimal(99)),
        ("A", d("2020-06-01"), None, "starter", Decimal(99)),
    ]


def test_periods_agree_with_month_end_mrr(spark, data_root):
    events = Inputs(spark, os.path.join(data_root, "odd")).events
    periods = defaultdict(list)
    for r in subscription_periods(events).collect():
        periods[r.customer_id].append((r.valid_from, r.valid_to or dt.date.max, r.mrr))
    for spans in periods.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    for r in customer_month_mrr(events).collect():
        day = (r.month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        assert [mrr for start, end, mrr in periods[r.customer_id] if start <= day <= end] == [r.mrr]


def test_restatements_of_closed_months(spark):
    at = lambda day: dt.datetime.fromisoformat(day + " 12:00:00")
    rows = [
        ("e1", "A", "pro", "299", None, "active", "2020-01-05", None, at("2020-01-06")),
        ("e2", "B", "pro", "299", None, "active", "2020-01-07", None, at("2020-01-08")),
        ("e2", "B", "pro", "99", None, "active", "2020-01-07", None, at("2020-02-08")),  # corrected after the close
        ("e3", "C", "pro", "499", None, "active", "2020-01-31", None, at("2020-02-01")),  # late
        ("e4", "D", "pro", "50", None, "active", "2020-01-31", None, at("2020-01-31")),
        ("e4", "D", "pro", "50", None, "active", "2020-02-01", None, at("2020-02-02")),  # moved to February
    ]
    got = {(str(r[0]), r[1]): tuple(map(int, r[2:])) for r in month_close_restatements(events_df(spark, rows)).collect()}
    assert got == {("2020-01-01", "new"): (3, 3, 648, 897, 249), ("2020-02-01", "new"): (1, 1, 50, 50, 0)}


def test_csv_events_join_the_ledger(spark):
    log = events_df(spark, [("e1", "A", "pro", "299", None, "active", "2020-01-05", None)])
    new = ("c1", "B", "pro", "99", None, "active", "2020-01-05", None)
    csv = [new, new, ("e1", "A", "pro", "1", None, "active", "2020-01-05", None)]
    csv += [("c2", "C", "pro", amount, None, "active", "2020-01-05", None) for amount in ("5", "6")]
    csv += [("c3", "D", "p" * 300, "7", None, "active", "2020-01-05", None), ("c4", "E", "pro", "9", "9", "active", "2020-01-05", None)]
    parsed = events_df(spark, csv).selectExpr("monotonically_increasing_id() as line_id", *EVENT_COLUMNS)
    result = add_csv_events(classify_billing_events(log), log, parsed)
    assert sorted((r.subscription_id, r.data_source, int(r.mrr_delta)) for r in result.ledger.collect()) == [("c1", "csv", 99), ("e1", "stripe", 299)]
    assert sorted((r.subscription_id, r.reason) for r in result.left_out.collect()) == [
        ("c2", "differing_rows_for_id"), ("c2", "differing_rows_for_id"), ("c3", "too_long_plan_name"), ("e1", "id_in_billing_log")
    ]
