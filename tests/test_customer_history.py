"""Earned revenue, gaps between ledger and state, churn against the paying base,
churn drivers and the forecast's backtest: on made-up rows, and replayed event by
event over the test tables."""

import datetime as dt
import os
from calendar import monthrange
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from fixtures import WORKED_EVENTS, WORKED_SNAPSHOT, d, events_df, snapshot_df

from revledger.operators.customers import ledger_state_gaps, logo_churn_active_base
from revledger.operators.history import earned_revenue_by_month
from revledger.operators.movements import arr_forecast, forecast_backtest, mrr_waterfall
from revledger.operators.reports import churn_drivers
from revledger.operators.staging import build_ledger, classify_billing_events, snapshot_events
from revledger.plans.jobs import Inputs


def by_customer(events):
    log = defaultdict(list)
    for r in events.collect():
        log[r.customer_id].append(r)
    for rows in log.values():
        rows.sort(key=lambda r: (r.start_date, r.subscription_id))
    return log


def after(row):
    return Decimal(0) if row.status and row.status.strip(" ").lower() == "cancelled" else row.mrr_amount


def test_earned_revenue_of_one_customer(spark):
    rows = [
        ("e1", "A", "pro", "300", None, "active", "2020-04-01", None),
        ("e2", "A", "growth", "500", "300", "active", "2020-05-11", None),
        ("e3", "A", "growth", "500", "500", "cancelled", "2020-06-16", "2020-06-16"),
    ]
    got = [tuple(r) for r in earned_revenue_by_month(events_df(spark, rows)).collect()]
    assert got == [
        (d("2020-04-01"), "pro", 1, 30, Decimal("300.00")),
        (d("2020-05-01"), "growth", 1, 21, Decimal("338.71")),
        (d("2020-05-01"), "pro", 1, 10, Decimal("96.77")),
        (d("2020-06-01"), "growth", 1, 15, Decimal("250.00")),
    ]


def test_earned_revenue_day_by_day(spark, data_root):
    events = Inputs(spark, os.path.join(data_root, "odd")).events
    log = by_customer(events)
    last = max(r.start_date for rows in log.values() for r in rows)
    last = last.replace(day=monthrange(last.year, last.month)[1])
    sums = defaultdict(lambda: [set(), 0, Decimal(0)])
    for customer, rows in log.items():
        for n, row in enumerate(rows):
            until = rows[n + 1].start_date if n + 1 < len(rows) else last + dt.timedelta(1)
            day = row.start_date
            while day < until and after(row) != 0:
                group = sums[day.replace(day=1), row.plan_name]
                group[0].add(customer)
                group[1] += 1
                group[2] += after(row)
                day += dt.timedelta(1)
    expected = {
        key: (len(ids), days, (total / monthrange(key[0].year, key[0].month)[1]).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, (ids, days, total) in sums.items()
    }
    assert {(r[0], r[1]): tuple(r[2:]) for r in earned_revenue_by_month(events).collect()} == expected


def test_state_gaps_event_by_event(spark, data_root):
    events = Inputs(spark, os.path.join(data_root, "odd")).events
    moved = {r.subscription_id: r.mrr_delta or Decimal(0) for r in classify_billing_events(events).collect()}
    expected = {}
    for customer, rows in by_customer(events).items():
        state, total, broken = Decimal(0), Decimal(0), []
        for row in rows:
            move = moved.get(row.subscription_id, Decimal(0))
            if after(row) - state != move:
                broken.append(row.subscription_id)
            state, total = after(row), total + move
        if state != total:
            expected[customer] = (total, state, state - total, len(broken), broken[0])
    assert expected
    assert {r[0]: tuple(r[1:]) for r in ledger_state_gaps(events).collect()} == expected


def test_logo_churn_against_the_paying_base(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "odd"))
    staged = snapshot_events(inputs.snapshot)
    expected = {}
    for source, log in (("stripe", by_customer(inputs.events)), ("telco", by_customer(staged))):
        dates = [r.start_date for rows in log.values() for r in rows]
        month = (min(dates).replace(day=1) + dt.timedelta(31)).replace(day=1)
        while month <= max(dates):
            base = churned = 0
            for rows in log.values():
                earlier = [r for r in rows if r.start_date < month]
                gone = source == "telco" and any(r.mrr_type == "churn" for r in earlier)
                if earlier and not gone and after(earlier[-1]) > 0:
                    base += 1
                    churned += any(after(r) == 0 and "cancel" in r.status.lower() and r.start_date.replace(day=1) == month for r in rows if r.status)
            expected[source, month] = (base, churned)
            month = (month + dt.timedelta(31)).replace(day=1)
    got = {(r.data_source, r.month): (r.starting_customers, r.churned_customers) for r in logo_churn_active_base(inputs.events, staged).collect()}
    assert got == expected


def test_logo_churn_of_one_month_or_none(spark):
    one = events_df(spark, [("e1", "A", "pro", "300", None, "active", "2020-04-01", None)])
    none = snapshot_events(snapshot_df(spark, []))
    assert logo_churn_active_base(one, none).collect() == []
    assert logo_churn_active_base(one.limit(0), none).collect() == []


def test_churn_drivers(spark):
    rows = [("a", 2, "One year", "5", "Yes"), ("b", 9, " one YEAR ", "5", "yes "), ("c", 2, "Two year", "5", "No"), ("d", None, None, "5", None), ("e", 2, "Two year", "0", "Yes")]
    got = {(r[0], r[1]): tuple(r[2:]) for r in churn_drivers(snapshot_df(spark, rows)).collect()}
    assert got["contract", "one year"] == (2, 2, Decimal("100.0"), 1.0)
    assert got["contract", "two year"] == (1, 0, Decimal("0.0"), 1.0)
    assert got["contract", None] == (1, 0, Decimal("0.0"), 1.0)
    assert got["tenure", "0-3 months"][:3] == (2, 1, Decimal("50.0"))
    assert got["tenure", None][:2] == (1, 0)
    assert got["gender", None] == (4, 2, Decimal("50.0"), 0.0)
    assert {r.strength for r in churn_drivers(snapshot_df(spark, rows[:2])).collect()} == {None}


def test_backtest_repeats_the_forecast_of_each_month(spark):
    ledger = build_ledger(events_df(spark, WORKED_EVENTS), snapshot_df(spark, WORKED_SNAPSHOT)).cache()
    balance = {r.event_month: r.cumulative_mrr for r in mrr_waterfall(ledger).collect()}
    got = {r.event_month: r for r in forecast_backtest(ledger).collect()}
    assert sorted(got) == [m for m in sorted(balance) if m <= d("2019-07-01")]
    for month, row in got.items():
        then = arr_forecast(ledger.where(ledger.event_month <= month)).first()
        later = max(m for m in balance if (m.year, m.month) <= (month.year, month.month + 3))
        assert row.projected_arr == then.projected_arr_90d
        assert row.balance_projected_arr == 12 * (balance[month] + 3 * then.avg_monthly_growth)
        assert row.actual_arr == 12 * balance[later]
        assert row.error_pct == ((row.projected_arr - row.actual_arr) * 100 / row.actual_arr).quantize(Decimal("0.1"), ROUND_HALF_UP)
