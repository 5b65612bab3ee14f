"""Ledger history, earnings, retention, lapses and split customers, replayed in
plain Python over the test tables and over invented rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

import numpy as np
import pytest
from fixtures import d, events_df, rows_of
from pyspark.sql import functions as F

from revledger.operators import csv_ledger, customers, history, identity, retention
from revledger.operators.staging import classify_billing_events
from revledger.plans.jobs import Inputs
from revledger.schemas import BILLING_EVENTS_SCHEMA, LEDGER_COLUMNS
from revledger.sources.billing import ingest_billing_events

PLANS = {"starter": 99, "pro": 299, "growth": 499, "enterprise": 799, "enterprise_plus": 999}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "odd"))


def rounded(value, places=2):
    return (D(value.numerator) / D(value.denominator)).quantize(D(1).scaleb(-places), ROUND_HALF_UP)


def month_length(day):
    return ((day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - day.replace(day=1)).days


def random_events(spark, seed, people=25, count=160):
    """Invented events of a few customers over a year and a half."""
    draw = random.Random(seed)
    rows = []
    for n in range(count):
        day = d("2020-01-01") + dt.timedelta(days=draw.randrange(540))
        plan = draw.choice(list(PLANS))
        status = draw.choice(["active", "active", "cancelled", " Cancelled", "reactivation"])
        rows.append((f"e{n:04}", f"c{draw.randrange(people)}", plan, str(draw.choice([PLANS[plan], 50, 0])), None, status, str(day), None))
    return events_df(spark, rows)


def daily_states(events):
    """What each customer pays on every day up to the log's last one: {customer: {day: (mrr, plan)}}."""
    own = defaultdict(list)
    for e in events.collect():
        own[e.customer_id].append(e)
    end = max(e.start_date for rows in own.values() for e in rows)
    states = {}
    for customer, rows in own.items():
        rows.sort(key=lambda e: (e.start_date, e.subscription_id))
        last = dict((e.start_date, e) for e in rows)
        day, state, states[customer] = rows[0].start_date, None, {}
        while day <= end:
            if e := last.get(day):
                state = (D(0) if e.status.strip().lower() == "cancelled" else e.mrr_amount, e.plan_name)
            states[customer][day] = state
            day += dt.timedelta(days=1)
    return states, end


def test_history_gives_back_the_ledger_known_at_any_time(spark, odd):
    at = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
    rows = [
        ("e1", "A", "pro", "299", None, "active", "2020-01-01", None, at(1)),
        ("e1", "A", "pro", "299", None, "active", "2020-01-01", None, at(1, 5)),  # delivered again
        ("e1", "A", "pro", "99", None, "active", "2020-01-01", None, at(2)),
        ("e1", "A", "pro", "99", "99", "active", "2020-01-01", None, at(3)),  # a renewal now: no row
        ("e1", "A", "pro", "99", None, "active", "2020-01-01", None, at(5)),  # back again
        ("e2", "B", "pro", "10", None, "active", "2020-01-01", None, at(1)),
        ("e2", "B", "pro", "20", None, "active", "2020-01-01", None, at(1)),  # differs at the same time
        ("e2", "B", "pro", "20", None, "active", "2020-01-01", None, at(4)),
        ("e3", None, "pro", "20", None, "active", "2020-01-01", None, at(4)),
    ]
    got = history.ledger_history(events_df(spark, rows))
    assert sorted((r.subscription_id, int(r.mrr_amount), r.known_from, r.known_to) for r in got.collect()) == [
        ("e1", 99, at(2), at(3)), ("e1", 99, at(5), None), ("e1", 299, at(1), at(2)), ("e2", 20, at(4), None)
    ]
    raw = odd.raw_events
    stored = history.ledger_history(raw).cache()
    for t in (at(1), dt.datetime(2022, 3, 17, 8), dt.datetime(2024, 12, 1), dt.datetime(2030, 1, 1)):
        known = stored.where(f"known_from <= timestamp'{t}' and (known_to is null or known_to > timestamp'{t}')").select(*LEDGER_COLUMNS)
        expected = classify_billing_events(ingest_billing_events(raw.where(f"ingested_at <= timestamp'{t}'")).events)
        assert Counter(rows_of(known)) == Counter(rows_of(expected, LEDGER_COLUMNS))


def test_csv_impact_equals_month_end_amounts(spark):
    log = random_events(spark, 1).withColumn("from_csv", F.lit(False))
    csv = random_events(spark, 2, people=40).selectExpr("concat('x', subscription_id) as subscription_id", *[c for c in BILLING_EVENTS_SCHEMA.names if c != "subscription_id"], "true as from_csv")
    merged = log.unionByName(csv)
    got = {r.month: r for r in csv_ledger.csv_mrr_impact(merged).collect()}
    (before, _), (after, end) = daily_states(log), daily_states(merged)
    assert len(got) == 18
    for month, r in got.items():
        day = min(month.replace(day=month_length(month)), end)
        paid = lambda states, c: states[c].get(day, states[c][max(states[c])])[0] if c in states and min(states[c]) <= day else D(0)
        own = [(paid(before, c), paid(after, c)) for c in before]
        assert r.log_mrr == sum(a for a, _ in own) and r.restated_mrr == sum(b - a for a, b in own)
        assert r.restated_customers == sum(a != b for a, b in own)
        assert r.csv_customers_mrr == sum(paid(after, c) for c in after if c not in before)
        assert r.full_mrr == r.log_mrr + r.restated_mrr + r.csv_customers_mrr


def test_lifetime_revenue_and_shortfall_equal_adding_days(spark):
    events = random_events(spark, 3)
    states, end = daily_states(events)
    last = end.replace(day=month_length(end))
    cohort = {r.customer_id: r.cohort_month for r in history.customer_cohorts(classify_billing_events(events)).collect()}
    sizes = Counter(cohort.values())
    earned = defaultdict(Fraction)
    for customer, days in states.items():
        days |= {end + dt.timedelta(days=n): days[end] for n in range(1, (last - end).days + 1)}
        for day, (mrr, _) in days.items():
            if customer in cohort:
                earned[cohort[customer], day.replace(day=1)] += Fraction(mrr) / month_length(day)
    got = history.cohort_lifetime_revenue(events).collect()
    total = defaultdict(D)
    for r in got:
        month = (r.cohort_month.year * 12 + r.cohort_month.month - 1 + r.month_number)
        revenue = rounded(earned[r.cohort_month, dt.date(month // 12, month % 12 + 1, 1)])
        total[r.cohort_month] += revenue
        assert (r.revenue, r.cumulative_revenue, r.cohort_size) == (revenue, total[r.cohort_month], sizes[r.cohort_month])
        assert r.revenue_per_customer == rounded(Fraction(total[r.cohort_month]) / r.cohort_size)
    assert len(got) == sum((end.year - c.year) * 12 + end.month - c.month + 1 for c in sizes)

    short = history.list_price_shortfall(events).collect()
    assert len(short) > 10
    covered = set()
    for r in short:
        days = [r.valid_from + dt.timedelta(days=n) for n in range(((r.valid_to or last) - r.valid_from).days + 1)]
        assert r.list_price == PLANS[r.plan_name] and all(states[r.customer_id][day] == (r.mrr, r.plan_name) for day in days)
        assert r.shortfall == rounded(sum(Fraction(r.list_price - r.mrr) / month_length(day) for day in days))
        covered |= {(r.customer_id, day) for day in days}
    assert covered == {(c, day) for c, days in states.items() for day, (mrr, plan) in days.items() if 0 < mrr < PLANS[plan]}


def test_yearly_retention_and_its_limits(odd):
    months = defaultdict(dict)
    for r in customers.customer_month_mrr(odd.events).collect():
        months[r.month][r.customer_id] = r.mrr
    got = {r.month: r for r in retention.annual_nrr_confidence(odd.events).collect()}
    assert got.keys() == {m.replace(year=m.year + 1) for m, paid in months.items() if max(paid.values()) > 0 and m.replace(year=m.year + 1) <= max(months)}
    random_ = np.random.default_rng(5)
    for month, r in got.items():
        base = [(mrr, months[month].get(c, D(0))) for c, mrr in months[month.replace(year=month.year - 1)].items() if mrr > 0]
        start, kept = (sum(x) for x in zip(*base))
        assert (r.customers, r.starting_mrr, r.retained_mrr, r.nrr_pct) == (len(base), start, kept, rounded(Fraction(100 * kept) / Fraction(start), 1))
        if len(base) < 30:
            assert r.low_pct is None and r.high_pct is None
        elif month.month == 1 or len(base) < 100:
            pairs = np.array(base, float)
            times = random_.multinomial(len(base), np.full(len(base), 1 / len(base)), 4000)
            sums = times @ pairs
            low, high = np.quantile(100 * sums[:, 1] / sums[:, 0], [0.025, 0.975])
            assert abs(r.low_pct - low) < 0.15 * (high - low) and abs(r.high_pct - high) < 0.15 * (high - low)


def test_lapses_equal_looking_at_every_day(spark):
    events = random_events(spark, 4, people=60)
    states, end = daily_states(events)
    expected = set()
    for customer, days in states.items():
        paid = sorted(day for day, (mrr, _) in days.items() if mrr > 0)
        for day, back in zip(paid, [*paid[1:], None]):
            over = day + dt.timedelta(days=90)
            if over <= end and (back is None or back > over):
                expected.add((customer, day, days[day][1], days[day][0], back))
    assert len(expected) > 10 and set(rows_of(retention.lapsed_customers(events))) == expected


def with_names(spark, rows):
    """rows: (customer, name, start, status)"""
    out = [(f"e{n:03}", c, name, "pro", D(299), None, status, d(start), None, dt.datetime(2020, 1, 1)) for n, (c, name, start, status) in enumerate(rows)]
    return spark.createDataFrame(out, BILLING_EVENTS_SCHEMA)


def edits(a, b):
    """Whether two different names are one character apart."""
    if len(a) > len(b):
        a, b = b, a
    cut = lambda x, n: x[:n] + x[n + 1 :]
    return any(cut(b, n) == a for n in range(len(b))) if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1


def test_returns_equal_comparing_all_customers(spark):
    draw = random.Random(6)
    signs = ["a", "B", "é", " ", ".", "1", "株"]
    rows = []
    for n in range(150):  # invented names of few signs, so that many are alike
        name = "".join(draw.choices(signs, k=draw.randint(0, 6))) if n % 9 else None
        start = d("2020-01-01") + dt.timedelta(days=draw.randrange(500))
        rows.append((f"c{n}", name, str(start), "active"))
        if n % 2:
            rows.append((f"c{n}", draw.choice([None, name, (name or "") + "-"]), str(start + dt.timedelta(days=draw.randrange(200))), draw.choice(["cancelled", " Cancelled ", "active"])))
    own = defaultdict(list)
    for c, name, start, status in rows:
        own[c].append((d(start), name, status))
    plain = {c: next(("".join(x for x in name.lower() if x.isalnum()) for _, name, _ in reversed(events) if name is not None), "") for c, events in own.items()}
    expected = set()
    for c, events in own.items():
        left, _, status = events[-1]
        if status.strip().lower() == "cancelled" and plain[c]:
            back = [(e[0][0], o, plain[c] == plain[o]) for o, e in own.items() if plain[o] and (plain[c] == plain[o] or edits(plain[c], plain[o])) and 1 <= (e[0][0] - left).days <= 365]
            if back:
                began, other, same = min(back)
                expected.add((c, left, other, began, same))
    assert len(expected) > 10 and set(rows_of(identity.returns_under_new_id(with_names(spark, rows)))) == expected


def test_returns_start_from_stored_customers(spark, tmp_path):
    """The events are not grouped again for every step."""
    rows = [
        ("e1", "A", "Acme", "2020-01-05", "cancelled"),
        ("e2", "B", "Acmes", "2020-02-05", "active"),
        ("e3", "C", "Other", "2020-02-05", "active"),
    ]
    events = spark.createDataFrame(rows, "subscription_id string, customer_id string, customer_name string, start_date string, status string")
    folder = str(tmp_path / "customers")

    def store(customers):
        customers.write.parquet(folder)
        return spark.read.parquet(folder)

    returns = identity.returns_under_new_id(events.withColumn("start_date", F.col("start_date").cast("date")), store=store)
    assert "subscription_id" not in returns._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.customer_id, r.new_customer_id, r.same_name) for r in returns.collect()] == [("A", "B", False)]


def test_split_ids(spark):
    rows = [
        ("e1", "A", "pro", "299", None, "active", "2020-01-05", None),
        ("e2", "A ", "pro", "299", "299", "cancelled", "2020-02-05", "2020-02-05"),  # ends A, but counts as another customer
        ("e3", " B", "pro", "99", None, "active", "2020-01-05", None),
        ("e4", "B", "pro", "199", None, "active", "2020-01-06", None),
        ("e5", "B", "pro", "150", "199", "active", "2020-01-07", None),
        ("e6", "b", "pro", "150", None, "active", "2020-01-07", None),  # case matters
        ("e7", "C", "pro", "150", None, "active", "2020-01-07", None),
    ]
    got = rows_of(identity.split_customer_ids(events_df(spark, rows)))
    assert sorted(got) == [("A", 2, 2, D(299), D(0), D(299)), ("B", 2, 3, D(249), D(150), D(99))]
