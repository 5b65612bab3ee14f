"""Ledger and customer reports against plain loops over made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from fixtures import events_df, rows_of, snapshot_df

from revledger.operators import customers, movements, reports
from revledger.schemas import LEDGER_SCHEMA

PRICES = {"starter": D(99), "pro": D(299), "growth": D(499), "enterprise": D(799), "enterprise_plus": D(999)}
KINDS = ("new", "expansion", "reactivation", "contraction", "churn")


def share(part, whole, places=1):
    return None if not whole else (100 * D(part) / whole).quantize(D(1).scaleb(-places), ROUND_HALF_UP)


def ledger_rows():
    """Movements of three years; some months have none."""
    draw, rows = random.Random(8), []
    for _ in range(400):
        kind, (old, before), (plan, after) = draw.choice(KINDS), *draw.sample(sorted(PRICES.items()), 2)
        if kind in ("expansion", "contraction") and (after > before) != (kind == "expansion"):
            old, before, plan, after = plan, after, old, before
        delta = {"new": after, "reactivation": after, "churn": -before}.get(kind, after - before)
        month = dt.date(draw.choice((2019, 2020, 2022)), draw.choice((1, 2, 5, 6, 11)), 1)
        plan = old if kind == "churn" else plan
        rows.append(
            dict(customer_id=f"c{draw.randint(1, 60)}", plan_name=plan, mrr_amount=before if kind == "churn" else after, previous_mrr=before,
                 event_month=month, mrr_type=kind, mrr_delta=delta, data_source=draw.choice(("stripe", "stripe", "telco")))
        )
    return rows


@pytest.fixture(scope="module")
def rows():
    return ledger_rows()


@pytest.fixture(scope="module")
def ledger(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows], LEDGER_SCHEMA)


def sums(rows, key):
    """Per key, the MRR that each kind of movement brought."""
    out = defaultdict(lambda: dict.fromkeys(KINDS, D(0)))
    for r in rows:
        out[key(r["event_month"])][r["mrr_type"]] += r["mrr_delta"]
    return dict(sorted(out.items()))


def test_monthly_retention_and_quick_ratio(rows, ledger):
    retention, ratio, balance = [], [], None
    for month, by in sums(rows, lambda m: m).items():
        lost = by["contraction"] + by["churn"]
        if balance is not None:
            retention.append((month, balance, by["contraction"], by["churn"], share(balance + lost, balance)))
        balance = (balance or 0) + sum(by.values())
        gained = by["new"] + by["expansion"] + by["reactivation"]
        ratio.append((month, gained, -lost, (gained / -lost).quantize(D("0.01"), ROUND_HALF_UP) if lost else None))
    assert rows_of(movements.gross_revenue_retention(ledger)) == retention
    assert rows_of(movements.saas_quick_ratio(ledger)) == ratio


def test_yearly_reports(rows, ledger):
    bridge, shares, balance = [], [], D(0)
    for year, by in sums(rows, lambda m: m.year).items():
        closing = balance + sum(by.values())
        bridge.append((year, 12 * balance, *(12 * by[kind] for kind in KINDS), 12 * closing))
        gains = [by[kind] for kind in ("new", "expansion", "reactivation")]
        shares.append((year, *gains, share(by["expansion"], sum(gains))))
        balance = closing
    assert rows_of(movements.annual_arr_bridge(ledger)) == bridge
    assert rows_of(movements.expansion_share_by_year(ledger)) == shares


def test_dense_waterfall_carries_the_balance(rows, ledger):
    months, balance, expected = sums(rows, lambda m: m), D(0), []
    first, last = min(months), max(months)
    for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        month = dt.date(n // 12, n % 12 + 1, 1)
        net = sum(months.get(month, {}).values(), D(0))
        balance += net
        expected.append((month, net, balance))
    got = movements.mrr_waterfall_dense(ledger).select("event_month", "net_new_mrr", "cumulative_mrr")
    assert rows_of(got) == expected and len(expected) > len(months)


def test_plan_reports(rows, ledger):
    name = {price: plan for plan, price in PRICES.items()}
    moves, churn = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["data_source"] == "stripe" and r["mrr_type"] in ("expansion", "contraction"):
            moves[name[r["previous_mrr"]], name[r["mrr_amount"]], r["mrr_type"]].append(r["mrr_delta"])
        if r["data_source"] == "stripe" and r["mrr_type"] == "churn":
            churn[r["plan_name"]].append(r)
    assert rows_of(reports.plan_transitions(ledger)) == [(*key, len(d), sum(d)) for key, d in sorted(moves.items())]
    expected = [(plan, len(x), len({r["customer_id"] for r in x}), -sum(r["mrr_delta"] for r in x)) for plan, x in sorted(churn.items())]
    assert rows_of(reports.churn_by_plan(ledger)) == expected


def test_customers_at_month_ends(spark):
    draw, events = random.Random(9), []
    for n in range(150):
        plan, price = draw.choice(sorted(PRICES.items()))
        day = dt.date(2020, draw.choice((1, 2, 3, 6, 7)), draw.randint(1, 28)).isoformat()
        events.append((f"e{n:03}", f"c{draw.randint(10, 40)}", plan, str(price), None, draw.choice(("active", "active", " Cancelled")), day, None))
    months, plans = [], []
    for month in range(1, 8):
        last = {}
        for e in sorted(events, key=lambda e: (e[6], e[0])):
            if int(e[6][5:7]) <= month:
                last[e[1]] = e
        paying = {c: (e[2], D(e[3])) for c, e in last.items() if e[5] == "active"}
        months.append((dt.date(2020, month, 1), len(paying), sum(price for _, price in paying.values())))
        for plan in sorted({plan for plan, _ in paying.values()}):
            own = [price for p, price in paying.values() if p == plan]
            plans.append((dt.date(2020, month, 1), plan, len(own), sum(own)))
    table = events_df(spark, events)
    assert rows_of(customers.active_customers_by_month(table)) == months
    assert rows_of(customers.plan_mrr_by_month(table)) == plans
    best = sorted(((-price, c) for c, (_, price) in paying.items()))[:5]
    expected = [(n, c, -price, share(-price, months[-1][2], 2)) for n, (price, c) in enumerate(best, 1)]
    assert rows_of(customers.top_customers_by_mrr(table, k=5)) == expected


def test_late_deliveries_and_corrected_mrr(spark):
    at = lambda month, day, hour=12: dt.datetime(2020, month, day, hour)
    events = [
        ("a", "A", "pro", "299", None, "active", "2020-01-05", None, at(1, 31)),
        ("b", "B", "pro", "299", None, "active", "2020-01-31", None, at(2, 2)),
        ("c", "B", "starter", "99", "299", "active", "2020-01-31", None, at(2, 10)),
        ("d", "A", "pro", "299", "299", "cancelled", "2020-02-29", None, at(3, 1)),
        ("e", "C", "pro", None, None, "active", None, None, at(3, 1)),
    ]
    table = events_df(spark, events)
    assert rows_of(reports.late_event_restatements(table)) == [(dt.date(2020, 1, 1), 2, 1, D(398), 10), (dt.date(2020, 2, 1), 1, 1, D(299), 1)]
    snapshot = snapshot_df(spark, [("P", 2, "One year", "50.25", "No"), ("Q", 2, "One year", "70", " YES "), ("R", 0, "One year", "0", "No"), ("S", 1, "One year", "10", None)])
    assert rows_of(customers.corrected_open_mrr(table.where("start_date is not null"), snapshot)) == [(D(99), D("60.25"), D("159.25"), 3)]


def test_churn_cube_holds_every_subtotal(spark):
    draw = random.Random(10)
    rows = [(f"c{n}", 3, draw.choice(("One year", " one YEAR", "Two year", None)), draw.choice(("0", "20", "30")), draw.choice(("Yes", "No", None))) for n in range(80)]
    paying = [(None if contract is None else contract.strip().lower(), churn == "Yes") for _, _, contract, charge, churn in rows if charge != "0"]
    expected = set()
    for level in range(8):
        groups = defaultdict(list)
        for contract, churned in paying:
            groups[None if level & 4 else contract].append(churned)
        expected |= {(contract, level, len(x), sum(x), share(sum(x), len(x))) for contract, x in groups.items()}
    cube = reports.snapshot_churn_cube(snapshot_df(spark, rows)).drop("internet_service", "payment_method")
    assert set(rows_of(cube)) == expected and cube.count() == len(expected)


def test_months_between_churn_and_return(spark):
    moves = [
        ("A", "churn", "2020-01-31"), ("A", "reactivation", "2020-02-29"),  # a day short of a month
        ("A", "churn", "2020-03-10"), ("A", "churn", "2020-04-10"), ("A", "reactivation", "2020-06-10"), ("A", "reactivation", "2020-06-10"),
        ("B", "reactivation", "2020-01-05"), ("B", "churn", "2020-01-06"),  # returned before any churn
        ("C", "churn", "2020-05-05"), ("C", "reactivation", "2020-05-05"),
    ]
    rows = [dict(customer_id=c, mrr_type=kind, start_date=dt.date.fromisoformat(day), data_source="stripe") for c, kind, day in moves]
    rows += [dict(rows[0], data_source="telco"), dict(rows[1], data_source="telco")]
    ledger = spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows], LEDGER_SCHEMA)
    assert rows_of(reports.reactivation_timing(ledger)) == [(None, 1, 1), (0, 2, 2), (2, 2, 1)]
