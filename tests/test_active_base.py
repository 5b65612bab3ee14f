"""Retention of paying customers (revenue retention of the paying base and
cohort retention by paying months), checked against a brute-force
month-by-month replay of the same events in plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from fixtures import events_df

from revledger.operators.customers import active_base_revenue_retention, cohort_paying_retention

# Made-up events: upgrades, a cancellation, a reactivation, two events in
# one month, a first event that is already a cancellation (odd spacing and
# case in the status), two events of one customer on the same day, and a
# sign-up in the last month of the log.
EVENTS = [
    ("a1", "A", "starter", "99", None, "active", "2019-01-15", None),
    ("a2", "A", "pro", "299", "99", "active", "2019-03-03", None),
    ("a3", "A", "pro", "299", "299", "cancelled", "2019-05-20", "2019-05-20"),
    ("b1", "B", "basic", "50", None, "active", "2019-01-31", None),
    ("b2", "B", "basic", "50", "50", "cancelled", "2019-02-02", "2019-02-02"),
    ("b3", "B", "plus", "80", None, "reactivation", "2019-04-10", None),
    ("c1", "C", "growth", "100", None, "active", "2019-02-10", None),
    ("c2", "C", "growth", "150", "100", "active", "2019-03-01", None),
    ("c3", "C", "growth", "120", "150", "active", "2019-03-28", None),
    ("e1", "E", "basic", "70", None, " Cancelled ", "2019-02-05", "2019-02-05"),
    ("f1", "F", "basic", "30", None, "active", "2019-02-14", None),
    ("f2", "F", "basic", "45", "30", "active", "2019-02-14", None),
    ("d1", "D", "starter", "40", None, "active", "2019-06-01", None),
]


def _month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _next(month: dt.date) -> dt.date:
    return dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)


def _pct(a, b):
    if b == 0:
        return None
    return (Decimal(100) * Decimal(a) / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def _replay(rows):
    """(events, months of the log, month-end state function)."""
    events = [(dt.date.fromisoformat(r[6]), r[0], r[1], r[5], Decimal(r[3])) for r in rows]
    first = min(_month(e[0]) for e in events)
    last = max(_month(e[0]) for e in events)
    months = [first]
    while months[-1] < last:
        months.append(_next(months[-1]))

    def state(customer, month):
        upto = [e for e in events if e[2] == customer and e[0] < _next(month)]
        if not upto:
            return Decimal(0)
        _, _, _, status, amount = max(upto, key=lambda e: (e[0], e[1]))
        return Decimal(0) if status.strip().lower() == "cancelled" else amount

    return events, months, state


def _expected(rows):
    events, months, state = _replay(rows)
    customers = sorted({e[2] for e in events})
    out = []
    for prev, month in zip(months, months[1:]):
        base = [(c, state(c, prev)) for c in customers if state(c, prev) > 0]
        if not base:
            continue
        start = sum(s for _, s in base)
        end = sum(state(c, month) for c, _ in base)
        kept = sum(min(s, max(state(c, month), Decimal(0))) for c, s in base)
        retained = sum(1 for c, _ in base if state(c, month) > 0)
        out.append((month, len(base), retained, start, end, kept, _pct(end, start), _pct(kept, start), _pct(retained, len(base))))
    return out


def test_active_base_matches_replay(spark):
    got = active_base_revenue_retention(events_df(spark, EVENTS)).collect()
    actual = [
        (
            r["month"],
            r["customers_at_start"],
            r["customers_retained"],
            r["starting_mrr"],
            r["ending_mrr"],
            r["retained_mrr"],
            r["nrr_pct"],
            r["grr_pct"],
            r["logo_retention_pct"],
        )
        for r in got
    ]
    assert actual == _expected(EVENTS)


def test_active_base_excludes_new_and_returning_customers(spark):
    rows = {r["month"]: r for r in active_base_revenue_retention(events_df(spark, EVENTS)).collect()}
    # April: the base is A, C and F; B comes back during the month and is not in it.
    april = rows[dt.date(2019, 4, 1)]
    assert april["customers_at_start"] == 3
    assert april["starting_mrr"] == Decimal("464.00")
    # June: A left in May, so the base is B, C and F; D's sign-up is not counted.
    june = rows[dt.date(2019, 6, 1)]
    assert june["customers_at_start"] == 3
    assert june["ending_mrr"] == june["starting_mrr"] == Decimal("245.00")


def _expected_cohorts(rows):
    events, months, state = _replay(rows)
    signups = {}
    for r in rows:
        if r[5].strip().lower() == "active" and r[4] is None:
            day = _month(dt.date.fromisoformat(r[6]))
            signups[r[1]] = min(signups.get(r[1], day), day)
    out = []
    for cohort in sorted(set(signups.values())):
        members = [c for c, m in signups.items() if m == cohort]
        for k, month in enumerate(mo for mo in months if mo >= cohort):
            paying = sum(1 for c in members if state(c, month) > 0)
            out.append((cohort, k, len(members), paying, _pct(paying, len(members))))
    return out


def test_cohort_paying_retention_matches_replay(spark):
    got = cohort_paying_retention(events_df(spark, EVENTS)).collect()
    actual = [
        (r["cohort_month"], r["month_number"], r["cohort_size"], r["paying_customers"], r["retention_pct"]) for r in got
    ]
    assert actual == _expected_cohorts(EVENTS)
    by_cell = {(a[0], a[1]): a for a in actual}
    # January cohort (A, B): in March only A pays; B is back by the end of
    # April, and A has left by the end of May.
    assert by_cell[(dt.date(2019, 1, 1), 2)][3] == 1
    assert by_cell[(dt.date(2019, 1, 1), 3)][3] == 2
    assert by_cell[(dt.date(2019, 1, 1), 4)][3] == 1
    assert by_cell[(dt.date(2019, 1, 1), 5)][3] == 1
