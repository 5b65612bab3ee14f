"""Revenue concentration against ranking every customer of every month."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from fixtures import events_df

from revledger.operators.concentration import revenue_concentration
from revledger.operators.customers import customer_month_mrr
from revledger.plans.jobs import Inputs


def plain(states):
    months = defaultdict(list)
    for month, mrr in states:
        if mrr > 0:
            months[month].append(mrr)
    for month, paid in sorted(months.items()):
        paid.sort(reverse=True)
        count, total = len(paid), sum(paid)
        counts = Counter(paid).items()
        apart = sum(abs(a - b) * n * m for a, n in counts for b, m in counts)
        tenth = 100 * sum(paid[: math.ceil(count / 10)]) / total
        half = next(n for n in range(1, count + 1) if 2 * sum(paid[:n]) >= total)
        yield month, count, total, float(apart / (2 * count * total)), tenth.quantize(D("0.1"), ROUND_HALF_UP), half


def same(got, expected):
    assert len(got) == len(expected)
    for row, plain_row in zip(got, expected):
        assert tuple(row)[:3] == plain_row[:3] and tuple(row)[4:] == plain_row[4:]
        assert row.gini == pytest.approx(plain_row[3], abs=1e-6)


def test_made_up_customers(spark):
    amounts = ["99", "99", "99", "299", "2000000.01", "2000000", "1310.72", "1310.71", "0.01", "5000", "5000", "5000"]
    rows = [(f"e{n:02}", f"c{n}", "pro", amount, None, "active", "2020-01-05", None) for n, amount in enumerate(amounts)]
    rows += [("x1", "c4", "pro", "2000000.01", "2000000.01", "cancelled", "2020-03-02", "2020-03-02")]
    states = [(dt.date(2020, month, 1), D(a)) for month in (1, 2, 3) for n, a in enumerate(amounts) if month < 3 or n != 4]
    got = revenue_concentration(events_df(spark, rows)).collect()
    same(got, list(plain(states)))
    assert [r.half_mrr_customers for r in got] == [2, 2, 1]
    assert revenue_concentration(events_df(spark, [])).collect() == []


def test_one_customer_or_equal_ones(spark):
    rows = [("a", "A", "pro", "299", None, "active", "2020-01-05", None), ("b", "B", "pro", "299", None, "active", "2020-02-05", None)]
    assert [(r.customers, r.gini, r.half_mrr_customers) for r in revenue_concentration(events_df(spark, rows)).collect()] == [(1, 0.0, 1), (2, 0.0, 1)]


def test_stored_log(spark, data_root):
    events = Inputs(spark, os.path.join(data_root, "odd")).events
    states = [(r.month, r.mrr) for r in customer_month_mrr(events).collect()]
    assert states
    same(revenue_concentration(events).collect(), list(plain(states)))
