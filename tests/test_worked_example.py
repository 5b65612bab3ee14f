"""The worked example: every mart and report against values computed by hand."""

from decimal import Decimal as D

import pytest
from fixtures import WORKED_EVENTS, WORKED_SNAPSHOT, d, events_df, rows_of, snapshot_df

from revledger.operators import cohorts, movements, reports, staging
from revledger.sources.billing import ingest_billing_events
from revledger.sources.snapshot import ingest_customer_snapshot


@pytest.fixture(scope="module")
def inputs(spark):
    raw = events_df(spark, WORKED_EVENTS)
    snap = snapshot_df(spark, WORKED_SNAPSHOT)
    events = ingest_billing_events(raw).events
    snapshot = ingest_customer_snapshot(snap).customers
    ledger = staging.build_ledger(events, snapshot).cache()
    return raw, events, snapshot, ledger


MONTHS = ["2019-01-01", "2019-02-01", "2019-03-01", "2019-05-01", "2019-08-01", "2019-09-01", "2019-10-01"]
# month: new, expansion, reactivation, contraction, churned, net, cumulative, new cust, churned cust,
#        logo churn %, growth %, expansion rate %, NRR %
TABLE = [
    ("538.75", "0", "0", "0", "0", "538.75", "538.75", 5, 0, None, None, None, None),
    ("499", "200", "0", "0", "0", "699", "1237.75", 1, 0, "0.00", "129.7", "37.1", "137.1"),
    ("0", "0", "0", "-200", "-349", "-549", "688.75", 0, 2, "33.33", "-44.4", "0.0", "55.6"),
    ("0", "0", "99", "0", "-299", "-200", "488.75", 0, 1, "16.67", "-29.0", "0.0", "56.6"),
    ("0", "0", "0", "0", "-99", "-99", "389.75", 0, 1, "16.67", "-20.3", "0.0", "79.7"),
    ("0", "200", "0", "0", "0", "200", "589.75", 0, 0, "0.00", "51.3", "51.3", "151.3"),
    ("99", "0", "0", "0", "0", "99", "688.75", 1, 0, "0.00", "16.8", "0.0", "100.0"),
]


def _dec(x):
    return None if x is None else D(x)


def test_ledger_shape(inputs):
    _, _, _, ledger = inputs
    assert ledger.count() == 15
    assert "e04" not in {r.subscription_id for r in ledger.collect()}


def test_waterfall(inputs):
    got = rows_of(movements.mrr_waterfall(inputs[3]))
    want = [
        (d(mo), *[_dec(x) for x in t[:7]], t[7], t[8], _dec(t[9])) for mo, t in zip(MONTHS, TABLE)
    ]
    assert got == want


def test_executive_summary(inputs):
    got = rows_of(movements.executive_summary(inputs[3]))
    want = [
        (d(mo), *[_dec(x) for x in t[:7]], D(t[6]) * 12, t[7], t[8], _dec(t[10]), _dec(t[11]))
        for mo, t in zip(MONTHS, TABLE)
    ]
    assert got == want


def test_net_revenue_retention(inputs):
    got = rows_of(movements.net_revenue_retention(inputs[3]), ["event_month", "starting_mrr", "nrr_pct"])
    want = [(d(mo), D(TABLE[i - 1][6]), D(TABLE[i][12])) for i, mo in enumerate(MONTHS) if i > 0]
    assert got == want


def test_cohort_retention(inputs):
    raw, _, snapshot, ledger = inputs
    got = rows_of(cohorts.cohort_retention(ledger, raw, snapshot))
    want = [
        (d("2019-01-01"), 0, 5, 4, D("80.0")),
        (d("2019-01-01"), 1, 5, 4, D("80.0")),
        (d("2019-01-01"), 2, 5, 1, D("20.0")),
        (d("2019-01-01"), 4, 5, 1, D("20.0")),
        (d("2019-02-01"), 0, 1, 1, D("100.0")),
        (d("2019-02-01"), 1, 1, 1, D("100.0")),
        (d("2019-02-01"), 7, 1, 1, D("100.0")),
        (d("2019-10-01"), 0, 1, 1, D("100.0")),
    ]
    assert got == want


def test_arr_forecast(inputs):
    got = rows_of(movements.arr_forecast(inputs[3]))
    assert got == [(D("2332.75"), D("27993.00"), D("25.00"), D("28893.00"), D("1.1"))]


def test_ledger_profile(inputs):
    got = dict(rows_of(reports.ledger_profile(inputs[3])))
    assert got == {
        "total_events": 15,
        "telco_events": 4,
        "stripe_events": 11,
        "new_subs": 7,
        "expansions": 2,
        "contractions": 1,
        "churns": 4,
        "reactivations": 1,
        "null_mrr_deltas": 0,
    }


def test_source_contribution(inputs):
    got = rows_of(reports.source_contribution(inputs[3]))
    assert got == [
        ("stripe", 4, 11, D("996.00"), D("-697.00"), D("598.00")),
        ("telco", 3, 4, D("140.75"), D("-50.00"), D("90.75")),
    ]


def test_churn_by_source(inputs):
    got = rows_of(reports.churn_by_source(inputs[3]))
    assert got == [("stripe", 4, 2, D("50.0"), D("697.00")), ("telco", 3, 1, D("33.3"), D("50.00"))]


def test_contract_churn(inputs):
    got = rows_of(reports.contract_churn(inputs[2]))
    assert got == [
        ("Month-to-month", 1, 1, D("100.0"), D("50.00"), D("2.0")),
        ("One year", 1, 0, D("0.0"), D("70.50"), D("3.0")),
        ("Two year", 1, 0, D("0.0"), D("20.25"), D("0.0")),
    ]


def test_upgrade_paths(inputs):
    got = sorted(rows_of(reports.upgrade_paths(inputs[3])))
    assert got == [("pro", "growth", 1, D("200.00")), ("starter", "pro", 1, D("200.00"))]


def test_churn_timing(inputs):
    got = rows_of(reports.churn_timing(inputs[3]))
    assert got == [("0-3 months", 3, D("75.0")), ("7-12 months", 1, D("25.0"))]


def test_open_mrr_overstates(inputs):
    assert rows_of(movements.open_mrr(inputs[3])) == [(D("2332.75"),)]
