"""Named views, stored marts and reports against hand-computed rows (all invented)."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

import pytest
from fixtures import d, events_df, m, rows_of, snapshot_df

from revledger.operators import cohorts, customers, movements, reports, staging
from revledger.plans import jobs
from revledger.schemas import LEDGER_SCHEMA
from revledger.storage import latest_run


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return jobs.Inputs(spark, os.path.join(data_root, "sf0.001"))


def marts(inputs, ledger):
    return {
        "mrr_waterfall": movements.mrr_waterfall(ledger),
        "executive_summary": movements.executive_summary(ledger),
        "cohort_retention": cohorts.cohort_retention(ledger, inputs.raw_events, inputs.snapshot),
        "arr_forecast": movements.arr_forecast(ledger),
    }


def test_each_view_answers_sql_with_its_operator_s_rows(spark, inputs):
    counts = dict(rows_of(jobs.register_views_job(spark, inputs.data_dir)))
    expected = marts(inputs, inputs.ledger)
    expected["executive_mrr_summary"] = expected.pop("executive_summary")
    expected |= {"stg_stripe_mrr_events": staging.classify_billing_events(inputs.events), "stg_mrr_unified": inputs.ledger}
    assert counts.keys() == expected.keys()
    for name, df in expected.items():
        rows = rows_of(df)
        assert spark.table(name).columns == df.columns
        assert Counter(rows_of(spark.sql(f"SELECT * FROM {name}"))) == Counter(rows)
        assert counts[name] == len(rows) > 0
    total = spark.sql("SELECT SUM(w.new_mrr) FROM mrr_waterfall w JOIN executive_mrr_summary e USING (event_month)").first()[0]
    assert total == spark.sql("SELECT SUM(mrr_delta) FROM stg_mrr_unified WHERE mrr_type = 'new'").first()[0]


def test_refresh_stores_every_mart_and_repeats_itself(spark, inputs):
    first = rows_of(jobs.refresh_revenue_marts_job(spark, inputs.data_dir))
    stored = {name: spark.read.parquet(latest_run(spark, inputs.out("marts", name))) for name in dict(first)}
    expected = {"ledger": inputs.ledger} | marts(inputs, inputs.ledger)
    assert stored.keys() == expected.keys()
    for name, df in expected.items():
        rows = Counter(rows_of(df))
        assert Counter(rows_of(stored[name])) == rows and dict(first)[name] == rows.total()
    assert rows_of(jobs.refresh_revenue_marts_job(spark, inputs.data_dir)) == first
    assert latest_run(spark, inputs.out("marts", "ledger")) not in stored["ledger"].inputFiles()[0]


def test_raw_event_profile(spark):
    rows = [
        ("e1", "A", "pro", "299", None, "active", "2020-01-05", None),
        ("e1", "A", "pro", "299", None, "active", "2020-01-05", None),  # delivered again, counted again
        ("e2", None, "pro", "299", None, "active", None, None),
        ("e3", "A", "growth", "499", "299", "active", "2020-02-01", None),
        ("e4", "B", "pro", "299", "499", "active", "2020-02-02", None),
        ("e5", "B", "pro", "299", "299", "active", "2020-03-02", None),
        ("e6", "C", "pro", None, "299", "active", "2020-03-03", None),
        ("e7", "C", "pro", "299", "299", "cancelled", "2020-04-01", "2020-04-01"),
        ("e8", "C", "pro", "299", "299", " Cancelled", "2020-05-01", "2020-05-01"),  # a kind of its own
        ("e9", "D", "pro", "299", None, None, "2019-12-31", None),
    ]
    got = rows_of(reports.raw_event_profile(events_df(spark, rows)))
    assert sorted(got, key=str) == sorted(
        [
            ("new", False, 3, 1, d("2020-01-05"), d("2020-01-05")),
            ("expansion", False, 1, 1, d("2020-02-01"), d("2020-02-01")),
            ("contraction", False, 1, 1, d("2020-02-02"), d("2020-02-02")),
            ("unchanged", False, 2, 2, d("2020-03-02"), d("2020-03-03")),
            ("cancelled", False, 1, 1, d("2020-04-01"), d("2020-04-01")),
            (" Cancelled", False, 1, 1, d("2020-05-01"), d("2020-05-01")),
            (None, False, 1, 1, d("2019-12-31"), d("2019-12-31")),
            (None, True, 10, 4, d("2019-12-31"), d("2020-05-01")),
        ],
        key=str,
    )


def ledger_df(spark, rows):
    """rows: (customer, plan, amount, type, delta, start, source)."""
    out = []
    for n, (customer, plan, amount, kind, delta, start, source) in enumerate(rows):
        out.append((f"s{n}", customer, None, plan, m(amount), None, "active", d(start), None, d(start).replace(day=1), kind, m(delta), source))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def test_plan_mix(spark):
    rows = [
        ("A", "pro", "299", "new", "299", "2020-01-05", "stripe"),
        ("A", "pro", "300", "new", "300", "2020-02-05", "stripe"),  # signs up again: one customer
        ("B", "pro", "300", "new", "300", "2020-02-05", "stripe"),
        ("C", None, "450", "new", "450", "2020-02-05", "stripe"),
        ("D", None, "449", "new", "449", "2020-02-05", "stripe"),
        ("E", "pro", "10", "new", "10", "2020-02-05", "telco"),
        ("F", "pro", None, "new", None, "2020-02-05", "telco"),  # without an amount: counted, not averaged
        ("G", "growth", "499", "expansion", "200", "2020-02-05", "stripe"),
    ]
    assert rows_of(reports.plan_mix(ledger_df(spark, rows))) == [
        (None, "stripe", 2, D("449.50"), D("899.00")),  # equal totals: NULL plan first
        ("pro", "stripe", 2, D("299.67"), D("899.00")),
        ("pro", "telco", 2, D("10.00"), D("10.00")),
    ]


def test_staging_counts(spark):
    rows = [
        ("P", 2, "Month-to-month", "50.00", " yes "),
        ("Q", 3, "One year", "70.50", "No"),
        ("R", None, "Two year", "20.25", "Yes"),  # never dated, so never churned
        ("S", 4, None, "20.25", None),
        ("Z", 5, "Month-to-month", "0.00", "Yes"),  # does not pay
        ("Y", 5, "Month-to-month", None, "Yes"),
    ]
    staged = staging.snapshot_events(snapshot_df(spark, rows))
    assert rows_of(staging.staging_counts(staged)) == [("new", 4), ("churn", 1)]
    assert rows_of(staging.staging_counts(staged.where("mrr_type = 'gone'"))) == []


def test_trend_forecast(spark):
    """Balances 100, 200, 300 and then, after a month without events, 500: a rise
    of 100 a month. A window of two months sees 300 and 500 alone."""
    rows = [(c, "pro", a, "new", a, f"2020-{month}-10", "stripe") for c, a, month in (("A", "100", "01"), ("B", "100", "02"), ("C", "100", "03"), ("D", "200", "05"))]
    ledger = ledger_df(spark, rows)
    got = rows_of(movements.mrr_trend_forecast(ledger))
    assert [(str(month), round(mrr, 6)) for month, mrr in got] == [("2020-06-01", 600), ("2020-07-01", 700), ("2020-08-01", 800)]
    bent = ledger.unionByName(ledger_df(spark, [("E", "pro", "50", "new", "50", "2020-06-01", "stripe")]))
    got = rows_of(movements.mrr_trend_forecast(bent, window_months=2, horizon=1))
    assert [(str(month), round(mrr, 6)) for month, mrr in got] == [("2020-07-01", 600)]
    assert rows_of(movements.mrr_trend_forecast(ledger.where("false"))) == []


def test_survival_curve(spark):
    """A leaves after 1 whole month, B after 3; C and D are still there after 3 and 0."""
    rows = [
        ("A", "pro", "10", "new", "10", "2020-01-10", "stripe"),
        ("A", "pro", "10", "churn", "-10", "2020-02-10", "stripe"),
        ("A", "pro", "10", "churn", "-10", "2020-04-10", "stripe"),  # only the first counts
        ("B", "pro", "10", "new", "10", "2020-01-01", "stripe"),
        ("B", "pro", "10", "churn", "-10", "2020-04-02", "stripe"),
        ("C", "pro", "10", "new", "10", "2020-01-10", "stripe"),
        ("D", "pro", "10", "new", "10", "2020-04-10", "stripe"),
        ("T", "pro", "10", "new", "10", "2018-04-10", "telco"),
    ]
    got = rows_of(customers.customer_survival_curve(ledger_df(spark, rows)))
    assert [(k, at_risk, gone, round(s, 9)) for k, at_risk, gone, s in got] == [
        (0, 4, 0, 1.0),
        (1, 3, 1, round(2 / 3, 9)),
        (2, 2, 0, round(2 / 3, 9)),
        (3, 2, 1, round(1 / 3, 9)),
    ]


def test_cohort_revenue_retention(spark):
    rows = [
        ("e1", "A", "pro", "300", None, "active", "2020-01-05", None),
        ("e2", "B", "pro", "100", None, "active", "2020-01-09", None),
        ("e3", "B", "pro", "100", "100", "cancelled", "2020-02-09", "2020-02-09"),
        ("e4", "A", "pro", "500", "300", "active", "2020-03-31", None),
        ("e5", "C", "pro", "50", None, "active", "2020-03-01", None),
        ("e6", "C", "pro", "50", "50", "cancelled", "2020-03-02", "2020-03-02"),  # gone within its month
    ]
    january, march = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert rows_of(customers.cohort_revenue_retention(events_df(spark, rows))) == [
        (january, 0, D(400), D(400), D("100.0")),
        (january, 1, D(400), D(300), D("75.0")),
        (january, 2, D(400), D(500), D("125.0")),
        (march, 0, D(0), D(0), None),
    ]
