"""Edge cases of staging, the data tests and the marts."""

from decimal import Decimal as D

from fixtures import d, events_df, rows_of, snapshot_df

from revledger.operators import cohorts, movements, quality, reports, staging
from revledger.schemas import LEDGER_SCHEMA


def _ledger(spark, events, snapshot=()):
    ev = events_df(spark, events)
    snap = snapshot_df(spark, list(snapshot)) if snapshot else snapshot_df(spark, [("X", 1, "One year", "0", "No")])
    return staging.build_ledger(ev, snap)


def test_each_data_test_fires(spark):
    ledger = _ledger(
        spark,
        [
            ("a1", "A", "pro", "299", None, "active", "2019-01-05", None),
            ("a2", "A", "pro", "299", None, "active", "2019-03-05", None),  # second sign-up
            ("b1", "B", "pro", "299", "0", "cancelled", "2019-02-01", "2019-02-01"),  # churn delta 0
            ("c1", "C", "pro", "0", None, "active", "2019-02-01", None),  # amount 0
            ("d1", "D", "pro", "299", "299", "cancelled", "2019-02-01", None),  # no end date
            ("t_X_m001", "E", "pro", "10", None, "active", "2019-02-01", None),
        ],
        [("X", 1, "One year", "5.00", "No")],
    )
    made = spark.createDataFrame(
        [
            ("n1", "F", None, "pro", D("1"), D("1"), "active", d("2019-02-01"), None, d("2019-02-01"), "new", D("1"), "stripe"),
            ("x1", "F", None, "pro", D("1"), D("1"), "active", d("2019-02-01"), None, d("2019-02-01"), "expansion", D("0"), "stripe"),
        ],
        LEDGER_SCHEMA,
    )
    full = ledger.unionByName(made)
    counts = {r.test_name: r.violations for r in quality.data_test_summary(full).collect()}
    assert counts == {
        "check_single_signup": 1,
        "check_churn_negative": 1,
        "check_signup_no_previous": 1,
        "check_amount_positive": 1,
        "check_expansion_positive": 1,
        "check_cancel_has_end": 1,
        "check_unique_event_id": 1,
    }
    for name, fn in quality.DATA_TESTS.items():
        assert fn(full).count() == counts[name]
    cohort = dict(rows_of(cohorts.customer_cohorts(full)))
    assert cohort["A"] == d("2019-01-01")


def test_null_previous_cancellation_and_paused(spark):
    ledger = _ledger(
        spark,
        [
            ("s1", "A", "pro", "299", None, "active", "2019-01-05", None),
            ("s2", "A", "pro", "299", None, " CANCELLED ", "2019-02-05", "2019-02-05"),
            ("s3", "B", "pro", "299", "299", "paused", "2019-02-06", None),
        ],
    )
    rows = {r.subscription_id: r for r in ledger.collect()}
    assert rows["s2"].mrr_type == "churn" and rows["s2"].mrr_delta is None
    assert rows["s3"].mrr_type == "unchanged" and rows["s3"].mrr_delta == 0
    profile = dict(rows_of(reports.ledger_profile(ledger)))
    assert profile["null_mrr_deltas"] == 1
    assert quality.check_churn_negative(ledger).count() == 0
    feb = [r for r in movements.monthly_movements(ledger).collect() if r.event_month == d("2019-02-01")][0]
    assert feb.churned_mrr == 0 and feb.churned_customers == 1 and feb.net_new_mrr == 0


def test_month_with_only_null_delta_is_null(spark):
    ledger = _ledger(spark, [("s2", "A", "pro", "299", None, "cancelled", "2019-02-05", "2019-02-05")])
    (row,) = movements.monthly_movements(ledger).collect()
    assert row.churned_mrr is None and row.net_new_mrr is None and row.new_mrr == 0


def test_tenure_expansion(spark):
    snap = snapshot_df(
        spark,
        [
            ("T0", 0, "Two year", "10.00", "Yes"),
            ("T73", 73, "One year", "10.00", "No"),
            ("T100", 100, None, "10.00", "No"),
            (" PAD", 2, "Quarterly", "10.00", "No"),
        ],
    )
    act = rows_of(cohorts.tenure_activity(snap).groupBy("customer_id").count())
    assert dict(act) == {"tel_T73": 73, "tel_T100": 73, "tel_ PAD": 2}
    churns = rows_of(staging.snapshot_churns(snap), ["customer_id", "start_date", "plan_name"])
    assert churns == [("tel_T0", d("2019-01-01"), "enterprise")]
    plans = dict(rows_of(staging.snapshot_signups(snap), ["customer_id", "plan_name"]))
    assert plans == {"tel_T0": "enterprise", "tel_T73": "pro", "tel_T100": "starter", "tel_PAD": "starter"}


def test_padded_id_in_cohort_but_never_active(spark):
    ev = events_df(spark, [("x", "Z", "pro", "1", None, "active", "2019-01-05", None)])
    snap = snapshot_df(spark, [(" PAD", 3, "One year", "10.00", "No")])
    ledger = staging.build_ledger(ev, snap)
    ret = rows_of(cohorts.cohort_retention(ledger, ev, snap))
    assert ret == [(d("2019-01-01"), 0, 2, 1, D("50.0"))]


def test_upgrade_from_off_list_price(spark):
    ledger = _ledger(spark, [("u", "A", "pro", "299", "150", "active", "2019-01-05", None)])
    assert rows_of(reports.upgrade_paths(ledger)) == [("other", "pro", 1, D("149.00"))]


def test_month_end_spans(spark):
    ledger = _ledger(
        spark,
        [
            ("a1", "A", "pro", "1", None, "active", "2019-01-31", None),
            ("a2", "A", "pro", "1", "1", "cancelled", "2019-05-31", "2019-05-31"),
            ("b1", "B", "pro", "1", None, "active", "2019-01-31", None),
            ("b2", "B", "pro", "1", "1", "cancelled", "2019-05-30", "2019-05-30"),
            ("c1", "C", "pro", "1", None, "active", "2018-12-31", None),
            ("c2", "C", "pro", "1", "1", "cancelled", "2019-04-30", "2019-04-30"),
        ],
    )
    got = dict(rows_of(reports.churn_timing(ledger), ["tenure_at_churn", "churned_customers"]))
    assert got == {"0-3 months": 2, "4-6 months": 1}


def test_zero_opening_gives_null_rates(spark):
    ledger = _ledger(
        spark,
        [
            ("a1", "A", "pro", "10", None, "active", "2019-01-05", None),
            ("a2", "A", "pro", "10", "10", "cancelled", "2019-01-20", "2019-01-20"),
            ("b1", "B", "pro", "10", None, "active", "2019-02-05", None),
        ],
    )
    rows = rows_of(movements.executive_summary(ledger), ["event_month", "mrr_growth_pct", "expansion_rate_pct"])
    assert rows == [(d("2019-01-01"), None, None), (d("2019-02-01"), None, None)]
    nrr = rows_of(movements.net_revenue_retention(ledger), ["nrr_pct"])
    assert nrr == [(None,)]


def test_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    assert movements.mrr_waterfall(empty).count() == 0
    assert rows_of(movements.arr_forecast(empty)) == [(None, None, None, None, None)]
    assert [v for _, v in rows_of(reports.ledger_profile(empty))] == [0] * 9
    assert all(r.passed for r in quality.data_test_summary(empty).collect())


def test_results_do_not_depend_on_partitioning(spark):
    from fixtures import WORKED_EVENTS, WORKED_SNAPSHOT

    ev = events_df(spark, WORKED_EVENTS)
    snap = snapshot_df(spark, WORKED_SNAPSHOT)
    a = rows_of(movements.mrr_waterfall(staging.build_ledger(ev, snap)))
    b = rows_of(movements.mrr_waterfall(staging.build_ledger(ev.repartition(7), snap.repartition(3))))
    assert a == b
