"""Ingestion: deduplication, quarantine, defaults, constraints and CSV lines."""

import datetime as dt
from decimal import Decimal as D

from fixtures import events_df, rows_of, snapshot_df
from revledger.sources.billing import billing_constraint_violations, ingest_billing_events
from revledger.sources.snapshot import (
    ingest_customer_snapshot,
    snapshot_constraint_violations,
    with_snapshot_defaults,
)

T1 = dt.datetime(2020, 1, 1, 10)
T2 = dt.datetime(2020, 2, 1, 10)


def test_latest_delivery_wins_and_ties_quarantine(spark):
    raw = events_df(
        spark,
        [
            ("s1", "A", "pro", "299", None, "active", "2020-01-01", None, T1),
            ("s1", "A", "pro", "299", None, "active", "2020-01-01", None, T1),  # exact repeat
            ("s1", "A", "pro", "499", None, "active", "2020-01-01", None, T2),  # correction, later
            ("s2", "B", "pro", "299", None, "active", "2020-01-01", None, T2),
            ("s2", "B", "pro", "99", None, "active", "2020-01-01", None, T1),  # older copy arriving
            ("s3", "C", "pro", "299", None, "active", "2020-01-01", None, T1),
            ("s3", "C", "pro", "399", None, "active", "2020-01-01", None, T1),  # differing tie
            ("s4", None, "pro", "299", None, "active", "2020-01-01", None, T1),  # NULL customer
            ("s5", "E", "pro", "299", None, "x" * 21, "2020-01-01", None, T1),  # status too long
            ("s6", "F", "pro", "1", None, "active", "2020-01-01", None, T1),
            ("s6", "F", "pro", "2", None, None, "2020-01-01", None, T2),  # invalid later row ignored
        ],
    )
    result = ingest_billing_events(raw)
    got = {r.subscription_id: r.mrr_amount for r in result.events.collect()}
    assert got == {"s1": D("499"), "s2": D("299"), "s6": D("1")}
    reasons = sorted((r.subscription_id, r.reason) for r in result.quarantine.collect())
    assert reasons == [
        ("s3", "conflicting_latest_delivery"),
        ("s3", "conflicting_latest_delivery"),
        ("s4", "null_customer_id"),
        ("s5", "too_long_status"),
        ("s6", "null_status"),
    ]


def test_billing_constraint_violations(spark):
    raw = events_df(
        spark,
        [
            ("s1", "A", "pro", "1", None, "active", "2020-01-01", None),
            ("s1", "A", "pro", "1", None, "active", "2020-01-01", None),
            ("s2", None, "pro", None, None, "active", None, None),
            (None, "B", "pro", "1", None, "active", "2020-01-01", None),
        ],
    )
    got = sorted(rows_of(billing_constraint_violations(raw)), key=str)
    assert got == sorted(
        [
            ("s1", "duplicate_key", 2),
            ("s2", "null_customer_id", 1),
            ("s2", "null_mrr_amount", 1),
            ("s2", "null_start_date", 1),
            (None, "null_subscription_id", 1),
        ],
        key=str,
    )


def test_snapshot_defaults_and_dedupe(spark):
    bare = spark.createDataFrame([("X1", "Yes"), ("X2", "No")], "customer_id string, churn string")
    filled = with_snapshot_defaults(bare)
    assert rows_of(filled, ["customer_id", "tenure", "senior_citizen"]) == [("X1", 0, 0), ("X2", 0, 0)]
    snap = snapshot_df(
        spark,
        [
            ("A", 5, "One year", "10.00", "No"),
            ("A", 5, "One year", "10.00", "No"),  # exact repeat
            ("B", 3, "One year", "10.00", "No"),
            ("B", 7, "One year", "10.00", "Yes"),  # greatest tenure wins
            ("C", None, "One year", "10.00", "No"),
            ("C", 1, "One year", "10.00", "No"),
            ("D", 2, "One year", "10.00", "No"),
            ("D", 2, "Two year", "10.00", "No"),  # tie of differing rows
            (" A", 4, "One year", "10.00", "No"),  # padded id is another id
            ("E", 1, "x" * 21, "10.00", "No"),  # contract too long
        ],
    )
    result = ingest_customer_snapshot(snap)
    got = sorted(rows_of(result.customers, ["customer_id", "tenure", "churn"]))
    assert got == [(" A", 4, "No"), ("A", 5, "No"), ("B", 7, "Yes"), ("C", 1, "No")]
    reasons = sorted((r.customer_id, r.reason) for r in result.quarantine.collect())
    assert reasons == [("D", "conflicting_rows_for_id"), ("D", "conflicting_rows_for_id"), ("E", "too_long_contract")]
    viol = sorted(rows_of(snapshot_constraint_violations(snap)), key=str)
    assert ("A", "duplicate_key", 2) in viol and ("E", "too_long_contract", 1) in viol


HEADER = "subscription_id,customer_id,customer_name,plan_name,mrr_amount,previous_mrr,status,start_date,end_date"


def test_stored_ties_are_sent_to_the_log(spark, tmp_path):
    """The log is not shuffled to look up the ids whose latest deliveries tie."""
    log = str(tmp_path / "log")
    rows = [(f"s{n}", "A", "pro", str(n % 7), None, "active", "2020-01-01", None, T1) for k in (0, 1) for n in range(40 + k)]
    rows += [("s3", "A", "pro", "99", None, "active", "2020-01-01", None, T1)]
    events_df(spark, rows).write.parquet(log)

    def store(ties):
        ties.write.parquet(str(tmp_path / "ties"))
        return spark.read.parquet(str(tmp_path / "ties"))

    result = ingest_billing_events(spark.read.parquet(log), store=store)
    assert "Exchange hashpartitioning" not in result.quarantine._jdf.queryExecution().toString()
    assert [r.subscription_id for r in result.quarantine.collect()] == ["s3"] * 3 and result.events.count() == 40
