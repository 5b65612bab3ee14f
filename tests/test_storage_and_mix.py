"""Versions of stored tables, side outputs of data tests, CSV exports without
arrival times, and the long-run plan mix."""

import datetime as dt
from decimal import Decimal

import pytest
from fixtures import events_df
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revledger.operators.customers import plan_mix_steady_state
from revledger.operators.quality import write_violations
from revledger.operators.staging import classify_billing_events
from revledger.sources.billing import read_billing_events
from revledger.storage import latest_run, replace_table, replace_tables


def test_failed_write_leaves_the_last_table(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        replace_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(latest_run(spark, path)).count() == 3
    replace_table(spark.range(4), path)
    assert spark.read.parquet(latest_run(spark, path)).count() == 4


def test_empty_results_replace_earlier_ones(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for bad in (2, 0):
            stored = replace_tables({"good": spark.range(3), "bad": spark.range(bad)}, str(tmp_path / "parts"))
            assert (stored["good"].count(), stored["bad"].count()) == (3, bad)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_violations_go_away_when_a_test_passes(spark, tmp_path):
    at = dt.datetime(2020, 1, 1)
    for end, count in ((None, 1), ("2020-02-01", 0)):
        events = events_df(spark, [("s1", "A", "pro", "299", "299", "cancelled", "2020-02-01", end, at)])
        write_violations(classify_billing_events(events), str(tmp_path))
        assert spark.read.parquet(latest_run(spark, f"{tmp_path}/check_cancel_has_end")).count() == count


def test_csv_export_without_arrival_times(spark, tmp_path):
    head = "subscription_id,customer_id,customer_name,plan_name,mrr_amount,previous_mrr,status,start_date,end_date"
    (tmp_path / "e.csv").write_text(f'{head}\ns1,c1,"Acme, Inc",pro,299.00,,active,2020-01-02,\n')
    row = read_billing_events(spark, str(tmp_path / "e.csv"), fmt="csv", ingested_at="2020-03-01 00:00:00").first()
    assert (row.customer_name, row.mrr_amount, row.previous_mrr, row.end_date) == ("Acme, Inc", Decimal("299.00"), None, None)
    assert row.ingested_at == dt.datetime(2020, 3, 1)


def test_long_run_plan_mix(spark, tmp_path):
    def mix(moves, start):
        keep = lambda df: replace_table(df, str(tmp_path / "mix"))
        moves = spark.createDataFrame(moves, "from_plan string, to_plan string, moves long")
        start = spark.createDataFrame(start, "plan_name string, customers long")
        return {r.plan_name: r.share for r in plan_mix_steady_state(moves, start, keep).collect()}

    # a loses a tenth and b two tenths each month, so they settle at 2 to 1.
    moves = [("a", "a", 9), ("a", "b", 1), ("b", "b", 8), ("b", "a", 2)]
    assert mix(moves, [("b", 5)]) == pytest.approx({"a": 2 / 3, "b": 1 / 3})
    assert mix(moves, [("a", 1), ("c", 2), (None, 1)]) == pytest.approx({"a": 1 / 6, "b": 1 / 12, "c": 0.5, None: 0.25})
    assert mix([], []) == {}
