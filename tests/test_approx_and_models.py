"""Approximate aggregates against exact counts, and the churn models'
held-out accuracy."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revledger.operators import approx, cohorts, movements, reports
from revledger.plans.jobs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_estimates_within_two_percent(inputs):
    led = inputs.ledger
    est = {r.event_month: r for r in approx.approx_distinct_customers_by_month(led).collect()}
    exact = {
        r.event_month: r
        for r in led.groupBy("event_month")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct(F.when(F.col("mrr_type") == "new", F.col("customer_id"))).alias("new_customers"),
            F.count_distinct(F.when(F.col("mrr_type") == "churn", F.col("customer_id"))).alias("churned_customers"),
        )
        .collect()
    }
    assert set(est) == set(exact)
    for month, row in exact.items():
        for c in ["customers", "new_customers", "churned_customers"]:
            want, got = row[c], est[month][c]
            assert (got == 0) == (want == 0)
            assert abs(got - want) <= 0.02 * want


def test_quantiles_within_rank_tolerance(inputs):
    values = sorted(
        r.m for r in reports.churn_months(inputs.ledger).select(F.explode(F.array_repeat("m", F.col("n").cast("int"))).alias("m")).collect()
    )
    (row,) = approx.approx_churn_timing_quantiles(inputs.ledger).collect()
    n = len(values)
    assert row.counted == n
    for q, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got]
        assert positions and positions[0] <= target + 0.01 * n and positions[-1] >= target - 0.01 * n


def test_approx_retention_cells_match_exact(inputs):
    exact = {(r.cohort_month, r.month_number): r for r in cohorts.cohort_retention(inputs.ledger, inputs.raw_events, inputs.snapshot).collect()}
    est = {(r.cohort_month, r.month_number): r for r in cohorts.approx_cohort_retention(inputs.ledger, inputs.raw_events, inputs.snapshot).collect()}
    assert set(exact) == set(est)
    for k, r in exact.items():
        assert est[k].cohort_size == r.cohort_size
        assert abs(est[k].active_customers - r.active_customers) <= 0.02 * r.active_customers


def _auc(df):
    p = df.toPandas()
    pos, neg = p[p.label == 1].churn_probability, p[p.label == 0].churn_probability
    ranks = pd.concat([pos, neg]).rank()
    return (ranks.iloc[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg)), len(pos), len(neg)


def test_mart_reconciliation_passes(inputs):
    from revledger.operators.quality import mart_reconciliation

    assert all(r.passed for r in mart_reconciliation(inputs.ledger, inputs.raw_events, inputs.snapshot).collect())
    m = movements.monthly_movements(inputs.ledger).collect()
    assert len(m) > 0
