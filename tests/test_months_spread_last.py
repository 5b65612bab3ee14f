"""Months are spread out only after what is known of each customer is joined and
added up: a customer's months would otherwise fill a task's memory."""

import pytest
from pyspark.sql import functions as F

from revledger.operators import cohorts, csv_ledger, customers, history, movements, reports, retention
from revledger.operators.staging import classify_billing_events
from revledger.schemas import BILLING_EVENTS_SCHEMA, SNAPSHOT_SCHEMA

QUERIES = {
    "nrr_active_base": lambda events, _: customers.active_base_revenue_retention(events),
    "earned_revenue": lambda events, _: history.earned_revenue_by_month(events),
    "lifetime_revenue": lambda events, _: history.cohort_lifetime_revenue(events),
    "annual_nrr": lambda events, _: retention.annual_nrr_confidence(events),
    "csv_impact": lambda events, _: csv_ledger.csv_mrr_impact(events.withColumn("from_csv", F.lit(False))),
    "paying_retention": lambda events, _: customers.cohort_paying_retention(events),
    "revenue_retention": lambda events, _: customers.cohort_revenue_retention(events),
    "plan_mrr": lambda events, _: customers.plan_mrr_by_month(events),
    "tenure_activity": lambda _, snapshot: cohorts.tenure_activity(snapshot),
    "cohort_retention": lambda events, snapshot: cohorts.cohort_retention(classify_billing_events(events), events, snapshot),
}


def regrouped(df) -> list[str]:
    """Steps that group or join spread rows by customer."""
    above, found = [], []
    for line in df._jdf.queryExecution().analyzed().toString().splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        above = [(d, n) for d, n in above if d < depth]
        if node.startswith("Generate explode"):
            found += [n for _, n in above if n.startswith("Distinct") or n.startswith(("Aggregate", "Join")) and "customer_id" in n]
        above.append((depth, node))
    return found


@pytest.mark.parametrize("name", QUERIES)
def test_months_are_spread_last(spark, name):
    events, snapshot = (spark.createDataFrame([], schema) for schema in (BILLING_EVENTS_SCHEMA, SNAPSHOT_SCHEMA))
    assert regrouped(QUERIES[name](events, snapshot)) == []


def test_profile_tells_customers_apart_once(spark):
    plan = reports.raw_event_profile(spark.createDataFrame([], BILLING_EVENTS_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_monthly_amounts_are_not_grouped_by_customer(spark):
    """Only the distinct new and churned customers are shuffled, not amounts for each."""
    ledger = classify_billing_events(spark.createDataFrame([], BILLING_EVENTS_SCHEMA))
    amounts = movements.monthly_movements(ledger).select("event_month", "net_new_mrr")
    plan = amounts._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "customer_id" in line]
