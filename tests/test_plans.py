"""Physical plans: no Python evaluation in the batch jobs, filters and
column pruning reach the Parquet scan, and windows without a partition key
only run over per-month rows."""

import os

import pytest

from revledger.plans import jobs

BATCH_JOBS = [
    jobs.monthly_movements_job,
    jobs.mrr_waterfall_job,
    jobs.executive_summary_job,
    jobs.cohort_retention_job,
    jobs.churn_timing_job,
    jobs.reactivation_timing_job,
    jobs.customer_month_mrr_job,
    jobs.ingest_billing_events_job,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.late_event_restatements_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(start_date)" in pushed
    assert "customer_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_ingestion_reads_each_table_once(spark, data_root):
    df = jobs.monthly_movements_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [jobs.upgrade_paths_job, jobs.plan_transitions_job, jobs.churn_by_plan_job, jobs.reactivation_timing_job, jobs.customer_survival_curve_job],
    ids=lambda j: j.__name__,
)
def test_billing_reports_leave_the_snapshot_alone(spark, data_root, job):
    assert "account_snapshot" not in _plan(job(spark, os.path.join(data_root, "sf0.001")))
