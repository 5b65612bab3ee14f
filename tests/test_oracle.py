"""Each job against its DuckDB statement on the generated tables."""

import os

import pytest
from oracle import compare

from revledger.operators import duckdb_sql as sql
from revledger.plans import jobs

CASES = [
    (jobs.ingest_billing_events_job, sql.INGEST_BILLING_EVENTS_SQL),
    (jobs.ingest_customer_snapshot_job, sql.INGEST_CUSTOMER_SNAPSHOT_SQL),
    (jobs.billing_constraint_violations_job, sql.BILLING_CONSTRAINT_VIOLATIONS_SQL),
    (jobs.snapshot_constraint_violations_job, sql.SNAPSHOT_CONSTRAINT_VIOLATIONS_SQL),
    (jobs.build_revenue_ledger_job, sql.BUILD_REVENUE_LEDGER_SQL),
    (jobs.export_ledger_csv_job, sql.BUILD_REVENUE_LEDGER_SQL),
    (jobs.run_data_tests_job, sql.RUN_DATA_TESTS_SQL),
    (jobs.staging_counts_job, sql.STAGING_COUNTS_SQL),
    (jobs.mrr_waterfall_job, sql.MRR_WATERFALL_SQL),
    (jobs.mrr_waterfall_dense_job, sql.MRR_WATERFALL_DENSE_SQL),
    (jobs.executive_summary_job, sql.EXECUTIVE_SUMMARY_SQL),
    (jobs.net_revenue_retention_job, sql.NET_REVENUE_RETENTION_SQL),
    (jobs.gross_revenue_retention_job, sql.GROSS_REVENUE_RETENTION_SQL),
    (jobs.saas_quick_ratio_job, sql.SAAS_QUICK_RATIO_SQL),
    (jobs.expansion_share_by_year_job, sql.EXPANSION_SHARE_BY_YEAR_SQL),
    (jobs.annual_arr_bridge_job, sql.ANNUAL_ARR_BRIDGE_SQL),
    (jobs.arr_forecast_job, sql.ARR_FORECAST_SQL),
    (jobs.cohort_retention_job, sql.COHORT_RETENTION_SQL),
    (jobs.ledger_profile_job, sql.LEDGER_PROFILE_SQL),
    (jobs.source_contribution_job, sql.SOURCE_CONTRIBUTION_SQL),
    (jobs.plan_mix_job, sql.PLAN_MIX_SQL),
    (jobs.churn_by_source_job, sql.CHURN_BY_SOURCE_SQL),
    (jobs.contract_churn_job, sql.CONTRACT_CHURN_SQL),
    (jobs.upgrade_paths_job, sql.UPGRADE_PATHS_SQL),
    (jobs.plan_transitions_job, sql.PLAN_TRANSITIONS_SQL),
    (jobs.churn_by_plan_job, sql.CHURN_BY_PLAN_SQL),
    (jobs.churn_timing_job, sql.CHURN_TIMING_SQL),
    (jobs.reactivation_timing_job, sql.REACTIVATION_TIMING_SQL),
    (jobs.raw_event_profile_job, sql.RAW_EVENT_PROFILE_SQL),
    (jobs.late_event_restatements_job, sql.LATE_EVENT_RESTATEMENTS_SQL),
    (jobs.snapshot_churn_cube_job, sql.SNAPSHOT_CHURN_CUBE_SQL),
    (jobs.customer_current_mrr_job, sql.CUSTOMER_CURRENT_MRR_SQL),
    (jobs.corrected_open_mrr_job, sql.CORRECTED_OPEN_MRR_SQL),
    (jobs.customer_month_mrr_job, sql.CUSTOMER_MONTH_MRR_SQL),
    (jobs.active_customers_by_month_job, sql.ACTIVE_CUSTOMERS_BY_MONTH_SQL),
    (jobs.plan_mrr_by_month_job, sql.PLAN_MRR_BY_MONTH_SQL),
    (jobs.cohort_revenue_retention_job, sql.COHORT_REVENUE_RETENTION_SQL),
    (jobs.top_customers_by_mrr_job, sql.TOP_CUSTOMERS_BY_MRR_SQL),
    (jobs.customer_survival_curve_job, sql.CUSTOMER_SURVIVAL_CURVE_SQL),
    (jobs.check_single_signup_job, sql.CHECK_SINGLE_SIGNUP_SQL),
    (jobs.check_cancel_has_end_job, sql.CHECK_CANCEL_HAS_END_SQL),
    (jobs.check_unique_event_id_job, sql.CHECK_UNIQUE_EVENT_ID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, data_root, folder, job, statement):
    data_dir = os.path.join(data_root, folder)
    extra, missing, examples = compare(job(spark, data_dir), data_dir, statement)
    assert (extra, missing) == (0, 0), examples
