"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``billing_events``, ``account_snapshot``, ``billing_csv_lines``, one
Parquet dataset each) and returns its result as a DataFrame.

Jobs that store tables write them under :func:`revledger.storage.dataset_root`
and return what they stored, read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.operators import approx, cohorts, concentration, csv_ledger, customers, history, identity, models, movements, quality, reports, retention, staging
from revledger.sources.billing import billing_constraint_violations, ingest_billing_events, read_billing_events
from revledger.sources.csv_lines import parse_billing_csv_lines
from revledger.sources.export import export_csv, read_exported_csv, register_views
from revledger.sources.snapshot import (
    ingest_customer_snapshot,
    read_customer_snapshot,
    snapshot_constraint_violations,
)
from revledger.schemas import CSV_LINES_SCHEMA
from revledger.storage import dataset_root, new_run, replace_table, replace_tables


@dataclass
class Inputs:
    """Raw tables of one input folder and the staged forms derived from them."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_billing_events(self.spark, self.path("billing_events"))

    @cached_property
    def raw_snapshot(self) -> DataFrame:
        return read_customer_snapshot(self.spark, self.path("account_snapshot"))

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.spark.read.schema(CSV_LINES_SCHEMA).parquet(self.path("billing_csv_lines"))

    @cached_property
    def all_csv_lines(self) -> DataFrame:
        """The regular CSV exports and those exported again by hand."""
        return self.csv_lines.unionByName(self.spark.read.schema(CSV_LINES_SCHEMA).parquet(self.path("billing_csv_backfill")))

    @cached_property
    def events(self) -> DataFrame:
        """E: one current, valid row per event id."""
        return ingest_billing_events(self.raw_events).events

    @cached_property
    def snapshot(self) -> DataFrame:
        """S: one valid row per customer id."""
        return ingest_customer_snapshot(self.raw_snapshot).customers

    @cached_property
    def ledger(self) -> DataFrame:
        """L: classified billing events plus snapshot events."""
        return staging.build_ledger(self.events, self.snapshot)

    def out(self, *parts: str) -> str:
        return "/".join([dataset_root(self.spark, self.data_dir), *parts])


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


# Sources and sinks ---------------------------------------------------------


def ingest_billing_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the billing log; store the event table and
    its quarantine in one write (partitions ``part=events`` and
    ``part=quarantine``); return the stored event table. The ids whose latest
    deliveries tie are stored first."""
    i = _inputs(spark, data_dir)
    result = ingest_billing_events(i.raw_events, store=lambda ties: replace_table(ties, i.out("ingest", "billing_ties")))
    stored = replace_tables({"events": result.events, "quarantine": result.quarantine}, i.out("ingest", "billing"))
    return stored["events"]


def ingest_customer_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot with defaults, quarantine bad rows, keep one row per
    id; store both and return the stored snapshot table."""
    i = _inputs(spark, data_dir)
    result = ingest_customer_snapshot(i.raw_snapshot)
    stored = replace_tables({"customers": result.customers, "quarantine": result.quarantine}, i.out("ingest", "snapshot"))
    return stored["customers"]


def ingest_billing_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV export lines into typed events; store the events and the
    quarantined lines; return the stored events."""
    i = _inputs(spark, data_dir)
    parsed = parse_billing_csv_lines(i.csv_lines)
    stored = replace_tables({"events": parsed.events, "quarantine": parsed.quarantine}, i.out("ingest", "csv"))
    return stored["events"]


def billing_constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_constraint_violations(_inputs(spark, data_dir).raw_events)


def snapshot_constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_constraint_violations(_inputs(spark, data_dir).raw_snapshot)


def stage_snapshot_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored snapshot events table and return it; a rerun gives
    the same table. Rows per type are stored as a load check."""
    i = _inputs(spark, data_dir)
    stored = replace_table(staging.snapshot_events(i.snapshot), i.out("staging", "snapshot_events"))
    replace_table(staging.staging_counts(stored), i.out("staging", "snapshot_event_counts"))
    return stored


def build_revenue_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the ledger, store its logo-churn load check, and
    return the stored ledger."""
    i = _inputs(spark, data_dir)
    stored = replace_table(i.ledger, i.out("ledger", "ledger"))
    replace_table(reports.logo_churn_by_source(stored), i.out("ledger", "logo_churn_by_source"))
    return stored


def export_ledger_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as a new version of its CSV folder and return it read back."""
    i = _inputs(spark, data_dir)
    path = new_run(i.out("export", "ledger_csv"))
    export_csv(i.ledger, path)
    return read_exported_csv(spark, path)


def register_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register staging and the four marts as session views for ad hoc SQL."""
    i = _inputs(spark, data_dir)
    views = {
        "stg_stripe_mrr_events": staging.classify_billing_events(i.events),
        "stg_mrr_unified": i.ledger,
        "mrr_waterfall": movements.mrr_waterfall(i.ledger),
        "executive_mrr_summary": movements.executive_summary(i.ledger),
        "cohort_retention": cohorts.cohort_retention(i.ledger, i.raw_events, i.snapshot),
        "arr_forecast": movements.arr_forecast(i.ledger),
    }
    return register_views(spark, views)


def refresh_revenue_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the ledger and the four revenue marts from the raw
    tables, run the seven data tests (each one's violations are stored),
    and return (output_name, row_count) of what was stored. Reruns on
    unchanged input store identical outputs."""
    i = _inputs(spark, data_dir)
    ledger = replace_table(i.ledger, i.out("marts", "ledger"))
    outputs = {
        "ledger": ledger,
        "mrr_waterfall": replace_table(movements.mrr_waterfall(ledger), i.out("marts", "mrr_waterfall")),
        "executive_summary": replace_table(movements.executive_summary(ledger), i.out("marts", "executive_summary")),
        "cohort_retention": replace_table(
            cohorts.cohort_retention(ledger, i.raw_events, i.snapshot), i.out("marts", "cohort_retention")
        ),
        "arr_forecast": replace_table(movements.arr_forecast(ledger), i.out("marts", "arr_forecast")),
    }
    summary = replace_table(quality.data_test_summary(ledger), i.out("marts", "data_tests"))
    quality.write_violations(ledger, i.out("marts", "data_test_violations"))
    counts = None
    for name, df in outputs.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven ledger data tests; store the violating rows of each
    one (none when it passes) and return (test_name, violations, passed)."""
    i = _inputs(spark, data_dir)
    ledger = replace_table(i.ledger, i.out("data_tests", "ledger"))
    summary = replace_table(quality.data_test_summary(ledger), i.out("data_tests", "summary"))
    quality.write_violations(ledger, i.out("data_tests", "violations"))
    return summary


# Staging -------------------------------------------------------------------


def classify_billing_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.classify_billing_events(_inputs(spark, data_dir).events)


def snapshot_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.snapshot_signups(_inputs(spark, data_dir).snapshot)


def snapshot_churns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.snapshot_churns(_inputs(spark, data_dir).snapshot)


def staging_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_counts(staging.snapshot_events(_inputs(spark, data_dir).snapshot))


# Marts ---------------------------------------------------------------------


def monthly_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.monthly_movements(_inputs(spark, data_dir).ledger).orderBy("event_month")


def mrr_waterfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.mrr_waterfall(_inputs(spark, data_dir).ledger)


def mrr_waterfall_dense_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.mrr_waterfall_dense(_inputs(spark, data_dir).ledger)


def executive_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.executive_summary(_inputs(spark, data_dir).ledger)


def net_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.net_revenue_retention(_inputs(spark, data_dir).ledger)


def gross_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.gross_revenue_retention(_inputs(spark, data_dir).ledger)


def saas_quick_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.saas_quick_ratio(_inputs(spark, data_dir).ledger)


def expansion_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.expansion_share_by_year(_inputs(spark, data_dir).ledger)


def annual_arr_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.annual_arr_bridge(_inputs(spark, data_dir).ledger)


def open_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.open_mrr(_inputs(spark, data_dir).ledger)


def trailing_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.trailing_growth(_inputs(spark, data_dir).ledger)


def arr_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.arr_forecast(_inputs(spark, data_dir).ledger)


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ARR forecast would have said each month, and what came."""
    return movements.forecast_backtest(_inputs(spark, data_dir).ledger)


def mrr_trend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.mrr_trend_forecast(_inputs(spark, data_dir).ledger)


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(_inputs(spark, data_dir).ledger)


def event_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.event_activity(_inputs(spark, data_dir).raw_events)


def tenure_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.tenure_activity(_inputs(spark, data_dir).snapshot)


def cohort_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(cohorts.customer_cohorts(_inputs(spark, data_dir).ledger)).orderBy("cohort_month")


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return cohorts.cohort_retention(i.ledger, i.raw_events, i.snapshot)


def cohort_retention_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return cohorts.cohort_retention_since(cohorts.cohort_retention(i.ledger, i.raw_events, i.snapshot))


def approx_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return cohorts.approx_cohort_retention(i.ledger, i.raw_events, i.snapshot)


# Reports -------------------------------------------------------------------


def ledger_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ledger_profile(_inputs(spark, data_dir).ledger)


def source_contribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_contribution(_inputs(spark, data_dir).ledger)


def plan_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plan_mix(_inputs(spark, data_dir).ledger)


def churn_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_source(_inputs(spark, data_dir).ledger)


def logo_churn_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.logo_churn_by_source(_inputs(spark, data_dir).ledger)


def contract_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contract_churn(_inputs(spark, data_dir).snapshot)


def upgrade_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upgrade_paths(_inputs(spark, data_dir).ledger)


def plan_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plan_transitions(_inputs(spark, data_dir).ledger)


def churn_by_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_plan(_inputs(spark, data_dir).ledger)


def churn_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_timing(_inputs(spark, data_dir).ledger)


def reactivation_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reactivation_timing(_inputs(spark, data_dir).ledger)


def raw_event_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.raw_event_profile(_inputs(spark, data_dir).raw_events)


def late_event_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_event_restatements(_inputs(spark, data_dir).raw_events)


def month_close_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's movements as known at its close and as known now."""
    return history.month_close_restatements(_inputs(spark, data_dir).raw_events)


def subscription_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's dated periods of one plan at one price."""
    return history.subscription_periods(_inputs(spark, data_dir).events)


def earned_revenue_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue earned per month and plan, spread over the days it covers."""
    return history.earned_revenue_by_month(_inputs(spark, data_dir).events)


def csv_events_in_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the events of both kinds of CSV exports to the ledger; store the
    ledger, the lines that do not parse and the rows left out, and return the
    stored ledger."""
    i = _inputs(spark, data_dir)
    parsed = parse_billing_csv_lines(i.all_csv_lines)
    result = csv_ledger.add_csv_events(i.ledger, i.events, parsed.events)
    parts = {"ledger": result.ledger, "left_out": result.left_out, "quarantine": parsed.quarantine}
    return replace_tables(parts, i.out("ledger", "with_csv"))["ledger"]


def csv_mrr_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the billing log merged with the CSV exports' events and return how
    these change each month's closing MRR."""
    i = _inputs(spark, data_dir)
    new = csv_ledger.new_csv_events(i.events, parse_billing_csv_lines(i.all_csv_lines).events).new
    merged = i.events.select(*new.columns, F.lit(False).alias("from_csv")).unionByName(new.select("*", F.lit(True).alias("from_csv")))
    return csv_ledger.csv_mrr_impact(replace_table(merged, i.out("ledger", "merged_events")))


def ledger_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each billing ledger row with the time
    it was the known one."""
    i = _inputs(spark, data_dir)
    return replace_table(history.ledger_history(i.raw_events), i.out("ledger", "history"))


def cohort_lifetime_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue earned per acquired customer by sign-up cohort."""
    return history.cohort_lifetime_revenue(_inputs(spark, data_dir).events)


def list_price_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription periods charged below list price and what they have cost."""
    return history.list_price_shortfall(_inputs(spark, data_dir).events)


def annual_nrr_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net revenue retention with confidence limits."""
    return retention.annual_nrr_confidence(_inputs(spark, data_dir).events)


def returns_under_new_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's name and first and last day, then look for returns."""
    i = _inputs(spark, data_dir)
    return identity.returns_under_new_id(i.events, store=lambda customers: replace_table(customers, i.out("identity", "customers")))


def split_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history is split over ids that differ by spaces."""
    return identity.split_customer_ids(_inputs(spark, data_dir).events)


def churn_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot attributes by how strongly they go with churn."""
    return reports.churn_drivers(_inputs(spark, data_dir).snapshot)


def snapshot_churn_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_churn_cube(_inputs(spark, data_dir).snapshot)


# Customer state ------------------------------------------------------------


def customer_current_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_current_mrr(_inputs(spark, data_dir).events)


def corrected_open_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return customers.corrected_open_mrr(i.events, i.snapshot)


def customer_month_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_month_mrr(_inputs(spark, data_dir).events)


def active_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.active_customers_by_month(_inputs(spark, data_dir).events)


def plan_mrr_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.plan_mrr_by_month(_inputs(spark, data_dir).events)


def cohort_paying_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention counting every month a customer pays."""
    return customers.cohort_paying_retention(_inputs(spark, data_dir).events)


def nrr_active_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue retention of the customers paying at the start of each month."""
    return customers.active_base_revenue_retention(_inputs(spark, data_dir).events)


def ledger_state_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose movements do not add up to their current MRR."""
    return customers.ledger_state_gaps(_inputs(spark, data_dir).events)


def logo_churn_active_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logo churn of each source against the customers paying before the month."""
    i = _inputs(spark, data_dir)
    return customers.logo_churn_active_base(i.events, staging.snapshot_events(i.snapshot))


def cohort_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_revenue_retention(_inputs(spark, data_dir).events)


def top_customers_by_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_mrr(_inputs(spark, data_dir).events)


def revenue_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.revenue_concentration(_inputs(spark, data_dir).events)


def plan_mix_steady_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    events = replace_table(i.events, i.out("steady_state", "events"))
    return customers.plan_mix_steady_state(
        customers.plan_moves(events), customers.latest_plan_mix(events), lambda df: replace_table(df, i.out("steady_state", "powers"))
    )


def customer_survival_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_survival_curve(_inputs(spark, data_dir).ledger)


# Data tests ----------------------------------------------------------------


def check_single_signup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_single_signup(_inputs(spark, data_dir).ledger)


def check_churn_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_churn_negative(_inputs(spark, data_dir).ledger)


def check_signup_no_previous_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_signup_no_previous(_inputs(spark, data_dir).ledger)


def check_amount_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_amount_positive(_inputs(spark, data_dir).ledger)


def check_expansion_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expansion_positive(_inputs(spark, data_dir).ledger)


def check_cancel_has_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_cancel_has_end(_inputs(spark, data_dir).ledger)


def check_unique_event_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_event_id(_inputs(spark, data_dir).ledger)


def mart_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger once (every check reads it) and run the five
    reconciliations over the stored table."""
    i = _inputs(spark, data_dir)
    ledger = replace_table(i.ledger, i.out("reconciliation", "ledger"))
    return quality.mart_reconciliation(ledger, i.raw_events, i.snapshot)


# Approximate ---------------------------------------------------------------


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_inputs(spark, data_dir).ledger)


def approx_churn_timing_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_churn_timing_quantiles(_inputs(spark, data_dir).ledger)


# Models --------------------------------------------------------------------


def churn_propensity_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return models.churn_propensity_snapshot(i.snapshot, lambda rows: replace_table(rows, i.out("models", "snapshot")))


def churn_propensity_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return models.churn_propensity_billing(i.events, keep=lambda rows: replace_table(rows, i.out("models", "billing")))
