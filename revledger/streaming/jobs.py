"""Streaming jobs over the billing log: each reads the delivered log as a
stream, keeps the event table current by upsert, and returns the view it
maintains once every available delivery has been processed. Progress lives
in a checkpoint under the shared storage folder, so a rerun resumes where
the last run stopped and never repeats a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.operators.retention import lapsed_customers
from revledger.operators.staging import snapshot_events
from revledger.sources.snapshot import ingest_customer_snapshot, read_customer_snapshot
from revledger.storage import dataset_root
from revledger.streaming.upsert import (
    UpsertTable,
    monthly_from_deltas,
    movement_contributions,
    run_upsert,
)


def _upsert(spark: SparkSession, data_dir: str) -> UpsertTable:
    source = f"{data_dir.rstrip('/')}/billing_events.parquet"
    return run_upsert(spark, source, f"{dataset_root(spark, data_dir)}/stream/billing_events")


def stream_billing_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table kept current by streaming upsert: one row per event id."""
    return _upsert(spark, data_dir).current_events(spark)


def stream_customer_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billing customer's current MRR, kept current batch by batch for the
    customers that a batch touches; events are ordered by event date and id,
    never by arrival."""
    return _upsert(spark, data_dir).customer_states(spark)


def stream_lapsed_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who stopped paying and did not return within 90 days, by the
    streamed event table as it stands: a late or corrected event that disproves a
    lapse withdraws it."""
    return lapsed_customers(_upsert(spark, data_dir).current_events(spark))


def stream_monthly_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movements maintained from the streamed contributions of
    billing events plus the static snapshot events; a replaced delivery's
    contribution is withdrawn and late rows restate their month."""
    table = _upsert(spark, data_dir)
    raw = read_customer_snapshot(spark, f"{data_dir.rstrip('/')}/account_snapshot.parquet")
    static = movement_contributions(snapshot_events(ingest_customer_snapshot(raw).customers).withColumn("_op", F.lit(1)))
    return monthly_from_deltas(table.movement_deltas(spark).unionByName(static)).orderBy("event_month")


def stream_quality_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing data-test alerts (churn sign, positive amount, cancellation
    end date) of the streamed event table's current classified rows."""
    return _upsert(spark, data_dir).alerts(spark).orderBy("subscription_id", "check_name")
