"""Billing event log: typed scan, constraint checks and ingestion into one
current row per event id."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revledger.schemas import (
    BILLING_COLUMNS,
    BILLING_EVENTS_SCHEMA,
    BILLING_REQUIRED,
    BILLING_WIDTHS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
)
from revledger.sources.dedupe import latest_per_key, split_valid


def read_billing_events(spark: SparkSession, path: str, fmt: str = "parquet", ingested_at: str = "1970-01-01 00:00:00+00:00") -> DataFrame:
    """Typed scan of the billing log (nine event columns plus ``ingested_at``).

    CSV input needs a header, ISO dates and empty fields for NULL; it is read
    in FAILFAST mode so a malformed number is an error, not a silent NULL.
    Exports without an ``ingested_at`` column get the given instant in every
    row; by default one that any recorded delivery supersedes.
    """
    reader = spark.read.schema(BILLING_EVENTS_SCHEMA)
    if fmt == "csv":
        if "ingested_at" not in spark.read.option("header", True).csv(path).columns:
            reader = spark.read.schema(StructType(EVENT_FIELDS))
            df = reader.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
            return df.select(*EVENT_COLUMNS, F.lit(ingested_at).cast("timestamp").alias("ingested_at"))
        df = reader.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*BILLING_COLUMNS)


def billing_rules() -> list[tuple[str, Column]]:
    """(rule name, condition) for each NOT NULL and width constraint of the log."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in BILLING_REQUIRED]
    rules += [(f"too_long_{c}", F.char_length(F.col(c)) > n) for c, n in BILLING_WIDTHS.items()]
    return rules


@dataclass
class IngestedEvents:
    events: DataFrame
    """One current row per subscription_id, ten columns."""
    quarantine: DataFrame
    """Rejected input rows with a ``reason``."""


def ingest_billing_events(raw: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> IngestedEvents:
    """Validate and deduplicate the delivered billing log.

    Rows breaking a NOT NULL or width constraint are quarantined. Among the
    valid rows exact repeats count once and, per subscription_id, the row
    with the latest ``ingested_at`` wins; differing rows that share the latest
    ``ingested_at`` quarantine every valid row of that id. Values are kept
    exactly as delivered.

    ``store`` may write the ids with such ties and return them read back. Spark then
    knows how few they are and sends them to the log's rows, instead of shuffling
    the whole log to them.
    """
    valid, invalid = split_valid(raw, billing_rules())
    dedup = latest_per_key(
        valid,
        key="subscription_id",
        rank=F.unix_micros(F.col("ingested_at")),
        content=EVENT_COLUMNS,
        output=BILLING_COLUMNS,
    )
    conflicts = store(dedup.conflicts) if store else dedup.conflicts
    conflicted = valid.join(conflicts, "subscription_id", "left_semi").withColumn(
        "reason", F.lit("conflicting_latest_delivery")
    )
    quarantine = invalid.unionByName(conflicted.select(*invalid.columns))
    return IngestedEvents(events=dedup.rows.select(*BILLING_COLUMNS), quarantine=quarantine)


def billing_constraint_violations(raw: DataFrame) -> DataFrame:
    """Every violation of the log's table constraints, as (subscription_id, rule, rows).

    ``duplicate_key`` fires for an id in two or more rows (its row count);
    the other rules count that id's rows breaking a NOT NULL or width limit.
    Rows with a NULL id are reported under a NULL key with ``null_subscription_id``.
    """
    rules = [("null_subscription_id", F.col("subscription_id").isNull())] + billing_rules()
    fired = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    per_row = (
        raw.select("subscription_id", F.explode(fired).alias("rule"))
        .groupBy("subscription_id", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dupes = (
        raw.filter(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select("subscription_id", F.lit("duplicate_key").alias("rule"), "rows")
    )
    return per_row.unionByName(dupes)
