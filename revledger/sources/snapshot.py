"""Customer snapshot: typed scan with defaults, constraint checks and
ingestion into one row per customer id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_DEFAULT_ZERO, SNAPSHOT_SCHEMA, SNAPSHOT_WIDTHS
from revledger.sources.dedupe import latest_per_key, split_valid


def with_snapshot_defaults(df: DataFrame) -> DataFrame:
    """The 21 snapshot columns in table order, typed. A missing ``tenure`` or
    ``senior_citizen`` column reads as 0; explicit NULLs stay NULL. Other
    missing columns read as NULL."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SNAPSHOT_SCHEMA.fields:
        if present.get(field.name) == field.dataType:
            # Passed through untouched: re-aliasing every column would make
            # the optimizer's constraint propagation grow exponentially.
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in SNAPSHOT_DEFAULT_ZERO:
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_customer_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the snapshot with its declared defaults (see
    :func:`with_snapshot_defaults`). CSV input needs a header."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return with_snapshot_defaults(df)


def _width_rules():
    return [(f"too_long_{c}", F.char_length(F.col(c)) > n) for c, n in SNAPSHOT_WIDTHS.items()]


@dataclass
class IngestedSnapshot:
    customers: DataFrame
    """One row per customer_id, 21 columns in table order."""
    quarantine: DataFrame
    """Rejected rows with a ``reason``."""


def ingest_customer_snapshot(raw: DataFrame) -> IngestedSnapshot:
    """Validate and deduplicate the snapshot.

    Rows breaking a width limit (or with no id) are quarantined. Among valid
    rows exact repeats count once; for an id with differing rows the greatest
    tenure wins (NULL lowest), and differing rows still tied quarantine the id.
    Ids are compared exactly as stored and values are kept untrimmed.
    """
    df = with_snapshot_defaults(raw)
    rules = [("null_customer_id", F.col("customer_id").isNull())] + _width_rules()
    valid, invalid = split_valid(df, rules)
    rank = F.coalesce(F.col("tenure").cast("bigint"), F.lit(-(1 << 40)).cast("bigint"))
    dedup = latest_per_key(valid, key="customer_id", rank=rank, content=SNAPSHOT_COLUMNS, output=SNAPSHOT_COLUMNS)
    conflicted = valid.join(dedup.conflicts, "customer_id", "left_semi").withColumn(
        "reason", F.lit("conflicting_rows_for_id")
    )
    quarantine = invalid.unionByName(conflicted.select(*invalid.columns))
    return IngestedSnapshot(customers=dedup.rows.select(*SNAPSHOT_COLUMNS), quarantine=quarantine)


def snapshot_constraint_violations(raw: DataFrame) -> DataFrame:
    """Every violation of the snapshot's table constraints, as (customer_id, rule, rows).

    Ids are compared exactly (spaces included). ``duplicate_key`` counts an
    id's rows when it occurs twice or more; ``null_customer_id`` is reported
    under a NULL key; ``too_long_<column>`` counts rows over the width limit.
    """
    df = with_snapshot_defaults(raw)
    rules = [("null_customer_id", F.col("customer_id").isNull())] + _width_rules()
    fired = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    per_row = (
        df.select("customer_id", F.explode(fired).alias("rule"))
        .groupBy("customer_id", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dupes = (
        df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select("customer_id", F.lit("duplicate_key").alias("rule"), "rows")
    )
    return per_row.unionByName(dupes)
