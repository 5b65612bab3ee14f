"""Staging: classify billing events, turn snapshot customers into revenue
events, and union both into the revenue-movement ledger.

All of it is narrow (filter, project, union): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY, SNAPSHOT_ANCHOR, month_start, norm
from revledger.schemas import EVENT_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA


def movement_delta() -> F.Column:
    """What a billing event adds to MRR by its own amounts: 0 for a same-price
    renewal or an unknown status, NULL for a cancellation without a previous amount."""
    status = norm("status")
    amount, previous = F.col("mrr_amount"), F.col("previous_mrr")
    is_active = status == "active"
    return (
        F.when(status == "reactivation", amount)
        .when(status == "cancelled", -previous)
        .when(is_active & previous.isNull(), amount)
        .when(is_active & (amount != previous), amount - previous)
        .otherwise(F.lit(0))
        .cast(MONEY)
    )


def is_renewal() -> F.Column:
    """Whether an event renews a subscription at the same price: active, with a
    previous amount equal to the amount."""
    same = (norm("status") == "active") & F.col("previous_mrr").isNotNull() & (F.col("mrr_amount") == F.col("previous_mrr"))
    return F.coalesce(same, F.lit(False))


def classify_billing_events(events: DataFrame, source: str = "stripe", keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each billing event as a revenue movement.

    Status is compared trimmed and case-insensitively. Same-price renewals
    (``active`` with a non-NULL previous amount equal to the amount) are
    dropped. First match wins: reactivation -> ``reactivation`` (+amount);
    cancelled -> ``churn`` (minus previous, NULL when previous is NULL);
    active with no previous -> ``new`` (+amount); active above / below the
    previous amount -> ``expansion`` / ``contraction`` (the difference);
    anything else -> ``unchanged`` (0). Event columns pass through as
    delivered, followed by the 4 new columns and any ``keep`` columns.
    """
    status = norm("status")
    amount, previous = F.col("mrr_amount"), F.col("previous_mrr")
    is_active = status == "active"
    mrr_type = (
        F.when(status == "reactivation", "reactivation")
        .when(status == "cancelled", "churn")
        .when(is_active & previous.isNull(), "new")
        .when(is_active & (amount > previous), "expansion")
        .when(is_active & (amount < previous), "contraction")
        .otherwise("unchanged")
    )
    return events.filter(~is_renewal()).select(
        *EVENT_COLUMNS,
        month_start("start_date").alias("event_month"),
        mrr_type.alias("mrr_type"),
        movement_delta().alias("mrr_delta"),
        F.lit(source).alias("data_source"),
        *keep,
    )


def _source() -> F.Column:
    return F.lit("telco").alias("data_source")


def _snapshot_plan() -> F.Column:
    contract = norm("contract")
    return (
        F.when(contract == "month-to-month", "starter")
        .when(contract == "one year", "pro")
        .when(contract == "two year", "enterprise")
        .otherwise("starter")
    )


def _snapshot_identity():
    cid = F.trim(F.col("customer_id"))
    return cid, [
        F.concat(F.lit("tel_"), cid).alias("customer_id"),
        F.concat(F.lit("Telco_"), cid).alias("customer_name"),
        _snapshot_plan().alias("plan_name"),
    ]


def _paying() -> F.Column:
    return F.col("monthly_charges") > 0


def _churned() -> F.Column:
    return (norm("churn") == "yes") & F.col("tenure").isNotNull()


def _signup_columns(anchor) -> list[F.Column]:
    cid, identity = _snapshot_identity()
    charge = F.col("monthly_charges").cast(MONEY)
    day = F.lit(anchor)
    return [
        F.concat(F.lit("t_"), cid, F.lit("_m001")).alias("subscription_id"),
        *identity,
        charge.alias("mrr_amount"),
        F.lit(None).cast(MONEY).alias("previous_mrr"),
        F.lit("active").alias("status"),
        day.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        day.alias("event_month"),
        F.lit("new").alias("mrr_type"),
        charge.alias("mrr_delta"),
    ]


def _churn_columns(anchor) -> list[F.Column]:
    cid, identity = _snapshot_identity()
    charge = F.col("monthly_charges").cast(MONEY)
    day = F.add_months(F.lit(anchor), F.col("tenure"))
    return [
        F.concat(F.lit("t_"), cid, F.lit("_churn")).alias("subscription_id"),
        *identity,
        charge.alias("mrr_amount"),
        charge.alias("previous_mrr"),
        F.lit("cancelled").alias("status"),
        day.alias("start_date"),
        day.alias("end_date"),
        month_start(day).alias("event_month"),
        F.lit("churn").alias("mrr_type"),
        (-charge).cast(MONEY).alias("mrr_delta"),
    ]


def snapshot_signups(snapshot: DataFrame, anchor=SNAPSHOT_ANCHOR) -> DataFrame:
    """One ``new`` event on the anchor date for each paying snapshot row
    (monthly_charges above 0). Ids equal after trimming give repeated rows."""
    return snapshot.filter(_paying()).select(*_signup_columns(anchor), _source())


def snapshot_churns(snapshot: DataFrame, anchor=SNAPSHOT_ANCHOR) -> DataFrame:
    """One ``churn`` event ``tenure`` months after the anchor for each paying
    snapshot row whose churn flag is 'yes' (trimmed, any case) and whose
    tenure is known."""
    return snapshot.filter(_paying() & _churned()).select(*_churn_columns(anchor), _source())


def snapshot_events(snapshot: DataFrame, anchor=SNAPSHOT_ANCHOR) -> DataFrame:
    """Sign-ups and churns of the snapshot, in the 13 ledger columns.

    One pass over the snapshot: each paying row yields its sign-up and, when
    it churned, its churn, so the snapshot is read and ingested once. The
    source is a literal outside the generator: a report on another source
    never reads the snapshot."""
    signup = F.struct(*_signup_columns(anchor))
    churn = F.struct(*_churn_columns(anchor))
    both = F.when(_churned(), F.array(signup, churn)).otherwise(F.array(signup))
    return snapshot.filter(_paying()).select(F.inline(both)).select("*", _source())


def conform_ledger(df: DataFrame) -> DataFrame:
    """The 13 ledger columns in order with the ledger's types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.col(f.name) if have.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in LEDGER_SCHEMA.fields
        ]
    )


def unify_ledger(*staged: DataFrame) -> DataFrame:
    """Bag union of staged movement tables into the ledger; no deduplication."""
    out = None
    for df in staged:
        df = conform_ledger(df)
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise ValueError("unify_ledger needs at least one input")
    return out.select(*LEDGER_COLUMNS)


def build_ledger(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The revenue-movement ledger: classified billing events plus snapshot events."""
    return unify_ledger(classify_billing_events(events), snapshot_events(snapshot))


def staging_counts(staged: DataFrame) -> DataFrame:
    """Load check: rows per ``mrr_type`` of the staged snapshot events."""
    return staged.groupBy("mrr_type").agg(F.count(F.lit(1)).alias("total")).orderBy(F.desc("mrr_type"))
