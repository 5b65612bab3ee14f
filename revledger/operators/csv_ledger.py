"""Add the events of CSV exports to the revenue ledger as a third source, and show
how they change the billing log's monthly revenue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY, money_sum, month_start
from revledger.operators.customers import each_month, state_after
from revledger.operators.staging import classify_billing_events, unify_ledger
from revledger.schemas import BILLING_WIDTHS, EVENT_COLUMNS
from revledger.sources.dedupe import latest_aggregates, split_valid


@dataclass
class CsvEvents:
    new: DataFrame
    """One row per event that the billing log lacks, in its nine event columns."""
    left_out: DataFrame
    """line_id, subscription_id and reason of every parsed row not taken."""


@dataclass
class ThreeSourceLedger:
    ledger: DataFrame
    """The ledger with the classified CSV events (source ``csv``)."""
    left_out: DataFrame
    """line_id, subscription_id and reason of every parsed row not taken."""


def new_csv_events(events: DataFrame, parsed: DataFrame) -> CsvEvents:
    """The ``parsed`` CSV events that can join the billing log ``events``.

    Rows over a width limit are left out; exact repeats count once; an id with
    differing rows is left out, as is one that the billing log already has, whose
    own event stands. Each id is judged by one aggregation.
    """
    fits, too_long = split_valid(parsed, [(f"too_long_{c}", F.char_length(F.col(c)) > n) for c, n in BILLING_WIDTHS.items()])
    best, least = latest_aggregates(F.lit(0), EVENT_COLUMNS, EVENT_COLUMNS)
    judged = fits.groupBy("subscription_id").agg(best.alias("_hi"), least.alias("_lo"))
    known = events.select("subscription_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_hi._h") != F.col("_lo._h"), "differing_rows_for_id").when(F.col("_known"), "id_in_billing_log")
    judged = judged.join(known, "subscription_id", "left").select("subscription_id", "_hi", reason.alias("reason"))
    new = judged.where(F.col("reason").isNull()).select(*[F.col(f"_hi.{c}").alias(c) for c in EVENT_COLUMNS])
    refused = fits.join(judged.where(F.col("reason").isNotNull()).select("subscription_id", "reason"), "subscription_id")
    columns = ["line_id", "subscription_id", "reason"]
    return CsvEvents(new=new, left_out=too_long.select(*columns).unionByName(refused.select(*columns)))


def add_csv_events(ledger: DataFrame, events: DataFrame, parsed: DataFrame) -> ThreeSourceLedger:
    """Classify the ``parsed`` CSV events that the billing log ``events`` lacks and
    add them to ``ledger``; see :func:`new_csv_events`."""
    taken = new_csv_events(events, parsed)
    return ThreeSourceLedger(ledger=unify_ledger(ledger, classify_billing_events(taken.new, source="csv")), left_out=taken.left_out)


def csv_mrr_impact(merged: DataFrame) -> DataFrame:
    """How CSV events change each month's closing MRR: ``month, log_mrr,
    csv_customers_mrr, restated_mrr, full_mrr, restated_customers``.

    ``merged`` has the events of the billing log and those of the CSV exports,
    which ``from_csv`` marks. The first three amounts add up to ``full_mrr``:
    what the log alone gives, what customers add that it does not know, and how
    much those that it knows change. Only the latter's months with a different
    amount count as restated.
    """
    end = merged.agg(month_start(F.max("start_date")).alias("end"))
    state = F.struct("start_date", "subscription_id", state_after().alias("mrr"))
    per_month = (
        merged.where("customer_id is not null and start_date is not null")
        .groupBy("customer_id", month_start("start_date").alias("month"))
        .agg(F.max(state).alias("full"), F.max(F.when(~F.col("from_csv"), state)).alias("log"), F.min("from_csv").alias("only_csv"))
    )
    whole = Window.partitionBy("customer_id")
    by_month = whole.orderBy("month")
    zero = F.lit(0).cast(MONEY)
    # Both states hold until the customer's next month with events.
    runs = per_month.select(
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end.scalar()).alias("upto"),
        F.min("only_csv").over(whole).alias("only_csv"),
        F.coalesce(F.last("log", True).over(by_month)["mrr"], zero).alias("log_mrr"),
        F.coalesce("full.mrr", zero).alias("full_mrr"),
    )
    change = F.col("full_mrr") - F.col("log_mrr")
    sums = runs.groupBy("month", "upto").agg(
        F.sum("log_mrr").alias("log_mrr"),
        F.sum(F.when(F.col("only_csv"), F.col("full_mrr")).otherwise(zero)).alias("csv_customers_mrr"),
        F.sum(F.when(~F.col("only_csv"), change).otherwise(zero)).alias("restated_mrr"),
        F.sum("full_mrr").alias("full_mrr"),
        F.count_if(~F.col("only_csv") & (change != 0)).alias("restated_customers"),
    )
    amounts = [money_sum(c).alias(c) for c in ("log_mrr", "csv_customers_mrr", "restated_mrr", "full_mrr")]
    return each_month(sums).groupBy("month").agg(*amounts, F.sum("restated_customers").alias("restated_customers")).orderBy("month")
