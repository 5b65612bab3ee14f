"""The billing log over time: dated subscription periods and what they earn, and
what was known of events and months at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY, MONEY_SUM, calendar_months, month_start, norm, round_ratio, utc_date
from revledger.operators.cohorts import customer_cohorts
from revledger.operators.staging import classify_billing_events, is_renewal
from revledger.schemas import BILLING_COLUMNS, EVENT_COLUMNS, LEDGER_COLUMNS
from revledger.sources.billing import billing_rules, ingest_billing_events
from revledger.sources.dedupe import latest_aggregates, split_valid


def subscription_periods(events: DataFrame) -> DataFrame:
    """Each customer's periods of one plan at one price: ``customer_id,
    valid_from, valid_to, plan_name, mrr``.

    Only the last event of a day shows (ties by event id), so at most one row a
    day is left of each customer before the window. A period ends on the day
    before the next change and has no end while nothing follows; renewals start
    none, and days without MRR belong to none.
    """
    last = F.max(F.struct("subscription_id", "status", "mrr_amount", "plan_name")).alias("_last")
    mrr = F.when(norm("_last.status") == "cancelled", F.lit(0)).otherwise(F.col("_last.mrr_amount")).cast("decimal(10,2)")
    days = events.groupBy("customer_id", "start_date").agg(last).select("customer_id", "start_date", F.col("_last.plan_name").alias("plan_name"), mrr.alias("mrr"))
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    state = F.struct("plan_name", "mrr")
    changes = days.withColumn("_before", F.lag(state).over(by_day)).where(~F.col("_before").eqNullSafe(state))
    end = F.date_sub(F.lead("start_date").over(by_day), 1)
    return (
        changes.select("customer_id", F.col("start_date").alias("valid_from"), end.alias("valid_to"), "plan_name", "mrr").where(F.col("mrr") != 0)
    )


def _with_end(events: DataFrame) -> DataFrame:
    """Subscription periods with ``last_day``; open ones run to the end of the log's last month."""
    end = events.agg(F.last_day(F.max("start_date")).alias("end")).scalar()
    return subscription_periods(events).select("*", F.coalesce("valid_to", end).alias("last_day"))


def _priced_days(periods: DataFrame, *keep: str) -> DataFrame:
    """Each subscription period by calendar month: ``month, days`` and ``earned``, its
    price times these days, after the columns ``keep``. A month's days share one
    divisor, by which sums over a month are divided in the end."""
    months = F.explode(F.sequence(month_start("valid_from"), month_start("last_day"), F.expr("INTERVAL 1 MONTH")))
    days = F.date_diff(F.least("last_day", F.last_day("month")), F.greatest("valid_from", "month")) + 1
    spread = periods.select(*keep, "mrr", "valid_from", "last_day", months.alias("month")).withColumn("days", days)
    return spread.select(*keep, "month", "days", (F.col("mrr") * F.col("days")).alias("earned"))


def earned_revenue_by_month(events: DataFrame) -> DataFrame:
    """Revenue earned per calendar month and plan: ``month, plan_name,
    customers, customer_days, earned_revenue``.

    Each day of a subscription period earns its price divided by the days of
    that month; open periods run to the end of the log's last month. A month's
    days share one divisor, so prices times days are added exactly and divided
    and rounded once.

    A customer's periods don't overlap, so it was counted for a plan and month
    already exactly when its period of that plan before ended in this month.
    """
    before = F.lag("last_day").over(Window.partitionBy("customer_id", "plan_name").orderBy("valid_from"))
    periods = _with_end(events).withColumn("counted", month_start(before))
    return (
        _priced_days(periods, "plan_name", "counted")
        .groupBy("month", "plan_name")
        .agg(F.count_if(~F.col("month").eqNullSafe(F.col("counted"))).alias("customers"), F.sum("days").cast("bigint").alias("customer_days"), F.sum("earned").alias("earned"))
        .select("month", "plan_name", "customers", "customer_days", round_ratio("earned", F.dayofmonth(F.last_day("month")), 2).alias("earned_revenue"))
        .orderBy("month", "plan_name")
    )


def month_close_restatements(raw: DataFrame) -> DataFrame:
    """Each month's movements by type as known at its close and as known now:
    ``event_month, mrr_type, reported_events, current_events, reported_mrr,
    current_mrr, restated_mrr``.

    The close version of a month takes each event's latest delivery among those
    that arrived by the month's last day (UTC). Only months in which some
    delivery dates an event matter to it, so its deliveries are compared once
    for each of these, nearly always one.
    """
    valid, _ = split_valid(raw, billing_rules())
    months = valid.select("subscription_id", month_start("start_date").alias("_month")).distinct()
    arrived = valid.join(months, "subscription_id").where(utc_date("ingested_at") <= F.last_day("_month"))
    best, least = latest_aggregates(F.unix_micros("ingested_at"), EVENT_COLUMNS, BILLING_COLUMNS)
    closed = (
        arrived.groupBy("subscription_id", "_month")
        .agg(best.alias("_hi"), least.alias("_lo"))
        .where("_hi._h = _lo._h")
        .select("_month", *[F.col(f"_hi.{c}").alias(c) for c in BILLING_COLUMNS])
        .where(month_start("start_date") == F.col("_month"))
    )
    versions = classify_billing_events(closed).withColumn("_now", F.lit(False)).unionByName(
        classify_billing_events(ingest_billing_events(raw).events).withColumn("_now", F.lit(True))
    )

    def total(now: bool):
        return F.coalesce(F.sum(F.when(F.col("_now") == now, F.col("mrr_delta"))), F.lit(0)).cast(MONEY_SUM)

    return (
        versions.groupBy("event_month", "mrr_type")
        .agg(
            F.count_if(~F.col("_now")).alias("reported_events"),
            F.count_if("_now").alias("current_events"),
            total(False).alias("reported_mrr"),
            total(True).alias("current_mrr"),
        )
        .withColumn("restated_mrr", (F.col("current_mrr") - F.col("reported_mrr")).cast(MONEY_SUM))
        .orderBy("event_month", "mrr_type")
    )


def cohort_lifetime_revenue(events: DataFrame) -> DataFrame:
    """Revenue earned by each sign-up cohort, month by month since sign-up:
    ``cohort_month, month_number, cohort_size, revenue, cumulative_revenue,
    revenue_per_customer``.

    A customer's cohort is the month of its first classified sign-up; what it
    earned before does not count. Revenue follows the daily rule of
    :func:`earned_revenue_by_month`; months without any have a row too, up to the
    log's last month.
    """
    cohorts = customer_cohorts(classify_billing_events(events))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Joined before periods are spread over months, of which there are many more.
    periods = _with_end(events).join(cohorts, "customer_id")
    earned = _priced_days(periods, "cohort_month").groupBy("cohort_month", "month").agg(F.sum("earned").alias("earned"))
    end = events.agg(month_start(F.max("start_date")).alias("end")).scalar()
    grid = sizes.select("*", end.alias("_end")).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    revenue = F.coalesce(round_ratio("earned", F.dayofmonth(F.last_day("month")), 2), F.lit(0)).cast(MONEY_SUM)
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(earned, ["cohort_month", "month"], "left")
        .select("cohort_month", calendar_months("cohort_month", "month").alias("month_number"), "month", "cohort_size", revenue.alias("revenue"))
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast(MONEY_SUM))
        .withColumn("revenue_per_customer", round_ratio("cumulative_revenue", "cohort_size", 2))
        .drop("month")
        .orderBy("cohort_month", "month_number")
    )


#: Monthly list price of each plan.
LIST_PRICES = {"starter": 99, "pro": 299, "growth": 499, "enterprise": 799, "enterprise_plus": 999}
#: The least number that 28, 29, 30 and 31 divide.
MONTH_PARTS = 377_580


def list_price_shortfall(events: DataFrame) -> DataFrame:
    """Subscription periods charged above 0 but below their plan's list price, and
    the revenue each has cost so far: ``customer_id, valid_from, valid_to,
    plan_name, list_price, mrr, shortfall``.

    Each day costs the difference divided by the days of its month. Months of
    different lengths are added in whole parts of a common divisor, so the sum is
    exact and rounded once; no period is spread over rows.
    """
    prices = F.create_map(*[F.lit(x) for pair in LIST_PRICES.items() for x in pair])
    months = F.sequence(month_start("valid_from"), month_start("last_day"), F.expr("INTERVAL 1 MONTH"))

    def parts(total, month):
        days = F.date_diff(F.least("last_day", F.last_day(month)), F.greatest("valid_from", month)) + 1
        return total + days * F.floor(F.lit(MONTH_PARTS) / F.dayofmonth(F.last_day(month)))

    return (
        _with_end(events)
        .withColumn("list_price", F.try_element_at(prices, norm("plan_name")).cast(MONEY))
        .where((F.col("mrr") > 0) & (F.col("mrr") < F.col("list_price")))
        .withColumn("_parts", F.aggregate(months, F.lit(0).cast("long"), parts).cast("decimal(18,0)"))
        .withColumn("shortfall", round_ratio((F.col("list_price") - F.col("mrr")) * F.col("_parts"), F.lit(MONTH_PARTS), 2))
        .select("customer_id", "valid_from", "valid_to", "plan_name", "list_price", "mrr", "shortfall")
    )


def ledger_history(raw: DataFrame) -> DataFrame:
    """Every version of each billing ledger row with the time it was the known one:
    the 13 ledger columns, ``known_from`` and ``known_to`` (NULL while it stands).

    The rows with ``known_from <= t`` and ``known_to`` after t or NULL are the
    classified ledger as ingested from all deliveries up to t. An event has no row
    while its latest deliveries differ or it is a same-price renewal.

    Deliveries that repeat the state before them are dropped within each day first,
    so that an event delivered millions of times is not ordered by one task.
    """
    valid, _ = split_valid(raw, billing_rules())
    best, least = latest_aggregates(F.lit(0), EVENT_COLUMNS, EVENT_COLUMNS)
    arrivals = valid.groupBy("subscription_id", "ingested_at").agg(best.alias("_hi"), least.alias("_lo"))
    rows = arrivals.select("ingested_at", (F.col("_hi._h") == F.col("_lo._h")).alias("_clear"), F.col("_hi._h").alias("_content"), *[F.col(f"_hi.{c}").alias(c) for c in EVENT_COLUMNS])
    rows = rows.withColumn("_state", F.when(F.col("_clear") & ~is_renewal(), F.col("_content")))
    for keys in (["subscription_id", utc_date("ingested_at")], ["subscription_id"]):
        order = Window.partitionBy(*keys).orderBy("ingested_at")
        first = F.row_number().over(order) == 1
        rows = rows.withColumn("_changed", first | ~F.lag("_state").over(order).eqNullSafe(F.col("_state"))).where("_changed")
    until = F.lead("ingested_at").over(Window.partitionBy("subscription_id").orderBy("ingested_at"))
    spans = rows.select("*", F.col("ingested_at").alias("known_from"), until.alias("known_to")).where("_state is not null")
    return classify_billing_events(spans, keep=("known_from", "known_to")).select(*LEDGER_COLUMNS, "known_from", "known_to")
