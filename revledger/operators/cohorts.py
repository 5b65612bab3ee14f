"""Sign-up cohorts and cohort retention.

Activity is keyed by (customer, month) and deduplicated map-side before any
join, so a customer's share of the rows never reaches one task: after
deduplication each customer has at most one row per month. The cohort
triangle is then one join by customer and one count per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.exprs import MAX_TENURE_MONTHS, SNAPSHOT_ANCHOR, calendar_months, month_start, norm, pct

RETENTION_COLUMNS = ["cohort_month", "month_number", "cohort_size", "active_customers", "retention_pct"]


def customer_cohorts(ledger: DataFrame) -> DataFrame:
    """Per customer with a ``new`` row: the month of its earliest sign-up."""
    return (
        ledger.filter(F.col("mrr_type") == "new")
        .groupBy("customer_id")
        .agg(month_start(F.min("start_date")).alias("cohort_month"))
    )


def event_activity(raw_events: DataFrame) -> DataFrame:
    """Distinct (customer_id, active_month) of raw billing rows with status
    active or reactivation. Reads the delivered log, so same-price renewals
    count as activity; a quiet paying customer does not."""
    return (
        raw_events.filter(
            norm("status").isin("active", "reactivation")
            & F.col("customer_id").isNotNull()
            & F.col("start_date").isNotNull()
        )
        .select("customer_id", month_start("start_date").alias("active_month"))
        .distinct()
    )


def tenure_activity(snapshot: DataFrame, anchor=SNAPSHOT_ANCHOR, max_months: int = MAX_TENURE_MONTHS) -> DataFrame:
    """One row per active month of each paying snapshot customer: the anchor
    month plus n for n below min(tenure, ``max_months``). Ids get the ``tel_``
    prefix untrimmed, as the original query does, so a padded id never
    matches its ledger id."""
    tenures = _tenures(snapshot, max_months)
    return tenures.select("customer_id", F.explode(_tenure_months(anchor)).alias("active_month"))


def _tenures(snapshot: DataFrame, max_months: int = MAX_TENURE_MONTHS) -> DataFrame:
    """``customer_id, tenure``: the longest tenure of each paying snapshot customer, up
    to ``max_months``. Its months hold those of any other row of the customer."""
    paying = snapshot.filter((F.col("monthly_charges") > 0) & (F.col("tenure") > 0))
    longest = paying.groupBy("customer_id").agg(F.max("tenure").alias("tenure"))
    return longest.select(F.concat(F.lit("tel_"), "customer_id").alias("customer_id"), F.least("tenure", F.lit(max_months)).alias("tenure"))


def _tenure_months(anchor=SNAPSHOT_ANCHOR) -> Column:
    return F.transform(F.sequence(F.lit(0), F.col("tenure") - 1), lambda n: F.add_months(F.lit(anchor), n))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Customers per cohort month."""
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def _cohort_cells(ledger: DataFrame, activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    cohorts = customer_cohorts(ledger)
    joined = (
        cohorts.join(activity, "customer_id")
        .filter(F.col("active_month") >= F.col("cohort_month"))
        .select("cohort_month", calendar_months("cohort_month", "active_month").alias("month_number"), "customer_id")
    )
    return joined, cohort_sizes(cohorts)


def cohort_retention(ledger: DataFrame, raw_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Share of each sign-up cohort active in each later month.

    Activity is the union of :func:`event_activity` and
    :func:`tenure_activity`. Cells with nobody active are absent.

    Each customer has one row with the set of its months until it is joined with
    its cohort, so months are neither shuffled one by one nor told apart again."""
    events = event_activity(raw_events).select("customer_id", "active_month", F.lit(None).cast("int").alias("tenure"))
    tenures = _tenures(snapshot).select("customer_id", F.lit(None).cast("date").alias("active_month"), "tenure")
    active = events.unionByName(tenures).groupBy("customer_id").agg(F.collect_set("active_month").alias("months"), F.max("tenure").alias("tenure"))
    months = F.when(F.col("tenure").isNull(), F.col("months")).otherwise(F.array_union("months", _tenure_months()))
    cohorts = customer_cohorts(ledger)
    sizes = cohort_sizes(cohorts)
    cells = (
        cohorts.join(active, "customer_id")
        .select("cohort_month", F.explode(months).alias("active_month"))
        .filter(F.col("active_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", calendar_months("cohort_month", "active_month").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        cells.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            "active_customers",
            pct("active_customers", "cohort_size", 1).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_retention_since(retention: DataFrame, since="2022-01-01") -> DataFrame:
    """Rows of a retention triangle for cohorts on or after ``since``."""
    return retention.filter(F.col("cohort_month") >= F.lit(since).cast("date")).orderBy("cohort_month", "month_number")


def approx_cohort_retention(ledger: DataFrame, raw_events: DataFrame, snapshot: DataFrame, lg_k: int = 16) -> DataFrame:
    """The retention triangle with HLL sketch distinct counts per cell
    (2^``lg_k`` buckets) and exact cohort sizes, for activity tables too
    large for exact distinct counts."""
    activity = event_activity(raw_events).unionByName(tenure_activity(snapshot))
    joined, sizes = _cohort_cells(ledger, activity)
    cells = joined.groupBy("cohort_month", "month_number").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("active_customers")
    )
    return (
        cells.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            "active_customers",
            (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )
