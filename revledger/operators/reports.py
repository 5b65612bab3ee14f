"""Reports over the ledger, the raw log and the snapshot.

Distinct customer counts are taken in two steps: first per (group, customer),
merged map-side, then per group. No report collects a group's rows or
customers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import (
    MONEY_SUM,
    exact_mean,
    money_sum,
    month_start,
    norm,
    pct,
    plan_for_price,
    utc_date,
    whole_months,
)

def profile_metrics() -> list[tuple[str, F.Column]]:
    """The nine ledger profile metrics as (name, row condition)."""
    return [
        ("total_events", F.lit(True)),
        ("telco_events", F.col("data_source") == "telco"),
        ("stripe_events", F.col("data_source") == "stripe"),
        ("new_subs", F.col("mrr_type") == "new"),
        ("expansions", F.col("mrr_type") == "expansion"),
        ("contractions", F.col("mrr_type") == "contraction"),
        ("churns", F.col("mrr_type") == "churn"),
        ("reactivations", F.col("mrr_type") == "reactivation"),
        ("null_mrr_deltas", F.col("mrr_delta").isNull()),
    ]


TENURE_BUCKETS = ["0-3 months", "4-6 months", "7-12 months", "12+ months"]


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Nine (metric, value) row counts in one pass; zeros included."""
    metrics = profile_metrics()
    counts = ledger.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in metrics])
    names = [name for name, _ in metrics]
    return counts.unpivot([], names, "metric", "value").select("metric", F.col("value").cast("bigint"))


def _source_customers(ledger: DataFrame) -> DataFrame:
    """Per (data_source, customer): sign-up and churn flags and money sums."""
    typ, delta = F.col("mrr_type"), F.col("mrr_delta")
    return ledger.groupBy("data_source", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(typ == "new").alias("has_new"),
        F.max(typ == "churn").alias("has_churn"),
        F.sum(F.when(typ == "new", delta)).alias("new_mrr"),
        F.sum(F.when(typ == "churn", delta)).alias("churned_mrr"),
        F.sum(delta).alias("net"),
    )


def source_contribution(ledger: DataFrame) -> DataFrame:
    """Per data source: distinct customers, rows, new MRR, churned MRR
    (negative) and net MRR contribution."""
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        _source_customers(ledger)
        .groupBy("data_source")
        .agg(
            F.count("customer_id").alias("unique_customers"),
            F.sum("rows").cast("bigint").alias("total_events"),
            F.coalesce(money_sum("new_mrr"), zero).alias("new_mrr"),
            F.coalesce(money_sum("churned_mrr"), zero).alias("churned_mrr"),
            F.coalesce(money_sum("net"), zero).alias("net_mrr_contribution"),
        )
        .orderBy("data_source")
    )


def _logo_churn(ledger: DataFrame) -> DataFrame:
    has_id = F.col("customer_id").isNotNull()
    return (
        _source_customers(ledger)
        .groupBy("data_source")
        .agg(
            F.count_if(F.col("has_new") & has_id).alias("total_customers"),
            F.count_if(F.col("has_churn") & has_id).alias("churned_customers"),
            F.abs(F.coalesce(money_sum("churned_mrr"), F.lit(0).cast(MONEY_SUM))).alias("total_churned_mrr"),
        )
        .select("*", pct("churned_customers", "total_customers", 1).alias("logo_churn_pct"))
    )


def churn_by_source(ledger: DataFrame) -> DataFrame:
    """Per data source: customers with a sign-up, customers who ever churned
    (even if they returned), logo churn rate and absolute churned MRR."""
    return _logo_churn(ledger).select(
        "data_source", "total_customers", "churned_customers", "logo_churn_pct", "total_churned_mrr"
    ).orderBy("data_source")


def logo_churn_by_source(ledger: DataFrame) -> DataFrame:
    """Load check on the ledger: acquired and churned customers and the logo
    churn rate per data source."""
    return _logo_churn(ledger).select(
        "data_source", "total_customers", "churned_customers", "logo_churn_pct"
    ).orderBy("data_source")


def plan_mix(ledger: DataFrame) -> DataFrame:
    """New business per (plan_name, data_source): distinct customers, mean
    and total starting MRR; largest total first."""
    return (
        ledger.filter(F.col("mrr_type") == "new")
        .groupBy("plan_name", "data_source")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            exact_mean("mrr_amount", 2).alias("avg_mrr"),
            money_sum("mrr_amount").alias("total_new_mrr"),
        )
        .orderBy(F.desc_nulls_last("total_new_mrr"), F.asc_nulls_first("plan_name"), "data_source")
    )


def contract_churn(snapshot: DataFrame) -> DataFrame:
    """Paying snapshot customers per contract value as stored: count, churned
    (flag 'yes' in any case, spaces significant), churn rate, mean charge and
    mean tenure; highest churn rate first."""
    return (
        snapshot.filter(F.col("monthly_charges") > 0)
        .groupBy("contract")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.lower(F.col("churn")) == "yes").alias("churned"),
            exact_mean("monthly_charges", 2).alias("avg_monthly_charges"),
            exact_mean("tenure", 1, 10).alias("avg_tenure_months"),
        )
        .select(
            "contract",
            "total_customers",
            "churned",
            pct("churned", "total_customers", 1).alias("churn_rate_pct"),
            "avg_monthly_charges",
            "avg_tenure_months",
        )
        .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_first("contract"))
    )


def upgrade_paths(ledger: DataFrame, source: str = "stripe") -> DataFrame:
    """Billing upgrades per (from_plan, to_plan) with their mean MRR uplift.
    ``from_plan`` comes from the previous price (999 and off-list prices are
    'other'); ``to_plan`` is the plan name as stored."""
    return (
        ledger.filter((F.col("mrr_type") == "expansion") & (F.col("data_source") == source))
        .groupBy(plan_for_price("previous_mrr", None).alias("from_plan"), F.col("plan_name").alias("to_plan"))
        .agg(F.count(F.lit(1)).alias("upgrade_count"), exact_mean("mrr_delta", 2).alias("avg_mrr_uplift"))
        .orderBy(F.desc("upgrade_count"), "from_plan", F.asc_nulls_first("to_plan"))
    )


def plan_transitions(ledger: DataFrame, source: str = "stripe") -> DataFrame:
    """Plan changes per (from_plan, to_plan, mrr_type), both plans read from
    the list prices, with the MRR they moved."""
    return (
        ledger.filter((F.col("data_source") == source) & F.col("mrr_type").isin("expansion", "contraction"))
        .groupBy(
            plan_for_price("previous_mrr", "enterprise_plus").alias("from_plan"),
            plan_for_price("mrr_amount", "enterprise_plus").alias("to_plan"),
            "mrr_type",
        )
        .agg(F.count(F.lit(1)).alias("changes"), money_sum("mrr_delta").alias("mrr_moved"))
        .orderBy("from_plan", "to_plan", "mrr_type")
    )


def churn_by_plan(ledger: DataFrame, source: str = "stripe") -> DataFrame:
    """Churn events, churned customers and lost MRR per plan left from."""
    return (
        ledger.filter((F.col("data_source") == source) & (F.col("mrr_type") == "churn"))
        .groupBy("plan_name")
        .agg(
            F.count(F.lit(1)).alias("churn_events"),
            F.count_distinct("customer_id").alias("churned_customers"),
            F.abs(F.coalesce(money_sum("mrr_delta"), F.lit(0).cast(MONEY_SUM))).alias("churned_mrr"),
        )
        .orderBy(F.asc_nulls_first("plan_name"))
    )


def first_signups(ledger: DataFrame) -> DataFrame:
    """Per customer with a ``new`` row: its earliest sign-up date ``first_new``."""
    return ledger.filter(F.col("mrr_type") == "new").groupBy("customer_id").agg(F.min("start_date").alias("first_new"))


def churn_months(ledger: DataFrame) -> DataFrame:
    """Whole months ``m`` from first sign-up to each churn row, as
    (customer_id, m, n) with ``n`` churn rows at that distance. Churn rows are
    first merged per (customer, date) so a customer with many churns joins
    as few rows as it has distinct churn dates."""
    churns = (
        ledger.filter(F.col("mrr_type") == "churn")
        .groupBy("customer_id", "start_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return churns.join(first_signups(ledger), "customer_id").select(
        "customer_id", whole_months("first_new", "start_date").alias("m"), "n"
    )


def tenure_bucket(months: F.Column) -> F.Column:
    return (
        F.when(months <= 3, TENURE_BUCKETS[0])
        .when(months <= 6, TENURE_BUCKETS[1])
        .when(months <= 12, TENURE_BUCKETS[2])
        .otherwise(TENURE_BUCKETS[3])
    )


def churn_drivers(snapshot: DataFrame) -> DataFrame:
    """The paying snapshot customers' attributes by how strongly they go with
    churn: ``attribute, value, customers, churned, churn_rate_pct, strength``.

    Values are compared trimmed and in lower case, NULL being one of them;
    tenure is put into buckets. ``strength`` is Cramer's V of an attribute and
    churn: 0 when all its values churn alike, 1 when it tells churn exactly,
    NULL when all or no customers churned.
    """
    attributes = [c for c in snapshot.columns if c not in ("customer_id", "monthly_charges", "total_charges", "churn")]
    texts = {c: norm(F.col(c).cast("string")) for c in attributes}
    if "tenure" in texts:
        texts["tenure"] = F.when(F.col("tenure").isNotNull(), tenure_bucket(F.col("tenure")))
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), text.alias("value")) for c, text in texts.items()])
    left = F.coalesce(norm("churn") == "yes", F.lit(False)).alias("left")
    counts = (
        snapshot.filter(F.col("monthly_charges") > 0)
        .select(left, F.inline(pairs))
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("left").alias("churned"))
    )
    every = Window.partitionBy("attribute")
    share = F.sum("churned").over(every) / F.sum("customers").over(every)
    apart = F.col("customers") * F.pow(F.col("churned") / F.col("customers") - F.col("_p"), 2)
    spread = F.nullif(F.sum("customers").over(every) * F.col("_p") * (1 - F.col("_p")), F.lit(0.0))
    return (
        counts.withColumn("_p", share)
        .select("attribute", "value", "customers", "churned", pct("churned", "customers", 1).alias("churn_rate_pct"), F.sqrt(F.sum(apart).over(every) / spread).alias("strength"))
        .orderBy(F.desc("strength"), "attribute", F.desc("customers"), "value")
    )


def churn_timing(ledger: DataFrame) -> DataFrame:
    """Churn events bucketed by whole months since the customer's first
    sign-up, with each bucket's share of all counted churn events. Counts
    events, not customers; churn without a sign-up is dropped."""
    m = F.col("m")
    bucket = tenure_bucket(m)
    order = F.when(m <= 3, 0).when(m <= 6, 1).when(m <= 12, 2).otherwise(3)
    per_bucket = (
        churn_months(ledger)
        .groupBy(bucket.alias("tenure_at_churn"), order.alias("_order"))
        .agg(F.sum("n").cast("bigint").alias("churned_customers"))
    )
    total = F.sum("churned_customers").over(Window.partitionBy(F.lit(0)))
    return (
        per_bucket.select("*", total.alias("_total"))
        .select(
            "tenure_at_churn",
            "churned_customers",
            pct("churned_customers", "_total", 1).alias("pct_of_all_churned"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def reactivation_timing(ledger: DataFrame, source: str = "stripe") -> DataFrame:
    """Whole months between a customer's latest churn on or before each
    reactivation and that reactivation; NULL gap when there is none.

    An as-of join done as a window over each customer's distinct event dates
    (at most one row per day), so its size does not grow with the number of
    rows a customer has."""
    rows = ledger.filter((F.col("data_source") == source) & F.col("mrr_type").isin("reactivation", "churn"))
    per_day = rows.groupBy("customer_id", "start_date").agg(
        F.count_if(F.col("mrr_type") == "reactivation").alias("n_react"),
        F.max(F.col("mrr_type") == "churn").alias("has_churn"),
    )
    w = Window.partitionBy("customer_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, 0)
    last_churn = F.last(F.when(F.col("has_churn"), F.col("start_date")), ignorenulls=True).over(w)
    gaps = (
        per_day.select("*", last_churn.alias("last_churn"))
        .filter(F.col("n_react") > 0)
        .select("customer_id", "n_react", whole_months("last_churn", "start_date").alias("gap_months"))
    )
    return (
        gaps.groupBy("gap_months", "customer_id")
        .agg(F.sum("n_react").alias("n"))
        .groupBy("gap_months")
        .agg(F.sum("n").cast("bigint").alias("reactivations"), F.count("customer_id").alias("customers"))
        .orderBy(F.asc_nulls_first("gap_months"))
    )


def raw_event_profile(raw_events: DataFrame) -> DataFrame:
    """Events, distinct customers and date range per event kind of a raw log,
    plus one total row (``is_total`` true, kind NULL). Kinds come from status
    exactly 'active' split by amount against previous amount; any other
    status is its own kind."""
    amount, previous = F.col("mrr_amount"), F.col("previous_mrr")
    kind = F.when(
        F.col("status") == "active",
        F.when(previous.isNull(), "new")
        .when(amount > previous, "expansion")
        .when(amount < previous, "contraction")
        .otherwise("unchanged"),
    ).otherwise(F.col("status"))
    per_customer = raw_events.groupBy(kind.alias("kind"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_date").alias("lo"), F.max("start_date").alias("hi")
    )
    # A kind has each customer once, so only the total needs distinct customers.
    dates = [F.min("lo").alias("lo"), F.max("hi").alias("hi")]
    kinds = per_customer.groupBy("kind").agg(F.sum("n").alias("n"), F.count("customer_id").alias("customers"), *dates)
    everyone = raw_events.agg(F.count_distinct("customer_id")).scalar()
    total = kinds.agg(F.sum("n").alias("n"), *dates).where("n is not null").withColumn("customers", everyone).withColumn("kind", F.lit(None).cast("string"))
    return (
        kinds.withColumn("is_total", F.lit(False))
        .unionByName(total.withColumn("is_total", F.lit(True)))
        .select("kind", "is_total", F.col("n").alias("events"), "customers", F.col("lo").alias("first_date"), F.col("hi").alias("last_date"))
        .orderBy("is_total", F.asc_nulls_first("kind"))
    )


def late_event_restatements(raw_events: DataFrame) -> DataFrame:
    """Per event month, the delivered rows that arrived after the month had
    ended (UTC arrival date after the month's last day): rows, distinct
    customers, amount and the greatest delay in days."""
    arrival = utc_date("ingested_at")
    month_end = F.last_day("start_date")
    late = raw_events.filter(F.col("start_date").isNotNull() & (arrival > month_end)).select(
        month_start("start_date").alias("event_month"),
        "customer_id",
        "mrr_amount",
        F.datediff(arrival, month_end).alias("days_late"),
    )
    return (
        late.groupBy("event_month")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct("customer_id").alias("late_customers"),
            money_sum("mrr_amount").alias("late_mrr_amount"),
            F.max("days_late").cast("int").alias("max_days_late"),
        )
        .orderBy("event_month")
    )


def snapshot_churn_cube(snapshot: DataFrame) -> DataFrame:
    """Churn of paying snapshot customers for every combination of contract
    (trimmed, lower case), internet service and payment method, with all
    subtotals; ``grouping_level`` is the bitmask of dropped dimensions
    (4 contract, 2 internet_service, 1 payment_method)."""
    return (
        snapshot.filter(F.col("monthly_charges") > 0)
        .select(
            norm("contract").alias("contract"),
            "internet_service",
            "payment_method",
            (norm("churn") == "yes").alias("_churned"),
        )
        .cube("contract", "internet_service", "payment_method")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.coalesce(F.col("_churned"), F.lit(False))).alias("churned"),
        )
        .select(
            "contract",
            "internet_service",
            "payment_method",
            "grouping_level",
            "customers",
            "churned",
            pct("churned", "customers", 1).alias("churn_rate_pct"),
        )
        .orderBy("grouping_level", "contract", "internet_service", "payment_method")
    )
