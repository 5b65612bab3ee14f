"""Customer state over time: current MRR from each customer's latest event,
month-end MRR carried through quiet months, and the views built on it.

A customer's latest event is a ``max`` over a struct ordered by (start_date,
subscription_id), merged map-side, so no customer's rows ever gather in one
task. Month-end state is first reduced to one row per (customer, month with
events); only those rows are windowed per customer, which bounds a
partition by the number of months in the data, not by the customer's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import (
    MONEY,
    MONEY_SUM,
    calendar_months,
    money_sum,
    month_start,
    norm,
    pct,
    whole_months,
)
from revledger.operators.cohorts import customer_cohorts
from revledger.operators.staging import classify_billing_events, movement_delta


def state_after(status: str = "status", amount: str = "mrr_amount") -> F.Column:
    """MRR after an event: 0 on a cancellation, else its amount."""
    return F.when(norm(status) == "cancelled", F.lit(0).cast(MONEY)).otherwise(F.col(amount)).cast(MONEY)


#: What orders a customer's events, and then what sets the state after one.
EVENT_ORDER = ["start_date", "subscription_id"]
EVENT_STATE = [*EVENT_ORDER, "status", "mrr_amount"]


def customer_current_mrr(events: DataFrame) -> DataFrame:
    """Per billing customer: its last event by (start_date, subscription_id)
    and the MRR after it, so replaced plans and cancellations no longer count."""
    return state_after_last(events.groupBy("customer_id").agg(F.max(F.struct(*EVENT_STATE)).alias("last")))


def state_after_last(customers: DataFrame) -> DataFrame:
    """Each customer's state from ``last``, the EVENT_STATE of its last event."""
    return customers.select(
        "customer_id",
        F.col("last.subscription_id").alias("last_subscription_id"),
        F.col("last.start_date").alias("last_event_date"),
        F.col("last.status").alias("last_status"),
        state_after("last.status", "last.mrr_amount").alias("current_mrr"),
    ).select("*", (F.col("current_mrr") > 0).alias("is_active"))


def corrected_open_mrr(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current total MRR counting each customer once at its latest state:
    billing customers' current MRR plus paying, not churned snapshot rows."""
    zero = F.lit(0).cast(MONEY_SUM)
    billing = customer_current_mrr(events).agg(
        F.coalesce(money_sum("current_mrr"), zero).alias("billing_mrr"),
        F.count_if(F.col("is_active")).alias("_billing_active"),
    )
    live = (F.col("monthly_charges") > 0) & (F.coalesce(norm("churn"), F.lit("")) != "yes")
    snap = snapshot.filter(live).agg(
        F.coalesce(money_sum("monthly_charges"), zero).alias("snapshot_mrr"),
        F.count(F.lit(1)).alias("_snapshot_active"),
    )
    snap_row = snap.select(F.struct("snapshot_mrr", "_snapshot_active").alias("_s")).scalar()
    return billing.select("*", snap_row.alias("_s")).select(
        "billing_mrr",
        F.col("_s.snapshot_mrr").alias("snapshot_mrr"),
        (F.col("billing_mrr") + F.col("snapshot_mrr")).cast(MONEY_SUM).alias("total_mrr"),
        (F.col("_billing_active") + F.col("_s._snapshot_active")).alias("active_customers"),
    )


def customer_state_spans(events: DataFrame, until: DataFrame | None = None) -> DataFrame:
    """Runs of months with one month-end state: (customer_id, month, upto, mrr,
    plan_name, previous_mrr, previous_plan), one for each month with events of a
    customer, through the month before its next one.

    They cover every month from a customer's first event month through the last
    month of the log, or the one month that ``until`` holds; plan_name is that of
    the event that set the state, and the previous columns are the state before.
    What can be summed over customers should be before months are spread out, since
    there are many times more months than runs."""
    per_month = events.groupBy("customer_id", month_start("start_date").alias("month")).agg(
        F.max(F.struct("start_date", "subscription_id", state_after().alias("mrr"), "plan_name")).alias("_last")
    )
    end = events.agg(month_start(F.max("start_date")).alias("_end")) if until is None else until
    by_month = Window.partitionBy("customer_id").orderBy("month")
    return (
        per_month.select("*", F.lead("month").over(by_month).alias("_next"), F.lag("_last").over(by_month).alias("_before"), end.scalar().alias("_end"))
        .select(
            "customer_id",
            "month",
            F.coalesce(F.add_months("_next", -1), "_end").alias("upto"),
            F.col("_last.mrr").alias("mrr"),
            F.col("_last.plan_name").alias("plan_name"),
            F.col("_before.mrr").alias("previous_mrr"),
            F.col("_before.plan_name").alias("previous_plan"),
        )
    )


def each_month(spans: DataFrame) -> DataFrame:
    """Repeat each row, which holds from ``month`` through ``upto``, for every month of these."""
    return spans.withColumn("month", F.explode(F.sequence("month", "upto", F.expr("INTERVAL 1 MONTH")))).drop("upto")


def customer_month_states(events: DataFrame, until: DataFrame | None = None) -> DataFrame:
    """Month-end state of every customer for every month of its
    :func:`customer_state_spans`: (customer_id, month, mrr, plan_name). Months at 0
    are kept here."""
    return each_month(customer_state_spans(events, until)).select("customer_id", "month", "mrr", "plan_name")


def customer_month_mrr(events: DataFrame) -> DataFrame:
    """Month-end MRR of every billing customer for every month it pays,
    carried forward through months without events; months at 0 omitted."""
    return customer_month_states(events).filter(F.col("mrr") != 0).select("customer_id", "month", "mrr")


def active_base_revenue_retention(events: DataFrame) -> DataFrame:
    """Month-over-month revenue retention of the customers paying at the
    start of each month, the base-restricted counterpart of
    :func:`revledger.operators.movements.net_revenue_retention`.

    The base of month m is every billing customer with month-end MRR above 0
    at the end of month m-1. Their MRR at the end of m (0 once they stop
    paying) over their MRR at the start gives NRR; capping each customer at
    its starting MRR gives GRR. Customers who sign up or come back during m
    are not in its base. One row per month, through the log's last month,
    that has a paying base. Runs of months with one state are added up before
    they are spread over months, so no task holds a customer's months.
    """
    spans = customer_state_spans(events)
    # A run's first month starts with the state before it, the others with its own.
    first = F.struct("month", F.col("month").alias("upto"), F.col("previous_mrr").alias("start_mrr"))
    rest = F.struct(F.add_months("month", 1).alias("month"), "upto", F.col("mrr").alias("start_mrr"))
    pairs = spans.select(F.col("mrr").alias("end_mrr"), F.inline(F.array(first, rest))).where("start_mrr > 0 and month <= upto")
    zero = F.lit(0).cast(MONEY_SUM)
    end_mrr = F.coalesce(F.col("end_mrr").cast(MONEY_SUM), zero)
    sums = pairs.groupBy("month", "upto").agg(
        F.count(F.lit(1)).alias("customers_at_start"),
        F.count_if(F.col("end_mrr") > 0).alias("customers_retained"),
        money_sum("start_mrr").alias("starting_mrr"),
        money_sum(end_mrr).alias("ending_mrr"),
        money_sum(F.least(F.col("start_mrr").cast(MONEY_SUM), F.greatest(end_mrr, zero))).alias("retained_mrr"),
    )
    per_month = each_month(sums).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("customers_at_start", "customers_retained")],
        *[money_sum(c).alias(c) for c in ("starting_mrr", "ending_mrr", "retained_mrr")],
    )
    return per_month.select(
        "month",
        "customers_at_start",
        "customers_retained",
        "starting_mrr",
        "ending_mrr",
        "retained_mrr",
        pct("ending_mrr", "starting_mrr", 1).alias("nrr_pct"),
        pct("retained_mrr", "starting_mrr", 1).alias("grr_pct"),
        pct("customers_retained", "customers_at_start", 1).alias("logo_retention_pct"),
    ).orderBy("month")


def ledger_state_gaps(events: DataFrame) -> DataFrame:
    """Billing customers whose movements do not add up to their current MRR:
    ``customer_id, ledger_mrr, current_mrr, gap_mrr, breaking_events,
    first_breaking_id``.

    An event breaks the chain when the MRR after it less the MRR before it is
    not its own movement. Events are compared in order within each month, and
    a month's first event with the state that the month before left, so no
    task orders more than one month of a customer's events.
    """
    rows = events.select(
        "customer_id",
        month_start("start_date").alias("month"),
        F.struct("start_date", "subscription_id", state_after().alias("mrr")).alias("event"),
        F.coalesce(movement_delta(), F.lit(0)).cast(MONEY).alias("moved"),
    )
    before = F.lag("event.mrr").over(Window.partitionBy("customer_id", "month").orderBy("event"))
    breaks = F.col("event.mrr") - F.col("before") != F.col("moved")
    months = (
        rows.withColumn("before", before)
        .groupBy("customer_id", "month")
        .agg(
            F.sum("moved").alias("moved"),
            F.count_if(breaks).alias("breaks"),
            F.min(F.when(breaks, F.col("event"))).alias("broken"),
            F.min(F.struct("event", "moved")).alias("first"),
            F.max("event").alias("last"),
        )
    )
    opening = F.coalesce(F.lag("last.mrr").over(Window.partitionBy("customer_id").orderBy("month")), F.lit(0).cast(MONEY))
    opens_broken = F.col("first.event.mrr") - F.col("opening") != F.col("first.moved")
    return (
        months.withColumn("opening", opening)
        .groupBy("customer_id")
        .agg(
            money_sum("moved").alias("ledger_mrr"),
            F.max("last").alias("_last"),
            (F.sum("breaks") + F.count_if(opens_broken)).alias("breaking_events"),
            F.min(F.when(opens_broken, F.col("first.event")).otherwise(F.col("broken"))).alias("_broken"),
        )
        .withColumn("gap_mrr", (F.col("_last.mrr") - F.col("ledger_mrr")).cast(MONEY_SUM))
        .filter(F.col("gap_mrr") != 0)
        .select("customer_id", "ledger_mrr", F.col("_last.mrr").alias("current_mrr"), "gap_mrr", "breaking_events", F.col("_broken.subscription_id").alias("first_breaking_id"))
    )


def _billing_stays(events: DataFrame) -> DataFrame:
    """Runs of months that a billing customer starts as a paying one: ``first,
    last, left``, the last being True when it cancels in the run's last month."""
    months = events.groupBy("customer_id", month_start("start_date").alias("month")).agg(
        F.max(F.struct("start_date", "subscription_id", state_after().alias("mrr"))).alias("_last"),
        F.max(F.coalesce(norm("status") == "cancelled", F.lit(False))).alias("_cancels"),
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    runs = months.select("month", "_last", F.lead("month").over(by_month).alias("last"), F.lead("_cancels").over(by_month).alias("left"))
    return runs.filter(F.col("_last.mrr") > 0).select(F.add_months("month", 1).alias("first"), "last", F.coalesce("left", F.lit(False)).alias("left"))


def _snapshot_stays(staged: DataFrame) -> DataFrame:
    """The same runs for snapshot customers, who pay from sign-up to first churn."""
    dated = staged.groupBy("customer_id").agg(
        F.min(F.when(F.col("mrr_type") == "new", F.col("event_month"))).alias("start"),
        F.min(F.when(F.col("mrr_type") == "churn", F.col("event_month"))).alias("last"),
    )
    return dated.filter(F.col("start").isNotNull()).select(F.add_months("start", 1).alias("first"), "last", F.col("last").isNotNull().alias("left"))


def logo_churn_active_base(events: DataFrame, staged: DataFrame) -> DataFrame:
    """Monthly logo churn of each source against the customers paying at the
    end of the month before, on a full calendar.

    ``events`` is the billing log, ``staged`` the snapshot's sign-ups and
    churns. A customer who cancels and returns within a month counts as
    churned. Customers are counted by the run of months they pay before any
    run is spread over the calendar, so only pairs of months are spread.
    """
    step = F.expr("INTERVAL 1 MONTH")
    result = None
    for source, rows, stays in (("stripe", events, _billing_stays(events)), ("telco", staged, _snapshot_stays(staged))):
        bounds = rows.agg(F.add_months(month_start(F.min("start_date")), 1).alias("lo"), month_start(F.max("start_date")).alias("hi"))
        calendar = bounds.filter("lo <= hi").select(F.explode(F.sequence("lo", "hi", step)).alias("month"))
        counted = stays.groupBy("first", "last", "left").agg(F.count(F.lit(1)).alias("n"))
        ended = counted.select("*", bounds.select("hi").scalar().alias("_hi")).withColumn("_upto", F.coalesce("last", "_hi"))
        spread = ended.filter(F.col("first") <= F.col("_upto")).select("last", "left", "n", F.explode(F.sequence("first", "_upto", step)).alias("month"))
        per_month = spread.groupBy("month").agg(
            F.sum("n").alias("starting"), F.sum(F.when(F.col("left") & (F.col("month") == F.col("last")), F.col("n"))).alias("churned")
        )
        none = F.lit(0).cast("bigint")
        part = calendar.join(per_month, "month", "left").select(
            F.lit(source).alias("data_source"), "month", F.coalesce("starting", none).alias("starting_customers"), F.coalesce("churned", none).alias("churned_customers")
        )
        result = part if result is None else result.unionByName(part)
    return result.select("*", pct("churned_customers", "starting_customers", 2).alias("logo_churn_pct")).orderBy("data_source", "month")


def _calendar(events: DataFrame) -> DataFrame:
    bounds = events.agg(month_start(F.min("start_date")).alias("lo"), month_start(F.max("start_date")).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def active_customers_by_month(events: DataFrame) -> DataFrame:
    """Paying customers and closing MRR at each month end, on a full calendar."""
    sums = customer_state_spans(events).groupBy("month", "upto").agg(F.count_if(F.col("mrr") > 0).alias("active_customers"), F.sum("mrr").alias("closing_mrr"))
    per_month = each_month(sums).groupBy("month").agg(F.sum("active_customers").alias("active_customers"), money_sum("closing_mrr").alias("closing_mrr"))
    return (
        _calendar(events)
        .join(per_month, "month", "left")
        .select(
            "month",
            F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
            F.coalesce("closing_mrr", F.lit(0).cast(MONEY_SUM)).alias("closing_mrr"),
        )
        .orderBy("month")
    )


def plan_mrr_by_month(events: DataFrame) -> DataFrame:
    """Month-end paying customers and MRR per plan as stored."""
    paying = customer_state_spans(events).filter(F.col("mrr") > 0)
    sums = paying.groupBy("month", "upto", "plan_name").agg(F.count(F.lit(1)).alias("customers"), F.sum("mrr").alias("mrr"))
    return (
        each_month(sums)
        .groupBy("month", "plan_name")
        .agg(F.sum("customers").alias("customers"), money_sum("mrr").alias("mrr"))
        .orderBy("month", F.asc_nulls_first("plan_name"))
    )


def cohort_revenue_retention(events: DataFrame) -> DataFrame:
    """Each billing cohort's month-end MRR k months after its sign-up month as
    a share of its MRR in the sign-up month, for every k up to the log's end."""
    cohorts = customer_cohorts(classify_billing_events(events))
    # Summed by runs of months before these are spread over the months.
    spans = customer_state_spans(events).join(cohorts, "customer_id").groupBy("cohort_month", "month", "upto").agg(F.sum("mrr").alias("mrr"))
    sums = each_month(spans).groupBy("cohort_month", "month").agg(money_sum("mrr").alias("mrr"))
    end = events.agg(month_start(F.max("start_date")).alias("_end"))
    grid = (
        cohorts.select("cohort_month")
        .distinct()
        .select("cohort_month", end.scalar().alias("_end"))
        .select("cohort_month", F.explode(F.sequence("cohort_month", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    cells = grid.join(sums, ["cohort_month", "month"], "left").select(
        "cohort_month",
        calendar_months("cohort_month", "month").alias("month_number"),
        "month",
        F.coalesce("mrr", zero).alias("mrr"),
    )
    starting = cells.filter(F.col("month_number") == 0).select(
        "cohort_month", F.col("mrr").alias("starting_mrr")
    )
    return (
        cells.join(starting, "cohort_month")
        .select(
            "cohort_month",
            "month_number",
            "starting_mrr",
            "mrr",
            pct("mrr", "starting_mrr", 1).alias("revenue_retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_paying_retention(events: DataFrame) -> DataFrame:
    """Each billing cohort's customers still paying at the end of the month
    k months after its sign-up month, as a share of the cohort, for every k
    up to the log's end.

    A customer counts in every month whose month-end MRR is above 0, so a
    quiet customer on an unchanged plan stays retained and one who left and
    came back counts again once paying. The cohort is the month of the
    customer's first classified sign-up.
    """
    cohorts = customer_cohorts(classify_billing_events(events))
    # Month-end states run densely from a customer's first event month to the
    # log's last month, and a member's first event is no later than its
    # cohort month, so the states of the members give every cell of a
    # cohort's row without a calendar grid.
    spans = (
        customer_state_spans(events)
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", "month", "upto")
        .agg(F.count_if(F.col("mrr") > 0).alias("paying_customers"))
    )
    cells = (
        each_month(spans)
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.sum("paying_customers").alias("paying_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        cells.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            calendar_months("cohort_month", "month").alias("month_number"),
            "cohort_size",
            "paying_customers",
        )
        .select("*", pct("paying_customers", "cohort_size", 1).alias("retention_pct"))
        .orderBy("cohort_month", "month_number")
    )


def top_customers_by_mrr(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` billing customers with the highest current MRR (ties by id)
    and their share of total current billing MRR. A top-k, merged per
    partition before the final pick."""
    current = customer_current_mrr(events)
    total = current.agg(money_sum("current_mrr").alias("_total"))
    top = current.orderBy(F.desc("current_mrr"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("current_mrr"), F.asc("customer_id")))
    return (
        top.select("*", total.scalar().alias("_total"))
        .select(
            rank.cast("int").alias("rank"),
            "customer_id",
            "current_mrr",
            pct("current_mrr", "_total", 2).alias("share_pct"),
        )
        .orderBy("rank")
    )


def plan_moves(events: DataFrame) -> DataFrame:
    """Counts of month-to-month plan moves (from_plan, to_plan, moves) of
    paying customers in consecutive months; pairs with a NULL plan dropped."""
    kept = F.struct(F.col("plan_name").alias("from_plan"), calendar_months("month", "upto").cast("bigint").alias("n"))
    moved = F.struct(F.col("previous_plan").alias("from_plan"), F.when(F.col("previous_mrr") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n"))
    return (
        customer_state_spans(events)
        .filter((F.col("mrr") > 0) & F.col("plan_name").isNotNull())
        .select(F.col("plan_name").alias("to_plan"), F.inline(F.array(kept, moved)))
        .filter((F.col("n") > 0) & F.col("from_plan").isNotNull())
        .groupBy("from_plan", "to_plan")
        .agg(F.sum("n").alias("moves"))
    )


def _product(left: DataFrame, right: DataFrame) -> DataFrame:
    """The matrix product of two tables of (row, col, p)."""
    factor = right.select(F.col("row").alias("col"), F.col("col").alias("_to"), F.col("p").alias("_p"))
    return left.join(factor, "col").groupBy("row", F.col("_to").alias("col")).agg(F.sum(F.col("p") * F.col("_p")).alias("p"))


def plan_mix_steady_state(moves: DataFrame, start: DataFrame, keep: Callable[[DataFrame], DataFrame], steps: int = 10_000) -> DataFrame:
    """Long-run plan mix implied by month-to-month plan moves.

    ``moves`` has (from_plan, to_plan, moves), see :func:`plan_moves`; ``start``
    has (plan_name, customers), the mix to begin with. The mix is moved on by
    ``steps`` months, far beyond the point where it settles. Powers of the
    transition matrix are formed by repeated squaring, so this takes as many
    products as ``steps`` has binary digits; all of them are joins and sums,
    whatever the number of plans, and ``keep`` stores each. A plan that no one
    leaves keeps its customers; a NULL plan is a plan of its own.
    """

    def key(c: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), c), F.lit(""))

    moves = keep(moves.select(key("from_plan").alias("row"), key("to_plan").alias("col"), "moves"))
    mix = keep(start.select(F.lit("").alias("row"), key("plan_name").alias("col"), "customers"))
    left = moves.groupBy("row").agg(F.sum("moves").alias("_all"))
    stay = moves.select("col").union(mix.select("col")).distinct().join(left.select(F.col("row").alias("col")), "col", "left_anti")
    matrix = moves.join(left, "row").select("row", "col", (F.col("moves") / F.col("_all")).alias("p"))
    matrix = keep(matrix.unionByName(stay.select(F.col("col").alias("row"), "col", F.lit(1.0).alias("p"))))
    plans = matrix.select("row").distinct()
    mix = mix.select("row", "col", (F.col("customers") / mix.agg(F.sum("customers")).scalar()).alias("p"))
    while steps:
        if steps % 2:
            mix = keep(_product(mix, matrix))
        steps //= 2
        if steps:
            matrix = keep(_product(matrix, matrix))
    shares = mix.select(F.col("col").alias("row"), "p")
    name = F.when(F.col("row") != "", F.substr("row", F.lit(2)))
    return plans.join(shares, "row", "left").select(name.alias("plan_name"), F.coalesce("p", F.lit(0.0)).alias("share"))


def latest_plan_mix(events: DataFrame) -> DataFrame:
    """Paying customers by plan in the latest month: (plan_name, customers)."""
    by_plan = plan_mrr_by_month(events)
    latest = by_plan.agg(F.max("month").alias("_m"))
    return by_plan.join(latest, by_plan["month"] == latest["_m"]).select("plan_name", "customers")


def customer_survival_curve(ledger: DataFrame, source: str = "stripe") -> DataFrame:
    """Kaplan-Meier survival of billing customers by whole months since their
    first sign-up; customers without a later churn are censored at the last
    event date of the source."""
    rows = ledger.filter(F.col("data_source") == source)
    origin = rows.filter(F.col("mrr_type") == "new").groupBy("customer_id").agg(F.min("start_date").alias("origin"))
    churn_days = rows.filter(F.col("mrr_type") == "churn").select("customer_id", "start_date").distinct()
    first_churn = (
        churn_days.join(origin, "customer_id")
        .filter(F.col("start_date") >= F.col("origin"))
        .groupBy("customer_id")
        .agg(F.min("start_date").alias("churn_date"))
    )
    data_end = rows.agg(F.max("start_date").alias("data_end"))
    durations = (
        origin.join(first_churn, "customer_id", "left")
        .select("*", data_end.scalar().alias("data_end"))
        .select(
            F.coalesce(whole_months("origin", "churn_date"), whole_months("origin", "data_end")).alias("d"),
            F.col("churn_date").isNotNull().alias("event"),
        )
    )
    per_d = durations.groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("e"))
    top = per_d.agg(F.max("d").alias("max_d"))
    grid = top.filter(F.col("max_d").isNotNull()).select(F.explode(F.sequence(F.lit(0), "max_d")).alias("month_number"))
    dense = grid.join(per_d, grid["month_number"] == per_d["d"], "left").select(
        "month_number", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("e", F.lit(0)).alias("churned")
    )
    later = Window.orderBy(F.desc("month_number")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    with_risk = dense.select("month_number", "churned", F.sum("n").over(later).cast("bigint").alias("at_risk"))
    factor = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    return (
        with_risk.select("*", factor.alias("_f"))
        .select(
            F.col("month_number").cast("int").alias("month_number"),
            "at_risk",
            F.col("churned").cast("bigint").alias("churned"),
            F.product("_f").over(upto).alias("survival"),
        )
        .orderBy("month_number")
    )
