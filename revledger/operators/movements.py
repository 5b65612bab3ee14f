"""Monthly revenue marts: movements, waterfall, executive summary, retention
ratios, ARR bridge and forecasts.

The event-level work is one aggregation per month: amounts are summed before the
shuffle, which carries only each month's distinct new and churned customers, so
one holding a large share of the rows costs no more than its number of months.
Windows run
only on the per-month rows (one row per observed month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import (
    MONEY_SUM,
    calendar_months,
    money_sum,
    month_index,
    norm,
    pct,
    round_ratio,
    zero_if_null,
)

MOVEMENT_TYPES = [
    ("new_mrr", "new"),
    ("expansion_mrr", "expansion"),
    ("reactivation_mrr", "reactivation"),
    ("contraction_mrr", "contraction"),
    ("churned_mrr", "churn"),
]
MOVEMENT_COLUMNS = [name for name, _ in MOVEMENT_TYPES]
MONTHLY_COLUMNS = ["event_month", *MOVEMENT_COLUMNS, "net_new_mrr", "new_customers", "churned_customers"]
WATERFALL_COLUMNS = [
    "event_month",
    *MOVEMENT_COLUMNS,
    "net_new_mrr",
    "cumulative_mrr",
    "new_customers",
    "churned_customers",
    "logo_churn_pct",
]



def _by_month():
    return Window.orderBy("event_month")


def _running():
    return _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier():
    return _by_month().rowsBetween(Window.unboundedPreceding, -1)


def _open_amount() -> F.Column:
    """The amount of a row that is active or reactivated and has no end date."""
    is_open = norm("status").isin("active", "reactivation") & F.col("end_date").isNull()
    return F.when(is_open, F.col("mrr_amount"))


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Per observed ``event_month``: the five movement sums (0 when the type
    is absent, NULL only when every term is NULL), ``net_new_mrr`` over all
    rows, and distinct new and churned customers."""
    return _monthly(ledger).select(*MONTHLY_COLUMNS)


def _monthly(ledger: DataFrame) -> DataFrame:
    """The monthly movements and ``open_mrr``, the open amounts of each month's rows."""
    typ, delta = F.col("mrr_type"), F.col("mrr_delta")
    return ledger.groupBy("event_month").agg(
        *[money_sum(F.when(typ == t, delta).otherwise(F.lit(0))).alias(name) for name, t in MOVEMENT_TYPES],
        money_sum(delta).alias("net_new_mrr"),
        F.count_distinct(F.when(typ == "new", F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(typ == "churn", F.col("customer_id"))).alias("churned_customers"),
        money_sum(_open_amount()).alias("open_mrr"),
    )


def waterfall_from_monthly(monthly: DataFrame) -> DataFrame:
    """Add the running balance and the logo churn against earlier sign-ups."""
    return monthly.select(
        *MONTHLY_COLUMNS,
        F.sum("net_new_mrr").over(_running()).cast(MONEY_SUM).alias("cumulative_mrr"),
        F.sum("new_customers").over(_earlier()).alias("_earlier_new"),
    ).select(
        *WATERFALL_COLUMNS[:-1],
        pct("churned_customers", "_earlier_new", 2).alias("logo_churn_pct"),
    )


def mrr_waterfall(ledger: DataFrame) -> DataFrame:
    """Monthly MRR waterfall over observed months, sorted by month.

    ``logo_churn_pct`` divides by everyone acquired in earlier months, not by
    customers active at the start of the month."""
    return waterfall_from_monthly(monthly_movements(ledger)).orderBy("event_month")


def executive_summary(ledger: DataFrame) -> DataFrame:
    """Movements, running MRR, ARR run rate, and month-over-month growth and
    expansion rates against the previous listed month's balance."""
    w = waterfall_from_monthly(monthly_movements(ledger))
    opening = F.lag("cumulative_mrr").over(_by_month())
    return (
        w.select("*", opening.alias("_opening"))
        .select(
            "event_month",
            *MOVEMENT_COLUMNS,
            "net_new_mrr",
            "cumulative_mrr",
            (F.col("cumulative_mrr") * F.lit(12)).cast(MONEY_SUM).alias("arr_run_rate"),
            "new_customers",
            "churned_customers",
            pct("net_new_mrr", "_opening", 1).alias("mrr_growth_pct"),
            pct("expansion_mrr", "_opening", 1).alias("expansion_rate_pct"),
        )
        .orderBy("event_month")
    )


def _with_starting(ledger: DataFrame) -> DataFrame:
    monthly = monthly_movements(ledger)
    closing = F.sum("net_new_mrr").over(_running())
    return (
        monthly.select("*", closing.alias("_closing"))
        .select("*", F.lag("_closing").over(_by_month()).cast(MONEY_SUM).alias("starting_mrr"))
        .filter(F.col("starting_mrr").isNotNull())
    )


def net_revenue_retention(ledger: DataFrame) -> DataFrame:
    """Month-over-month NRR: previous closing MRR plus this month's expansion,
    contraction and churn, as a share of it. The first month is dropped;
    reactivation and new MRR are left out."""
    s = _with_starting(ledger)
    kept = F.col("starting_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")
    return s.select(
        "event_month",
        "starting_mrr",
        "expansion_mrr",
        "contraction_mrr",
        F.col("churned_mrr").alias("churn_mrr"),
        pct(kept, "starting_mrr", 1).alias("nrr_pct"),
    ).orderBy("event_month")


def gross_revenue_retention(ledger: DataFrame) -> DataFrame:
    """Month-over-month GRR: previous closing MRR less this month's
    contraction and churn, as a share of it."""
    s = _with_starting(ledger)
    kept = F.col("starting_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")
    return s.select(
        "event_month",
        "starting_mrr",
        "contraction_mrr",
        F.col("churned_mrr").alias("churn_mrr"),
        pct(kept, "starting_mrr", 1).alias("grr_pct"),
    ).orderBy("event_month")


def saas_quick_ratio(ledger: DataFrame) -> DataFrame:
    """MRR gained (new, expansion, reactivation) per unit of MRR lost
    (contraction, churn), per month; NULL when nothing was lost."""
    m = monthly_movements(ledger)
    gained = zero_if_null("new_mrr") + zero_if_null("expansion_mrr") + zero_if_null("reactivation_mrr")
    lost = -(zero_if_null("contraction_mrr") + zero_if_null("churned_mrr"))
    return (
        m.select("event_month", gained.cast(MONEY_SUM).alias("gained_mrr"), lost.cast(MONEY_SUM).alias("lost_mrr"))
        .select("*", round_ratio("gained_mrr", "lost_mrr", 2).alias("quick_ratio"))
        .orderBy("event_month")
    )


def expansion_share_by_year(ledger: DataFrame) -> DataFrame:
    """Per calendar year: new, expansion and reactivation MRR, and the share
    of their total that came from expansion."""
    typ, delta = F.col("mrr_type"), F.col("mrr_delta")

    def type_sum(t):
        return F.coalesce(F.sum(F.when(typ == t, delta)).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))

    y = ledger.groupBy(F.year("event_month").alias("year")).agg(
        type_sum("new").alias("new_mrr"),
        type_sum("expansion").alias("expansion_mrr"),
        type_sum("reactivation").alias("reactivation_mrr"),
    )
    total = F.col("new_mrr") + F.col("expansion_mrr") + F.col("reactivation_mrr")
    return y.select("*", pct("expansion_mrr", total, 1).alias("expansion_share_pct")).orderBy("year")


def annual_arr_bridge(ledger: DataFrame) -> DataFrame:
    """Yearly ARR bridge: opening ARR, twelve times each year's movements,
    and closing ARR (twelve times the year's last running balance)."""
    w = waterfall_from_monthly(monthly_movements(ledger))
    by_year = w.groupBy(F.year("event_month").alias("year")).agg(
        *[F.sum(c).alias(c) for c in MOVEMENT_COLUMNS],
        F.max_by("cumulative_mrr", "event_month").alias("_closing"),
    )
    twelve = F.lit(12)
    prior = F.lag("_closing").over(Window.orderBy("year"))
    return by_year.select(
        "year",
        (F.coalesce(prior, F.lit(0)) * twelve).cast(MONEY_SUM).alias("opening_arr"),
        *[(F.col(c) * twelve).cast(MONEY_SUM).alias(c.replace("_mrr", "_arr")) for c in MOVEMENT_COLUMNS],
        (F.col("_closing") * twelve).cast(MONEY_SUM).alias("closing_arr"),
    ).orderBy("year")


def mrr_waterfall_dense(ledger: DataFrame) -> DataFrame:
    """The waterfall on a full calendar from the first to the last month;
    months without rows have zero movements and carry the balance."""
    monthly = monthly_movements(ledger)
    bounds = ledger.agg(F.min("event_month").alias("lo"), F.max("event_month").alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("event_month")
    )
    observed = F.col("_observed")
    dense = calendar.join(monthly.withColumn("_observed", F.lit(True)), "event_month", "left").select(
        "event_month",
        *[
            F.when(observed, F.col(c)).otherwise(F.lit(0).cast(MONEY_SUM)).alias(c)
            for c in [*MOVEMENT_COLUMNS, "net_new_mrr"]
        ],
        F.coalesce("new_customers", F.lit(0).cast("bigint")).alias("new_customers"),
        F.coalesce("churned_customers", F.lit(0).cast("bigint")).alias("churned_customers"),
    )
    return waterfall_from_monthly(dense).orderBy("event_month")


def open_mrr(ledger: DataFrame) -> DataFrame:
    """One row: the sum of ``mrr_amount`` over rows whose status is active or
    reactivation and that have no end date. This overstates current MRR
    because later events never close earlier rows; see
    :func:`revledger.operators.customers.corrected_open_mrr`."""
    return ledger.agg(money_sum(_open_amount()).alias("total_mrr"))


def trailing_growth(ledger: DataFrame, months: int = 6) -> DataFrame:
    """One row: the exact mean of ``net_new_mrr`` over the latest ``months``
    observed months, rounded to 2 places."""
    latest = monthly_movements(ledger).orderBy(F.desc("event_month")).limit(months)
    return latest.agg(round_ratio(F.sum("net_new_mrr"), F.count("net_new_mrr"), 2).alias("avg_monthly_growth"))


def arr_forecast(ledger: DataFrame, months: int = 6, horizon: int = 3) -> DataFrame:
    """Current ARR and ARR projected ``horizon`` months ahead from trailing
    growth. ``implied_annual_growth_pct`` is a monthly rate: the factors of
    twelve cancel, as in the original metric."""
    c = open_mrr(ledger)
    g = trailing_growth(ledger, months)
    twelve = F.lit(12)
    return c.select("total_mrr", g.scalar().alias("avg_monthly_growth")).select(
        F.col("total_mrr").alias("current_mrr"),
        (F.col("total_mrr") * twelve).cast(MONEY_SUM).alias("current_arr"),
        F.col("avg_monthly_growth"),
        ((F.col("total_mrr") + F.lit(horizon) * F.col("avg_monthly_growth")) * twelve)
        .cast(MONEY_SUM)
        .alias("projected_arr_90d"),
        pct(F.col("avg_monthly_growth") * twelve, F.col("total_mrr") * twelve, 1).alias("implied_annual_growth_pct"),
    )


def forecast_backtest(ledger: DataFrame, months: int = 6, horizon: int = 3) -> DataFrame:
    """How :func:`arr_forecast` would have done in each past month.

    ``projected_arr`` is its projection from the rows known by that month,
    ``balance_projected_arr`` the same growth on top of the running balance,
    and ``actual_arr`` twelve times the balance ``horizon`` months later (that
    of the latest month with rows by then). The errors are percentages of it.
    Months whose outcome is still to come are left out.
    """
    recent = _by_month().rowsBetween(1 - months, Window.currentRow)
    monthly = _monthly(ledger).select(
        "event_month",
        month_index("event_month").alias("_index"),
        F.sum("open_mrr").over(_running()).alias("_open"),
        F.sum("net_new_mrr").over(_running()).alias("_balance"),
        F.sum("net_new_mrr").over(recent).alias("_net"),
        F.count("net_new_mrr").over(recent).alias("_months"),
    )
    by_index = Window.orderBy("_index")
    growth = F.lit(horizon) * round_ratio("_net", "_months", 2)

    def error(projected: str) -> F.Column:
        return round_ratio((F.col(projected) - F.col("actual_arr")) * F.lit(100), "actual_arr", 1)

    return (
        monthly.select(
            "event_month",
            ((F.col("_open") + growth) * F.lit(12)).cast(MONEY_SUM).alias("projected_arr"),
            ((F.col("_balance") + growth) * F.lit(12)).cast(MONEY_SUM).alias("balance_projected_arr"),
            (F.last("_balance").over(by_index.rangeBetween(0, horizon)) * F.lit(12)).cast(MONEY_SUM).alias("actual_arr"),
            (F.max("_index").over(by_index.rowsBetween(0, Window.unboundedFollowing)) - F.col("_index")).alias("_known"),
        )
        .filter(F.col("_known") >= horizon)
        .select("event_month", "projected_arr", "balance_projected_arr", "actual_arr", error("projected_arr").alias("error_pct"), error("balance_projected_arr").alias("balance_error_pct"))
        .orderBy("event_month")
    )


def mrr_trend_forecast(ledger: DataFrame, window_months: int = 12, horizon: int = 3) -> DataFrame:
    """Least-squares trend of the running MRR balance over the latest
    ``window_months`` observed months, projected ``horizon`` months ahead."""
    w = waterfall_from_monthly(monthly_movements(ledger))
    last_month = w.agg(F.max("event_month").alias("last_month"))
    recent = w.filter(F.col("cumulative_mrr").isNotNull()).orderBy(F.desc("event_month")).limit(window_months)
    origin = recent.agg(F.min("event_month").alias("origin"))
    pts = recent.select("event_month", "cumulative_mrr", origin.scalar().alias("origin")).select(
        calendar_months("origin", "event_month").cast("double").alias("x"),
        F.col("cumulative_mrr").cast("double").alias("y"),
    )
    fit = pts.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den == 0, F.lit(0.0)).otherwise((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    coef = fit.filter(F.col("n") > 0).select(slope.alias("b"), "sx", "sy", "n").select(
        "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")).alias("a")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    return (
        coef.select("a", "b", origin.scalar().alias("origin"), last_month.scalar().alias("last_month"))
        .select("*", steps)
        .select(
            F.add_months("last_month", F.col("k")).alias("forecast_month"),
            (F.col("a") + F.col("b") * calendar_months("origin", F.add_months("last_month", F.col("k")))).alias(
                "projected_mrr"
            ),
        )
        .orderBy("forecast_month")
    )
