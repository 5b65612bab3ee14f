"""Data tests on the ledger and reconciliation checks across the marts.

Each data test returns its violating rows; an empty result means it passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY_SUM, norm
from revledger.operators.cohorts import cohort_retention
from revledger.operators.movements import (
    MOVEMENT_COLUMNS,
    executive_summary,
    monthly_movements,
    mrr_waterfall,
)
from revledger.operators.reports import source_contribution
from revledger.storage import replace_table


def check_single_signup(ledger: DataFrame) -> DataFrame:
    """Customers with two or more ``new`` rows: (customer_id, new_count)."""
    return (
        ledger.filter(F.col("mrr_type") == "new")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("new_count"))
        .filter(F.col("new_count") >= 2)
    )


def check_churn_negative(ledger: DataFrame) -> DataFrame:
    """Churn rows whose delta is zero or positive (a NULL delta passes)."""
    return ledger.filter((F.col("mrr_type") == "churn") & (F.col("mrr_delta") >= 0))


def check_signup_no_previous(ledger: DataFrame) -> DataFrame:
    """Sign-up rows that carry a previous amount."""
    return ledger.filter((F.col("mrr_type") == "new") & F.col("previous_mrr").isNotNull())


def check_amount_positive(ledger: DataFrame) -> DataFrame:
    """Rows whose amount is zero or negative (NULL passes)."""
    return ledger.filter(F.col("mrr_amount") <= 0)


def check_expansion_positive(ledger: DataFrame) -> DataFrame:
    """Expansion rows whose delta is zero or negative (NULL passes)."""
    return ledger.filter((F.col("mrr_type") == "expansion") & (F.col("mrr_delta") <= 0))


def check_cancel_has_end(ledger: DataFrame) -> DataFrame:
    """Cancellations (status trimmed, any case) without an end date."""
    return ledger.filter((norm("status") == "cancelled") & F.col("end_date").isNull())


def check_unique_event_id(ledger: DataFrame) -> DataFrame:
    """Event ids occurring in two or more rows, across both sources: (subscription_id, cnt)."""
    return (
        ledger.groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") >= 2)
    )


DATA_TESTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "check_single_signup": check_single_signup,
    "check_churn_negative": check_churn_negative,
    "check_signup_no_previous": check_signup_no_previous,
    "check_amount_positive": check_amount_positive,
    "check_expansion_positive": check_expansion_positive,
    "check_cancel_has_end": check_cancel_has_end,
    "check_unique_event_id": check_unique_event_id,
}

# Row-level tests, counted together in one pass over the ledger.
def _row_tests() -> dict[str, F.Column]:
    return {
        "check_churn_negative": (F.col("mrr_type") == "churn") & (F.col("mrr_delta") >= 0),
        "check_signup_no_previous": (F.col("mrr_type") == "new") & F.col("previous_mrr").isNotNull(),
        "check_amount_positive": F.col("mrr_amount") <= 0,
        "check_expansion_positive": (F.col("mrr_type") == "expansion") & (F.col("mrr_delta") <= 0),
        "check_cancel_has_end": (norm("status") == "cancelled") & F.col("end_date").isNull(),
    }


def data_test_summary(ledger: DataFrame) -> DataFrame:
    """All seven data tests as (test_name, violations, passed), in a fixed
    order. The five row-level tests share one scan; the two key tests each
    take one aggregation."""
    rows = ledger.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in _row_tests().items()])
    signup = check_single_signup(ledger).agg(F.count(F.lit(1)).alias("check_single_signup"))
    unique = check_unique_event_id(ledger).agg(F.count(F.lit(1)).alias("check_unique_event_id"))
    wide = rows.select("*", signup.scalar().alias("check_single_signup"), unique.scalar().alias("check_unique_event_id"))
    names = list(DATA_TESTS)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("test_name"))
    return (
        wide.unpivot([], names, "test_name", "violations")
        .select("test_name", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))
        .orderBy(order)
    )


def write_violations(ledger: DataFrame, path: str) -> dict[str, DataFrame]:
    """Store the violating rows of every test as the table ``path/<test>``, empty
    when the test passes, and return them read back."""
    return {name: replace_table(test(ledger), f"{path}/{name}") for name, test in DATA_TESTS.items()}


def mart_reconciliation(ledger: DataFrame, raw_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Five (check_name, passed) reconciliations: components sum to net,
    the closing balance equals the sum of deltas and the sources' net,
    waterfall and summary agree, and no cohort cell exceeds its size.
    Comparisons of two NULLs count as equal."""
    zero = F.lit(0).cast(MONEY_SUM)
    monthly = monthly_movements(ledger)
    parts = sum((F.coalesce(F.col(c), zero) for c in MOVEMENT_COLUMNS), zero)
    c1 = monthly.agg((F.count_if(parts != F.coalesce("net_new_mrr", zero)) == 0).alias("components_sum_to_net"))
    waterfall = mrr_waterfall(ledger)
    closing = waterfall.agg(F.max_by("cumulative_mrr", "event_month").alias("closing"))
    delta_sum = ledger.agg(F.sum("mrr_delta").cast(MONEY_SUM).alias("delta_sum"))
    source_net = source_contribution(ledger).agg(F.sum("net_mrr_contribution").cast(MONEY_SUM).alias("source_net"))
    summary = executive_summary(ledger)
    shared = [c for c in waterfall.columns if c in summary.columns and c != "event_month"]
    w, s = waterfall.alias("w"), summary.alias("s")
    matched = w.join(s, F.col("w.event_month") == F.col("s.event_month"), "full_outer")
    same = F.lit(True)
    for c in shared:
        same = same & F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}"))
    same = same & F.col("w.event_month").isNotNull() & F.col("s.event_month").isNotNull()
    c4 = matched.agg((F.count_if(~same) == 0).alias("waterfall_matches_summary"))
    retention = cohort_retention(ledger, raw_events, snapshot)
    c5 = retention.agg((F.count_if(F.col("active_customers") > F.col("cohort_size")) == 0).alias("active_within_cohort"))
    # Each check is a one-row aggregate; they meet as scalar subqueries.
    closing_v, delta_v, source_v = closing.scalar(), delta_sum.scalar(), source_net.scalar()
    wide = c1.select(
        "components_sum_to_net",
        closing_v.eqNullSafe(delta_v).alias("closing_equals_delta_sum"),
        closing_v.eqNullSafe(source_v).alias("closing_equals_source_net"),
        c4.scalar().alias("waterfall_matches_summary"),
        c5.scalar().alias("active_within_cohort"),
    )
    names = [
        "components_sum_to_net",
        "closing_equals_delta_sum",
        "closing_equals_source_net",
        "waterfall_matches_summary",
        "active_within_cohort",
    ]
    return wide.unpivot([], names, "check_name", "passed")
