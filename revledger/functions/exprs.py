"""Column expressions shared by every job.

All money stays in exact decimals. Ratios are rounded half away from zero
with integer division on decimals, so a result never suffers the double
rounding that a fixed-scale decimal division followed by ``round`` can give.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

# Fixed sign-up date of every snapshot customer.
SNAPSHOT_ANCHOR = _dt.date(2019, 1, 1)

# Tenure months beyond this many are not expanded into activity months.
MAX_TENURE_MONTHS = 73


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Controlled-vocabulary text compared without surrounding spaces or case."""
    return F.lower(F.trim(col(c)))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col(d), "month")


def month_index(d: Column | str) -> Column:
    """Months since year 0, so that differences of two dates give calendar months."""
    d = col(d)
    return F.year(d) * 12 + F.month(d)


def whole_months(a: Column | str, b: Column | str) -> Column:
    """Completed months from ``a`` to ``b``: the calendar-month difference,
    minus one when ``b``'s day of month is below ``a``'s."""
    a, b = col(a), col(b)
    return (month_index(b) - month_index(a) - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)).cast("int")


def calendar_months(a: Column | str, b: Column | str) -> Column:
    """Calendar-month difference from ``a`` to ``b`` ignoring the day."""
    return (month_index(b) - month_index(a)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def round_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    NULL when ``den`` is zero or NULL (or ``num`` is NULL). Works for integer
    and decimal inputs with up to two decimal places.
    """
    n = col(num).cast(DecimalType(38, 2))
    d = F.nullif(col(den).cast(DecimalType(38, 2)), F.lit(0).cast(DecimalType(38, 2)))
    factor = F.lit(2 * 10**scale).cast(DecimalType(20, 0))
    q = F.call_function("div", F.abs(n) * factor + F.abs(d), F.abs(d) * F.lit(2).cast(DecimalType(2, 0)))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    unscaled = (q * sign).cast(DecimalType(38, 0))
    return (unscaled / F.lit(10**scale).cast(DecimalType(20, 0))).cast(DecimalType(precision, scale))


def pct(a: Column | str, b: Column | str, scale: int) -> Column:
    """``100 * a / b`` rounded half away from zero; NULL when ``b`` is 0 or NULL."""
    return round_ratio(col(a).cast(DecimalType(36, 2)) * F.lit(100).cast(DecimalType(3, 0)), b, scale, 10)


def exact_mean(c: Column | str, scale: int, precision: int = 20) -> Column:
    """Aggregate: mean of the non-NULL values, exact, rounded half away from zero."""
    return round_ratio(F.sum(col(c)), F.count(col(c)), scale, precision)


def money_sum(c: Column | str) -> Column:
    """Aggregate: decimal sum widened to the ledger's sum type."""
    return F.sum(col(c)).cast(MONEY_SUM)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(MONEY_SUM))


def plan_for_price(price: Column | str, top_plan: str | None) -> Column:
    """Plan name implied by a list price.

    List prices: starter 99, pro 299, growth 499, enterprise 799, and
    enterprise_plus 999 when ``top_plan`` names it; any other value is 'other'.
    """
    p = col(price)
    e = (
        F.when(p == 99, "starter")
        .when(p == 299, "pro")
        .when(p == 499, "growth")
        .when(p == 799, "enterprise")
    )
    if top_plan is not None:
        e = e.when(p == 999, top_plan)
    return e.otherwise("other")
