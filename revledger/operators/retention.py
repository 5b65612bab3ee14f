"""Yearly revenue retention with confidence limits, and customers who lapsed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY, MONEY_SUM, money_sum, month_start, pct
from revledger.operators.customers import customer_state_spans, each_month
from revledger.operators.history import subscription_periods

SUMS = "month date, draw int, starting double, retained double"


def _yearly_pairs(events: DataFrame) -> DataFrame:
    """``month, starting, retained, customers``: how many customers paid ``starting``
    twelve months before ``month`` and ``retained`` at its end. Customers with
    equal amounts are one row, so there are no more rows than pairs of prices."""
    spans = customer_state_spans(events).select("customer_id", "month", F.coalesce("mrr", F.lit(0).cast(MONEY)).alias("mrr"))
    none = F.lit(None).cast(MONEY)
    now = F.struct("month", none.alias("starting"), F.col("mrr").alias("retained"))
    base = F.struct(F.add_months("month", 12).alias("month"), F.col("mrr").alias("starting"), none.alias("retained"))
    # Either amount holds until it changes. Two changes in a month see each other's
    # amount, and the run of the first is empty.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    runs = spans.select("customer_id", F.inline(F.array(now, base))).select(
        "month",
        F.lead("month").over(by_month).alias("next"),
        F.last("starting", True).over(by_month).alias("starting"),
        F.last("retained", True).over(by_month).alias("retained"),
        events.agg(month_start(F.max("start_date"))).scalar().alias("end"),
    )
    runs = runs.withColumn("upto", F.least(F.coalesce(F.add_months("next", -1), "end"), "end")).where("starting > 0 and month <= upto")
    return each_month(runs.select("month", "upto", "starting", "retained")).groupBy("month", "starting", "retained").agg(F.count(F.lit(1)).alias("customers"))


def resampled_sums(groups: DataFrame, draws: int) -> DataFrame:
    """``month, draw, starting, retained``: sums over ``draws`` random samples of each
    month's customers, as many as there are.

    How often a group of equal customers is drawn follows a Poisson distribution
    with its size as mean, seeded by the group itself. So groups can be drawn
    apart, in any order and number of tasks, and reruns agree."""

    def work(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for month, rows in part.groupby("month"):
                times = np.array([np.random.default_rng(seed).poisson(n, draws) for seed, n in zip(rows["seed"], rows["customers"])], float)
                sums = [rows[c].to_numpy(float) @ times for c in ("starting", "retained")]
                yield pd.DataFrame({"month": month, "draw": np.arange(draws, dtype=np.int32), "starting": sums[0], "retained": sums[1]})

    seed = F.shiftrightunsigned(F.xxhash64("month", "starting", "retained"), 1)
    rows = groups.select("month", F.col("starting").cast("double"), F.col("retained").cast("double"), "customers", seed.alias("seed"))
    return rows.mapInPandas(work, SUMS).groupBy("month", "draw").agg(F.sum("starting").alias("starting"), F.sum("retained").alias("retained"))


def annual_nrr_confidence(events: DataFrame, draws: int = 2000, least_customers: int = 30) -> DataFrame:
    """Net revenue retention over twelve months with 95% confidence limits:
    ``month, customers, starting_mrr, retained_mrr, nrr_pct, low_pct, high_pct``.

    The base is every customer paying twelve months before. The limits are the
    2.5% and 97.5% quantiles over random samples of the base with replacement (see
    :func:`resampled_sums`); a base below ``least_customers`` has none.
    """
    groups = _yearly_pairs(events)
    months = groups.groupBy("month").agg(
        F.sum("customers").alias("customers"),
        F.sum(F.col("starting") * F.col("customers")).cast(MONEY_SUM).alias("starting_mrr"),
        F.sum(F.col("retained") * F.col("customers")).cast(MONEY_SUM).alias("retained_mrr"),
    )
    ratio = F.try_divide(100 * F.col("retained"), "starting")
    limits = resampled_sums(groups, draws).groupBy("month").agg(F.percentile(ratio, F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    enough = F.col("customers") >= least_customers
    return (
        months.join(limits, "month")
        .select(
            "month", "customers", "starting_mrr", "retained_mrr", pct("retained_mrr", "starting_mrr", 1).alias("nrr_pct"),
            F.when(enough, F.col("limits")[0]).alias("low_pct"),
            F.when(enough, F.col("limits")[1]).alias("high_pct"),
        )
        .orderBy("month")
    )


def lapsed_customers(events: DataFrame, days: int = 90) -> DataFrame:
    """Paid days that ``days`` days without a paid one follow, as far as the log
    reaches: ``customer_id, last_paid_date, plan_name, lost_mrr, returned_on``.

    ``returned_on`` is the customer's next paid day, NULL while there is none."""
    paid = subscription_periods(events).where("mrr > 0")
    back = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    end = events.agg(F.max("start_date").alias("end")).scalar()
    over = F.date_add("last_paid_date", days)
    return (
        paid.select("customer_id", F.col("valid_to").alias("last_paid_date"), "plan_name", F.col("mrr").alias("lost_mrr"), back.alias("returned_on"))
        .where((over <= end) & (F.col("returned_on").isNull() | (F.col("returned_on") > over)))
    )
