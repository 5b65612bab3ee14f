"""How much of the recurring revenue depends on a few customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revledger.functions.exprs import MONEY_SUM, pct
from revledger.operators.customers import customer_month_mrr

#: Cents of MRR that a bucket of amounts spans. Amounts have ten digits, so a month
#: has at most 76,294 buckets of at most 131,072 different amounts each.
BUCKET = 1 << 17


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Per month end, how unevenly the paying customers' MRR is spread.

    ``gini`` is 0 when all pay the same and nears 1 when one pays nearly all;
    ``top_tenth_pct`` is the share of MRR that the highest-paying tenth of the
    customers (rounded up) brings; ``half_mrr_customers`` is the fewest customers
    who together bring half of the MRR. Months without a paying customer are
    left out, as are balances below zero.

    All three need each customer's exact rank within the month. Customers are
    first counted by amount; ranks then add up over buckets of amounts and
    within each bucket, so no task sorts a whole month of customers.
    """
    amounts = (
        customer_month_mrr(events)
        .where("mrr > 0")
        .groupBy("month", "mrr")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("*", (F.col("mrr") * F.col("n")).cast(MONEY_SUM).alias("paid"), F.floor(F.col("mrr") * 100 / BUCKET).alias("bucket"))
    )

    def above(column: str, order: str, *of: str) -> Column:
        rows = Window.partitionBy(*of).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    month = Window.partitionBy("month")
    buckets = amounts.groupBy("month", "bucket").agg(F.sum("n").alias("n"), F.sum("paid").cast(MONEY_SUM).alias("paid"))
    buckets = buckets.select(
        "month",
        "bucket",
        above("n", "bucket", "month").alias("bucket_rank"),
        above("paid", "bucket", "month").alias("bucket_paid"),
        F.sum("n").over(month).alias("customers"),
        F.sum("paid").over(month).cast(MONEY_SUM).alias("total"),
    )
    ranked = amounts.select(
        "*", above("n", "mrr", "month", "bucket").alias("rank_in"), above("paid", "mrr", "month", "bucket").alias("paid_in")
    ).join(buckets, ["month", "bucket"])

    n, mrr = F.col("n"), F.col("mrr")
    rank, paid = F.col("bucket_rank") + F.col("rank_in"), F.col("bucket_paid") + F.col("paid_in")
    rank_sum = (n * rank + F.floor(n * (n + 1) / 2)).cast(DecimalType(25, 0))
    in_tenth = F.greatest(F.lit(0), F.least(n, F.ceil(F.col("customers") / 10) - rank))
    missing = F.col("total") / 2 - paid
    reaches_half = (missing > 0) & (missing <= F.col("paid"))
    return (
        ranked.groupBy("month", "customers", "total")
        .agg(
            F.sum(mrr * rank_sum).cast("double").alias("_weighted"),
            F.sum(mrr * in_tenth).cast(MONEY_SUM).alias("_tenth"),
            F.max(F.when(reaches_half, rank + F.ceil(missing / mrr))).cast("long").alias("half_mrr_customers"),
        )
        .select(
            "month",
            "customers",
            F.col("total").alias("mrr"),
            F.round((F.col("customers") + 1 - 2 * F.col("_weighted") / F.col("total").cast("double")) / F.col("customers"), 6).alias("gini"),
            pct("_tenth", "total", 1).alias("top_tenth_pct"),
            "half_mrr_customers",
        )
        .orderBy("month")
    )
