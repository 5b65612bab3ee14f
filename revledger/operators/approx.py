"""Approximate aggregates for dashboards over very large ledgers: HLL
distinct-count sketches and Greenwald-Khanna quantiles, both built into
Spark and merged map-side across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.operators.reports import churn_months

# log2 of the HLL sketch size: 2^16 buckets give a relative standard error
# of about 0.4%, so a 2% bound sits five standard errors out. Sketches are
# exact while a group holds few distinct values.
HLL_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def approx_distinct(c, lg_k: int = HLL_LG_K):
    """Aggregate: estimated number of distinct non-NULL values, as a double
    (0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double"), F.lit(0.0))


def approx_distinct_customers_by_month(ledger: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per observed month: estimated distinct customers with any row, with a
    sign-up and with a churn."""
    cid, typ = F.col("customer_id"), F.col("mrr_type")
    return (
        ledger.groupBy("event_month")
        .agg(
            approx_distinct(cid, lg_k).alias("customers"),
            approx_distinct(F.when(typ == "new", cid), lg_k).alias("new_customers"),
            approx_distinct(F.when(typ == "churn", cid), lg_k).alias("churned_customers"),
        )
        .orderBy("event_month")
    )


def approx_churn_timing_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of whole
    months from first sign-up to each churn event."""
    values = churn_months(ledger).select(F.explode(F.array_repeat("m", F.col("n").cast("int"))).alias("m"))
    qs = F.percentile_approx("m", [0.25, 0.5, 0.75, 0.9], accuracy)
    return values.agg(F.count("m").alias("counted"), qs.alias("_q")).select(
        "counted",
        *[F.col("_q").getItem(i).cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )
