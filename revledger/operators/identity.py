"""Customers whose history is split over several ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY_SUM, money_sum, norm
from revledger.operators.customers import EVENT_STATE, state_after_last


def split_customer_ids(events: DataFrame) -> DataFrame:
    """Customers stored under ids that differ only by surrounding spaces, and the
    current MRR miscounted because of it: ``customer_id, stored_ids, events,
    counted_mrr, true_mrr, miscounted_mrr``.

    Each stored id is reduced to its last event first, so a customer costs no more
    than its number of ids."""
    last = F.max(F.struct(*EVENT_STATE)).alias("last")
    stored = events.groupBy("customer_id").agg(last, F.count(F.lit(1)).alias("events"))
    counted = state_after_last(stored).select("customer_id", "current_mrr")
    merged = (
        stored.join(counted, "customer_id")
        .groupBy(F.trim("customer_id").alias("customer_id"))
        .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("stored_ids"), F.sum("events").alias("events"), money_sum("current_mrr").alias("counted_mrr"))
        .where("stored_ids > 1")
    )
    true = state_after_last(merged).select("customer_id", F.col("current_mrr").alias("true_mrr"))
    return merged.join(true, "customer_id").select(
        "customer_id", "stored_ids", "events", "counted_mrr", "true_mrr", (F.col("counted_mrr") - F.col("true_mrr")).cast(MONEY_SUM).alias("miscounted_mrr")
    )


def plain_name(name: Column | str) -> Column:
    """A company name in lower case with nothing but letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs ``(name, other)`` of the names in ``left`` and ``right`` that are equal
    or one character apart (inserted, removed or replaced).

    Two such names are equal once at most one character is removed from each, so
    names meet by what is left after every single removal. Only names that share
    such a rest are compared."""

    def rests(names: DataFrame, column: str) -> DataFrame:
        cuts = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda n: F.concat(F.substring("name", F.lit(1), n - 1), F.substring("name", n + 1, F.char_length("name"))))
        whole = F.concat(F.array("name"), cuts)
        kept = names.select("name").distinct().where("name != ''").select("name", F.explode(F.array_distinct(whole)).alias("rest"))
        return kept.withColumnRenamed("name", column)

    # Each name has as many rests as characters, which Spark's size estimates leave out: neither side may be broadcast.
    pairs = rests(left, "name").hint("merge").join(rests(right, "other"), "rest").where("name != other")
    near = pairs.where(F.levenshtein("name", "other") <= 1).select("name", "other").distinct()
    # Equal names share all their rests and would meet as often.
    equal = left.select("name").where("name != ''").join(right.select("name"), "name", "left_semi").distinct()
    return near.union(equal.select("name", F.col("name").alias("other")))


def returns_under_new_id(events: DataFrame, within_days: int = 365, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cancelled customers whose company signed up again under another id within
    ``within_days``: ``customer_id, left_on, new_customer_id, returned_on, same_name``.

    Customers are first reduced to the days on which those of a name left or
    began, so a name that very many share is compared by days, not by customers.
    The earliest return counts, ties by customer id. Several steps start from the
    customers: ``store`` may write them and return them read back, so that the
    events are grouped only once."""
    named = F.max(F.when(F.col("customer_name").isNotNull(), F.struct("start_date", "subscription_id", "customer_name")))
    customers = (
        events.groupBy("customer_id")
        .agg(F.max(F.struct("start_date", "subscription_id", "status")).alias("last"), F.min("start_date").alias("began"), named.alias("named"))
        .select("customer_id", "began", F.col("last.start_date").alias("left_on"), (norm("last.status") == "cancelled").alias("left"), plain_name("named.customer_name").alias("name"))
        .where("name != ''")
    )
    customers = store(customers) if store else customers
    gone = customers.where("left").select("customer_id", "name", "left_on")
    starts = customers.groupBy(F.col("name").alias("other"), "began").agg(F.min("customer_id").alias("new_customer_id"))
    departures = gone.select("name", "left_on").distinct()
    days = F.date_diff("began", "left_on")
    first = (
        departures.join(similar_names(gone, customers), "name")
        .join(starts, "other")
        .where((days >= 1) & (days <= within_days))
        .groupBy("name", "left_on")
        .agg(F.min(F.struct("began", "new_customer_id", (F.col("name") == F.col("other")).alias("same_name"))).alias("back"))
    )
    return gone.join(first, ["name", "left_on"]).select(
        "customer_id", "left_on", F.col("back.new_customer_id").alias("new_customer_id"), F.col("back.began").alias("returned_on"), "back.same_name"
    )
