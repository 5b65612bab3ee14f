"""Mix the sources of a corpus to target weights that change during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import stored

#: Every source's documents are dealt out to so many buckets of its own, so
#: that running totals need no task that sees a whole source. There are enough
#: for a bucket of a source of tens of terabytes to fit a task. Neighbouring
#: buckets form groups, over which totals run first.
BUCKETS, GROUPS = 1 << 16, 1 << 8


def word_count(text: Column) -> Column:
    """Words between ASCII whitespace; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(inner != "", F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, curves: list[tuple[float, float]], share: float, most: float) -> DataFrame:
    """How many words each source gives: ``source, source_size, first, last, target``.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order,
    null last, take the ``curves`` in turn: a source's weight runs straight from
    the first to the last value during training, and its integral is the weight
    of its share. No target exceeds ``most`` times its source's size; what is
    above goes to the others by weight.

    With sources ordered by how soon they reach their limit, those before a
    place in the order are at their limits, and the rest share what is left. The
    right place is the first whose source stays within its limit.
    """
    if any(a < 0 or b < 0 or a + b <= 0 for a, b in curves):
        raise ValueError("weights must not be negative and need a positive sum")
    n = len(curves)
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % n
    curve = F.element_at(F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last")) for a, b in curves]), turn + 1)
    weighed = sizes.withColumn("curve", curve).select("source", "source_size", "curve.first", "curve.last")
    weighed = weighed.withColumn("weight", (F.col("first") + F.col("last")) / 2).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = weighed.withColumn("rate", rate)
    level = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everyone)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rated.withColumn("target", target).select("source", "source_size", "first", "last", "target")


def _time(demand: Column, first: Column, last: Column) -> Column:
    """When a source has given the fraction ``demand`` of its words: the inverse
    of the integral of a weight that runs from ``first`` to ``last``."""
    whole, slope = (first + last) / 2, last - first
    root = F.sqrt(F.greatest(first * first + 2 * slope * demand * whole, F.lit(0.0)))
    return F.when(slope == 0, demand).otherwise(2 * demand * whole / (first + root))


def _bucket_starts(totals: DataFrame) -> DataFrame:
    """``_mix_start``: how many words of its source lie in the buckets before each."""

    def earlier(order: str, *of: str) -> Column:
        rows = Window.partitionBy(*of).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("words").over(rows), F.lit(0))

    totals = totals.withColumn("_group", F.floor(F.col("_mix_bucket") / (BUCKETS // GROUPS)))
    groups = totals.groupBy("_mix_key", "_group").agg(F.sum("words").alias("words"))
    groups = groups.select("_mix_key", "_group", earlier("_group", "_mix_key").alias("_before"))
    within = totals.select("_mix_key", "_group", "_mix_bucket", earlier("_mix_bucket", "_mix_key", "_group").alias("_start"))
    return within.join(groups, ["_mix_key", "_group"]).select("_mix_key", "_mix_bucket", (F.col("_before") + F.col("_start")).alias("_mix_start"))


def mix_sources(
    docs: DataFrame,
    curves: list[tuple[float, float]] = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5)),
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """Plan a training run that mixes the sources of ``docs`` to target weights.

    Adds to every row of ``docs`` (``doc_id``, ``text``, ``source`` and any
    others): ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (words that the run takes from the document, repeats counted) and
    ``positions``, the points of the run from 0 to 1 at which it is read. Columns
    of ``docs`` with these names are replaced. The
    rows are range-sorted by their first position; documents that aren't read
    come last. See :func:`source_targets` for the weights.

    Each source's documents are ordered by a hash of id and text and read whole,
    pass after pass, until its target is met, so its sum misses the target by
    half a document at most, and reruns agree. A document without words is never
    read. Null sources form a source of their own; an empty table stays empty.
    """
    keep = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "positions")]
    order = F.xxhash64("doc_id", "text")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_mix_key")
    sized = docs.select(*keep, key, word_count(F.col("text")).alias("size"), order.alias("_mix_order"), F.pmod(order, F.lit(BUCKETS)).alias("_mix_bucket"))
    totals = stored(sized.groupBy("source", "_mix_key", "_mix_bucket").agg(F.sum("size").alias("words")), "bucket-sizes")
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), list(curves), share, most)
    starts = _bucket_starts(totals)
    targets = targets.select(key, "source_size", "target", F.col("first").alias("_mix_first"), F.col("last").alias("_mix_last"))
    plan = stored(starts.join(targets, "_mix_key"), "mix-plan")
    within = Window.partitionBy("_mix_key", "_mix_bucket").orderBy("_mix_order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_mix_start") + F.sum("size").over(within) - F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda n: F.col("_mix_middle") + n * F.col("source_size"))
    read = F.filter(passes, lambda x: (x < F.col("target")) & (F.col("size") > 0))
    times = F.transform(read, lambda x: _time(x / F.col("target"), F.col("_mix_first"), F.col("_mix_last")))
    return (
        sized.join(plan, ["_mix_key", "_mix_bucket"])
        .withColumn("_mix_middle", middle)
        .withColumn("positions", times)
        .withColumn("taken", F.size("positions") * F.col("size"))
        .select(*keep, "size", "source_size", "target", "taken", "positions")
        .orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id")
    )
