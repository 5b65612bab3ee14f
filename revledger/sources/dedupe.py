"""Keep one row per key: the row with the greatest rank wins, exact repeats
count once, and a key whose winning rank is shared by differing rows is
reported as a conflict.

The choice is one ``groupBy(key)`` with partial aggregation, so a key that holds
a third of all rows is still merged in parallel. Rows are compared through a
64-bit hash of their content plus a mask of their NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_mask(cols: list[str]) -> Column:
    """A bitmask of the NULL columns of a row."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def content_hash(cols: list[str]) -> Column:
    """A 64-bit hash of a row's content that also tells a NULL apart from a
    value in every column."""
    return F.xxhash64(null_mask(cols), *[F.col(c) for c in cols])


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those breaking none of ``rules`` (name, condition) and
    the rest; the rest get a ``reason`` listing the names of broken rules.
    A rule whose condition is NULL does not fire. Plain boolean predicates
    keep the filter inside generated code."""
    fired = [F.coalesce(cond, F.lit(False)) for _, cond in rules]
    bad = fired[0]
    for f in fired[1:]:
        bad = bad | f
    reason = F.concat_ws(",", *[F.when(f, F.lit(name)) for f, (name, _) in zip(fired, rules)])
    return df.filter(~bad), df.filter(bad).withColumn("reason", reason)


@dataclass
class Deduplicated:
    rows: DataFrame
    """One row per key whose winner is unambiguous, with the given columns."""
    conflicts: DataFrame
    """Keys whose greatest rank is shared by differing rows (column ``key``)."""


def latest_per_key(df: DataFrame, key: str, rank: Column, content: list[str], output: list[str]) -> Deduplicated:
    """Pick, per ``key``, the row with the greatest ``rank`` (a bigint, NULL
    not allowed); exact repeats of ``content`` count once.

    One aggregation per key, merged map-side, keeps the row with the greatest
    (rank, hash) and the least hash at that rank. The two hashes differ exactly
    when differing rows tie on the greatest rank. The conflicts come from an
    aggregation of their own, which shuffles nothing but keys, ranks and hashes.
    """

    def latest(columns: list[str]) -> DataFrame:
        best, least = latest_aggregates(rank, content, columns)
        return df.groupBy(key).agg(best.alias("_hi"), least.alias("_lo"))

    clear = F.col("_hi._h") == F.col("_lo._h")
    rows = latest(output).filter(clear).select(*[F.col(f"_hi.{c}").alias(c) for c in output])
    return Deduplicated(rows=rows, conflicts=latest([]).filter(~clear).select(key))


def latest_aggregates(rank: Column, content: list[str], output: list[str], both: bool = False) -> tuple[Column, Column]:
    """Aggregates of the rows with the greatest and the least content hash among
    those with the greatest rank. Both can be merged with later ones of their
    kind by ``max`` and ``min``. The second has ``output`` only with ``both``: its
    hash tells whether rows tie, and most keys have one row, which would be
    shuffled twice."""
    rank, hashed = rank.cast("bigint"), content_hash(content)
    best = F.max(F.struct(rank.alias("_rank"), hashed.alias("_h"), *output))
    least = F.min(F.struct((-rank).alias("_nrank"), hashed.alias("_h"), *(output if both else [])))
    return best, least
