"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import new_folder, share, stored

#: Vectors and queries that are compared at once.
BLOCK, QUERIES = 2048, 512
#: Components of the queries that are broadcast at once, 8 bytes each.
PART = 1 << 22
#: A vector's components form this many lists, each with a score of its own.
LISTS = 4
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: Allows for rounding where a bound is computed in floating point.
SLACK = 1 + 1e-9
RESULT = "query_id long, rank int, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``(row, vec_id, v)`` with components floor(scale * x). Vectors that are null
    or hold a null or non-finite component are left out, as are null ids.
    Repeated ids stay; ``row`` tells their rows apart, by content and then by
    number, so that a row has the same one in every table."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
        .groupBy("vec_id", "v")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("vec_id", "v", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select(F.xxhash64("vec_id", "v", "copy").alias("row"), "vec_id", "v")
    )


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; missing components count as zero."""
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Each vector's length within every list."""
    lists = np.array_split(vectors.astype(float), LISTS, axis=1)
    return np.stack([np.sqrt((x * x).sum(1)) for x in lists], axis=1)


@dataclass
class Queries:
    """Queries of one part, each with a score that its k-th best can't be below."""

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    cutoffs: np.ndarray

    def __post_init__(self) -> None:
        self.norms = _norms(self.vectors)

    def least_size(self) -> float:
        """No shorter vector reaches the cutoff of any query."""
        sizes = np.maximum(1, np.sqrt((self.norms**2).sum(1)))
        return float(np.where(self.cutoffs > 0, self.cutoffs / sizes, 0).min(initial=np.inf) / SLACK)


def _sufficient(a: np.ndarray, b: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs reach an equal share of the query's cutoff in one list at
    least (no other pair can reach the cutoff), and the whole scores.

    Sums below 2**53 are exact in floating point, which is fast; larger ones
    take Python's integers."""
    most = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * a.shape[1] * LISTS
    kind = np.float64 if most < 2**53 else object
    enough, scores = np.zeros((len(a), len(b)), bool), np.zeros((len(a), len(b)), kind)
    for x, y in zip(np.array_split(a.astype(kind), LISTS, axis=1), np.array_split(b.astype(kind), LISTS, axis=1)):
        part = x @ y.T
        enough |= (part * LISTS >= cutoffs[:, None]).astype(bool)
        scores += part
    return enough | (cutoffs == LOWEST)[:, None], scores if kind is np.float64 else np.clip(scores, LOWEST, HIGHEST)


def search(queries: Queries, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each query's ``k`` best of a block of vectors at or above its cutoff, as
    arrays of query numbers, vector ids and scores. Raises the cutoffs of
    queries that find ``k``.

    The longest vector of every list bounds the scores of the block, so queries
    that can't reach their cutoff here are not compared with it."""
    bounds = queries.norms @ _norms(vectors).max(axis=0, initial=0) * SLACK
    able = np.flatnonzero((bounds >= queries.cutoffs) | (queries.cutoffs == LOWEST))
    for at in range(0, len(able), QUERIES):
        some = able[at : at + QUERIES]
        cutoffs = queries.cutoffs[some]
        enough, scores = _sufficient(queries.vectors[some], vectors, cutoffs)
        q, v = np.nonzero(enough & (scores >= cutoffs[:, None]).astype(bool) & (rows != queries.rows[some, None]))
        score = scores[q, v].astype(np.int64)
        order = np.lexsort((ids[v], ~score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == k - 1
        queries.cutoffs[some[q[last]]] = score[last]
        yield some[q[rank < k]], ids[v[rank < k]], score[rank < k]


def _compare(vectors: DataFrame, queries: Queries, k: int, first_block: bool) -> DataFrame:
    """Search all blocks of the stored vectors, or every task's first alone."""
    given, width = share(vectors.sparkSession, queries), queries.vectors.shape[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, done = given(), False
        for batch in batches:
            for at in range(0, 0 if done else len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                for found in search(queries, block["row"].to_numpy(), block["vec_id"].to_numpy(), _matrix(block["v"], width), k):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query", "vec_id", "score"])
                if first_block:
                    done = True
                    break

    return vectors.select("row", "vec_id", "v").mapInArrow(work, "query long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, part_values: int = PART) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner products, exactly.

    Both tables have ``vec_id`` and ``embedding`` (see :func:`whole_numbers`
    for the rows that take part). Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller vec_id, a query never finds its own row, and it gets
    all others when there are fewer than ``k``. Shorter vectors count as
    filled up with zeros; scores beyond a long stop at its ends and tie there.

    Vectors are stored longest first within each file. Queries are broadcast in
    parts of about ``part_values`` components, and every part takes three
    phases. First each task gives its local list of the best scores among its
    longest vectors; the k-th best over all tasks is a cutoff that the true
    k-th score can't be below. Then the cutoffs are broadcast, and all vectors
    that reach an equal share of them in some list of components are
    collected; files' row groups and blocks too short for that are skipped.
    Last, the whole scores of these are resolved and ranked.
    """
    spark = vectors.sparkSession
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    v = stored(whole_numbers(vectors, scale).withColumn("size", size).sortWithinPartitions(F.desc("size")), "vectors")
    q = stored(whole_numbers(queries, scale), "queries")
    width = max(LISTS, *(t.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0] for t in (v, q)))
    parts = max(1, math.ceil(q.count() * width / part_values))
    folder = new_folder(spark, "nearest")
    for part in range(parts):
        table = q.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).toArrow()
        rows, ids = (table[name].to_numpy() for name in ("row", "vec_id"))
        given = Queries(rows, ids, _matrix(table["v"].combine_chunks(), width), np.full(len(rows), LOWEST))
        for query, cutoff in _ranked(_compare(v, given, k, first_block=True), k).where(F.col("rank") == k).select("query", "score").collect():
            given.cutoffs[query] = cutoff
        found = _ranked(_compare(v.where(F.col("size") >= given.least_size()), given, k, first_block=False), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}), "query long, query_id long")
        found.join(names, "query").select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)
