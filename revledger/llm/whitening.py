"""Whiten embedding vectors with eigenvectors from contour integrals (FEAST)."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import share, stored

#: Points of the quadrature on the upper half of the contour.
NODES = 8
#: Rows multiplied at a time.
ROWS = 8192
#: Components are cut off here after scaling, so that sums stay exact.
FURTHEST = 1 << 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a similar tridiagonal matrix, by
    Householder reflections."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            p = a[k + 1 :, k + 1 :] @ v * (2 / size)
            p -= v * (v @ p / size)
            a[k + 1 :, k + 1 :] -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] = -np.copysign(np.sqrt(a[k + 1 :, k] @ a[k + 1 :, k]), v[0])
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted
    matrix, whose inertia a factorisation keeps."""
    pivot, above = diagonal[0] - shift, 0
    tiny = np.finfo(float).tiny
    for n in range(len(diagonal)):
        if n:
            pivot = diagonal[n] - shift - squares[n - 1] / (pivot if abs(pivot) > tiny else -tiny)
        above += pivot > 0
    return int(above)


def _above(bands: tuple[np.ndarray, np.ndarray], low: float, top: float, wanted: range) -> float:
    """A shift between ``low`` and ``top`` above which a number of eigenvalues in
    ``wanted`` lies; failing that, because some are equal, one with more."""
    for _ in range(60):
        middle = (low + top) / 2
        above = count_above(*bands, middle)
        if above in wanted:
            return middle
        low, top = (middle, top) if above >= wanted.stop else (low, middle)
    return low


def _interval(a: np.ndarray, low: float, top: float, inside: int, tolerance: float) -> tuple[np.ndarray, np.ndarray] | None:
    """The ``inside`` eigenpairs between ``low`` and ``top``, or None if the
    projections don't settle because the interval is wide for the gaps in it.

    Complex shifted systems, summed over a circle round the interval, project
    random vectors onto its eigenvectors, and Rayleigh-Ritz extracts these."""
    centre, radius = (top + low) / 2, (top - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    unit = np.eye(len(a))
    basis = np.random.default_rng(0).normal(size=(len(a), min(len(a), 2 * inside + 8)))
    for _ in range(30):
        projected = sum(w * (radius * t * np.linalg.solve((centre + radius * t) * unit - a, basis)).real for t, w in zip(turns, weights / 2))
        q, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(q.T @ a @ q)
        basis = q @ mix
        own = np.argsort(np.abs(values - centre))[:inside]
        wrong = np.abs(a @ basis[:, own] - basis[:, own] * values[own]).max()
        if wrong <= tolerance and np.count_nonzero(np.abs(values - centre) <= radius) == inside:
            return values[own], basis[:, own]
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as columns. Values of 1e-12 of the trace or less are left out.

    A cut below the wanted eigenvalues is found by counting those above it. The
    interval up to the largest is projected as in :func:`_interval`, in parts if
    need be, and each part must give as many eigenpairs as the counts say."""
    size, scale = len(matrix), float(np.trace(matrix))
    if not size or scale <= 0:
        return np.empty(0), np.empty((size, 0))
    a = matrix / scale
    bands = tridiagonal(a)
    count = min(count, count_above(*bands, 1e-12))
    parts, found = [(_above(bands, 1e-12, 1.0 + 1e-9, range(count, count + 1)), 1.0 + 1e-9)], []
    while parts:
        low, top = parts.pop()
        over = count_above(*bands, top)
        below = low
        while top - below > (top - low) / 4 and top - low > top / 1000:  # a narrow circle parts close eigenvalues best
            middle = (below + top) / 2
            below, top = (middle, top) if count_above(*bands, middle) > over else (below, middle)
        inside = count_above(*bands, low) - over
        pairs = _interval(a, low, top, inside, tolerance)
        if pairs:
            found.append(pairs)
            continue
        cut = _above(bands, low, top, range(over + 1, over + inside))
        if not low < cut < top or count_above(*bands, cut) in (over, over + inside):
            raise ArithmeticError(f"the {inside} eigenvalues from {low * scale} to {top * scale} have no vectors exact to {tolerance}")
        parts += [(low, cut), (cut, top)]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    order = np.argsort(-values)[:count]
    return values[order] * scale, vectors[:, order]


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components as doubles, of vectors without null or
    non-finite ones."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), x.alias("x"))


def _whole(vectors: pa.ListArray, width: int, scale: int, offset: int) -> np.ndarray:
    """Rows of floor(scale * component) + offset; missing components count as 0."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.full((len(vectors), width), float(offset))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy() * scale).clip(-FURTHEST, FURTHEST) + offset
    return out.astype(np.int64)


def _exact(most: int, rows: np.ndarray) -> np.ndarray:
    """Doubles hold whole numbers below 2**53 exactly; beyond, Python's do."""
    return rows.astype(float) if most < 1 << 53 else rows.astype(object)


class Whitening:
    """The mean and leading components of a list of vectors.

    ``sums`` are the sums of ``n`` vectors of whole numbers, ``products`` those of
    the products of their distances from the rounded mean."""

    def __init__(self, n: int, sums: list[int], products: np.ndarray, components: int):
        self.n, self.sums = n, sums
        self.centre = [round(s / n) for s in sums]
        self.rest = [s - n * c for s, c in zip(sums, self.centre)]
        rest = np.array(self.rest, object)
        covariance = ((products * n - np.outer(rest, rest)) / (n * n)).astype(float)
        values, vectors = leading_eigenpairs(covariance, components)
        self.explained = values / np.trace(covariance) if len(values) else values
        self.axes = vectors / np.sqrt(values)

    def transform(self, rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened rows, and the exact squared length of n * x - sums of each,
        which stops at the largest long."""
        away = rows - np.array(self.centre, np.int64)
        white = (away - np.array(self.rest, float) / self.n) @ self.axes
        most = (int(np.abs(away).max(initial=0)) + 1) * self.n
        whole = away.astype(np.int64 if most * most * max(1, away.shape[1]) < 1 << 63 else object) * self.n - np.array(self.rest, object if most >= 1 << 62 else np.int64)
        return white, [min(int(d), (1 << 63) - 1) for d in (whole * whole).sum(axis=1)]


def fit(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000) -> Whitening | None:
    """Learn from all of ``vectors`` (vec_id, embedding) that :func:`whiten` takes.

    Sums and products are whole numbers and exact, so they come out the same
    however the rows are dealt to tasks. Only sums of one entry for each pair of
    dimensions reach the driver. Returns None if no vector is left."""
    rows = _valid(vectors)
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not width:
        return None

    def totals(centre: np.ndarray | None) -> dict[tuple[int, int], int]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width) if centre is not None else (1, width), object)
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    x = _whole(batch["x"].slice(at, ROWS), width, scale, offset)
                    if centre is None:
                        total += x.sum(axis=0)
                        continue
                    x -= centre
                    x = _exact(int(np.abs(x).max(initial=0)) ** 2 * len(x), x)
                    part = x.T @ x
                    total += part.astype(np.int64).astype(object) if part.dtype == float else part
            i, j = np.indices(total.shape).reshape(2, -1)
            sums = pa.array([Decimal(int(t)) for t in total.ravel()], pa.decimal128(38))
            upper = pa.array(i <= j)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"]).filter(upper)

        parts = rows.select("x").mapInArrow(work, "i int, j int, total decimal(38,0)")
        return {(r["i"], r["j"]): int(r["total"]) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}

    sums = [total for _, total in sorted(totals(None).items())]
    products = np.zeros((width, width), object)
    for (i, j), total in totals(np.array([round(s / n) for s in sums], np.int64)).items():
        products[i, j] = products[j, i] = total
    return Whitening(n, sums, products, components)


def whiten(vectors: DataFrame, model: Whitening | None, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vec_id, deviation, whitened`` for each of ``vectors`` (vec_id, embedding).

    Components become whole numbers, floor(scale * c) + offset. ``whitened`` holds
    the vector's place along each of the model's components, which have mean 0,
    variance 1 and no correlation; ``deviation`` is the exact squared length of n
    times its distance from the mean. Vectors that are null or hold a null or
    non-finite component have no row; shorter ones count as filled up with zeros.
    Repeated rows and null ids stay. Directions without variance have no
    component, so equal vectors have none at all.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    rows = _valid(vectors)
    if model is None:
        return rows.limit(0).select("vec_id", F.lit(0).cast("long").alias("deviation"), F.col("x").alias("whitened"))
    shared = share(rows.sparkSession, model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                white, deviation = model.transform(_whole(part["x"], len(model.sums), scale, offset))
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(deviation, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(work, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    pairs = list(combinations_with_replacement(range(components), 2))
    worst = 0.0
    for at in range(0, len(pairs), 64):
        some = pairs[at : at + 64]
        found = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))).alias(f"c{i}_{j}") for i, j in some)).first()
        worst = max(worst, *(abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, some)))
    return worst


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Fit, whiten and check all of ``vectors``: one row for each vector and
    component, with ``n``, the vectors learned from, ``explained``, the component's
    share of the variance, and ``identity_error``, measured on the result."""
    model = fit(vectors, components)
    rows = stored(whiten(vectors, model), "whitened")
    explained = [] if model is None else model.explained.tolist()
    error = identity_error(rows, len(explained)) if explained else 0.0
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(0 if model is None else model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
