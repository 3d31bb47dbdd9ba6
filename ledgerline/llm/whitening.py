"""Whitening of vectors: projection on their leading principal components, each scaled to variance 1.

Spark adds up the sums and then the centred products of all vectors. What reaches the driver is one
matrix of the vectors' own width, whatever their number. There it is brought to tridiagonal form by
Householder reflections, its largest eigenvalues are found by bisection on Sturm counts, and their
vectors by inverse iteration. The components go back to every task for the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.session import ship_package

EPS = np.finfo(float).eps
# Vectors that a task centres and multiplies at a time.
ROWS_AT_ONCE = 8192


# ----------------------------------------------------------------- eigenvectors of one matrix

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit reflectors used."""
    a = np.array(matrix, float)
    reflectors = []
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflectors.append(v)
        block = a[i + 1:, i + 1:]
        p = block @ v
        w = 2 * (p - (v @ p) * v)
        block -= np.outer(v, w) + np.outer(w, v)
        a[i + 1:, i] -= 2 * v * (v @ a[i + 1:, i])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) + np.finfo(float).tiny
    q = diagonal[0] - points
    found = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = d - points - e * e / np.where(np.abs(q) < tiny, np.where(q < 0, -tiny, tiny), q)
        found += q < 0
    return found


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each halved down to rounding error."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = n - np.arange(k)  # the i-th largest has n - i - 1 eigenvalues below it
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 2 * EPS * np.maximum(np.abs(low), np.abs(high)))):
            return middle
        above = count_below(diagonal, off, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), np.finfo(float).tiny / EPS)
    main, upper, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below = [float(off[i]), main[i + 1], upper[i + 1]]
        if abs(below[0]) > abs(main[i]):
            here = [main[i], upper[i], second[i]]
            main[i], upper[i], second[i] = below
            below = here
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below[0] / (main[i] or tiny)
        main[i + 1], upper[i + 1] = below[1] - factor * upper[i], below[2] - factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        known = (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, one per row."""
    n = len(matrix)
    scale = np.abs(matrix).max() or 1.0
    diagonal, off, reflectors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, k)
    close = 1e-3 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    start = np.random.default_rng(n).normal(size=(k, n))
    found: list[np.ndarray] = []
    first = 0  # where the present cluster of close eigenvalues begins
    for i in range(k):
        if i and values[i - 1] - values[i] > close:
            first = i
        x = start[i] / np.linalg.norm(start[i])
        for _ in range(5):
            x = solve_shifted(diagonal, off, values[i], x)
            x /= np.abs(x).max()
            for _ in range(2):  # once more, as the first pass can cancel most of x
                for other in found[first:]:
                    x -= (other @ x) * other
                x /= np.linalg.norm(x)
        found.append(x)
    vectors = np.array(found)
    for i in reversed(range(len(reflectors))):
        vectors[:, i + 1:] -= 2 * np.outer(vectors[:, i + 1:] @ reflectors[i], reflectors[i])
    return values * scale, vectors


# ------------------------------------------------------------------------- over all vectors

@dataclass
class Whitening:
    """What was learned from ``n`` vectors: their sums per dimension, the components (unit vectors,
    one per row), the variance along each and its share of the whole. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def is_sound(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are numbers."""
    number = vector.cast("array<double>")
    return F.coalesce((F.size(vector) > 0) & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrices(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            column = batch.column(batch.num_columns - 1).slice(at, ROWS_AT_ONCE)
            yield column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width or -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; whole numbers are subtracted exactly before the division."""
    return (x * n - sums) / n if x.dtype.kind == "i" else x - sums / n


def fit_whitening(vectors: DataFrame, column: str, k: int = 8) -> Whitening | None:
    """Learn the ``k`` leading components of all vectors in ``column`` (an array of numbers).

    Vectors that are null, empty, or hold a null or non-finite entry are left out. If lengths differ,
    only vectors of the most frequent length count (of equally frequent ones, the longest). Repeated
    rows count each time. Directions without variance give no component, so there can be fewer than
    ``k``. Returns None when no vector is left.
    """
    ship_package(vectors.sparkSession)
    sound = vectors.select(F.col(column).alias("x")).where(is_sound(F.col("x")))
    whole = isinstance(sound.schema["x"].dataType.elementType, IntegralType)
    kind = "long" if whole else "double"
    sound = sound.select(F.size("x").alias("width"), F.col("x").cast(f"array<{kind}>").alias("x"))

    def add_up(batches):
        held: dict[int, list] = {}
        for batch in batches:
            widths = batch.column(0).to_numpy()
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width)) if (widths != width).any() else batch
                for x in _matrices([rows], width):
                    total = held.setdefault(int(width), [0, 0])
                    total[0] += len(x)
                    total[1] = total[1] + x.sum(axis=0)
        for width, (n, sums) in held.items():
            yield pa.record_batch([pa.array([width], pa.int32()), pa.array([n]), pa.array([sums.tolist()])],
                                  ["width", "n", "sums"])

    parts = sound.mapInArrow(add_up, f"width int, n long, sums array<{kind}>")
    totals = (parts.select("width", "n", F.posexplode("sums")).groupBy("width", "pos")
              .agg(F.sum("n").alias("n"), F.sum("col").alias("total")))
    best = (totals.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("sums"))
            .orderBy(F.desc("n"), F.desc("width")).first())
    if best is None:
        return None
    width, n = best["width"], best["n"]
    sums = np.array([s["total"] for s in best["sums"]])

    def multiply(batches):
        total = np.zeros((width, width))
        for x in _matrices(batches, width):
            y = centred(x, n, sums)
            total += y.T @ y
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(total.tolist())], ["i", "products"])

    products = (sound.where(F.col("width") == width).select("x").mapInArrow(multiply, "i int, products array<double>")
                .select("i", F.posexplode("products").alias("j", "p")).where("j <= i").groupBy("i", "j").agg(F.sum("p").alias("p")))
    covariance = np.zeros((width, width))
    for i, j, p in products.collect():  # one row per entry of the matrix
        covariance[i, j] = covariance[j, i] = p / n
    values, components = leading_components(covariance, min(k, width))
    real = values > width * EPS * max(np.trace(covariance), 0.0)
    values, components = values[real], components[real]
    scaled = components / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, components, values, values / (np.trace(covariance) or 1.0), float(error))


def whiten(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """Add ``whitened``: the coordinates of each vector along the components, with variance 1.

    The other columns stay; one that is called ``whitened`` is replaced. Rows whose vector
    ``fit_whitening`` leaves out, or whose length differs from the fitted one, get null.
    """
    ship_package(vectors.sparkSession)
    n, sums = fit.n, fit.sums
    turn = (fit.components / np.sqrt(fit.variances)[:, None]).T
    kind = "long" if isinstance(vectors.schema[column].dataType.elementType, IntegralType) else "double"

    @F.pandas_udf("array<double>")
    def project(x):
        import pandas as pd

        out = [None] * len(x)
        there = [i for i, vector in enumerate(x) if vector is not None]
        if there:
            for i, row in zip(there, centred(np.stack([x.iloc[i] for i in there]), n, sums) @ turn):
                out[i] = row
        return pd.Series(out, dtype=object)

    # Spark would otherwise project once more for each filter on the result, also for those that it infers.
    project = project.asNondeterministic()
    usable = is_sound(F.col(column)) & (F.size(column) == len(sums))
    return vectors.withColumn("whitened", project(F.when(usable, F.col(column).cast(f"array<{kind}>"))))
