"""Whiten embeddings along the exact principal components of their integer grid.

Entries are rounded down to multiples of 1/``SCALE``, so that vectors are integers and all
sums over them are exact, however many there are and in whatever order they are added.

1. **Scatter.** The distinct vectors are fitted. Tasks add up products of their entries;
   from these sums follows the integer matrix n**2 * V, where V is the covariance. Nothing
   is subtracted before the sums are whole, so nothing is lost to cancellation.
2. **Characteristic polynomial.** The matrix is brought to Hessenberg form modulo as many
   primes as its coefficients may need, some in each task, and Chinese remaindering
   puts the exact coefficients together.
3. **Eigenvalues.** All roots are real, so the sign changes among the coefficients of the
   polynomial shifted by t count the roots above t, repeated ones included. Bisection
   isolates each root and narrows it down to ``BITS`` binary places.
4. **Components.** Inverse iteration with ``DIGITS`` digits finds the null space of the matrix
   less an eigenvalue. Components of equal eigenvalues are made orthogonal.

Only sums, whose number depends on the length of a vector, come to the Spark driver.

Defined results for odd input: rows without a vector, and vectors with entries that are
null, not finite or beyond ``LARGEST``, are left out, and so are vectors that are not as long
as most; repeated rows get equal results and are fitted once; there are no more components than
directions in which the vectors differ; an empty table gives an empty table. Columns
named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from turnolog.llm.tables import other_columns
from turnolog.session import saved

SCALE = 64
COMPONENTS = 16
LARGEST = 2.0**40
BITS = 80
DIGITS = 80
PRIMES_PER_TASK = 16


# Exact sums

def on_grid(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the usable vectors of ``column`` as integers in ``_x``."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    whole = rows.filter(F.col(column).isNotNull() & usable & (F.size(column) > 0)).withColumn(
        "_x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE)))
    usual = whole.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.filter(F.size("_x") == (usual["size"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of the outer products of integer ``rows``, as Python integers."""
    largest = int(np.abs(rows).max(initial=1))
    total = np.zeros((rows.shape[1],) * 2, object)
    # Doubles are exact up to 2**53, and their products much faster.
    step = 2**53 // largest**2
    if step == 0:
        rows, step = rows.astype(object), len(rows)
    for low in range(0, len(rows), step):
        part = rows[low:low + step]
        if part.dtype != object:
            part = part.astype(np.float64)
            total += (part.T @ part).astype(np.int64)
        else:
            total += part.T @ part
    return total


def moments(fit: DataFrame) -> np.ndarray:
    """The sum of the outer products of all vectors ``_x``, each with a 1 before it; empty if there are none."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch["_x"])
                total = total + exact_products(np.concatenate([np.ones((len(own), 1), np.int64), own], axis=1))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(j), pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])

    sums = fit.select("_x").mapInArrow(add, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max((r["j"] for r in sums), default=-1) + 1
    out = np.zeros((size, size), object)
    for r in sums:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = int(r["value"])
    return out


# Characteristic polynomial

def primes_below(limit: int, n: int) -> list[int]:
    """The ``n`` largest primes below ``limit``, by the Miller-Rabin test with bases that suffice below 2**32."""
    def is_prime(x: int) -> bool:
        odd = (x - 1) // ((x - 1) & -(x - 1))
        for base in (2, 7, 61):
            y, power = pow(base, odd, x), odd
            while power != x - 1 and y not in (1, x - 1):
                y, power = y * y % x, power * 2
            if y != x - 1 and power % 2 == 0:
                return False
        return True

    found, x = [], limit - 1 + limit % 2
    while len(found) < n:
        x -= 2
        if is_prime(x):
            found.append(x)
    return found


def characteristic_residues(scatter: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial's coefficients modulo each of the ``primes``, the highest power last."""
    size, p = len(scatter), np.array(primes, np.int64)
    h = np.stack([(scatter % q).astype(np.int64) for q in primes])
    each, mod = np.arange(len(p)), p[:, None]
    for k in range(size - 2):
        # A row whose entry can be divided by moves up; what stands below it is cleared.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        for a in (h, h.transpose(0, 2, 1)):
            a[each, k + 1], a[each, pivot] = a[each, pivot].copy(), a[each, k + 1].copy()
        inverse = np.array([pow(int(x), -1, q) if x else 0 for x, q in zip(h[:, k + 1, k], primes)], np.int64)
        factor = h[:, k + 2:, k] * inverse[:, None] % mod
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, None, None]).sum(axis=2)) % mod
    # The polynomials of the leading parts of the matrix, each from those before it.
    parts = np.zeros((size + 1, len(p), size + 1), np.int64)
    parts[0, :, 0] = 1
    for k in range(size):
        new = np.roll(parts[k], 1, axis=1)
        new = (new - h[:, k, k, None] * parts[k]) % mod
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new = (new - (h[:, i, k] * below % p)[:, None] * parts[i]) % mod
        parts[k + 1] = new
    return parts[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The exact coefficients for a matrix without negative eigenvalues, the highest power last."""
    size = len(scatter)
    # The coefficients add up to at most (1 + mean eigenvalue)**size, without their signs.
    bits = size * (int(scatter.trace()) // size + 2).bit_length() + 2
    primes = primes_below(2**31, bits // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            for low in range(0, len(own), PRIMES_PER_TASK):
                part = own[low:low + PRIMES_PER_TASK]
                yield pa.RecordBatch.from_pydict({"prime": part, "residues": list(characteristic_residues(scatter, part))})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInArrow(reduce, "prime long, residues array<long>").collect())
    whole = prod(primes)
    out = [0] * (size + 1)
    for row in rows:
        rest = whole // row["prime"]
        unit = rest * pow(rest, -1, row["prime"])
        out = [x + r * unit for x, r in zip(out, row["residues"])]
    return [x - whole if 2 * x > whole else x for x in (x % whole for x in out)]


# Eigenvalues and components

def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``t``, repeated ones counted each time."""
    c = polynomial[::-1]
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += t * c[k - 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], n: int) -> list[int]:
    """Up to ``n`` positive roots, the largest first, in units of 2**-BITS and rounded down."""
    degree = len(polynomial) - 1
    fine = [c << BITS * (degree - k) for k, c in enumerate(polynomial)]

    def sign(t: int) -> bool:
        value = 0
        for c in reversed(fine):
            value = value * t + c
        return value > 0

    top = (-polynomial[-2] + 1) << BITS  # The sum of all roots.
    found = []
    for k in range(1, min(n, roots_above(fine, 0)) + 1):
        low, high, above_low, above_high = 0, top, degree, 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(fine, middle)
            low, high, above_low, above_high = (middle, high, above, above_high) if above >= k else (low, middle, above_low, above)
        upper = sign(high)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if sign(middle) == upper else (middle, high)
        found.append(low)
    return found


def null_vector(scatter: np.ndarray, root: int, known: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``scatter`` multiplies by ``root``, orthogonal to the ``known`` ones."""
    size = len(scatter)
    a = np.array([[Decimal(int(x)) for x in row] for row in scatter], object)
    a[np.diag_indices(size)] -= Decimal(root) / 2**BITS
    order = np.arange(size)
    least = Decimal(10) ** (scatter.max().bit_length() // 3 - DIGITS)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:]
    x = np.array([Decimal(1) / (k + 1 + 7 * len(known) % size) for k in range(size)], object)
    for _ in range(3):
        x = x[order]
        for k in range(size):
            x[k] -= a[k, :k] @ x[:k] if k else 0
        for k in reversed(range(size)):
            x[k] = (x[k] - (a[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / a[k, k]
        x = x / max(abs(x))
        for other in known:
            x = x - (x @ other) * other
        x = x / (x @ x).sqrt()
    return x if x[np.argmax(np.abs(x))] > 0 else -x


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with sums ``sums``; ``axes`` has a row for each component, divided by its deviation."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened coordinates of integer ``vectors``, one row each."""
        # Whole parts are subtracted first, as integers.
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((vectors - whole) - rest) @ self.axes.T

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """For each vector x, the sum of (n * x - sums)**2; null where it exceeds 64 bits."""
        largest = self.n * int(np.abs(vectors).max(initial=0)) + max(abs(s) for s in self.sums)
        kind = np.int64 if largest**2 * vectors.shape[1] < 2**63 else object
        apart = vectors.astype(kind) * self.n - self.sums.astype(kind)
        return [int(x) if x < 2**63 else None for x in (apart * apart).sum(axis=1)]


def fitted(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors ``_x``; None if there are none."""
    sums = moments(fit)
    if len(sums) == 0:
        return None
    n, first = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(first, first)
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), components)
    vectors: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        for root in roots:
            vectors.append(null_vector(scatter, root, vectors))
        values = [Decimal(r) / 2**BITS for r in roots]
        axes = [[float(x * n / v.sqrt()) for x in vector] for vector, v in zip(vectors, values)]
        explained = [float(v / int(scatter.trace())) for v in values]
    return Whitening(n, first, np.array(axes).reshape(len(roots), len(first)), explained)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on all fitted vectors."""
    size = len(model.axes) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                own = np.insert(model.project(matrix(batch["_x"])), 0, 1, axis=1)
                total += own.T @ own
        yield pa.RecordBatch.from_pydict({"at": np.arange(size * size), "value": total.ravel()})

    sums = fit.select("_x").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size * size)
    for row in sums:
        total[row["at"]] = row["value"] / model.n
    total = total.reshape(size, size)
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max(initial=0))


def whitened(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None, float]:
    """The usable rows with ``whitened`` coordinates and exact ``deviation``, the model, and its error on the fitted vectors."""
    names = other_columns(rows, "whitened", "deviation")
    usable = on_grid(rows.select(*[F.col(f"`{c}`") for c in names]), column)
    fit = saved(usable.select("_x").distinct(), "distinct-vectors")
    model = fitted(fit, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch["_x"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in names), pa.array(list(model.project(own)), pa.list_(pa.float64())),
                     pa.array(model.deviations(own), pa.int64())], [*names, "whitened", "deviation"])

    schema = StructType([*usable.drop("_x").schema, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])
    return usable.mapInArrow(project, schema), model, identity_error(fit, model) if model else 0.0


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each whitened coordinate of every usable row of ``embeddings``, with the share of variance of its component."""
    rows, model, error = whitened(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(x) for x in model.explained]) if model else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))
