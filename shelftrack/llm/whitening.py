"""Whitening vectors with eigenvalues from an exact characteristic polynomial.

The entries become integers, so the sums behind the covariance are exact.  Spark adds
them up over all rows; what is left, one matrix of the vectors' dimension, is small:

1. The matrix of integers is brought to Hessenberg form modulo many primes, Spark
   spreading the primes over tasks, and the residues of its characteristic polynomial are
   put together by Chinese remaindering.
2. All roots are real, so the sign changes of the polynomial shifted by ``a`` count the
   roots above ``a``.  Halving intervals by that count pins down each of the largest.
3. Inverse iteration with many digits finds the null vector at each root.

Meant for vectors of up to a few hundred dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm.stored import stored
from shelftrack.tables import read_table

DIGITS = 60
ROOT_BITS = 128


def integer_rows(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` with entries ``floor(scale * x)``.

    Rows without a vector, or with an empty one or a null or non-finite entry, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


# Exact sums ------------------------------------------------------------------------------

def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices; doubles hold all sums below 2**53."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2 ** 53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def _add_products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for part in parts:
        for start in range(0, len(part), 4096):
            rows = np.stack(part["vector"].to_numpy()[start:start + 4096])
            rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])
            total = total + _product(rows.T, rows)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "total": list(map(Decimal, total[i, j]))})


def exact_sums(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum of each entry, and sums of the products of all pairs of entries."""
    parts = vectors.select("vector").mapInPandas(_add_products, "i int, j int, total decimal(38,0)")
    sums = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    size = math.isqrt(2 * len(sums))
    table = np.array([[sums[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
    return (int(table[0, 0]), list(table[0, 1:]), table[1:, 1:]) if size else (0, [], table)


# Characteristic polynomial -----------------------------------------------------------------

def primes_below(top: int, bits: int) -> list[int]:
    """Enough primes below ``top`` for a product of more than ``bits`` bits, largest first."""
    found, product = [], 1
    candidate = top - 1 + top % 2
    while product.bit_length() <= bits:
        candidate -= 2
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases leave no doubt below 2**31.
        if all(pow(base, odd, candidate) == 1 or any(pow(base, odd << k, candidate) == candidate - 1 for k in range(twos))
               for base in (2, 3, 5, 7)):
            found.append(candidate)
            product *= candidate
    return found


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of ``matrix``'s characteristic polynomial modulo each prime, constant first."""
    size, each = len(matrix), np.arange(len(primes))
    p1, p2 = primes[:, None], primes[:, None, None]
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        inverse = np.array([pow(int(a), -1, int(p)) if a else 0 for a, p in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p2).sum(axis=2)) % p1
    polynomials = np.zeros((size + 1, len(primes), size + 1), np.int64)
    polynomials[0, :, 0] = 1
    for k in range(size):
        new = np.roll(polynomials[k], 1, axis=1) - polynomials[k] * h[:, k, k, None] % p1
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new -= polynomials[i] * (below * h[:, i, k] % primes)[:, None] % p1
        polynomials[k + 1] = new % p1
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric integer matrix without negative eigenvalues."""
    size = len(matrix)
    # Each coefficient is at most (1 + mean eigenvalue) ** size.
    bits = size * (int(matrix.trace()) // size + 2).bit_length() + 2
    primes = primes_below(2 ** 31, bits)

    def residues(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), 16):
                chosen = part["prime"].to_numpy()[start:start + 16]
                yield pd.DataFrame({"prime": chosen, "residues": list(polynomial_residues(matrix, chosen))})

    tasks = min(spark.sparkContext.defaultParallelism, math.ceil(len(primes) / 8))
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInPandas(residues, "prime long, residues array<long>").collect())
    product = math.prod(primes)
    weights = [product // r.prime * pow(product // r.prime, -1, r.prime) for r in rows]
    coefficients = [sum(w * r.residues[k] for w, r in zip(weights, rows)) % product for k in range(size + 1)]
    return [c - product if c > product // 2 else c for c in coefficients]


# Roots and components ----------------------------------------------------------------------

def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``a`` >= 0, repeated ones counted."""
    # The polynomial of a * (x + 1) has the signs of that of x + a.
    shifted = [c * a ** k for k, c in enumerate(polynomial)][::-1] if a else polynomial[::-1]
    if a:
        for end in range(len(shifted), 1, -1):
            shifted[:end] = accumulate(shifted[:end])
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], k: int, top: int) -> list[int]:
    """The ``k`` largest roots, none below 0 or above ``top``, rounded up, repeated ones as often as they occur."""
    above = {-1: len(polynomial) - 1, top: 0}
    roots = []
    for rank in range(1, min(k, len(polynomial) - 1) + 1):
        low = max(a for a, n in above.items() if n >= rank)
        high = min(a for a, n in above.items() if n < rank)
        while high - low > 1:
            middle = (low + high) // 2
            if above[low] == above[high] + 1:  # one root is left: the sign tells on which side it is
                value = reduce(lambda total, c: total * middle + c, reversed(polynomial))
                above[middle] = above[high] + (value != 0 and (value > 0) == (above[high] % 2 == 1))
            else:
                above[middle] = roots_above(polynomial, middle)
            low, high = (middle, high) if above[middle] >= rank else (low, middle)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system of decimals by elimination; a pivot of 0 counts as 1."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or Decimal(1)
        a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    solution = a[:, size].copy()
    for k in range(size - 1, -1, -1):
        solution[k] = (solution[k] - a[k, k + 1:size] @ solution[k + 1:]) / a[k, k]
    return solution


def components(spark: SparkSession, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of an integer scatter matrix and, as rows, their unit eigenvectors.

    Eigenvalues of 0 are left out.
    """
    trace = int(matrix.trace())
    if not trace:
        return np.empty(0), np.empty((0, len(matrix)))
    polynomial = characteristic_polynomial(spark, matrix)
    # Whole numbers are precise enough once the matrix is this large.
    scale = 1 << max(0, ROOT_BITS - trace.bit_length())
    scaled = [c * scale ** (len(matrix) - i) for i, c in enumerate(polynomial)]
    values, found = [], []
    with localcontext() as context:
        context.prec = DIGITS + len(str(trace * scale))
        exact = np.vectorize(Decimal, otypes=[object])(matrix * scale)
        for rank, root in enumerate(largest_roots(scaled, k, trace * scale)):
            if roots_above(polynomial, 0) <= rank:
                break
            shifted = exact - np.diag([Decimal(root)] * len(matrix))
            vector = np.array(list(map(Decimal, np.random.default_rng(rank).normal(size=len(matrix)))))
            for _ in range(2):
                vector = _solve(shifted, vector)
                for earlier in found:  # equal roots share a space of eigenvectors
                    vector = vector - earlier * (earlier @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
            values.append(float(Decimal(root) / scale))
    return np.array(values), np.array(found, dtype=float)


# The whole operator --------------------------------------------------------------------------

def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Coordinates of every row of ``vectors`` along the ``k`` main components, each of variance 1.

    Takes ``vec_id`` and integer ``vector`` of one length; all rows are fitted, repeated ones
    each time.  Returns ``vec_id``, ``n`` (rows), ``deviation`` (sum over the dimensions of
    ``(n * x - sum) ** 2``), arrays ``whitened`` and ``explained`` (share of the variance), one
    entry per component.  Components without variance are left out, so equal vectors have none.
    """
    n, sums, products = exact_sums(vectors)
    scatter = n * products - np.outer(sums, sums) if n else products
    values, directions = components(vectors.sparkSession, scatter, k) if n else (np.empty(0), np.empty((0, 0)))
    # The scatter matrix is n * n times the covariance.
    weights = (directions / np.sqrt(values)[:, None]).T if len(values) else np.empty((len(sums), 0))
    explained = [float(v) / float(scatter.trace()) for v in values]

    def project(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = np.stack(part["vector"].to_numpy())
            largest = n * int(np.abs(rows).max()) + max(map(abs, sums))
            wide = np.int64 if largest ** 2 * len(sums) < 2 ** 63 else object
            centred = rows.astype(wide) * n - np.array(sums, wide)  # n times each distance from the mean
            deviations = (centred * centred).sum(axis=1)
            yield pd.DataFrame({"vec_id": part["vec_id"], "deviation": [Decimal(int(d)) for d in deviations],
                                "whitened": list(centred.astype(float) @ weights)})

    return vectors.mapInPandas(project, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"))


def identity_error(whitened: DataFrame, k: int) -> float:
    """Largest entry, in size, of the covariance of the first ``k`` coordinates minus the identity."""
    x = [F.get("whitened", F.lit(i)) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    errors = [F.abs(F.covar_pop(x[i], x[j]) - float(i == j)) for i, j in pairs]
    return whitened.select(F.greatest(*errors, F.lit(0.0))).first()[0] if k else 0.0


def run_whitened_vectors(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component."""
    whitened = stored(whiten(integer_rows(read_table(spark, data_dir, "embeddings")), k))
    first = whitened.select(F.size("whitened").alias("k")).first()
    error = identity_error(whitened, first.k if first else 0)
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("position", "pair")
    # A deviation of more than 63 bits doesn't fit the column and gives null.
    return whitened.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), pairs).select(
        "vec_id", (F.col("position") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained",
        F.lit(error).alias("identity_error"))
