"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors, as the rows of a matrix X, are multiplied with a few
directions v at once, and the products u = Xv with X again. Repeated, that turns
X into a small bidiagonal matrix whose singular vectors and values give the
principal components and their deviations. Every step is one pass over the
vectors that leaves only sums of the size of the dimensions; the long columns u
are never stored, since each is X times a short vector that the driver keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored

COMPONENTS = 4
STEPS_A_UNIT = 256
DIRECTIONS_AT_ONCE = 8
# Variances below this share of the greatest one can't be told from rounding errors.
NOTHING = 1e-13
CONVERGED = 1e-14
LONG_LIMIT = float(2**63 - 2**20)
RESULT = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps_a_unit: int = STEPS_A_UNIT) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of each vector and component.

    Entries are rounded down to whole steps, so that equal vectors are equal
    exactly; the components are fitted on each distinct vector once. ``n`` is the
    number of those, ``deviation`` the exact sum over dimensions of (n times the
    entry less the dimension's sum)^2, null beyond 64 bits. ``whitened`` is the
    centred vector along the component in standard deviations, ``explained`` the
    component's share of the variance, ``identity_error`` how far the whitened
    vectors' covariance is from the identity.

    Vectors that are null or hold a null, NaN or infinite entry give no row;
    shorter vectors count as ending in zeros. There are at most as many
    components as directions in which the vectors differ, so a table of equal
    vectors gives no row. Repeated rows stay repeated.
    """
    usable = vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", _is_number))
    dimensions = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps_a_unit).cast("bigint"))
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(dimensions) - F.size("embedding"))
    placed = usable.select("vec_id", F.concat(steps, padding).alias("x"))
    distinct = stored(placed.select("x").distinct(), "distinct-vectors")

    sums = added_up(distinct, lambda x: np.r_[len(x), x.sum(axis=0)], "bigint") if dimensions else np.zeros(0)
    n, sums = (int(sums[0]), sums[1:]) if len(sums) else (0, sums)
    directions, variances = principal_components(distinct, sums / max(n, 1), n, components) if n else (np.zeros((0, 0)), np.zeros(0))
    scaled = directions / np.sqrt(variances)
    total, error = _spread(distinct, sums / n, scaled, n) if len(variances) else (0.0, 0.0)
    explained = variances / total if total else variances

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = len(variances)
        for batch in batches if found else ():
            x = matrix(batch.column(1))
            rough = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
            exact = ((n * x - sums) ** 2).sum(axis=1)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * found, n)),
                pa.array(np.repeat(exact, found), mask=np.repeat(rough >= LONG_LIMIT, found)),
                pa.array(((x - sums / n) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * found, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", *RESULT])

    types = {"vec_id": placed.schema["vec_id"].dataType.simpleString(), **RESULT}
    return placed.mapInArrow(rows, ", ".join(f"{name} {kind}" for name, kind in types.items()))


def _is_number(entry: Column) -> Column:
    return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def added_up(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``of`` gives for the rows; each task adds up its own before they are shuffled."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (of(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if (total := next(parts, None)) is not None:
            total = sum(parts, total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    found = vectors.mapInArrow(partial, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(found.collect(), key=lambda r: r["at"])])


def principal_components(vectors: DataFrame, mean: np.ndarray, n: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit eigenvectors of the covariance with the greatest eigenvalues, as columns, and those eigenvalues.

    Kept are the orthonormal directions V, and for the orthonormal columns U their
    short vectors W (U = XW) and their products with X. B is the bidiagonal matrix with XV = UB.
    """
    dimensions = len(mean)
    random = np.random.default_rng(2)
    V = W = products = np.zeros((dimensions, 0))
    B = np.zeros((0, 0))
    v = _orthonormal(random.normal(size=(dimensions, min(DIRECTIONS_AT_ONCE, dimensions))), V)
    above = np.zeros((0, v.shape[1]))
    greatest = 0.0
    while v.shape[1]:
        # Xv less its part along the last columns of U, and what is left of it along all of them.
        w = v - W[:, W.shape[1] - len(above) :] @ above
        product, along, square = _multiplied(vectors, mean, W, w)
        w, product, square = w - W @ along, product - products @ along, square - along.T @ along
        sizes, turned = np.linalg.eigh(square)
        greatest = max(greatest, sizes.max())
        real = sizes > NOTHING * greatest
        lengths, turned = np.sqrt(sizes[real]), turned[:, real]
        B = np.block([[B, np.zeros((len(B), v.shape[1]))], [np.zeros((len(lengths), B.shape[1])), lengths[:, None] * turned.T]])
        B[B.shape[0] - len(lengths) - len(above) : B.shape[0] - len(lengths), B.shape[1] - v.shape[1] :] = above
        u_product = product @ (turned / lengths)
        V, W, products = np.c_[V, v], np.c_[W, w @ (turned / lengths)], np.c_[products, u_product]

        # X'u less its part along V gives the next directions; random ones fill up what is missing.
        rest = u_product - V @ (V.T @ u_product)
        rest = rest[:, np.linalg.norm(rest, axis=0) > NOTHING * np.sqrt(greatest)]
        spare = random.normal(size=(dimensions, DIRECTIONS_AT_ONCE))
        v = _orthonormal(np.c_[rest, spare * np.sqrt(greatest)], V)[:, : min(DIRECTIONS_AT_ONCE, dimensions - V.shape[1])]
        above = u_product.T @ v
        left, values, right = np.linalg.svd(B, full_matrices=False)
        errors = np.linalg.norm(above.T @ left[len(left) - len(lengths) :, :wanted], axis=0)
        if len(values) >= wanted and V.shape[1] > 2 * wanted and (errors <= CONVERGED * values[0]).all():
            break
    variances = values[:wanted] ** 2 / n
    real = variances > NOTHING * variances.max(initial=0)
    return (V @ right[:wanted].T)[:, real], variances[real]


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal columns in the order given, at right angles to others; twice, to be exact to the last digits."""
    for _ in range(2):
        columns = np.linalg.qr(columns - against @ (against.T @ columns))[0]
    return columns


def _multiplied(vectors: DataFrame, mean: np.ndarray, W: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, ...]:
    """X'(Xw), (XW)'(Xw) and (Xw)'(Xw) in one pass over the rows of X."""
    before, both = W.shape[1], np.c_[W, w]

    def of(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        u = centred @ both
        return np.concatenate([centred, u], axis=1).T @ u[:, before:]

    found = added_up(vectors, lambda x: of(x).ravel(), "double").reshape(-1, w.shape[1])
    return found[: len(mean)], found[len(mean) : len(mean) + before], found[len(mean) + before :]


def _spread(vectors: DataFrame, mean: np.ndarray, scaled: np.ndarray, n: int) -> tuple[float, float]:
    """The variance over all dimensions, and the whitened covariance's greatest distance from the identity."""

    def of(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        whitened = centred @ scaled
        return np.r_[(centred**2).sum(), (whitened.T @ whitened).ravel()]

    found = added_up(vectors, of, "double") / n
    return float(found[0]), float(np.abs(found[1:].reshape(scaled.shape[1], -1) - np.eye(scaled.shape[1])).max())
