"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance V of the vectors is never built. A pass over the table gives
V times a narrow matrix: each task centres its vectors, multiplies them
twice and adds up, and Spark sums the tasks' results. A block of vectors is
driven towards the leading eigenvectors by a Chebyshev polynomial of V, which
stays small on the unwanted part of the spectrum and grows fast beyond it.
After each filter a QR step and a Rayleigh-Ritz projection give eigenpairs,
until the residual of every wanted pair certifies it.

Vectors are scaled to integers first, so that sums over the table are exact
and centring loses nothing to a large common offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored

COMPONENTS = 32
#: Vectors in the block beyond the wanted ones; they mark where the unwanted spectrum begins.
GUARD = 16
DEGREE = 8
SCALE = 64
OFFSET = 1_000_000
#: Entries from here on don't fit after scaling and count as infinite.
TOO_LARGE = 2.0 ** 40
#: Largest residual of a certified pair, and smallest variance of a component, relative to the largest variance.
CERTIFIED = 1e-13
LEAST_VARIANCE = 1e-9
MAX_FILTERS = 60


@dataclass
class Vectors:
    """Scaled vectors (vec_id, x) with their count, exact sums and the split of their means into whole and rest."""

    rows: DataFrame
    count: int
    sums: list[int]

    @property
    def shift(self) -> np.ndarray:
        return np.array([s // self.count for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """What the sums exceed count times shift by."""
        return [s % self.count for s in self.sums]

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``of`` each block of centred vectors, summed over the table by Spark."""
        shift, mean = self.shift, np.array(self.rest) / self.count

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            done = sum((of(_matrix(b.column("x"), len(shift)) - shift - mean) for b in batches if b.num_rows), 0)
            if np.ndim(done):
                yield pa.RecordBatch.from_arrays([pa.array([done.ravel()], pa.list_(pa.float64()))], ["part"])

        parts = self.rows.select("x").mapInArrow(partial, "part array<double>")
        rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(rows)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scaled(vectors: DataFrame) -> Vectors | None:
    fits = vectors.filter("embedding is not null and size(embedding) > 0").filter(
        ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE)))
    common = fits.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return None
    rows = stored(fits.filter(F.size("embedding") == common.n).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(SCALE * c.cast("double")) + OFFSET).alias("x")), "scaled-vectors")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_matrix(b.column("x"), common.n).sum(axis=0)], pa.list_(pa.int64()))], ["part"])

    parts = rows.select("x").mapInArrow(sums, "part array<bigint>").select(F.posexplode("part").alias("at", "value"))
    total = parts.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()
    return Vectors(rows, common["count"], [int(value) for _, value in sorted(total)])


def _filter(multiply: Callable, block: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial that is small on [low, cut], of the covariance, times ``block``."""
    middle, half = (cut + low) / 2, (cut - low) / 2
    scale = first = half / (top - middle)
    before, now = block, (multiply(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, ((multiply(now) - middle * now) * (2 * following / half) - scale * following * before)
        scale = following
    return now


class _LeastVariance:
    """Lanczos steps on a vector that rides along in the passes of a filter, to bound the spectrum from below."""

    def __init__(self, width: int, draw: np.random.Generator):
        start = draw.normal(size=width)
        self.basis, self.alphas, self.betas = [start / np.linalg.norm(start)], [], []

    def step(self, product: np.ndarray) -> None:
        self.alphas.append(self.basis[-1] @ product)
        known = np.array(self.basis).T
        for _ in range(2):
            product = product - known @ (known.T @ product)
        self.betas.append(np.linalg.norm(product))
        self.basis.append(product / max(self.betas[-1], np.finfo(float).tiny))

    def bound(self) -> float:
        inner = self.betas[:-1]
        values, vectors = np.linalg.eigh(np.diag(self.alphas) + np.diag(inner, 1) + np.diag(inner, -1))
        return max(0.0, float(np.min(values - self.betas[-1] * np.abs(vectors[-1]))))


def leading_components(vectors: Vectors, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of the covariance, largest first, each certified."""
    width, draw = len(vectors.sums), np.random.default_rng(0)

    def multiply(block: np.ndarray) -> np.ndarray:
        return vectors.total(lambda z: z.T @ (z @ block)).reshape(block.shape) / vectors.count

    block = np.linalg.qr(draw.normal(size=(width, min(width, count + GUARD))))[0]
    least, low = _LeastVariance(width, draw), None
    for _ in range(MAX_FILTERS):
        product = multiply(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        errors = np.linalg.norm(product - block * values, axis=0)[:count]
        top = max(values[0], 0.0)
        if errors.max() <= CERTIFIED * top or top == 0:
            return values[:count], block[:, :count]

        def with_bound(x: np.ndarray) -> np.ndarray:
            both = multiply(np.column_stack([x, least.basis[-1]]))
            least.step(both[:, -1])
            return both[:, :-1]

        cut = max(values[-1], LEAST_VARIANCE * top)
        filtered = _filter(with_bound if low is None else multiply, block, min(low or 0.0, 0.99 * cut), cut, top)
        low = least.bound() if low is None else low
        block = np.linalg.qr(filtered)[0]
    raise ArithmeticError(f"residuals of {errors.max():.1e} after {MAX_FILTERS} filters")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector of (vec_id, embedding) on the leading principal components, with unit variance.

    Returns vec_id, n (vectors in the fit), deviation (the vector's squared
    distance from the mean, times n squared, exactly), whitened (one value per
    component), explained (each component's share of the variance) and
    identity_error (how far the covariance of the whitened values is from the
    identity).

    Vectors are scaled by ``SCALE`` and rounded down. NULL and empty vectors,
    those with NULL, NaN, infinite or too large entries and those whose length
    is not the table's most common one are left out; rows without a vec_id and
    repeated ones count like any other. Components without variance are left
    out, so equal vectors have none; an empty table gives no rows.
    """
    schema = ("vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double")
    fit = _scaled(vectors)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_components(fit, min(components, len(fit.sums)))
    kept = values > LEAST_VARIANCE * max(values[0], 0.0)
    values, axes = values[kept], axes[:, kept] / np.sqrt(values[kept])
    variance = fit.total(lambda z: np.array([np.square(z).sum()]))[0] / fit.count
    identity = fit.total(lambda z: (z @ axes).T @ (z @ axes)).reshape(len(values), -1) / fit.count if len(values) else 0
    error = float(np.abs(identity - np.eye(len(values))).max(initial=0.0))
    shift, rest, n = fit.shift, np.array(fit.rest), fit.count
    squares = sum(r * r for r in fit.rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            z = _matrix(b.column("x"), len(shift)) - shift
            far = [n * n * int(a) - 2 * n * int(c) + squares for a, c in zip((z * z).sum(axis=1), z @ rest)]
            values = list((z - rest / n) @ axes)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), pa.array(far, pa.decimal128(38, 0)), pa.array(values, pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"])

    rows = fit.rows.mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
    return rows.select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.array(*[F.lit(float(v / variance)) for v in values]).cast("array<double>").alias("explained"),
                       F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on up to 32 components, a row for each vector and component."""
    rows = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return (rows.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened",
                    "value.explained", "identity_error"))
