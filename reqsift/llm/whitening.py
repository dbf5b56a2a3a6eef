"""Whitening embeddings: turning them to their principal components and scaling each to variance 1.

One pass over all vectors gives their mean, and a second the products of the centred vectors, so a
mean far from zero costs no digits. Only sums are shuffled. The covariance, whose size depends on
the dimensions alone, is decomposed by mixed-precision refinement (see ``eigen``).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.llm import eigen
from reqsift.llm.arrays import to_list_array
from reqsift.llm.frames import materialise, sum_matrices


@dataclass(frozen=True)
class Moments:
    """How many vectors there are, their sum, their mean, and their covariance with divisor n.

    ``mean_rest`` is what the rounding of ``mean`` has left out.
    """

    count: int
    totals: np.ndarray
    mean: np.ndarray
    mean_rest: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The principal ``components`` of some vectors as columns, by falling ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / (np.trace(self.moments.covariance) or 1)


def filter_valid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty, and holds finite numbers only."""
    # NaN is the greatest of all numbers, and a vain search among nulls gives null.
    return vectors.filter(
        (F.array_max(column) < math.inf) & ~F.array_contains(column, -math.inf)
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    if (vectors.value_lengths().to_numpy() != dimensions).any():
        raise ValueError(f"All vectors must have {dimensions} entries")
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )


def moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """The moments of all usable vectors. Unequal lengths have none, which is an error."""
    rows = filter_valid_vectors(vectors.select(column), column)
    entries = rows.select(
        F.posexplode(F.col(column).cast("array<double>")).alias("place", "entry")
    )
    sums = sorted(entries.groupBy("place").agg(F.count("*"), F.sum("entry")).collect())
    if not sums:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    _, counts, totals = map(np.array, zip(*sums, strict=True))
    count, dimensions = int(counts[0]), len(counts)
    if (shortest := np.count_nonzero(counts == count)) < dimensions:
        raise ValueError(
            f"Vectors have {shortest} to {dimensions} entries; fit each length apart"
        )

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = _to_matrix(batch[0], dimensions) - totals / count
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    means = sum_matrices(rows, products, (1 + dimensions, dimensions)) / count
    if not np.isfinite(means).all():
        raise ValueError("The vectors are too large for their squares to be added up")
    rest = means[0]
    return Moments(
        count, totals, totals / count, rest, means[1:] - np.outer(rest, rest)
    )


def fit(vectors: DataFrame, components: int | None = None) -> WhiteningModel:
    """The first ``components`` of all usable rows of ``embedding``; by default all there are.

    Repeated rows count each time. Components of equal variance are some orthonormal basis of their
    subspace. A variance that is mere rounding error becomes 0. No vectors give no components.
    """
    found = moments(vectors)
    variances, directions = eigen.decompose(found.covariance)
    rounding = len(variances) * np.finfo(float).eps
    noise = (
        rounding * variances.max(initial=0)
        + (rounding * np.linalg.norm(found.mean)) ** 2
    )
    variances = np.where(variances > noise, variances, 0)
    return WhiteningModel(found, variances[:components], directions[:, :components])


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """The usable rows with ``whitened``: the centred ``embedding`` in units of each component.

    A component without variance gives 0. Other columns, null or not, pass unchanged, except that
    one named ``whitened`` is replaced. There is no shuffle, and an empty table stays empty.
    """
    spreads = np.sqrt(np.where(model.variances > 0, model.variances, np.inf))
    steps = model.moments.mean, model.moments.mean_rest, model.components / spreads
    shared = vectors.sparkSession.sparkContext.broadcast(steps)

    @F.arrow_udf("array<double>")
    def whitened(embeddings: pa.Array) -> pa.Array:
        mean, rest, projection = shared.value
        projected = (_to_matrix(embeddings, len(mean)) - mean - rest) @ projection
        return to_list_array(projected.ravel(), np.full(*projected.shape))

    return filter_valid_vectors(vectors).withColumn(
        "whitened", whitened.asNondeterministic()("embedding")
    )


def identity_error(whitened: DataFrame) -> float:
    """The largest entry, in size, of the covariance of all ``whitened`` less the identity."""
    covariance = moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _deviation(found: Moments) -> Column:
    def square(entry: Column, total: Column) -> Column:
        gap = F.try_subtract(
            F.try_multiply(entry.cast("long"), F.lit(found.count)), total
        )
        return F.try_multiply(gap, gap)

    totals = F.lit(found.totals.tolist()).cast("array<double>").try_cast("array<long>")
    return F.aggregate(
        F.zip_with("embedding", totals, square), F.lit(0).cast("long"), F.try_add
    )


def audit_quantised(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten vectors of whole numbers, and list each ``vec_id`` and ``component`` with checks.

    ``n`` counts the usable rows. ``deviation`` is n squared times a vector's squared distance from
    the mean; it is exact while the sums stay below 2^53, and null where it exceeds a long.
    ``explained`` is the component's share of the variance, and ``identity_error`` is measured on
    all ``whitened`` values. Components count from 1.
    """
    model = fit(vectors, components)
    deviation = _deviation(model.moments).alias("deviation")
    rows = materialise(whiten(vectors, model).select("vec_id", deviation, "whitened"))
    each = rows.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(rows)).alias("identity_error"),
    )
