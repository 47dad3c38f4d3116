"""Whiten embeddings with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa 2020).

The centered rows A are factored as QR. Each pass solves against the triangular factors computed so far and aggregates
the Gram matrix of the result, whose Cholesky decomposition gives the next factor. Once the result is orthonormal, the
product of the factors is R, and its SVD gives the components. Diagonalizing the covariance instead would square the
condition number and lose the low-variance components that whitening amplifies most.

Q is never materialized. Only d x d matrices (d = vector dimension) cross the network, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from loadloom.llm.tables import materialize
from loadloom.operators.arrays import list_column_to_matrix
from loadloom.operators.reduction import sum_partitions, tree_sum

# Each shifted pass divides the condition number by about 1e6, so this covers any that float64 can resolve.
MAX_PASSES = 4

# Larger values could overflow a sum of squares.
MAX_ABS_VALUE = 1e100

_EPSILON = float(np.finfo(np.float64).eps)


def is_valid_vector(vector: str | Column) -> Column:
    """Check that a vector is non-empty, with no value that is null, NaN or above ``MAX_ABS_VALUE`` in magnitude."""
    in_range = forall(vector, lambda x: F.abs(x.cast("double")) <= MAX_ABS_VALUE)
    return coalesce((size(vector) > 0) & in_range, lit(False))


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components of ``n_rows`` vectors, by descending population variance. Zero-variance ones are dropped.

    Each row of ``components`` is a unit vector, signed so that its largest-magnitude entry is positive.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame for reuse on new vectors. ``component`` 0 holds the mean."""
        count = len(self.variances) + 1
        columns = {
            "component": np.arange(count, dtype=np.int32),
            "n_rows": np.full(count, self.n_rows),
            "variance": pa.array([None, *self.variances], pa.float64()),
            "vector": pa.array([self.mean, *self.components], pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, df: DataFrame) -> WhiteningModel:
        """Load a model from ``to_table`` rows in any order. Raise ValueError on missing or duplicate components."""
        table = (
            df.select("component", "n_rows", "variance", "vector")
            .toArrow()
            .sort_by("component")
        )
        if table["component"].to_pylist() != list(range(max(len(table), 1))):
            raise ValueError(
                "a whitening table has one row for each component from 0 on"
            )
        vectors = np.stack(table["vector"].to_numpy())
        return cls(
            table["n_rows"][0].as_py(),
            vectors[0],
            vectors[1:],
            table["variance"][1:].to_numpy(),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def projection(
        self, n_components: int | None = None
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that projects rows onto the leading components, each scaled to unit variance."""
        mean = self.mean
        whitening_matrix = (self.components.T / np.sqrt(self.variances))[
            :, :n_components
        ]
        return lambda rows: (rows - mean) @ whitening_matrix

    def whitened(self, vector: str | Column, n_components: int | None = None) -> Column:
        """Apply ``projection`` to a column, returning null for vectors that are invalid or have the wrong dimension."""
        project = self.projection(n_components)
        dim = len(self.mean)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            rows = project(list_column_to_matrix(vectors, dim))
            offsets = (
                np.cumsum([0, *vectors.is_valid().to_numpy(False)], dtype=np.int32)
                * rows.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, rows.ravel(), mask=vectors.is_null()
            )

        vector = col(vector) if isinstance(vector, str) else vector
        return whiten(when(is_valid_vector(vector) & (size(vector) == dim), vector))


class TrainingVectors:
    """Valid ``vectors`` of the most common dimension (the smallest on a tie), materialized for multiple passes.

    Duplicates are kept unless ``distinct`` is set. Other columns are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        vector: str | Column = "embedding",
        distinct: bool = False,
    ):
        valid_vectors = (
            rows.select(vector).toDF("vector").filter(is_valid_vector("vector"))
        )
        valid_vectors = materialize(
            valid_vectors.distinct() if distinct else valid_vectors
        )
        dim_counts = valid_vectors.groupBy(size("vector").alias("width")).count()
        self.width, self.count = dim_counts.orderBy(desc("count"), "width").first() or (
            0,
            0,
        )
        self.vectors = valid_vectors.filter(size("vector") == self.width)

    def sum(self, func: Callable[[np.ndarray], np.ndarray], *shape: int) -> np.ndarray:
        """Apply ``func`` to each batch of rows and sum the results in a single pass."""
        dim = self.width

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (
                    func(list_column_to_matrix(batch["vector"], dim).astype(np.float64))
                    for batch in batches
                ),
                np.zeros(shape),
            )

        return tree_sum(
            sum_partitions(self.vectors, sum_batches), math.prod(shape)
        ).reshape(shape)

    def gram(
        self, transform: Callable[[np.ndarray], np.ndarray], dim: int
    ) -> np.ndarray:
        """Compute the Gram matrix of the ``dim`` columns produced by ``transform`` in a single pass."""
        return self.sum(
            lambda rows: (transformed := transform(rows)).T @ transformed, dim, dim
        )


def _solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve X @ factor = rows. Reversing the system makes it upper triangular, so LAPACK only back-substitutes."""
    return np.linalg.solve(factor.T[::-1, ::-1], rows.T[::-1])[::-1].T.copy()


def _cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Return the upper Cholesky factor.

    A diagonal shift just above the rounding error keeps ``gram`` positive definite even when it is rank-deficient.
    """
    shift = 11 * len(gram) * _EPSILON * np.trace(gram)
    min_eigenvalue = np.linalg.eigvalsh(gram)[0]
    if shifted or min_eigenvalue < shift:
        gram = gram + (shift - min(min_eigenvalue, 0)) * np.eye(len(gram))
    return np.linalg.cholesky(gram).T


def _triangular_factor(rows: TrainingVectors, mean: np.ndarray) -> np.ndarray:
    """Compute the R factor in the QR decomposition of the centered rows."""
    factors = []
    while len(factors) < MAX_PASSES:
        gram = rows.gram(
            lambda batch: reduce(_solve_upper, factors, batch - mean), rows.width
        )
        if not gram.any():
            return gram
        factors.append(_cholesky(gram, shifted=not factors))
        if len(factors) > 1 and np.linalg.norm(gram - np.eye(rows.width)) < 0.5:
            break
    return reduce(np.matmul, reversed(factors))


def fit_whitening(rows: TrainingVectors) -> WhiteningModel:
    """Fit the principal components of ``rows``. Empty, single-row and constant inputs yield no components.

    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    if not rows.count:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    approx_mean = rows.sum(lambda batch: batch.sum(0), rows.width) / rows.count
    # Two-pass mean: the residuals are small, so summing them recovers the precision lost to a large offset.
    mean = (
        approx_mean
        + rows.sum(lambda batch: (batch - approx_mean).sum(0), rows.width) / rows.count
    )
    _, stddevs, components = np.linalg.svd(
        _triangular_factor(rows, mean) / np.sqrt(rows.count)
    )
    components *= np.sign(
        np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1)
    )
    has_variance = stddevs > rows.width * _EPSILON * (stddevs[0] + np.linalg.norm(mean))
    return WhiteningModel(
        rows.count, mean, components[has_variance], stddevs[has_variance] ** 2
    )


def identity_error(
    rows: TrainingVectors, model: WhiteningModel, n_components: int | None = None
) -> float:
    """Return max(abs(covariance - identity)) of the whitened rows, or 0 without components. Takes one extra pass."""
    project = model.projection(n_components)
    dim = len(model.variances[:n_components])
    if not dim:
        return 0.0
    moments = (
        rows.gram(
            lambda batch: np.column_stack([project(batch), np.ones(len(batch))]),
            dim + 1,
        )
        / rows.count
    )
    return float(
        np.abs(
            moments[:-1, :-1]
            - np.outer(moments[-1, :-1], moments[-1, :-1])
            - np.eye(dim)
        ).max()
    )


def quantize_and_whiten(
    embeddings: DataFrame, scale: int = 256, n_components: int = 4
) -> DataFrame:
    """Quantize ``embeddings`` (``vec_id``, ``embedding``) and whiten them, fitting on the deduplicated vectors.

    Each value c becomes x = floor(scale * c), and the model is fitted on the ``n`` distinct vectors. Returns one row
    per valid input row (including duplicates and null ids) and leading ``component`` (1-based) with nonzero variance,
    with ``whitened``, ``explained``, ``identity_error`` and ``deviation``. ``deviation`` is the row's squared distance
    from the mean times n squared; it is exact, or null on 64-bit overflow. The result is empty if there are no valid
    rows. Other columns are ignored.
    """
    quantized = F.transform("embedding", lambda x: floor(scale * x.cast("double")))
    points = embeddings.filter(is_valid_vector("embedding")).select(
        "vec_id", quantized.alias("point")
    )
    rows = TrainingVectors(points, "point", distinct=True)
    model = fit_whitening(rows)
    sums_by_dim = (
        rows.vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sums = array(*(lit(total) for _, total in sorted(sums_by_dim))).cast(
        "array<bigint>"
    )
    n = lit(rows.count).cast("long")
    residuals = zip_with(
        "point", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        residuals, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    variance_ratios = lit(model.explained[:n_components].tolist()).cast("array<double>")
    return (
        points.filter(size("point") == rows.width)
        .select(
            "vec_id",
            deviation.alias("deviation"),
            model.whitened("point", n_components).alias("coordinates"),
        )
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("coordinates").alias("place", "whitened"),
        )
        .filter("place IS NOT NULL")
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, "place").alias("explained"),
            lit(identity_error(rows, model, n_components)).alias("identity_error"),
        )
    )
