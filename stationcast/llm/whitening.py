"""Embedding whitening with shifted CholeskyQR (Fukaya et al., 2020).

Forming the covariance of the centred rows A squares their condition number, which loses the low-variance
directions that whitening amplifies most. Instead, A is factored as QR. The first pass sums the Gram matrix over all
partitions and takes its Cholesky factor as an initial R; a small diagonal shift prevents numerical breakdown. Each
later pass solves the rows against the previous factors, which improves their orthogonality, and factors their
Gram matrix again. The product of the factors has A's singular values and right singular vectors.

Two or three passes are typical. Q is never materialized and no rows are shuffled: each task emits one square matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.numeric import quoted
from stationcast.llm.arrays import lengths_to_offsets
from stationcast.llm.model_files import load_arrays, save_arrays
from stationcast.models.matrices import Matrices, Moments
from stationcast.runtime.shipping import ship_package

# Factors are serialized in the task closure, and each takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096

# Each shifted pass resolves at least four orders of magnitude, so this many passes exhaust double precision.
_MAX_PASSES = 8

# A Gram matrix is factored to full precision when its min/max eigenvalue ratio exceeds this threshold.
_CONDITIONING_THRESHOLD = 0.25

_EPSILON = np.finfo(np.float64).eps
_BLOCK_ENTRIES = 2**17

_MODEL_KIND = "whitening"


def _iter_blocks(
    vectors: pa.Array, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a validity mask and a matrix of the valid vectors for each block of rows."""
    block_rows = max(_BLOCK_ENTRIES // dimensions, dimensions)
    for start in range(0, len(vectors), block_rows):
        block = vectors.slice(start, block_rows)
        is_valid = pc.list_value_length(block).fill_null(0).to_numpy() == dimensions
        matrix = (
            block.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dimensions)
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[is_valid] = is_finite
        yield is_valid, matrix[is_finite]


def _as_matrices(df: DataFrame, column: str, dimensions: int) -> Matrices:
    def decode(vectors: pa.Array) -> Iterator[np.ndarray]:
        return (
            matrix for _, matrix in _iter_blocks(vectors, dimensions) if len(matrix)
        )

    ship_package(df.sparkSession)
    vectors_df = df.select(F.col(quoted(column)).cast("array<double>"))
    return Matrices(vectors_df, decode, vectors_df.rdd.getNumPartitions())


def _infer_dimensions(df: DataFrame, column: str) -> int:
    """Return the most common length of the non-empty vectors (the largest on ties), or 1 if there are none."""
    length_counts = (
        df.groupBy(F.size(quoted(column)).alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 1


def _forward_substitute(factor: np.ndarray, columns: np.ndarray) -> None:
    """Solve ``factor.T @ x = columns`` in place by recursive block forward substitution (upper-triangular factor)."""
    if len(factor) == 1:
        columns /= factor[0, 0]
        return
    half = len(factor) // 2
    _forward_substitute(factor[:half, :half], columns[:half])
    columns[half:] -= factor[:half, half:].T @ columns[:half]
    _forward_substitute(factor[half:, half:], columns[half:])


def _gram_matrix(
    matrix: np.ndarray, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    columns = np.ascontiguousarray((matrix - mean).T)
    for factor in factors:
        _forward_substitute(factor, columns)
    return columns @ columns.T


def _triangular_factor(
    matrices: Matrices, mean: np.ndarray, count: int
) -> tuple[np.ndarray, float]:
    """Return the R factor of the centred rows and the tolerance up to which its singular values are rounding error."""
    dimensions, factors = len(mean), []
    identity = r_factor = np.eye(dimensions)
    tolerance = 0.0
    for _ in range(_MAX_PASSES):
        gram = matrices.sum(
            partial(_gram_matrix, mean=mean, factors=tuple(factors)), identity.nbytes
        )
        if not np.isfinite(gram).all():
            raise ValueError(
                "The vectors are too large to be squared in double precision"
            )
        if not gram.any():
            return gram, tolerance
        eigenvalues = np.linalg.eigvalsh(gram)
        tolerance = tolerance or dimensions * _EPSILON * np.sqrt(
            eigenvalues[-1] + count * mean @ mean
        )
        is_orthogonal = (
            bool(factors) and eigenvalues[0] > _CONDITIONING_THRESHOLD * eigenvalues[-1]
        )
        shift = (
            0.0
            if is_orthogonal
            else 11 * dimensions * (dimensions + 1) * _EPSILON * eigenvalues[-1]
        )
        factors.append(np.linalg.cholesky(gram + shift * identity, upper=True))
        r_factor = factors[-1] @ r_factor
        # Zero-variance directions never become orthogonal; each pass only shrinks them in R.
        n_unresolved = np.count_nonzero(
            eigenvalues <= _CONDITIONING_THRESHOLD * eigenvalues[-1]
        )
        if len(factors) > 1 and n_unresolved <= np.count_nonzero(
            np.linalg.svdvals(r_factor) <= tolerance
        ):
            break
    return r_factor, tolerance


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors, with components in descending order of variance.

    Attributes:
        components: Unit eigenvectors of the covariance as rows, each with its largest-magnitude entry positive.
        variances: The corresponding eigenvalues, as population variances (divisor ``count``).
        total_variance: The trace of the covariance, including any dropped components.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", max_components: int | None = None
    ) -> "Whitening":
        """Fit on all valid vectors: those with the most common length and only finite entries.

        Duplicate rows are counted each time. Zero-variance directions are dropped, so empty input, a single row
        or identical rows yield no components. Tied variances get an arbitrary orthogonal basis of their eigenspace.
        ``df`` is scanned once per pass, so materialize it first if it is expensive to compute.
        """
        dimensions = _infer_dimensions(df, column)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"Vectors of {dimensions} entries are too long to whiten; the limit is {MAX_DIMENSIONS}"
            )
        matrices = _as_matrices(df, column, dimensions)
        sums = matrices.sum(
            lambda matrix: np.append(
                matrix.sum(axis=0, dtype=np.longdouble), len(matrix)
            )
        )
        if sums is None:
            return cls(
                0, np.zeros(dimensions), np.zeros((0, dimensions)), np.zeros(0), 0.0
            )
        count = int(sums[-1])
        mean = (sums[:-1] / sums[-1]).astype(np.float64)
        factor, tolerance = _triangular_factor(matrices, mean, count)
        _, singular_values, right_vectors = np.linalg.svd(factor)
        components = right_vectors[singular_values > tolerance][:max_components]
        signs = np.sign(
            components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
        )
        variances = singular_values**2 / count
        return cls(
            count,
            mean,
            signs[:, None] * components,
            variances[: len(components)],
            float(variances.sum()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file. Vectors are only comparable if they were whitened by the same model."""
        save_arrays(spark, path, _MODEL_KIND, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        arrays = load_arrays(spark, path, _MODEL_KIND)
        return cls(
            **{
                name: values if values.ndim else values.item()
                for name, values in arrays.items()
            }
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add an ``output`` column with the centred vector projected onto each component, scaled to unit variance.

        The result is null for invalid vectors. An existing ``output`` column is replaced; other columns are preserved.
        """
        ship_package(df.sparkSession)
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)

        def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for is_valid, matrix in (
                block
                for vectors in columns
                for block in _iter_blocks(vectors, len(mean))
            ):
                offsets = lengths_to_offsets(is_valid * projection.shape[1]).astype(
                    np.int32
                )
                whitened = (matrix - mean) @ projection
                yield pa.ListArray.from_arrays(
                    offsets, whitened.ravel(), mask=pa.array(~is_valid)
                )

        vectors = F.col(quoted(column)).cast("array<double>")
        return df.withColumn(output, F.arrow_udf(project, "array<double>")(vectors))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance of ``df`` and the identity matrix.

        This is rounding error on the training data and indicates drift on other data. Returns 0 if there are no
        valid vectors or no components.
        """
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)
        identity = np.eye(len(self.variances))
        matrices = _as_matrices(df, column, len(mean))
        moments = matrices.sum(
            lambda matrix: Moments.of((matrix - mean) @ projection), 1 + identity.nbytes
        )
        return (
            float(np.abs(moments.scatter / moments.count - identity).max(initial=0))
            if moments
            else 0.0
        )


def whiten(
    df: DataFrame, column: str = "embedding", max_components: int | None = None
) -> DataFrame:
    """Fit a :class:`Whitening` model on ``df`` and add the ``whitened`` column."""
    return Whitening.fit(df, column, max_components).transform(df, column)
