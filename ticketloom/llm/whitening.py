"""PCA whitening: center embeddings, project onto principal components and scale to unit variance.

Spark sums the vectors and then their centered outer products. Only these aggregates, whose size
depends on the dimension alone, are collected to the driver, where spectrum slicing finds the
leading components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import iter_block_slices
from ticketloom.llm.spectrum import Spectrum
from ticketloom.llm.texts import list_array

# The covariance matrix takes 128 MiB at this dimension.
MAX_DIMENSIONS = 4096

_ENTRIES_PER_BATCH = 1 << 21
_REDUCERS, _SLICE_CELLS = 16, 1 << 14
_SLICES_SCHEMA = "first long, sums binary"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the ``mean`` and one ``components`` row per entry in ``variances``.

    Variances are population variances (divided by ``n_vectors``), in descending order.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) for vectors whose entries are all finite."""
    typed_df = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    return typed_df.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def fit_whitening(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit the top ``n_components`` principal components (all by default) on the full input.

    Rows are skipped if their ``embedding`` is null or has a null or non-finite entry. Rows are not
    deduplicated, and the input is scanned three times. Short or empty vectors are zero-padded;
    vectors longer than ``MAX_DIMENSIONS`` raise a ``ValueError``. Zero-variance components can't be
    scaled and are dropped, so empty input or a single vector yields no components. Components with
    equal variance form an orthonormal basis of their eigenspace. Extra columns are ignored.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = finite_vectors(vectors)
    n_vectors, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    if width > MAX_DIMENSIONS:
        raise ValueError(f"a vector has {width} entries, more than {MAX_DIMENSIONS}")
    mean, covariance = _moments(vectors, n_vectors, width, lambda block: block)
    spectrum = Spectrum(covariance)
    eigenpairs = spectrum.leading(min(n_components or width, spectrum.rank))
    # Rounding error in the mean gives even identical vectors a tiny spurious variance.
    tolerance = float(np.square(1e-14 * mean).sum())
    eigenpairs = [pair for pair in eigenpairs if pair.value > tolerance]
    components = np.array([pair.vector for pair in eigenpairs]).reshape(
        len(eigenpairs), width
    )
    variances = np.array([pair.value for pair in eigenpairs])
    return Whitening(n_vectors, mean, components, variances, float(covariance.trace()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and its ``whitened`` coordinates, without a shuffle.

    Invalid rows are skipped as in ``fit_whitening``. Null and duplicate ids are passed through, and
    empty input returns no rows. Entries beyond the fitted dimension are ignored.
    """

    @F.arrow_udf("array<double>")
    def whiten_udf(column: pa.Array) -> pa.Array:
        blocks = [
            model.apply(block).ravel() for block in _blocks(column, len(model.mean))
        ]
        offsets = np.arange(len(column) + 1) * len(model.variances)
        return list_array(offsets, np.concatenate([np.empty(0), *blocks]))

    return finite_vectors(vectors).withColumn("whitened", whiten_udf("embedding"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on new data.
    """
    vectors = finite_vectors(vectors)
    _, covariance = _moments(vectors, vectors.count(), len(model.mean), model.apply)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _moments(
    vectors: DataFrame,
    n_vectors: int,
    width: int,
    transform: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance after ``transform``. Centering first avoids cancellation."""
    mean = _sum_over_blocks(
        vectors, width, lambda block: transform(block).sum(axis=0)
    ) / max(n_vectors, 1)

    def sum_outer_products(block: np.ndarray) -> np.ndarray:
        centered = transform(block) - mean
        return np.triu(centered.T @ centered)

    upper_triangle = _sum_over_blocks(vectors, width, sum_outer_products) / max(
        n_vectors, 1
    )
    return mean, upper_triangle + np.triu(upper_triangle, 1).T


def _sum_over_blocks(
    vectors: DataFrame, width: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the arrays returned by ``block_fn`` over all blocks of vectors.

    Partial sums are shuffled as serialized slices. Work is spread across reducers by slice for
    large arrays and by input partition for small ones.
    """
    total = block_fn(np.empty((0, width)))
    n_salts = max(_REDUCERS * _SLICE_CELLS // max(total.size, _SLICE_CELLS), 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in _blocks(batch["embedding"], width)
        )
        partial_sum = sum(map(block_fn, blocks), block_fn(np.empty((0, width)))).ravel()
        return _serialize_slices(
            {
                chunk.start: partial_sum[chunk]
                for chunk in iter_block_slices(len(partial_sum), _SLICE_CELLS)
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_slices(_sum_slices(batches))

    partial_sums_df = vectors.select("embedding").mapInArrow(
        sum_partition, _SLICES_SCHEMA
    )
    salted_df = partial_sums_df.withColumn("lane", F.spark_partition_id() % n_salts)
    reduced_df = salted_df.repartition(_REDUCERS, "first", "lane").mapInArrow(
        merge_partial_sums, _SLICES_SCHEMA
    )
    for offset, sums in _sum_slices(reduced_df.toArrow().to_batches()).items():
        total.flat[offset : offset + len(sums)] = sums
    if not np.isfinite(total).all():
        raise OverflowError(
            "the vectors are too long to be multiplied in double precision"
        )
    return total


def _serialize_slices(slices: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for offset, sums in slices.items():
        yield pa.record_batch({"first": [offset], "sums": [sums.tobytes()]})


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    slices = defaultdict(float)
    for row in (row for batch in batches for row in batch.to_pylist()):
        slices[row["first"]] += np.frombuffer(row["sums"])
    return slices


def _blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, truncated or zero-padded to ``width``."""
    for row_slice in iter_block_slices(
        len(column), _ENTRIES_PER_BATCH // max(width, 1)
    ):
        chunk = column[row_slice]
        lengths = pc.list_value_length(chunk).to_numpy()
        block = np.zeros((len(chunk), width))
        if width > 0:
            truncated = (
                pc.list_slice(chunk, 0, width) if lengths.max() > width else chunk
            )
            block[np.arange(width) < lengths[:, None]] = pc.list_flatten(
                truncated
            ).to_numpy()
        yield block
