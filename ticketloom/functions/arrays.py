"""Conversions between Arrow batches and NumPy arrays, for use inside tasks."""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowRows = pa.Table | pa.RecordBatch


def column_to_numpy(rows: ArrowRows, column: str) -> np.ndarray:
    """Convert a column to a NumPy array; numeric nulls become NaN."""
    return rows.column(column).to_numpy(zero_copy_only=False)


def columns_to_matrix(rows: ArrowRows, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a float64 matrix."""
    return np.column_stack([column_to_numpy(rows, name) for name in columns]).astype(
        float, copy=False
    )


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def as_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of numbers or equal-length arrays to a matrix with one row per entry."""
    return (
        stack_vectors(column)
        if pa.types.is_list(column.type)
        else column.to_numpy()[:, None]
    )


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based index within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_block_slices(n_rows: int, size: int) -> Iterator[slice]:
    """Yield slices covering ``n_rows`` rows, to keep intermediate matrices within the CPU cache."""
    return (slice(start, start + size) for start in range(0, n_rows, size))


def coalesce_batches(
    batches: Iterable[ArrowRows], rows: int, least_each: int = 1
) -> Iterator[list]:
    """Buffer consecutive ``batches``, flushing at ``rows`` total rows and at the end of input."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += max(len(batch), least_each)
        if buffered_rows >= rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer


def split_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with equal ``keys``. Keys must be non-null."""
    if batch.num_rows == 0:
        return
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]):
        yield batch.slice(start, end - start)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition that is already sorted by ``keys``."""
    runs = (run for batch in batches for run in split_by_keys(batch, keys))
    for _, group_batches in groupby(runs, key=lambda run: get_group_key(run, keys)):
        yield pa.Table.from_batches(list(group_batches))


def get_group_key(group: ArrowRows, keys: Sequence[str]) -> dict[str, object]:
    """Return the key values shared by all rows of a group."""
    return {key: group.column(key)[0].as_py() for key in keys}


def serialize_arrays(arrays: Mapping[str, np.ndarray | float | Sequence]) -> bytes:
    """Serialize named arrays to NumPy's portable ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_bytes(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize arrays written by ``serialize_arrays``. Loading never runs pickled code."""
    with np.load(io.BytesIO(payload), allow_pickle=False) as archive:
        return dict(archive)


def batch_to_bytes(rows: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC bytes so Spark can transfer it without converting values."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def batch_from_bytes(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by ``batch_to_bytes``."""
    return pa.ipc.open_stream(value.as_py()).read_next_batch()
