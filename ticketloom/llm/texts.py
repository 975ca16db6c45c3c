"""Many texts as one array of bytes, for vectorized work inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

SLICE_BYTES = 4 << 20
MIN_ROW_BYTES = 64
SPACE = ord(" ")

# Translation tables: one lowers A-Z, the other also blanks all of ASCII that is not a letter.
LOWER_CASE = bytes(range(256)).lower()
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in LOWER_CASE)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Texts:
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The bytes of a string or binary column. A null becomes an empty text."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def translated(self, table: bytes) -> "Texts":
        """The texts with every byte replaced through a table of 256."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Stretches of ``data``, which may overlap, as a column."""
        data = self.data.tobytes()
        stretches = zip(starts.tolist(), ends.tolist())
        return pa.array([data[start:end] for start, end in stretches], pa.binary())

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each position of ``data`` lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def windows(
        self, width: int, stride: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows that cover all texts, a few thousand at a time: their texts, and their bytes.

        Every text has at least one. It begins a byte early, and what lies outside the text is
        blank.
        """
        counts = self.lengths // stride + 1
        owners = np.repeat(np.arange(len(self)), counts)
        within = concat_ranges(np.zeros_like(counts), counts) * stride
        padded = np.pad(self.data, (1, width), constant_values=SPACE)
        views = sliding_window_view(padded, width)
        step = max((1 << 19) // width, 1)
        for first in range(0, len(owners), step):
            texts = owners[first : first + step]
            at = within[first : first + step]
            starts = self.offsets[texts] + at
            rows = views[starts]
            rows[np.arange(width) > (self.offsets[texts + 1] - starts)[:, None]] = SPACE
            rows[at == 0, 0] = SPACE
            yield texts, rows


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier item has a slice to itself."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows by the size of their ``text``, which bounds the arrays that a task derives."""
    gathered, gathered_bytes = [], 0
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), MIN_ROW_BYTES
        )
        for rows in slice_by_weight(sizes, limit // 8):
            size = int(sizes[rows].sum())
            if gathered and gathered_bytes + size > limit:
                yield pa.concat_batches(gathered)
                gathered, gathered_bytes = [], 0
            gathered.append(batch[rows])
            gathered_bytes += size
    if gathered:
        yield pa.concat_batches(gathered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running totals of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_new = np.ones(len(values), dtype=bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view that reads the eight bytes from each position on as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
