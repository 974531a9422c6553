"""Helpers for converting between Arrow columns and flat NumPy arrays inside a task.

A string or list column is represented by its concatenated values and ``offsets``: the start of
each row, followed by the end of the last row.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working memory is a few dozen times this size or the longest text, whichever is larger.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, but using a hash table."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def iter_slices(column: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into consecutive row slices of about ``target_bytes``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(run_start_mask(byte_offsets // target_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(column)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones, bounded by the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but keep consecutive rows with the same integer ``key`` together."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        run_starts = np.flatnonzero(run_start_mask(combined[key].to_numpy()))
        byte_offsets = lengths_to_offsets(
            pc.binary_length(combined[column]).to_numpy()
        )[run_starts]
        boundaries = run_starts[run_start_mask(byte_offsets // target_bytes)].tolist()
        yield from (combined[start:end] for start, end in pairwise(boundaries))
        pending = [combined[boundaries[-1] :]]
    yield from pending


def flatten(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as ``dtype``, with offsets. Nulls become empty rows."""
    _, offsets, data = (
        filled := column.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets; the inverse of ``flatten``."""
    parts = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    buffers = [None, *(pa.py_buffer(part.view(np.uint8)) for part in parts)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges of ``data`` into a binary column."""
    # Copy to bytes, because Arrow leaks any memoryview it converts, along with the underlying data.
    data_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([data_bytes[start:end] for start, end in bounds], pa.binary())


def pack_runs(
    key_name: str, keys: np.ndarray, values: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per run of equal ``keys``, with its slice of each array packed as binary."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(run_starts, len(keys))
    packed = {column: binary_column(array, offsets) for column, array in values.items()}
    return pa.record_batch({key_name: keys[run_starts], **packed})


def list_column(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Build a list column of ``n_rows`` rows from values that are sorted by ``row_indices``."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list column's flattened values and offsets. Nulls become empty rows."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)
