"""Conversions between Arrow columns and NumPy arrays, and helpers for runs of equal keys."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_VALUES = 1 << 16


def flatten_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array."""
    return pc.list_flatten(column).to_numpy()


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long ``array<double>`` values as a matrix with one row per value."""
    return flatten_values(column).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an array column by splitting ``values`` into consecutive runs of ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize each run of rows in ``values`` to a binary blob, which Spark treats as opaque."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths)]) * row_bytes, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(blobs: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """Deserialize blobs produced by :func:`to_binary` into one flat array."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def to_byte_planes(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize like :func:`to_binary`, with each run transposed into byte planes.

    Storing all first bytes, then all second bytes and so on (byte stream split) makes the signs
    and exponents contiguous, which improves shuffle compression.
    """
    planes = np.empty(values.shape, values.dtype)
    ends = np.cumsum(lengths)
    for run, out in zip(np.split(values, ends), np.split(planes, ends)):
        value_bytes = run.ravel().view(np.uint8).reshape(run.size, run.itemsize)
        out.ravel().view(np.uint8).reshape(run.itemsize, run.size)[:] = value_bytes.T
    return to_binary(planes, lengths)


def from_byte_planes(blobs: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """Deserialize blobs produced by :func:`to_byte_planes` into one flat array."""
    itemsize = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(itemsize, -1)
        for blob in blobs
    ]
    value_bytes = np.empty((sum(run.shape[1] for run in planes), itemsize), np.uint8)
    for byte in range(itemsize if planes else 0):
        np.concatenate([run[byte] for run in planes], out=value_bytes[:, byte])
    return value_bytes.ravel().view(dtype)


def rechunk(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows, preserving order. The last may be smaller."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while len(buffered) >= n_rows:
            yield buffered.slice(0, n_rows)
            buffered = buffered.slice(n_rows)
    if buffered is not None and len(buffered):
        yield buffered


def split_for_cpu_cache(indices: np.ndarray, values_per_index: int) -> list[np.ndarray]:
    """Split ``indices`` into batches whose working set fits in the CPU cache."""
    return np.array_split(
        indices, 1 + len(indices) * values_per_index // _MAX_BATCH_VALUES
    )


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Return a copy in the smallest dtype of the same kind that represents every value exactly."""
    dtypes = {"i": (np.int8, np.int16, np.int32), "f": (np.float32,)}.get(
        values.dtype.kind, ()
    )
    with np.errstate(over="ignore"):
        for dtype in dtypes:
            if np.array_equal(downcast := values.astype(dtype), values):
                return downcast
    return values.copy()


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, avoiding overflow and underflow from squaring."""
    return np.hypot.reduce(matrix, axis=1, initial=0.0)


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal keys: 5, 5, 2, 5 gives 2, 1, 1."""
    is_last = np.ones(len(keys[0]), bool)
    is_last[:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.diff(np.flatnonzero(is_last), prepend=-1)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run: lengths 2, 3, 1 give 0, 2, 5."""
    return np.cumsum(lengths) - lengths


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of each run. Runs must be non-empty."""
    return np.add.reduceat(values, run_starts(lengths))


def find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in the distinct ``lookup_ids``, or -1 if it is missing."""
    return pc.index_in(ids, pa.array(lookup_ids)).fill_null(-1).to_numpy()
