"""Conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = pa.Table | pa.RecordBatch


def values(batch: Batch, column: str) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def column_to_matrix(batch: Batch, column: str, width: int) -> np.ndarray:
    """The non-null vectors of an ``array<double>`` column, one per matrix row."""
    return (
        pc.list_flatten(batch[column]).to_numpy(zero_copy_only=False).reshape(-1, width)
    )


def to_list_column(flat_values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an array column by splitting ``flat_values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), flat_values
    )


def to_vector_column(matrix: np.ndarray) -> pa.Array:
    """An ``array<double>`` column with one entry per matrix row."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_packed_column(matrix: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack a matrix into a binary column, split at row offsets ``starts``, to avoid per-element overhead in Spark."""
    offsets = pa.array(
        np.append(starts, len(matrix)) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())],
    )


def unpack_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    """Decode the non-null entries of a binary column into a float64 matrix of the given width."""
    arrays = [np.empty(0)]
    for chunk in table[column].chunks:
        if chunk.null_count < len(chunk):
            offsets = np.frombuffer(
                chunk.buffers()[1], np.int32, len(chunk) + 1, 4 * chunk.offset
            )
            arrays.append(np.frombuffer(chunk.buffers()[2][offsets[0] : offsets[-1]]))
    return np.concatenate(arrays).reshape(-1, width)


def filter_not_null(table: pa.Table, column: str) -> pa.Table:
    """Return the rows where ``column`` is not null."""
    return table.filter(table[column].is_valid())


def filter_null(table: pa.Table, column: str) -> pa.Table:
    """Return the rows where ``column`` is null."""
    return table.filter(table[column].is_null())


def lookup_indices(
    query_ids: pa.ChunkedArray, known_ids: pa.ChunkedArray | np.ndarray
) -> np.ndarray:
    """Return the index of each query id in ``known_ids``, or -1 if it is not found."""
    return (
        pc.index_in(query_ids, pa.array(np.asarray(known_ids), query_ids.type))
        .fill_null(-1)
        .to_numpy()
    )
