"""Vectorised conversion between nested Spark arrays (as Arrow lists) and NumPy."""

import numpy as np
import pyarrow as pa


def to_tensor(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equally shaped, non-null nested lists to an array, rows on axis 0."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type):
        inner = values.flatten()
        shape.append(len(inner) // max(len(values), 1))
        values = inner
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
