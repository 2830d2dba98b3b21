"""Helpers for passing wide numeric rows to NumPy inside a task.

Values are packed into one array column because Spark fills a single Arrow buffer much faster than one per column.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from creditloom.functions.names import Sql


def pack_array(values: Iterable[Sql], element_type: str = "double") -> Sql:
    """Pack a row's values into a single array of ``element_type``."""
    return f"cast(array({', '.join(f'{element_type}({value})' for value in values)}) AS array<{element_type}>)"


def unpack_to_matrix(arrays: pa.Array, num_columns: int) -> np.ndarray:
    """Convert a batch of :func:`pack_array` doubles to a matrix with one row per array and NaN for nulls."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), num_columns)
    )


def iter_non_null_by_column(
    arrays: pa.Array, num_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of the non-null entries in each column of a :func:`pack_array` batch."""
    flat = arrays.flatten()
    shape = (len(arrays), num_columns)
    valid_mask = flat.is_valid().to_numpy(zero_copy_only=False).reshape(shape)
    for column_mask, values in zip(
        valid_mask.T, flat.fill_null(0).to_numpy().reshape(shape).T
    ):
        row_indices = np.flatnonzero(column_mask)
        yield row_indices, values[row_indices]
