"""Helpers for flattening Arrow list arrays and rebuilding them from flat values."""

import numpy as np
import pyarrow as pa


def flattened_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position in that list, both zero-based."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    parent_indices = np.repeat(np.arange(len(lists)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (lengths.cumsum() - lengths)[parent_indices],
    )


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, is_null: np.ndarray
) -> pa.Array:
    """Group ``values`` into one list per element of the ``is_null`` mask. ``parent_indices`` must be ascending."""
    offsets = pa.array(
        np.searchsorted(parent_indices, np.arange(len(is_null) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(is_null))
