"""Tree aggregation of per-partition arrays across the cluster, shared by all model fitting."""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate upper bound on the number of partial sums that any task, or the driver, receives.
FAN_IN = 32

Batches = Iterator[pa.RecordBatch]
Terms = list[np.ndarray]


class TreeAggregator:
    """Runs repeated tree aggregations over the same materialized DataFrame."""

    def __init__(self, df: DataFrame):
        self._rows = df
        self._n_partitions = df.rdd.getNumPartitions()

    def total(
        self, terms_fn: Callable[[Batches], Iterable[Terms]], large: bool = False
    ) -> Terms | None:
        """Apply ``terms_fn`` to each partition and sum the results array by array; return None if there are none.

        If ``large`` is set, the terms are fully reduced on the executors so that the driver receives a single copy.
        """
        sums_df = self._rows.mapInArrow(
            lambda batches: _sum_and_pack(terms_fn(batches)), "terms binary"
        )
        n_partitions = self._n_partitions
        while n_partitions > (1 if large else FAN_IN):
            n_partitions = math.ceil(n_partitions / FAN_IN)
            sums_df = sums_df.repartition(n_partitions).mapInArrow(
                lambda batches: _sum_and_pack(_unpack_terms(batches)), "terms binary"
            )
        return _sum_terms(_unpack_terms(sums_df.toArrow().to_batches()))


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays to bytes in ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize arrays serialized by ``pack``."""
    return list(np.load(io.BytesIO(packed)).values())


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    lengths = list_array.value_lengths().to_numpy()
    if lengths.min() != lengths.max():
        raise ValueError("histories of unequal length")
    return list_array.flatten().to_numpy().reshape(len(list_array), lengths[0])


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``lists_to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_terms(all_terms: Iterable[Terms]) -> Terms | None:
    total = None
    for terms in all_terms:
        # Accumulate in float64 so that partition arrival order does not affect the float32 weights.
        total = (
            terms
            if total is None
            else [
                np.add(*pair, dtype=np.float64)
                for pair in zip(total, terms, strict=True)
            ]
        )
    return total


def _sum_and_pack(all_terms: Iterable[Terms]) -> Batches:
    total = _sum_terms(all_terms)
    if total is not None:
        yield pa.record_batch({"terms": [pack(total)]})


def _unpack_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Terms]:
    return (unpack(packed.as_py()) for batch in batches for packed in batch["terms"])
