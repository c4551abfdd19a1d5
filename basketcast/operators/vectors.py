"""Encode each history as a ``pyspark.ml`` sparse vector, which stays compact regardless of catalogue size."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from basketcast.columns import PAD_NO
from basketcast.functions.lists import flattened_indices, build_list_array
from basketcast.operators.samples import SLOTS, truncated_history_codes
from basketcast.operators.vocabulary import Vocabulary


def with_history_vector(
    histories: DataFrame,
    vocabulary: Vocabulary,
    slots: int = SLOTS,
    output: str = "features",
) -> DataFrame:
    """Add a sparse feature vector of size ``H * V + H``, for H steps and V products, without a shuffle.

    Index ``step_no * V + product_no`` holds the product's share of that step's slots, as in
    ``history_product_weights``. Index ``H * V + step_no`` holds the step's scaled total quantity. Zeros are not stored.
    """
    n_products = vocabulary.size

    @arrow_udf(VectorUDT())
    def vectorize(histories: pa.Array, totals: pa.Array) -> pa.Array:
        baskets = histories.flatten()
        n_steps = totals.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        (row_indices, step_nos), product_nos = (
            flattened_indices(histories),
            baskets.flatten().to_numpy(),
        )
        line_keys = (row_indices << 32 | step_nos * n_products)[
            flattened_indices(baskets)[0]
        ] + product_nos
        product_keys, counts = np.unique(
            line_keys[product_nos != PAD_NO], return_counts=True
        )
        totals_null_mask = np.asarray(totals.is_null())
        null_mask = totals_null_mask | np.asarray(histories.is_null())
        null_mask[row_indices[np.asarray(baskets.is_null())]] = True

        (row_indices, step_nos), step_totals = (
            flattened_indices(totals),
            totals.flatten().fill_null(0).to_numpy(),
        )
        keys = np.append(
            product_keys,
            (row_indices << 32 | n_steps[row_indices] * n_products + step_nos)[
                step_totals != 0
            ],
        )
        sizes = pa.array(n_steps * (n_products + 1), pa.int32(), totals_null_mask)
        return _build_sparse_vectors(
            sizes,
            keys,
            np.append(counts / slots, step_totals[step_totals != 0]),
            null_mask,
        )

    encoded = vocabulary.encode(
        histories, _baskets=truncated_history_codes(histories, slots)
    )
    return encoded.withColumn(output, vectorize("_baskets", "hist_total_qty")).drop(
        "_baskets"
    )


def sparse_vector_columns(vector_col: str) -> list[Column]:
    """Unpack a sparse vector into ``n_features``, ``feature_nos`` and ``feature_values`` for tools without ``VectorUDT``."""
    vector_struct = unwrap_udt(vector_col)
    return [
        vector_struct["size"].cast("bigint").alias("n_features"),
        vector_struct["indices"].cast("array<bigint>").alias("feature_nos"),
        vector_struct["values"].alias("feature_values"),
    ]


def _build_sparse_vectors(
    sizes: pa.Array, keys: np.ndarray, values: np.ndarray, null_mask: np.ndarray
) -> pa.Array:
    """Build a batch of sparse vectors. Keys pack the row index into the upper 32 bits and the feature index into the lower."""
    sort_order = np.argsort(keys, stable=True)
    row_indices = keys[sort_order] >> 32
    feature_indices = keys[sort_order].astype(np.int32)
    list_arrays = (
        build_list_array(pa.array(entries), row_indices, null_mask)
        for entries in (feature_indices, values[sort_order])
    )
    return pa.StructArray.from_arrays(
        [np.zeros(len(sizes), np.int8), sizes, *list_arrays], VectorUDT.sqlType().names
    )
