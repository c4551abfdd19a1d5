"""Order history features for the linear models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    asinh,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    log1p,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from basketcast.functions.baskets import array_mean, truncate_basket
from basketcast.functions.lists import flattened_indices, build_list_array
from basketcast.models.partial_sums import matrix_to_lists
from basketcast.operators.samples import SLOTS, truncated_history_codes
from basketcast.operators.vocabulary import Vocabulary

# 'basic' uses the same inputs as the networks (products and total quantities); 'full' uses all five inputs.
INPUT_SETS = ("basic", "full")


def with_features(
    histories: DataFrame,
    vocabulary: Vocabulary,
    input_sets: Sequence[str],
    slots: int = SLOTS,
) -> DataFrame:
    """Add ``seen``, a history's distinct products, and two feature columns for each input set.

    ``<input_set>_habits`` holds a feature vector for each product in ``seen``, and
    ``<input_set>_sizes`` holds one for the history as a whole.
    """
    habits = arrow_udf(count_habits, "array<array<double>>")("purchases")
    features_df = with_purchases(histories, vocabulary, slots).withColumn(
        "basic_habits", habits
    )
    if "full" in input_sets:
        truncated_quantities = transform(
            "hist_quantities", lambda basket: truncate_basket(basket, slots)
        )
        features_df = features_df.withColumn(
            "line_quantities", reverse(flatten(truncated_quantities))
        ).withColumns(
            {"full_habits": _full_habit_features(), "full_sizes": _full_size_features()}
        )
    feature_cols = [
        f"{input_set}_{kind}"
        for input_set in input_sets
        for kind in ("habits", "sizes")
    ]
    return features_df.select(*histories.columns, "seen", *feature_cols)


def with_purchases(
    histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
) -> DataFrame:
    """Add ``seen``, ``basic_sizes``, the ``purchases`` struct for ``count_habits``, and its fields as columns."""
    flattened_df = vocabulary.encode(
        histories, baskets=truncated_history_codes(histories, slots)
    ).withColumns(
        {
            "lines": reverse(flatten("baskets")).cast("array<int>"),
            "openers": reverse(transform("baskets", lambda basket: get(basket, 0))),
        }
    )
    counted_df = flattened_df.withColumns(
        {"seen": array_distinct("lines"), "n_openers": size(array_distinct("openers"))}
    )
    return counted_df.withColumns(
        {"purchases": struct("lines", "openers", "n_openers"), "basic_sizes": _sizes()}
    )


def count_habits(purchases: pa.Array) -> pa.Array:
    """Compute each ``seen`` product's frequency and recency, overall and as an order's first product.

    Lines must be ordered newest first. One sort counts a whole batch; array expressions would rescan a history per product.
    """
    lines, first_products, n_distinct_first = purchases.flatten()
    line_rows, line_nos = flattened_indices(lines)
    keys = line_rows << 32 | lines.flatten().to_numpy()
    unique_keys, latest_idx, line_counts = np.unique(
        keys, return_index=True, return_counts=True
    )

    # An empty basket has no first product, and a history with a null basket has no lines.
    (order_rows, order_nos), products = (
        flattened_indices(first_products),
        first_products.flatten().fill_null(-1).to_numpy(),
    )
    is_valid = (products >= 0) & np.asarray(lines.is_valid())[order_rows]
    first_product_idx = np.searchsorted(
        unique_keys, order_rows[is_valid] << 32 | products[is_valid]
    )
    first_counts, is_first_in_latest = (
        np.bincount(first_product_idx, weights, len(unique_keys))
        for weights in (None, order_nos[is_valid] == 0)
    )

    seen_order = np.argsort(latest_idx)
    line_rows = line_rows[latest_idx]
    log_first_counts = np.log1p(first_counts[seen_order])
    habits = [
        np.ones(len(unique_keys)),
        np.log(line_counts[seen_order]),
        np.log(line_nos[latest_idx[seen_order]] + 1),
        log_first_counts,
        np.sign(log_first_counts),
        # Repeats are less informative for accounts shared by many buyers, whose first products vary widely.
        log_first_counts
        * np.asarray(n_distinct_first)[line_rows]
        / np.asarray(first_products.value_lengths())[line_rows],
        is_first_in_latest[seen_order],
    ]
    return build_list_array(
        matrix_to_lists(np.column_stack(habits)), line_rows, np.asarray(lines.is_null())
    )


def _sizes() -> Column:
    """Return each order's total quantity, averages robust to bulk orders, and basket size and diversity features."""
    n_orders = size("openers")
    n_lines = size("lines")
    summary = array(
        array_mean(transform("hist_total_qty", lambda total: asinh(total))),
        get(sort_array("hist_total_qty"), shiftright(n_orders, 1)),
        n_lines / n_orders,
        size("seen") / n_orders,
        size("seen") / greatest(n_lines, lit(1)),
        col("n_openers") / n_orders,
    )
    with_nonlinear_terms = flatten(
        transform(summary, lambda value: array(value, log1p(value * value)))
    )
    return concat("hist_total_qty", with_nonlinear_terms)


def _full_habit_features() -> Column:
    def append_last_quantity(features: Column, product: Column) -> Column:
        quantity = element_at(
            "line_quantities", array_position("lines", product).cast("int")
        )
        return concat(features, array(log1p(quantity)))

    return zip_with("basic_habits", "seen", append_last_quantity)


def _full_size_features() -> Column:
    log_mean_quantity = array(log1p(array_mean("line_quantities")))
    return concat(
        "basic_sizes", "hist_num_skus", "hist_days_between", log_mean_quantity
    )
