"""Convert sequences into encoded, fixed-shape model input samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    assert_true,
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    transform,
    zip_with,
)

from basketcast.columns import (
    HISTORY_INPUTS,
    PAD_NO,
    TARGETS,
    UNLISTED_NO,
    require_columns,
)
from basketcast.functions.baskets import (
    as_basket,
    count_occurrences,
    truncate_basket,
    pad_basket,
)
from basketcast.operators.joins import KeySet
from basketcast.operators.lookup import Lookup
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sliding_windows, select_series_columns
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import materialize
from basketcast.settings import DATA_DEFAULTS, DataSettings

SLOTS = DATA_DEFAULTS.slots


def check_history_length(sequences: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that all histories have the same length.

    The assertion runs when the rows are consumed, which avoids a separate validation pass.
    """
    first_row = sequences.select(size("hist_total_qty")).first()
    if first_row is None:
        return sequences
    lengths = array(*(size(name) for name in HISTORY_INPUTS))
    error_message = concat(
        lit(f"histories of unequal length: expected {first_row[0]}, found "),
        lengths.cast("string"),
    )
    lengths_match = lengths == lit([first_row[0]] * len(HISTORY_INPUTS))
    return sequences.filter(assert_true(lengths_match, error_message).isNull())


def to_fixed_shape(
    sequences: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
) -> DataFrame:
    """Encode products, pad or truncate baskets to ``slots`` entries, cast to 32-bit floats and add ``label_no``.

    The label is the first product in the target basket. Only arrays are truncated; totals still cover the full order.
    """
    require_columns(sequences, [*HISTORY_INPUTS, *TARGETS], "sequences")
    quantity_type = sequences.schema["hist_quantities"].dataType.elementType
    padded = vocabulary.encode(
        sequences, hist_products=truncated_history_codes(sequences, slots)
    ).withColumns(
        {
            "hist_products": transform(
                "hist_products", lambda basket: pad_basket(basket, slots, "bigint")
            ),
            "hist_quantities": transform(
                "hist_quantities",
                lambda basket: pad_basket(
                    as_basket(basket, quantity_type), slots, "float"
                ),
            ),
        }
    )
    return _finalize_samples(
        encode_basket(padded, vocabulary, "target_products", "target_quantities", slots)
    )


def samples_from_orders(
    orders: DataFrame,
    scaler: Scaler,
    vocabulary: Vocabulary,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Compute ``to_fixed_shape(build_sequences(orders))``, encoding each basket once instead of once per window."""
    orders_with_measures = with_basket_measures(select_series_columns(orders))
    encoded = encode_basket(
        orders_with_measures, vocabulary, "products", "quantities", settings.slots
    )
    return _finalize_samples(
        build_sliding_windows(encoded, scaler, settings.history_len)
    )


def select_samples(
    sequences: DataFrame,
    selection: DataFrame,
    vocabulary: Vocabulary,
    slots: int = SLOTS,
) -> DataFrame:
    """Return fixed-shape samples for the ``sample_id`` values in ``selection``, joined with its columns."""
    selection = materialize(selection, "wanted-samples")
    matched = KeySet(selection.select("sample_id")).matching(sequences)
    # Force a sort-merge join: sequences compress so well that Spark's file-size estimate would trigger a broadcast and OOM.
    return to_fixed_shape(
        matched.join(selection.hint("merge"), "sample_id"), vocabulary, slots
    )


def encode_basket(
    df: DataFrame,
    vocabulary: Vocabulary,
    products_col: str,
    quantities_col: str,
    slots: int = SLOTS,
) -> DataFrame:
    """Encode a basket in place, padded or truncated to ``slots`` entries. A scalar is treated as a single-line basket."""
    codes, quantities = (
        as_basket(col(name), df.schema[name].dataType)
        for name in (products_col, quantities_col)
    )
    return vocabulary.encode(
        df, **{products_col: truncate_basket(codes, slots)}
    ).withColumns(
        {
            products_col: pad_basket(col(products_col), slots, "bigint"),
            quantities_col: pad_basket(quantities, slots, "float"),
        }
    )


def truncated_history_codes(histories: DataFrame, slots: int = SLOTS) -> Column:
    """Truncate each basket in ``hist_products`` to ``slots`` codes, without padding."""
    basket_type = histories.schema["hist_products"].dataType.elementType
    return transform(
        "hist_products",
        lambda basket: truncate_basket(as_basket(basket, basket_type), slots),
    )


def with_label(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``label_no`` to sequences without encoding any other column."""
    return vocabulary.encode(sequences, label_no=get("target_products", 0))


def label_distribution(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the sample count and share of each label within each split."""
    counts = (
        with_label(sequences, vocabulary)
        .groupBy("split", "label_no")
        .agg(count("*").alias("n_samples"))
    )
    share = col("n_samples") / F.sum("n_samples").over(Window.partitionBy("split"))
    return vocabulary.decode(counts, product_code=col("label_no")).select(
        "split", "label_no", "product_code", "n_samples", share.alias("sample_share")
    )


def with_encoded_baskets(orders: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each untruncated basket's product numbers, their decoded codes and the out-of-vocabulary count."""
    encoded = vocabulary.encode(orders, product_nos=col("products"))
    decoded = vocabulary.decode(encoded, decoded_products=col("product_nos"))
    return decoded.withColumn(
        "n_unknown", count_occurrences("product_nos", UNLISTED_NO).cast("bigint")
    )


def history_product_weights(
    sequences: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
) -> DataFrame:
    """Return one row per sample and history step with each product's share of the basket slots.

    Summing the product embeddings with these weights gives the basket's mean-pooled embedding.
    """
    encoded = vocabulary.encode(
        sequences, hist_products=truncated_history_codes(sequences, slots)
    )
    steps = encoded.select(
        "sample_id",
        posexplode(arrays_zip("hist_products", "hist_total_qty")).alias(
            "step_no", "step"
        ),
    )
    unpadded = steps.withColumn("filled", array_remove("step.hist_products", PAD_NO))
    return unpadded.withColumn(
        "product_nos", sort_array(array_distinct("filled"))
    ).select(
        "sample_id",
        "step_no",
        "product_nos",
        transform(
            "product_nos",
            lambda product_no: count_occurrences("filled", product_no) / slots,
        ).alias("product_weights"),
        col("step.hist_total_qty").alias("total_qty_scaled"),
    )


def pool_embeddings(
    orders: DataFrame, vocabulary: Vocabulary, embeddings: DataFrame, slots: int = SLOTS
) -> DataFrame:
    """Add ``basket_vector``, the mean-pooled embedding of an order's slots. Empty slots count as zero vectors.

    ``embeddings`` maps each product number (``row_no``) to its vector (``weights``).
    """

    def add_vectors(acc: Column, vector: Column) -> Column:
        return zip_with(acc, vector, lambda left, right: left + right)

    missing_embedding_error = raise_error(
        lit("the vocabulary lists a product that has no embedding")
    )
    double_embeddings = embeddings.withColumn(
        "weights", col("weights").cast("array<double>")
    )
    embedding_lookup = Lookup(
        double_embeddings, "row_no", "weights", missing_embedding_error
    )
    encoded = vocabulary.encode(orders, vectors=truncate_basket(col("products"), slots))
    vector_sum = aggregate(F.slice("vectors", 2, slots), get("vectors", 0), add_vectors)
    mean = transform(vector_sum, lambda x: x / float(slots))
    return (
        embedding_lookup.apply(encoded, vectors=col("vectors"))
        .withColumn("basket_vector", mean)
        .drop("vectors")
    )


def _finalize_samples(padded: DataFrame) -> DataFrame:
    float_columns = {
        name: col(name).cast("array<float>") for name in HISTORY_INPUTS[2:]
    }
    float_columns |= {name: col(name).cast("float") for name in TARGETS[2:]}
    return padded.withColumns({**float_columns, "label_no": get("target_products", 0)})
