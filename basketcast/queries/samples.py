"""Vocabulary and sample queries: encoding, labels, features and batching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from basketcast.columns import (
    PREDICTION_TO_TARGET,
    HISTORY_INPUTS,
    ORDER_KEY,
    TARGETS,
    TRAIN,
)
from basketcast.operators import batching, samples, vocabulary
from basketcast.operators.vectors import sparse_vector_columns
from basketcast.plans.preparation import (
    PreparedTables,
    prepare_features,
    prepare_samples,
    prepare_training_data,
)
from basketcast.queries.data_folder import load, load_stored_vocabulary, table_path
from basketcast.queries.lines import clean_order_lines
from basketcast.session import new_work_dir, repartition_for_parallelism

SAMPLE_VALUE_COLUMNS = (*HISTORY_INPUTS, *TARGETS, "label_no")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write a vocabulary that assigns a contiguous index to each product code in the training sequences."""
    vocab_df = vocabulary.fit_vocabulary(
        vocabulary.extract_sequence_codes(load(spark, data_dir, "stored_sequences"))
    )
    return PreparedTables(spark, new_work_dir(spark, "vocabulary")).vocabulary.replace(
        vocab_df
    )


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new product codes from the training orders to the vocabulary and write it, preserving existing indices."""
    codes_df = vocabulary.extract_order_codes(load(spark, data_dir, "stored_orders"))
    extended_df = vocabulary.extend_vocabulary(
        load(spark, data_dir, "product_vocab"), codes_df
    )
    return PreparedTables(spark, new_work_dir(spark, "vocabulary")).vocabulary.replace(
        extended_df
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of lines covered by the stored vocabulary; declining coverage calls for a refit."""
    return vocabulary.vocabulary_coverage(
        clean_order_lines(spark, data_dir), load(spark, data_dir, "product_vocab")
    )


def encode_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored basket as product indices and decode it again to show what the encoding preserves."""
    encoded_df = samples.with_encoded_baskets(
        load(spark, data_dir, "stored_orders"), load_stored_vocabulary(spark, data_dir)
    )
    return encoded_df.select(
        "split", *ORDER_KEY, "product_nos", "decoded_products", "n_unknown"
    )


def encode_lines_as_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned line as a padded single-item basket."""
    lines_df = clean_order_lines(spark, data_dir)
    baskets_df = samples.encode_basket(
        lines_df, load_stored_vocabulary(spark, data_dir), "product_code", "quantity"
    )
    return baskets_df.select(
        "line_seq",
        get("product_code", 0).alias("product_no"),
        col("product_code").alias("product_slots"),
        col("quantity").alias("quantity_slots"),
    )


def encode_fixed_shape_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored sequences as fixed-shape samples using the stored vocabulary, and write them."""
    input_paths = [
        table_path(data_dir, name) for name in ("stored_sequences", "product_vocab")
    ]
    samples_df = prepare_samples(spark, *input_paths, new_work_dir(spark, "prepared"))
    return samples_df.select("sample_id", "split", *SAMPLE_VALUE_COLUMNS)


def prepare_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full data preparation pipeline, from merged raw lines to stored samples."""
    samples_df = prepare_training_data(
        spark, table_path(data_dir, "order_lines"), new_work_dir(spark, "prepared")
    )
    return samples_df.select(
        "split",
        "customer_id",
        "seq_no",
        "employee_id",
        "route_id",
        *SAMPLE_VALUE_COLUMNS,
        "last_hist_date",
        "target_date"
    )


def sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index that maps each sample's position in its split to its customer and dates."""
    return batching.build_sample_index(load(spark, data_dir, "stored_sequences"))


def batch_evaluation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the held-out samples and their labels into batches of 128, in the order used for validation."""
    held_out_df = load(spark, data_dir, "stored_sequences").filter(~_is_train())
    labelled_df = samples.with_label(
        held_out_df, load_stored_vocabulary(spark, data_dir)
    )
    return batching.pack_batches(
        labelled_df, sample_ids="sample_id", label_nos="label_no"
    )


def shuffle_train_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle all training samples into batches of 128 for each of three epochs."""
    return batching.shuffle_batches(
        load(spark, data_dir, "stored_sequences").filter(_is_train()), epochs=(1, 2, 3)
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution per split, showing class imbalance and the out-of-vocabulary rate."""
    return samples.label_distribution(
        load(spark, data_dir, "stored_sequences"),
        load_stored_vocabulary(spark, data_dir),
    )


def history_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network inputs per history step: each product's share of the ten slots and the scaled quantity."""
    sequences_df = repartition_for_parallelism(
        load(spark, data_dir, "stored_sequences"), "sample_id"
    )
    return samples.history_product_weights(
        sequences_df, load_stored_vocabulary(spark, data_dir)
    )


def build_sparse_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a table with a sparse feature vector and four targets per sample, for standard estimators."""
    input_paths = [
        table_path(data_dir, name) for name in ("stored_sequences", "product_vocab")
    ]
    features_df = prepare_features(spark, *input_paths, new_work_dir(spark, "features"))
    return features_df.select(
        "sample_id",
        "split",
        *sparse_vector_columns("features"),
        "label_no",
        *PREDICTION_TO_TARGET.values()
    )


def pooled_basket_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the stored embeddings of each order's ten slots into a single vector."""
    orders_df = repartition_for_parallelism(
        load(spark, data_dir, "stored_orders"), *ORDER_KEY
    )
    embeddings_df = load(spark, data_dir, "network_weights").filter(
        col("layer_name") == "embedding"
    )
    pooled_df = samples.pool_embeddings(
        orders_df, load_stored_vocabulary(spark, data_dir), embeddings_df
    )
    return pooled_df.select("split", *ORDER_KEY, "basket_vector")


def _is_train() -> Column:
    return col("split") == TRAIN
