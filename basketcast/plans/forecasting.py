"""Batch inference jobs that apply a saved model without fitting anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from basketcast.columns import PREDICTION_TO_TARGET, with_split_key
from basketcast.models.bundle import Bundle
from basketcast.models.network import Network
from basketcast.operators.evaluation import summarize_metrics
from basketcast.operators.predictions import build_forecasts, with_outcomes
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary
from basketcast.plans.incremental import merge_exports, order_table, start_order_table
from basketcast.session import repartition_for_parallelism
from basketcast.sources.tables import VersionedTable, get_table_fingerprint, read_table


def load_bundle_from_tables(
    spark: SparkSession,
    weights_path: str,
    vocabulary_path: str,
    scaler_path: str | None = None,
) -> Bundle:
    """Load a network bundle from separate weights, vocabulary and scaler tables."""
    return Bundle(
        Network.from_table(read_table(spark, weights_path)),
        Vocabulary(read_table(spark, vocabulary_path)),
        Scaler.from_table(read_table(spark, scaler_path)) if scaler_path else None,
        edition=" ".join(
            get_table_fingerprint(spark, path)
            for path in (weights_path, vocabulary_path, scaler_path)
            if path
        ),
    )


def score_sequences(
    spark: SparkSession,
    bundle: Bundle,
    sequences_path: str,
    output: str,
    ranked: bool = False,
) -> DataFrame:
    """Write each sequence's scaled estimates to ``predictions``, with its logits or, if ``ranked``, its top products."""
    sequences = read_table(spark, sequences_path)
    key_cols = (
        ["sample_id"]
        if "sample_id" in sequences.columns
        else with_split_key(sequences, "customer_id", "seq_no")
    )
    score_fn, products_col = (
        (bundle.rank, "top_products") if ranked else (bundle.predict, "logits")
    )
    predictions = score_fn(repartition_by_window_chunks(sequences)).select(
        *key_cols, products_col, *PREDICTION_TO_TARGET
    )
    return VersionedTable(spark, f"{output}/predictions").replace(predictions)


def evaluate_bundle(
    spark: SparkSession, bundle: Bundle, sequences_path: str
) -> DataFrame:
    """Compute a model's losses and hit rates per split, without writing its predictions."""
    sequences = repartition_by_window_chunks(read_table(spark, sequences_path))
    return summarize_metrics(bundle.judge(sequences), with_split_key(sequences))


def forecast_orders(
    spark: SparkSession, bundle: Bundle, orders_path: str, output: str
) -> DataFrame:
    """Write each current customer's predicted next order, in unscaled units, to ``forecasts``."""
    predictions = bundle.rank(bundle.latest_histories(read_table(spark, orders_path)))
    return VersionedTable(spark, f"{output}/forecasts").replace(
        build_forecasts(predictions, bundle.vocabulary, bundle.scaler)
    )


def forecast_from_bundle(
    spark: SparkSession, bundle_path: str, orders_path: str, output: str
) -> DataFrame:
    """Run ``forecast_orders`` as a standalone job that needs only a saved bundle and the orders."""
    return forecast_orders(spark, Bundle.load(spark, bundle_path), orders_path, output)


def forecast_and_evaluate(
    spark: SparkSession, bundle: Bundle, lines_path: str, exports_path: str, output: str
) -> DataFrame:
    """Write ``forecasts`` based only on the raw lines, then merge the exports and write ``forecast_outcomes``."""
    start_order_table(spark, lines_path, output)
    forecasts = forecast_orders(spark, bundle, order_table(spark, output).path, output)
    new_orders = merge_exports(spark, exports_path, output).filter(
        col("change_kind") == "inserted"
    )
    return VersionedTable(spark, f"{output}/forecast_outcomes").replace(
        with_outcomes(forecasts, new_orders, bundle.vocabulary)
    )


def repartition_by_window_chunks(sequences: DataFrame) -> DataFrame:
    """Repartition sequences, keeping each chunk of 64 overlapping windows in the same partition."""
    return repartition_for_parallelism(
        sequences, "customer_id", shiftright("seq_no", 6)
    )
