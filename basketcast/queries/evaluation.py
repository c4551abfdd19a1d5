"""Evaluation queries over logged predictions and training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.columns import TRAIN
from basketcast.operators import evaluation, predictions, run_history
from basketcast.operators.samples import select_samples
from basketcast.plans.inspection import fetch_samples, index_sequences
from basketcast.queries.data_folder import (
    load,
    load_stored_scaler,
    load_stored_vocabulary,
    table_path,
)
from basketcast.queries.samples import SAMPLE_VALUE_COLUMNS
from basketcast.session import new_work_dir, repartition_for_parallelism
from basketcast.sources.tables import VersionedTable


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products for each prediction, ranked and decoded to product codes."""
    scores = repartition_for_parallelism(load(spark, data_dir, "model_scores"))
    return predictions.top_products(scores, load_stored_vocabulary(spark, data_dir))


def predictions_in_real_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each prediction's estimates back to their original units: line count, quantity and days."""
    valid_df = predictions.drop_invalid_predictions(
        load(spark, data_dir, "model_scores")
    )
    unscaled_df = predictions.with_unscaled_estimates(
        valid_df, load_stored_scaler(spark, data_dir)
    )
    return unscaled_df.select(
        *predictions.SCORE_KEY, "num_skus", "total_qty", "wait_days"
    ).distinct()


def sample_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's label rank and losses, evaluated against the actual next order."""
    evaluated_df = _load_evaluated_predictions(spark, data_dir)
    return evaluated_df.select(
        *predictions.SCORE_KEY,
        "split",
        "label_no",
        "label_rank",
        *evaluation.LOSS_COLUMNS
    )


def multi_task_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted training loss and its four components per model and split."""
    return evaluation.loss_report(_load_evaluated_predictions(spark, data_dir))


def hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's top-5 and top-10 hit rates for the first product of the next order."""
    return evaluation.hit_report(_load_evaluated_predictions(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's batch-averaged loss and top-5 and top-10 hit rates on the holdout splits."""
    return evaluation.batch_report(_load_evaluated_holdout(spark, data_dir))


def hit_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-5 recall and precision per model and product on the holdout splits."""
    return evaluation.product_report(
        _load_evaluated_holdout(spark, data_dir),
        load_stored_vocabulary(spark, data_dir),
    )


def forecast_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of line count, quantity and days per model and sales route on the holdout splits."""
    return evaluation.route_report(
        _load_evaluated_holdout(spark, data_dir), load_stored_scaler(spark, data_dir)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the samples that both have scored."""
    return evaluation.compare_models(_load_evaluated_predictions(spark, data_dir))


def lookup_missed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs and targets of samples whose label is not in any model's top 10."""
    missed_df = evaluation.find_missed_by_all_models(
        _load_evaluated_predictions(spark, data_dir)
    )
    samples = select_samples(
        load(spark, data_dir, "stored_sequences"),
        missed_df,
        load_stored_vocabulary(spark, data_dir),
    )
    return samples.select(
        "sample_id",
        "split",
        "customer_id",
        "n_models",
        "best_rank",
        *SAMPLE_VALUE_COLUMNS
    )


def fetch_worst_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the inputs and targets of each model's 10 worst-ranked samples by key from the indexed sequences."""
    indexed_sequences = index_sequences(
        spark, table_path(data_dir, "stored_sequences"), new_work_dir(spark, "indexed")
    )
    sample_ids = evaluation.select_worst_ranked(
        _load_evaluated_predictions(spark, data_dir), 10
    ).select("sample_id")
    samples = fetch_samples(
        indexed_sequences, sample_ids, load_stored_vocabulary(spark, data_dir)
    )
    return samples.select(
        "sample_id", "split", "customer_id", "seq_no", *SAMPLE_VALUE_COLUMNS
    )


def history_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute losses and hit rates for the naive baseline of historical product frequencies and averages."""
    sequences = repartition_for_parallelism(
        load(spark, data_dir, "stored_sequences"), "sample_id"
    )
    return evaluation.summarize_metrics(
        evaluation.evaluate_history_baseline(
            sequences, load_stored_vocabulary(spark, data_dir)
        )
    )


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best epoch and the last epoch of each logged training run under early stopping."""
    return run_history.select_best_epochs(load(spark, data_dir, "run_history"))


def export_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged run as one JSON record of parallel metric arrays, then read the records back."""
    table = VersionedTable(spark, new_work_dir(spark, "history"), file_format="json")
    return table.replace(
        run_history.collect_metric_lists(load(spark, data_dir, "run_history"))
    )


def _load_evaluated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = load(spark, data_dir, "model_scores")
    sequences = load(spark, data_dir, "stored_sequences")
    return evaluation.evaluate_logged_predictions(
        scores, sequences, load_stored_vocabulary(spark, data_dir)
    )


def _load_evaluated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_evaluated_predictions(spark, data_dir).filter(col("split") != TRAIN)
