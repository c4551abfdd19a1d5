"""Queries that run the model jobs: scoring and forecasting with the stored network, and training new models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when

from basketcast.columns import PREDICTION_TO_TARGET, TRAIN, VAL
from basketcast.functions.scores import huber
from basketcast.models.heads import OUTPUT_TYPES
from basketcast.models.linear import Recipe
from basketcast.models.regression import fit_huber_regression
from basketcast.models.stages import (
    HistoryVectorizer,
    NextOrderEstimator,
    SequenceBuilder,
)
from basketcast.operators.predictions import FORECAST_SCHEMA, aggregate_route_demand
from basketcast.operators.samples import with_label
from basketcast.operators.sequences import find_eligible_customers
from basketcast.plans import (
    backtest,
    cross_validation,
    fitting,
    forecasting,
    retraining,
    training,
)
from basketcast.plans.preparation import PreparedTables
from basketcast.queries.data_folder import (
    create_export_folder,
    load,
    load_stored_bundle,
    load_stored_scaler,
    load_stored_vocabulary,
    table_path,
)
from basketcast.session import (
    new_work_dir,
    create_small_df,
    repartition_for_parallelism,
)
from basketcast.settings import ATTENTION_SETTINGS

_TARGETS_AND_ESTIMATES_SCHEMA = ", ".join(
    f"{name} double" for name in (*PREDICTION_TO_TARGET.values(), *PREDICTION_TO_TARGET)
)


def score_with_stored_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored sequence with the stored network and write the product scores and three regression outputs."""
    paths = [
        table_path(data_dir, name) for name in ("network_weights", "product_vocab")
    ]
    bundle = forecasting.load_bundle_from_tables(spark, *paths)
    output_dir = new_work_dir(spark, "scored")
    return forecasting.score_sequences(
        spark, bundle, table_path(data_dir, "stored_sequences"), output_dir
    )


def evaluate_stored_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored network's losses and hit rates on every split, including test."""
    return forecasting.evaluate_bundle(
        spark,
        load_stored_bundle(spark, data_dir),
        table_path(data_dir, "stored_sequences"),
    )


def forecast_next_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's next order (products, size and date) with the stored network and write the result."""
    orders_path = table_path(data_dir, "stored_orders")
    output_dir = new_work_dir(spark, "forecast")
    return forecasting.forecast_orders(
        spark, load_stored_bundle(spark, data_dir), orders_path, output_dir
    )


def route_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-order forecasts by sales route and week for visit and inventory planning."""
    bundle = load_stored_bundle(spark, data_dir)
    return aggregate_route_demand(
        bundle.rank(bundle.latest_histories(load(spark, data_dir, "stored_orders"))),
        bundle.scaler,
    )


def check_forecasts_against_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the merged raw lines and compare each forecast with the actual order in the exports, if any."""
    bundle = load_stored_bundle(spark, data_dir)
    output_dir = new_work_dir(spark, "checked")
    lines_path = table_path(data_dir, "order_lines")
    exports_path = create_export_folder(spark, data_dir)
    return forecasting.forecast_and_evaluate(
        spark, bundle, lines_path, exports_path, output_dir
    )


def fit_first_product_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier for the next order's first product, and return the top 10 products per sample."""
    sequences = _load_sequences(spark, data_dir)
    if _has_empty_split(sequences, TRAIN):
        schema = "sample_id bigint, split string, label_no bigint, top_products array<bigint>"
        return create_small_df(spark, [], f"{schema}, top_probabilities array<double>")
    vocabulary = load_stored_vocabulary(spark, data_dir)
    output_dir = new_work_dir(spark, "classifier")
    predictions_df = fitting.fit_bundle(
        sequences, vocabulary, None, output_dir, Recipe(estimates=False)
    )
    return predictions_df.select(
        "sample_id", "split", "label_no", "top_products", "top_probabilities"
    )


def fit_size_and_wait_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save regressors for the next order's line count, quantity and wait time, and score every sample."""
    sequences = _load_sequences(spark, data_dir)
    if _has_empty_split(sequences, TRAIN):
        return create_small_df(
            spark,
            [],
            f"sample_id bigint, split string, {_TARGETS_AND_ESTIMATES_SCHEMA}",
        )
    vocabulary = load_stored_vocabulary(spark, data_dir)
    output_dir = new_work_dir(spark, "regressors")
    predictions_df = fitting.fit_bundle(
        sequences, vocabulary, None, output_dir, Recipe(products=False)
    )
    return predictions_df.select(
        "sample_id", "split", *PREDICTION_TO_TARGET.values(), *PREDICTION_TO_TARGET
    )


def fit_quantity_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of the next total quantity on the previous 15, and return its coefficients and losses."""
    sequences = load(spark, data_dir, "stored_sequences")
    is_train, is_val = (col("split") == split for split in (TRAIN, VAL))
    model = fit_huber_regression(
        sequences.filter(is_train), "hist_total_qty", "target_total_qty"
    )
    if model is None:
        schema = "n_train bigint, intercept double, coefficients array<double>, train_loss double, val_loss double"
        return create_small_df(spark, [], schema)
    residuals_df = sequences.withColumn(
        "error", model.estimate(col("hist_total_qty")) - col("target_total_qty")
    )
    return residuals_df.agg(
        count_if(is_train).alias("n_train"),
        lit(model.intercept).alias("intercept"),
        lit(model.coefficients).alias("coefficients"),
        avg(when(is_train, huber(col("error")))).alias("train_loss"),
        avg(when(is_val, huber(col("error")))).alias("val_loss"),
    )


def tune_weight_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier hit rates for four weight decay values, then test and save the best model on validation."""
    sequences = _load_sequences(spark, data_dir)
    if _has_empty_split(sequences, TRAIN, VAL):
        return create_small_df(spark, [], fitting.TUNING_SCHEMA)
    return fitting.tune_weight_decay(
        sequences, load_stored_vocabulary(spark, data_dir), new_work_dir(spark, "tuned")
    )


def compare_input_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether features the networks ignore (line quantities, line counts, order gaps) improve forecasts."""
    sequences = _load_sequences(spark, data_dir)
    if _has_empty_split(sequences, TRAIN, VAL):
        return create_small_df(spark, [], fitting.COMPARISON_SCHEMA)
    return fitting.compare_input_sets(
        sequences, load_stored_vocabulary(spark, data_dir)
    )


def forecast_with_fitted_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a bundle of linear models, then run the forecast job with it for every customer."""
    sequences = _load_sequences(spark, data_dir)
    if _has_empty_split(sequences, TRAIN):
        return create_small_df(spark, [], FORECAST_SCHEMA)
    output_dir = new_work_dir(spark, "forecast")
    bundle_path = f"{output_dir}/bundle"
    vocabulary = load_stored_vocabulary(spark, data_dir)
    scaler = load_stored_scaler(spark, data_dir)
    fitting.fit_bundle(sequences, vocabulary, scaler, bundle_path, Recipe())
    return forecasting.forecast_from_bundle(
        spark, bundle_path, table_path(data_dir, "stored_orders"), output_dir
    )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the habit model, pausing once and resuming from the checkpoint, and return per-epoch metrics."""
    paths = [
        table_path(data_dir, name)
        for name in ("stored_sequences", "product_vocab", "scaler_state")
    ]
    output_dir = new_work_dir(spark, "training")
    training.train_model(spark, *paths, output_dir, pause_after=2)
    run = training.train_model(spark, *paths, output_dir, resume=True)
    return run.epochs.filter(col("n_val") > 0).drop("learning_rate")


def train_attention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the attention network's output layers, save the best weights in a bundle and return per-epoch metrics."""
    paths = [
        table_path(data_dir, name) for name in ("stored_sequences", "product_vocab")
    ]
    output_dir = new_work_dir(spark, "training")
    return training.train_model(
        spark, *paths, None, output_dir, ATTENTION_SETTINGS
    ).epochs


def train_next_order_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a habit model from the merged raw lines, and return its predictions for every sample."""
    output_dir = new_work_dir(spark, "training")
    bundle = training.train_from_lines(
        spark, table_path(data_dir, "order_lines"), output_dir
    ).bundle
    sequences = PreparedTables(spark, output_dir).sequences.read()
    if bundle is None:
        column_types = {"label_no": "bigint", **OUTPUT_TYPES}
        predictions_df = sequences.limit(0).withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    else:
        predictions_df = bundle.rank(with_label(sequences, bundle.vocabulary))
    # Samples store targets as float32, so round-trip through float to match the values the model was trained on.
    targets = [
        col(name).cast("float").cast("double") for name in PREDICTION_TO_TARGET.values()
    ]
    return predictions_df.select(
        "split",
        "customer_id",
        "seq_no",
        "label_no",
        *targets,
        "top_products",
        *PREDICTION_TO_TARGET,
    )


def retrain_on_later_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored sequences, then evaluate on a later year's orders before and after retraining on them."""
    paths = [
        table_path(data_dir, name)
        for name in ("stored_sequences", "product_vocab", "scaler_state")
    ]
    training_dir = new_work_dir(spark, "training")
    output_dir = new_work_dir(spark, "retraining")
    if training.train_model(spark, *paths, training_dir).bundle is None:
        return create_small_df(spark, [], retraining.MODEL_COMPARISON_SCHEMA)
    return retraining.retrain_bundle(
        spark,
        f"{training_dir}/bundle",
        table_path(data_dir, "stored_orders"),
        output_dir,
    )


def backtest_quarterly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scaler, vocabulary and model before each quarter and evaluate them on that quarter's orders."""
    orders_path = table_path(data_dir, "stored_orders")
    output_dir = new_work_dir(spark, "backtest")
    return backtest.backtest_retraining(spark, orders_path, output_dir, "quarter")


def predict_with_reloaded_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and apply an ML pipeline on orders, with an MLlib wait-time regression as a baseline."""
    orders = load(spark, data_dir, "stored_orders")
    schema = "split string, customer_id string, seq_no bigint, label_no bigint, top_products array<bigint>"
    empty_df = create_small_df(
        spark, [], f"{schema}, {_TARGETS_AND_ESTIMATES_SCHEMA}, rival_days double"
    )
    if _has_empty_split(find_eligible_customers(orders), TRAIN):
        return empty_df
    baseline = LinearRegression(
        labelCol="days_until_next",
        predictionCol="rival_days",
        regParam=1.0,
        solver="l-bfgs",
    )
    pipeline_path = new_work_dir(spark, "pipeline")
    Pipeline(
        stages=[SequenceBuilder(), NextOrderEstimator(), HistoryVectorizer(), baseline]
    ).fit(orders).save(pipeline_path)
    return PipelineModel.load(pipeline_path).transform(orders).select(*empty_df.columns)


def cross_validate_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare using 3 versus 10 lines per basket by cross-validating on held-out customers."""
    paths = [
        table_path(data_dir, name) for name in ("stored_sequences", "scaler_state")
    ]
    return cross_validation.cross_validate_slots(
        spark, *paths, new_work_dir(spark, "validated")
    )


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        load(spark, data_dir, "stored_sequences"), "sample_id"
    )


def _has_empty_split(df: DataFrame, *splits: str) -> bool:
    return any(df.filter(col("split") == split).isEmpty() for split in splits)
