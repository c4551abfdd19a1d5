"""Jobs that fit, tune and compare the linear models. All of them require train sequences."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    when,
)

from basketcast.columns import TEST, TOP_PRODUCTS, TRAIN, VAL
from basketcast.models.bundle import Bundle
from basketcast.models.features import INPUT_SETS
from basketcast.models.linear import (
    LinearModel,
    Recipe,
    fit_linear_models,
    materialize_examples,
)
from basketcast.operators.evaluation import (
    LOSS_COLUMNS,
    hit_rates,
    summarize_metrics,
    with_remaining_losses,
)
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import create_small_df, temporary_tables
from basketcast.settings import DATA_DEFAULTS, DataSettings

WEIGHT_DECAYS = (1e-5, 1e-4, 1e-3, 1e-2)

TUNING_SCHEMA = (
    "candidate_no int, weight_decay double, n_train bigint, n_val bigint, train_top5 double, "
    "val_top5 double, val_top10 double, chosen boolean, test_top5 double"
)
COMPARISON_SCHEMA = (
    "input_set string, n_train bigint, n_val bigint, product_loss double, quantity_loss double, "
    "skus_loss double, days_loss double, total_loss double, hit_rate_5 double"
)


def fit_bundle(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    scaler: Scaler | None,
    bundle_path: str,
    spec: Recipe,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Fit a model, save it as a bundle and return lazily evaluated predictions for every sequence."""
    examples = materialize_examples(sequences, vocabulary, [spec], settings.slots)
    (model,) = fit_linear_models(examples, vocabulary.size, [spec])
    Bundle(model, vocabulary, scaler, settings, dataclasses.asdict(spec)).save(
        sequences.sparkSession, bundle_path
    )
    return model.apply(examples)


@temporary_tables()
def tune_weight_decay(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    bundle_path: str,
    weight_decays: Sequence[float] = WEIGHT_DECAYS,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Fit one classifier per weight decay and save the first with the best validation top-5 hit rate.

    Only the selected model is evaluated on the test split.
    """
    specs = [Recipe(weight_decay=decay, estimates=False) for decay in weight_decays]
    examples = materialize_examples(sequences, vocabulary, specs, settings.slots)
    models = fit_linear_models(examples, vocabulary.size, specs)
    rates = _collect_hit_rates(examples.filter(col("split").isin(TRAIN, VAL)), models)
    if (0, VAL) not in rates:
        raise ValueError("there are no val sequences to choose a model by")

    best_index = max(range(len(models)), key=lambda i: rates[i, VAL].hit_rate_5)
    test_rates = _collect_hit_rates(
        examples.filter(col("split") == TEST), [models[best_index]]
    ).get((0, TEST))
    candidates = [
        {
            "candidate_no": i + 1,
            "weight_decay": decay,
            "n_train": rates[i, TRAIN].n_samples,
            "n_val": rates[i, VAL].n_samples,
            "train_top5": rates[i, TRAIN].hit_rate_5,
            "val_top5": rates[i, VAL].hit_rate_5,
            "val_top10": rates[i, VAL].hit_rate_10,
            "chosen": i == best_index,
            "test_top5": (
                test_rates.hit_rate_5 if test_rates and i == best_index else None
            ),
        }
        for i, decay in enumerate(weight_decays)
    ]
    bundle = Bundle(
        models[best_index],
        vocabulary,
        None,
        settings,
        dataclasses.asdict(specs[best_index]),
        candidates,
    )
    bundle.save(sequences.sparkSession, bundle_path)
    return create_small_df(sequences.sparkSession, candidates, TUNING_SCHEMA)


def compare_input_sets(
    sequences: DataFrame, vocabulary: Vocabulary, settings: DataSettings = DATA_DEFAULTS
) -> DataFrame:
    """Compare validation losses and hit rate with and without the input features that the neural networks ignore."""
    specs = [Recipe(input_set) for input_set in INPUT_SETS]
    examples = materialize_examples(
        sequences.filter(col("split").isin(TRAIN, VAL)),
        vocabulary,
        specs,
        settings.slots,
    )
    models = fit_linear_models(examples, vocabulary.size, specs)
    outputs = [model.judged(col("label_no")) for model in models]
    evaluated = with_remaining_losses(
        _explode_model_outputs(examples.filter(col("split") == VAL), outputs)
    )
    return summarize_metrics(evaluated, ["model_no"]).select(
        get(lit(list(INPUT_SETS)), "model_no").alias("input_set"),
        examples.filter(col("split") == TRAIN)
        .agg(count("*"))
        .scalar()
        .alias("n_train"),
        col("n_samples").alias("n_val"),
        *LOSS_COLUMNS,
        "hit_rate_5",
    )


def _explode_model_outputs(
    examples: DataFrame, outputs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Return one row per example and ``model_no`` with that model's outputs, using a single scan."""
    predictions = [
        struct(
            lit(i).alias("model_no"),
            *(column.alias(name) for name, column in columns.items()),
        )
        for i, columns in enumerate(outputs)
    ]
    return examples.select("*", inline(array(*predictions)))


def _collect_hit_rates(
    examples: DataFrame, models: Sequence[LinearModel]
) -> dict[tuple[int, str], Row]:
    label_position = array_position("best.product_no", col("label_no"))
    rates = (
        _explode_model_outputs(examples, [{"best": model.best()} for model in models])
        .withColumn(
            "label_rank",
            when(label_position > 0, label_position).otherwise(TOP_PRODUCTS + 1),
        )
        .groupBy("model_no", "split")
        .agg(count("*").alias("n_samples"), *hit_rates())
    )
    return {(row.model_no, row.split): row for row in rates.collect()}
