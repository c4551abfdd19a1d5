"""Model-agnostic evaluation of predictions against the actual next orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from basketcast.columns import PREDICTION_TO_TARGET
from basketcast.functions.baskets import array_mean, array_sum, count_occurrences, tally
from basketcast.functions.constants import let
from basketcast.functions.scores import (
    LOSS_WEIGHTS,
    cross_entropy,
    hit_rate,
    huber,
    label_rank,
    squared,
)
from basketcast.operators.batching import (
    BATCH_SIZE,
    SAMPLE_SORT_COLUMNS,
    assign_batches,
)
from basketcast.operators.predictions import (
    drop_invalid_predictions,
    with_unscaled_estimates,
    with_top_k,
)
from basketcast.operators.samples import SLOTS, truncated_history_codes, with_label
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import materialize

LOSS_COLUMNS = (*LOSS_WEIGHTS, "total_loss")


def judge(predictions_df: DataFrame) -> DataFrame:
    """Add ``label_rank`` and the ``LOSS_COLUMNS`` to predictions that have ``label_no`` and the target columns."""
    logits, label = col("logits"), col("label_no")
    product_metrics = {
        "label_rank": label_rank(logits, label),
        "product_loss": cross_entropy(logits, label),
    }
    return with_remaining_losses(predictions_df.withColumns(product_metrics))


def with_remaining_losses(predictions_df: DataFrame) -> DataFrame:
    """Add the remaining ``LOSS_COLUMNS`` to predictions that have ``product_loss`` and the target columns."""
    errors = {
        name: col(name).cast("double") - col(target)
        for name, target in PREDICTION_TO_TARGET.items()
    }
    losses_df = predictions_df.withColumns(
        {
            "quantity_loss": huber(errors["pred_total_qty"]),
            "skus_loss": squared(errors["pred_num_skus"]),
            "days_loss": squared(errors["pred_days"]),
        }
    )
    return losses_df.withColumn(
        "total_loss", sum(weight * col(name) for name, weight in LOSS_WEIGHTS.items())
    )


def evaluate_logged_predictions(
    scores_df: DataFrame, sequences_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Evaluate every distinct, valid logged prediction that has a matching sequence."""
    return evaluate_against_labels(scores_df, with_label(sequences_df, vocabulary))


def evaluate_against_labels(scores_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Like ``evaluate_logged_predictions``, for samples that already have ``label_no`` and the target columns.

    Aggregating each sample's distinct predictions, one per model, deduplicates before the shuffle and
    leaves the rows partitioned by the join key, so the logits are shuffled only once.
    """
    prediction = struct("model_name", "logits", *PREDICTION_TO_TARGET)
    by_sample_df = (
        drop_invalid_predictions(scores_df)
        .groupBy("sample_id")
        .agg(collect_set(prediction).alias("predictions"))
    )
    matched_df = by_sample_df.join(samples_df, "sample_id")
    return judge(matched_df.select("*", inline("predictions")).drop("predictions"))


def mean_losses() -> list[Column]:
    """Return aggregate expressions for the mean of each of the ``LOSS_COLUMNS``."""
    return [avg(name).alias(name) for name in LOSS_COLUMNS]


def hit_rates() -> list[Column]:
    """Return aggregate expressions for ``hit_rate_5`` and ``hit_rate_10``."""
    return [hit_rate("label_rank", k).alias(f"hit_rate_{k}") for k in (5, 10)]


def summarize_metrics(
    evaluated_df: DataFrame, group_cols: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute the sample count, mean losses and both hit rates per group."""
    return evaluated_df.groupBy(*group_cols).agg(
        _sample_count(), *mean_losses(), *hit_rates()
    )


def loss_report(evaluated_df: DataFrame) -> DataFrame:
    """Report the mean training loss and its components per model and split."""
    return evaluated_df.groupBy("model_name", "split").agg(
        _sample_count(), *mean_losses()
    )


def hit_report(evaluated_df: DataFrame) -> DataFrame:
    """Report top-5 and top-10 hit counts and hit rates per model and split."""
    return evaluated_df.groupBy("model_name", "split").agg(
        _sample_count(), *_hit_counts(), *hit_rates()
    )


def batch_report(evaluated_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Report hit rates and the mean of per-batch mean losses, as a validation loop logs it, per model and split."""
    group_cols = ["model_name", "split"]
    samples_df = materialize(
        evaluated_df.select(
            *group_cols, *SAMPLE_SORT_COLUMNS, "label_rank", "total_loss"
        ),
        "judged",
    )
    return (
        assign_batches(samples_df, group_cols, batch_size)
        .groupBy(*group_cols, "batch_no")
        .agg(count("*").alias("size"), avg("total_loss").alias("loss"), *_hit_counts())
        .groupBy(*group_cols)
        .agg(
            F.sum("size").alias("n_samples"),
            count("*").alias("n_batches"),
            avg("loss").alias("batch_mean_loss"),
            *(
                (F.sum(f"hits_{k}") / F.sum("size")).alias(f"hit_rate_{k}")
                for k in (5, 10)
            ),
        )
    )


def product_report(evaluated_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Report top-5 recall and precision per model and product."""
    is_label = col("product_no") == col("label_no")
    is_predicted = array_contains("top_products", col("product_no"))
    counts_df = (
        with_top_k(evaluated_df, 5)
        .withColumn(
            "product_no", explode(array_union("top_products", array("label_no")))
        )
        .groupBy("model_name", "product_no")
        .agg(
            count_if(is_label).alias("n_labels"),
            count_if(is_predicted).alias("n_named"),
            count_if(is_label & is_predicted).alias("n_hits"),
        )
    )
    return vocabulary.decode(counts_df, product_code=col("product_no")).select(
        "model_name",
        "product_no",
        "product_code",
        "n_labels",
        "n_named",
        "n_hits",
        try_divide("n_hits", "n_labels").alias("recall_5"),
        try_divide("n_hits", "n_named").alias("precision_5"),
    )


def route_report(evaluated_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Report mean absolute errors in original units and the top-5 hit rate per model and sales route."""
    errors = {
        "mae_num_skus": col("num_skus") - size("target_products"),
        "mae_total_qty": col("total_qty") - array_sum("target_quantities"),
        "mae_days": col("wait_days") - datediff("target_date", "last_hist_date"),
    }
    mae_metrics = [avg(F.abs(error)).alias(name) for name, error in errors.items()]
    by_route = with_unscaled_estimates(evaluated_df, scaler).groupBy(
        "model_name", "route_id"
    )
    return by_route.agg(
        _sample_count(), *mae_metrics, hit_rate("label_rank", 5).alias("hit_rate_5")
    )


def find_missed_by_all_models(evaluated_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the samples whose label is in no model's top ``k``, with ``n_models`` and ``best_rank``."""
    ranks_df = evaluated_df.groupBy("sample_id").agg(
        count("*").alias("n_models"), F.min("label_rank").alias("best_rank")
    )
    return ranks_df.filter(col("best_rank") > k)


def select_worst_ranked(evaluated_df: DataFrame, n: int) -> DataFrame:
    """Return each model's ``n`` predictions with the worst label rank, breaking ties by lowest ``sample_id``."""
    row_number = F.row_number().over(
        Window.partitionBy("model_name").orderBy(desc("label_rank"), "sample_id")
    )
    return (
        evaluated_df.withColumn("_place", row_number)
        .filter(col("_place") <= n)
        .drop("_place")
    )


def compare_models(evaluated_df: DataFrame) -> DataFrame:
    """Compare top-5 hits and mean losses for each pair of models over the samples that both scored.

    Samples are pre-aggregated by outcome, that is, by which models scored them and which of those
    had a hit. Model pairs are generated from that small aggregate rather than per sample.
    """
    samples_df = evaluated_df.withColumn("hit", col("label_rank") <= 5)
    model_results = sort_array(collect_list(struct("model_name", "hit", "total_loss")))
    outcome = transform("verdicts", lambda result: result.dropFields("total_loss"))
    by_outcome_df = (
        samples_df.groupBy("sample_id", "split")
        .agg(model_results.alias("verdicts"))
        .filter(size("verdicts") > 1)
        .withColumn("outcome", outcome)
        .select("split", "outcome", inline("verdicts"))
        .groupBy("split", "outcome", "model_name", "hit")
        .agg(count("*").alias("count"), F.sum("total_loss").alias("loss"))
    )
    model = col("model_name")
    other_model = col("rival.model_name")
    is_a = model < other_model
    a_hit = col("hit")
    b_hit = col("rival.hit")

    def count_samples_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        by_outcome_df.withColumn("rival", explode("outcome"))
        .filter(model != other_model)
        .groupBy(
            "split",
            least(model, other_model).alias("model_a"),
            greatest(model, other_model).alias("model_b"),
        )
        .agg(
            count_samples_where(is_a).alias("n_samples"),
            count_samples_where(is_a & a_hit & b_hit).alias("both_hit"),
            count_samples_where(is_a & a_hit & ~b_hit).alias("only_a_hit"),
            count_samples_where(is_a & ~a_hit & b_hit).alias("only_b_hit"),
            (F.sum(when(is_a, col("loss"))) / count_samples_where(is_a)).alias(
                "loss_a"
            ),
            (F.sum(when(~is_a, col("loss"))) / count_samples_where(is_a)).alias(
                "loss_b"
            ),
        )
    )


def evaluate_history_baseline(
    sequences_df: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
) -> DataFrame:
    """Evaluate a training-free baseline that predicts from the customer's order history.

    A product's logit is its count in the history, and the regression estimates are the history's means.
    All products absent from the history tie at 0, so only their count is needed and the
    work per sample does not grow with the catalogue.
    """
    encoded_df = vocabulary.encode(
        with_label(sequences_df, vocabulary),
        seen=flatten(truncated_history_codes(sequences_df, slots)),
    )
    label = col("label_no")
    label_count = col("own")
    seen = col("seen")
    counts_df = encoded_df.withColumns(
        {"own": count_occurrences(seen, label), "seen": tally(seen)}
    )

    def outranks_label(entry: Column) -> Column:
        return (entry["count"] > label_count) | (
            (entry["count"] == label_count) & (entry["value"] < label)
        )

    def stable_cross_entropy(max_logit: Column) -> Column:
        unseen_sum_exp = (vocabulary.size - size(seen)) * exp(-max_logit)
        return (
            max_logit
            - label_count
            + log(
                aggregate(
                    seen,
                    unseen_sum_exp,
                    lambda acc, entry: acc + exp(entry["count"] - max_logit),
                )
            )
        )

    n_unseen_before_label = label - size(
        F.filter(seen, lambda entry: entry["value"] < label)
    )
    order_intervals = F.slice("hist_days_between", 2, size("hist_days_between"))
    predictions_df = counts_df.withColumns(
        {
            "label_rank": 1
            + size(F.filter(seen, outranks_label))
            + when(label_count == 0, n_unseen_before_label).otherwise(0),
            "product_loss": let(
                coalesce(array_max(seen["count"]), lit(0)), stable_cross_entropy
            ),
            "pred_num_skus": array_mean("hist_num_skus"),
            "pred_total_qty": array_mean("hist_total_qty"),
            "pred_days": array_mean(order_intervals),
        }
    )
    return with_remaining_losses(predictions_df.drop("own", "seen"))


def _sample_count() -> Column:
    return count("*").alias("n_samples")


def _hit_counts() -> list[Column]:
    return [count_if(col("label_rank") <= k).alias(f"hits_{k}") for k in (5, 10)]
