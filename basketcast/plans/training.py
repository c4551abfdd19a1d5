"""Training jobs that fit a model from sequences or raw order lines and save it as a bundle."""

import dataclasses
import itertools
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit

from basketcast.columns import TRAIN
from basketcast.models.blocks import BlockDataset
from basketcast.models.bundle import Bundle
from basketcast.models.choice import compute_label_log_priors
from basketcast.models.habit import HabitModel
from basketcast.models.network import Network
from basketcast.models.training import (
    TrainingState,
    TrainableModel,
    Trainer,
    build_example_blocks,
)
from basketcast.operators.run_history import METRICS, collect_metric_lists
from basketcast.operators.samples import with_label
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary
from basketcast.plans.forecasting import repartition_by_window_chunks
from basketcast.plans.preparation import (
    PreparedTables,
    prepare_orders,
    prepare_sequences,
)
from basketcast.session import (
    SMALL_ROW_GROUP_OPTIONS,
    create_small_df,
    temporary_tables,
)
from basketcast.settings import (
    DATA_DEFAULTS,
    TRAIN_DEFAULTS,
    DataSettings,
    TrainSettings,
)
from basketcast.sources.tables import (
    VersionedTable,
    VersionStore,
    get_table_fingerprint,
    read_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: per-epoch metrics and, if the run finished, the reloaded bundle."""

    epochs: DataFrame
    bundle: Bundle | None


@temporary_tables()
def train_model(
    spark: SparkSession,
    sequences_path: str,
    vocabulary_path: str,
    scaler_path: str | None,
    output: str,
    settings: TrainSettings = TRAIN_DEFAULTS,
    data_settings: DataSettings = DATA_DEFAULTS,
    resume: bool = False,
    pause_after: int | None = None,
    weights_path: str | None = None,
    bundle_path: str | None = None,
) -> TrainingRun:
    """Train with early stopping on the validation top-5 hit rate, then write ``history`` and ``bundle``.

    For an attention network, only the four output layers are trained. The frozen layers are loaded from the weights
    table at ``weights_path``, or initialized by ``Network.reservoir`` if no path is given. If ``bundle_path`` is set,
    training warm-starts from that bundle's habit model and reuses its scaler; the vocabulary may have grown since.

    ``pause_after`` limits the number of epochs in this call, for runs that must fit a time slot. With ``resume``, a
    paused run continues where it stopped and a failed run restarts from its last improving epoch. A finished run
    continues if ``max_epochs`` or ``patience`` has been increased.
    """
    sequences = read_table(spark, sequences_path)
    vocabulary = Vocabulary(read_table(spark, vocabulary_path))
    base_bundle = (
        _validate_warm_start_bundle(Bundle.load(spark, bundle_path), vocabulary)
        if bundle_path
        else None
    )
    scaler = Scaler.from_table(read_table(spark, scaler_path)) if scaler_path else None
    log_priors = compute_label_log_priors(
        with_label(sequences.filter(col("split") == TRAIN), vocabulary), vocabulary.size
    )
    if base_bundle:
        model, scaler = base_bundle.model, base_bundle.scaler
    elif weights_path:
        model = Network.from_table(read_table(spark, weights_path))
    else:
        model = _init_model(settings, log_priors)

    fingerprints = [
        get_table_fingerprint(spark, path)
        for path in (sequences_path, vocabulary_path, weights_path, bundle_path)
        if path
    ]
    lineage = {
        "inputs": fingerprints,
        "features": [
            settings.architecture,
            settings.width,
            settings.seed,
            data_settings.slots,
        ],
    }
    blocks_df = VersionedTable(
        spark, f"{output}/examples", options=SMALL_ROW_GROUP_OPTIONS
    ).ensure(
        lambda: build_example_blocks(
            repartition_by_window_chunks(sequences),
            model,
            vocabulary,
            data_settings.slots,
        ),
        lineage | {"layout": "blocks"},
        resume,
    )
    examples = BlockDataset(blocks_df)
    n_train, n_val, history_lengths = examples.outline.agg(
        count_if("is_train"), count_if(~col("is_train")), collect_set("history_len")
    ).first()
    if len(history_lengths) > 1:
        raise ValueError("histories of unequal length")
    if not n_train:
        log.warning(
            "there are no train sequences at %s, so nothing was trained", sequences_path
        )
        return TrainingRun(
            _build_epoch_table(
                spark, TrainingState(settings.learning_rate), n_train, n_val
            ),
            None,
        )

    heads = model.heads_for(spark.createDataFrame(examples.first()), vocabulary.size)
    initial_weights = (
        model.heads.grown(model.weights, log_priors)
        if base_bundle
        else heads.untrained(log_priors)
    )
    trainer = Trainer(
        examples,
        n_train,
        heads,
        initial_weights,
        settings,
        VersionStore(spark, f"{output}/checkpoints"),
        lineage,
    )
    if resume:
        trainer.restore()
    for epoch_metrics in itertools.islice(trainer.epochs(), pause_after):
        log.info(
            "epoch %(epoch_no)d: train loss %(train_loss).4f, val loss %(val_loss)s, top-5 %(val_top5)s",
            epoch_metrics,
        )
    trainer.save_checkpoint()
    epochs_df = _build_epoch_table(spark, trainer.progress, n_train, n_val)
    if not trainer.progress.is_finished(settings):
        return TrainingRun(epochs_df, None)

    log.info("training ended after %s", trainer.progress.stop_reason(settings))
    history_df = collect_metric_lists(epochs_df.withColumn("run_id", lit(1))).drop(
        "run_id"
    )
    VersionedTable(spark, f"{output}/history", file_format="json").replace(history_df)
    data_settings = dataclasses.replace(data_settings, history_len=history_lengths[0])
    trained_model = model.with_heads(heads, trainer.kept_weights)
    fit_settings = dataclasses.asdict(settings)
    bundle = Bundle(
        trained_model,
        vocabulary,
        scaler,
        data_settings,
        fit_settings,
        trainer.progress.history,
    )
    bundle.save(spark, f"{output}/bundle")
    return TrainingRun(epochs_df, Bundle.load(spark, f"{output}/bundle"))


def train_from_lines(
    spark: SparkSession,
    lines_path: str,
    output: str,
    settings: TrainSettings = TRAIN_DEFAULTS,
    data_settings: DataSettings = DATA_DEFAULTS,
    resume: bool = False,
    pause_after: int | None = None,
) -> TrainingRun:
    """Build the orders, scaler, sequences and vocabulary from raw order lines, then run ``train_model``."""
    tables = PreparedTables(spark, output)
    prepare_orders(spark, lines_path, output, data_settings, resume)
    prepare_sequences(spark, tables.orders.path, output, data_settings, resume)
    paths = tables.sequences.path, tables.vocabulary.path, tables.scaler.path
    return train_model(
        spark, *paths, output, settings, data_settings, resume, pause_after
    )


def _validate_warm_start_bundle(bundle: Bundle, vocabulary: Vocabulary) -> Bundle:
    if not isinstance(bundle.model, HabitModel):
        raise ValueError("only a habit model can be trained on")
    if not bundle.vocabulary.table.exceptAll(vocabulary.table).isEmpty():
        raise ValueError(
            "the vocabulary must keep the numbers of all products that the model knows"
        )
    return bundle


def _init_model(settings: TrainSettings, log_priors: np.ndarray) -> TrainableModel:
    if settings.architecture == "attention":
        return Network.reservoir(log_priors, settings.width, settings.seed)
    return HabitModel(settings.width, settings.seed)


def _build_epoch_table(
    spark: SparkSession, state: TrainingState, n_train: int, n_val: int
) -> DataFrame:
    schema = ", ".join(["epoch_no int", *(f"{name} double" for name in METRICS)])
    return create_small_df(spark, state.history, schema).select(
        "epoch_no",
        lit(n_train).cast("bigint").alias("n_train"),
        lit(n_val).cast("bigint").alias("n_val"),
        *METRICS,
        col("epoch_no").eqNullSafe(state.best_epoch).alias("is_best"),
    )
