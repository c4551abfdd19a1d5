"""Joint training of a model's four heads, with validation, checkpointing and early stopping.

Each epoch is one quasi-Newton step. It takes one scan of the materialized examples, plus one whenever the line search
backtracks. Each partition sums the loss and derivatives of its training samples and the metrics of its validation
samples, and Spark aggregates the partial sums. As a result, the number of jobs does not grow with the data, the model
does not depend on the cluster configuration, and losing an executor only requires rerunning its tasks.
"""

import dataclasses
import logging
import operator
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, size

from basketcast.columns import PREDICTION_TO_TARGET, TRAIN, VAL
from basketcast.models.blocks import BlockDataset, pack_blocks
from basketcast.models.habit import HabitModel
from basketcast.models.heads import FEATURE_TYPES, HeadCurvature, PredictionHeads
from basketcast.models.network import Network, check_model_size
from basketcast.models.partial_sums import Batches, Terms, pack, unpack
from basketcast.models.quasi_newton import Memory
from basketcast.operators.samples import with_label
from basketcast.operators.vocabulary import Vocabulary
from basketcast.settings import TrainSettings
from basketcast.sources.tables import VersionStore

log = logging.getLogger(__name__)

# Minimum relative decrease in validation loss that counts as an improvement for the learning rate schedule.
PLATEAU_MARGIN = 1e-4
# Armijo condition: accept a step if it achieves this fraction of the predicted decrease; otherwise backtrack.
MIN_SUFFICIENT_DECREASE = 1e-4
LINE_SEARCH_STEP_SIZES = 0.3 ** np.arange(12)
# Relative loss differences below this are treated as floating-point summation error.
ROUNDING_TOLERANCE = 1e-12
# Gradients with more entries than this are fully reduced on the executors.
LARGE_GRADIENT_SIZE = 1_000_000
# These settings only control when a run stops, so it can be resumed with higher values.
EARLY_STOPPING_SETTINGS = ("max_epochs", "patience")

TrainableModel = HabitModel | Network


@dataclass
class TrainingState:
    """The state of a training run, excluding the weights."""

    learning_rate: float
    history: list[dict[str, Any]] = field(default_factory=list)
    best_epoch: int | None = None
    best_val_top5: float = 0.0
    best_val_loss: float | None = None
    lowest_val_loss: float | None = None
    epochs_on_plateau: int = 0

    def record(self, metrics: dict[str, float | None], settings: TrainSettings) -> bool:
        """Record an epoch's metrics, reduce the learning rate on a plateau, and return whether it is the new best."""
        epoch_no = len(self.history) + 1
        val_loss = metrics["val_loss"]
        val_top5 = metrics["val_top5"]
        if val_loss is not None:
            self.epochs_on_plateau += 1
            if self.lowest_val_loss is None or val_loss < self.lowest_val_loss * (
                1 - PLATEAU_MARGIN
            ):
                self.lowest_val_loss, self.epochs_on_plateau = val_loss, 0
            elif self.epochs_on_plateau > settings.plateau_patience:
                self.learning_rate, self.epochs_on_plateau = (
                    self.learning_rate * settings.plateau_factor,
                    0,
                )
        self.history.append(
            {"epoch_no": epoch_no, **metrics, "learning_rate": self.learning_rate}
        )
        if val_top5 is not None and val_top5 > self.best_val_top5:
            self.best_epoch, self.best_val_top5, self.best_val_loss = (
                epoch_no,
                val_top5,
                val_loss,
            )
        return self.best_epoch == epoch_no

    def stop_reason(self, settings: TrainSettings) -> str | None:
        """Return the reason to stop training, or None if it should continue."""
        if len(self.history) - (self.best_epoch or 0) >= settings.patience:
            return f"{settings.patience} epochs without a gain"
        return (
            f"all {settings.max_epochs} epochs"
            if len(self.history) >= settings.max_epochs
            else None
        )

    def is_finished(self, settings: TrainSettings) -> bool:
        """Return whether ``max_epochs`` is reached or ``patience`` epochs have passed without improvement."""
        return self.stop_reason(settings) is not None


class EvaluatedWeights(NamedTuple):
    """Weights and the results of evaluating them in one scan.

    Each tally holds the sample count, the summed loss, and the top-5 and top-10 hit counts.
    """

    weights: np.ndarray
    val_tally: np.ndarray
    train_tally: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    curvature: HeadCurvature


def build_example_blocks(
    sequences: DataFrame, model: TrainableModel, vocabulary: Vocabulary, slots: int
) -> DataFrame:
    """Pack the features, label and targets of train and validation sequences into blocks to reuse across epochs."""
    labeled_df = with_label(sequences.filter(col("split").isin(TRAIN, VAL)), vocabulary)
    examples = model.describe(labeled_df, vocabulary, slots).select(
        (col("split") == TRAIN).alias("is_train"),
        size("hist_total_qty").alias("history_len"),
        "label_no",
        array(*PREDICTION_TO_TARGET.values()).cast("array<float>").alias("targets"),
        *FEATURE_TYPES,
    )
    return pack_blocks(examples, ["is_train", "history_len"])


class Trainer:
    """Trains on materialized examples, checkpointing every epoch that improves the validation top-5 hit rate."""

    def __init__(
        self,
        examples: BlockDataset,
        n_train: int,
        heads: PredictionHeads,
        initial_weights: np.ndarray,
        settings: TrainSettings,
        checkpoints: VersionStore,
        basis: dict[str, Any],
    ):
        spark = examples.outline.sparkSession
        check_model_size(spark, heads.n_weights)
        self._context = spark.sparkContext
        self._sums = examples
        self._heads = heads
        self._settings = settings
        self._checkpoints = checkpoints
        self._basis = basis | dataclasses.asdict(settings)
        self._stop_rule = [self._basis.pop(name) for name in EARLY_STOPPING_SETTINGS]

        self._penalty = np.full(heads.n_weights, settings.weight_decay + 1 / n_train)
        heads.split(self._penalty).by_product[:, :-1] += settings.shrinkage / n_train
        heads.split(self._penalty).by_product[:, -1] = 1 / n_train
        self.kept_weights = initial_weights

        self._position: EvaluatedWeights | None = None
        self._memory = Memory.empty(heads.n_weights)
        self.progress = TrainingState(settings.learning_rate)
        self._n_stored_epochs = 0

    def restore(self) -> None:
        """Resume from the latest checkpoint if its inputs and settings match; its stopping criteria may be stricter."""
        manifest = self._checkpoints.latest() or {}
        if manifest.get("basis") == self._basis and all(
            map(operator.le, manifest["stop_rule"], self._stop_rule)
        ):
            self.kept_weights, *arrays = unpack(
                self._checkpoints.files.read(self._state_path(manifest["version"]))
            )
            self._memory, self._position = Memory(*arrays[:2]), EvaluatedWeights(
                *arrays[2:7], HeadCurvature(*arrays[7:])
            )
            self.progress = TrainingState(**manifest["progress"])
            self._n_stored_epochs = len(self.progress.history)
            log.info("resuming after epoch %d", self._n_stored_epochs)

    def save_checkpoint(self) -> None:
        """Checkpoint the current training state and ``kept_weights``, unless the latest epoch is already saved."""
        if len(self.progress.history) > self._n_stored_epochs:
            version, (*position, curvature) = self._checkpoints.unused(), self._position
            state = pack([self.kept_weights, *self._memory, *position, *curvature])
            self._checkpoints.files.create(self._state_path(version), state)
            run_metadata = {"basis": self._basis, "stop_rule": self._stop_rule}
            self._checkpoints.finish(
                version, run_metadata | {"progress": dataclasses.asdict(self.progress)}
            )
            self._n_stored_epochs = len(self.progress.history)

    def epochs(self) -> Iterator[dict[str, Any]]:
        """Train and validate until the run is finished, yielding each epoch's metrics.

        ``kept_weights`` holds the weights of the earliest epoch with the best validation top-5 hit rate, or of the
        latest epoch if there are no validation samples.
        """
        while not self.progress.is_finished(self._settings):
            self._position = current = self._step(
                self._position or self._scan(self.kept_weights)
            )
            metrics = _compute_split_metrics(
                TRAIN, current.train_tally
            ) | _compute_split_metrics(VAL, current.val_tally)
            improved = self.progress.record(metrics, self._settings)
            if improved or len(self.progress.history) == 1 or not current.val_tally[0]:
                self.kept_weights = current.weights
            if improved:
                self.save_checkpoint()
            yield self.progress.history[-1]

    def _step(self, start: EvaluatedWeights) -> EvaluatedWeights:
        direction = self._memory.step(
            start.gradient, self._heads.preconditioner(start.curvature, self._penalty)
        )
        for step_size in self.progress.learning_rate * LINE_SEARCH_STEP_SIZES:
            trial = self._scan(start.weights + step_size * direction)
            if trial.loss <= start.loss * (
                1 + ROUNDING_TOLERANCE
            ) + MIN_SUFFICIENT_DECREASE * step_size * (start.gradient @ direction):
                self._memory = self._memory.after(
                    step_size * direction,
                    trial.gradient - start.gradient,
                    self._settings.memory,
                )
                return trial
        raise FloatingPointError(
            "no step lowers the loss; check that the sequences hold only finite numbers"
        )

    def _scan(self, weights: np.ndarray) -> EvaluatedWeights:
        heads = self._heads
        broadcast_weights = self._context.broadcast(weights)

        def compute_batch_terms(batches: Batches) -> Iterator[Terms]:
            for batch in batches:
                for train_chunk in heads.portions(batch.filter(batch["is_train"])):
                    yield [
                        np.zeros(4),
                        *heads.derive(broadcast_weights.value, train_chunk),
                    ]
                for val_chunk in heads.portions(
                    batch.filter(pc.invert(batch["is_train"]))
                ):
                    yield [
                        heads.tally(broadcast_weights.value, val_chunk),
                        *np.zeros(3 + len(HeadCurvature._fields)),
                    ]

        val_tally, train_tally, *sums = self._sums.total(
            compute_batch_terms, large=heads.n_weights > LARGE_GRADIENT_SIZE
        )
        broadcast_weights.destroy()
        loss, gradient, *curvature = (total / train_tally[0] for total in sums)
        penalty_grad = self._penalty * weights
        penalized_loss = loss + penalty_grad @ weights / 2
        return EvaluatedWeights(
            weights,
            val_tally,
            train_tally,
            penalized_loss,
            gradient + penalty_grad,
            HeadCurvature(*curvature),
        )

    def _state_path(self, version: str) -> str:
        return f"{self._checkpoints.path}/{version}/state.npz"


def _compute_split_metrics(split: str, tally: np.ndarray) -> dict[str, float | None]:
    means = (tally[1:] / tally[0]).tolist() if tally[0] else [None] * 3
    return dict(zip((f"{split}_loss", f"{split}_top5", f"{split}_top10"), means))
