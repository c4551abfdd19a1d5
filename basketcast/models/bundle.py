"""A model and the artifacts needed for inference, saved and versioned as a single unit."""

import dataclasses
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketcast.columns import PAD_NO
from basketcast.models.habit import HabitModel
from basketcast.models.linear import LinearModel
from basketcast.models.network import Network
from basketcast.models.rankings import LABEL_TYPES
from basketcast.operators.evaluation import with_remaining_losses
from basketcast.operators.samples import with_label
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import latest_histories
from basketcast.operators.vocabulary import Vocabulary
from basketcast.settings import DATA_DEFAULTS, DataSettings
from basketcast.sources.tables import VersionStore

_MODEL_CLASSES = {
    model_cls.kind: model_cls for model_cls in (HabitModel, LinearModel, Network)
}


@dataclass(frozen=True)
class Bundle:
    """A model with its vocabulary, scaler, training settings and metric history.

    ``edition`` identifies the model version: separately created bundles share it only if they were loaded from the
    same saved version.
    """

    model: HabitModel | LinearModel | Network
    vocabulary: Vocabulary
    scaler: Scaler | None = None
    settings: DataSettings = DATA_DEFAULTS
    fit_settings: dict[str, Any] = field(default_factory=dict)
    history: list[dict[str, Any]] = field(default_factory=list)
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)

    def predict(self, histories_df: DataFrame) -> DataFrame:
        """Add ``logits``, ``top_products`` and the scaled regression predictions to sequences or latest histories."""
        return self.model.predict(histories_df, self.vocabulary, self.settings.slots)

    def rank(self, histories_df: DataFrame) -> DataFrame:
        """Score like ``predict`` but omit the logits, so that row size does not grow with the product catalog."""
        return self.model.rank(
            histories_df, lit(PAD_NO), self.vocabulary, self.settings.slots
        ).drop(*LABEL_TYPES)

    def judge(self, sequences_df: DataFrame) -> DataFrame:
        """Score like ``rank`` and add the evaluation columns: ``label_no``, ``label_rank`` and the losses."""
        labeled_df = with_label(sequences_df, self.vocabulary)
        return with_remaining_losses(
            self.model.rank(
                labeled_df, col("label_no"), self.vocabulary, self.settings.slots
            )
        )

    def predict_next(self, orders_df: DataFrame) -> DataFrame:
        """Predict each customer's next order by running ``predict`` on ``latest_histories``."""
        return self.predict(self.latest_histories(orders_df))

    def latest_histories(self, orders_df: DataFrame) -> DataFrame:
        """Return the latest history, in the model's input format, for each customer with a full-length history."""
        if self.scaler is None:
            raise ValueError(
                "this bundle has no scaler, so it can only score sequences that are scaled already"
            )
        return latest_histories(orders_df, self.scaler, self.settings.history_len)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle as a new version at ``path``."""
        version_store = VersionStore(spark, path)
        version = version_store.unused()
        self.model.save(spark, f"{version_store.path}/{version}/model")
        self.vocabulary.table.write.parquet(
            f"{version_store.path}/{version}/vocabulary"
        )
        manifest = {
            "model": self.model.kind,
            "scaler": self.scaler and self.scaler.statistics,
            "settings": dataclasses.asdict(self.settings),
            "fit_settings": self.fit_settings,
            "history": self.history,
        }
        version_store.finish(version, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load the latest committed version of the bundle at ``path``."""
        version_store = VersionStore(spark, path)
        manifest = version_store.require_latest()
        version_path = f"{version_store.path}/{manifest['version']}"
        return cls(
            _MODEL_CLASSES[manifest["model"]].load(spark, f"{version_path}/model"),
            Vocabulary(spark.read.parquet(f"{version_path}/vocabulary")),
            manifest["scaler"]
            and Scaler(
                {name: tuple(stats) for name, stats in manifest["scaler"].items()}
            ),
            DataSettings(**manifest["settings"]),
            manifest["fit_settings"],
            manifest["history"],
            version_path,
        )
