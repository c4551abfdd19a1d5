"""``pyspark.ml`` stages that turn orders into predictions and can be combined with MLlib stages in a ``Pipeline``.

Every estimator is fitted on the train split, or on all rows if there is no ``split`` column. All stages use standard
params, so they support grid search, and are saved and loaded with their pipeline.
"""

from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketcast.columns import TRAIN, VAL
from basketcast.models.bundle import Bundle
from basketcast.models.linear import Recipe, build_examples, fit_linear_models
from basketcast.operators.evaluation import LOSS_COLUMNS, summarize_metrics
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.samples import with_label
from basketcast.operators.scaling import Scaler, fit_scaler
from basketcast.operators.sequences import build_sequences, latest_histories
from basketcast.operators.vectors import with_history_vector
from basketcast.operators.vocabulary import (
    Vocabulary,
    extract_sequence_codes,
    fit_vocabulary,
)
from basketcast.session import materialize
from basketcast.settings import DATA_DEFAULTS, DataSettings

_DEFAULTS = {
    "historyLen": DATA_DEFAULTS.history_len,
    "latestOnly": False,
    "slots": DATA_DEFAULTS.slots,
    "outputCol": "features",
    "inputSet": Recipe().input_set,
    "weightDecay": Recipe().weight_decay,
    "ranked": False,
    "metricName": "hit_rate_5",
}


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_fitted(self.sparkSession, f"{path}/data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> "_Stage":
        stage = super().load(path)
        stage.load_fitted(self.sparkSession, f"{path}/data")
        return stage


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages with keyword-only params. Any other fitted state is saved alongside the params."""

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(
            **{name: value for name, value in _DEFAULTS.items() if self.hasParam(name)}
        )
        self.setParams(**values)

    def setParams(self, **values: Any) -> Self:
        """Set params by name."""
        return self._set(**values)

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save fitted state that is not stored in params."""

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        """Load the state written by ``save_fitted``."""


class _SequenceBuilderParams(_Stage):
    historyLen = Param(
        Params._dummy(), "historyLen", "orders in a history", TypeConverters.toInt
    )
    latestOnly = Param(
        Params._dummy(),
        "latestOnly",
        "cut just the input of a live forecast",
        TypeConverters.toBoolean,
    )


class SequenceBuilderModel(_SequenceBuilderParams, Model):
    """Transforms orders into scaled sequences or, with ``latestOnly``, into each customer's latest history."""

    statistics = Param(
        Params._dummy(), "statistics", "the mean and standard deviation of each measure"
    )

    @property
    def scaler(self) -> Scaler:
        """The fitted scaler."""
        return Scaler(
            {
                name: tuple(mean_std)
                for name, mean_std in self.getOrDefault("statistics").items()
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        build_fn = (
            latest_histories if self.getOrDefault("latestOnly") else build_sequences
        )
        return build_fn(dataset, self.scaler, self.getOrDefault("historyLen"))


class SequenceBuilder(_SequenceBuilderParams, Estimator):
    """Fits the scaler on orders."""

    def _fit(self, dataset: DataFrame) -> SequenceBuilderModel:
        scaler = Scaler.from_table(
            fit_scaler(with_basket_measures(_select_train_rows(dataset)))
        )
        return self._copyValues(SequenceBuilderModel(statistics=scaler.statistics))


class _VectorizerParams(_Stage):
    slots = Param(
        Params._dummy(),
        "slots",
        "lines of a basket that are read",
        TypeConverters.toInt,
    )
    outputCol = Param(
        Params._dummy(),
        "outputCol",
        "the column of the vectors",
        TypeConverters.toString,
    )


class HistoryVectorizerModel(_VectorizerParams, Model):
    """Adds a sparse feature vector per history and, for labeled data, ``label_no`` with class count metadata."""

    vocabulary: Vocabulary

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.table.write.parquet(path)

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        self.vocabulary = Vocabulary(spark.read.parquet(path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "target_products" in dataset.columns:
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.vocabulary.size}
            }
            dataset = with_label(dataset, self.vocabulary).withMetadata(
                "label_no", label_metadata
            )
        return with_history_vector(
            dataset,
            self.vocabulary,
            self.getOrDefault("slots"),
            self.getOrDefault("outputCol"),
        )


class HistoryVectorizer(_VectorizerParams, Estimator):
    """Fits the vocabulary on sequences."""

    def _fit(self, dataset: DataFrame) -> HistoryVectorizerModel:
        model = self._copyValues(HistoryVectorizerModel())
        model.vocabulary = _fit_train_vocabulary(_select_train_rows(dataset))
        return model


class _NextOrderParams(_Stage):
    ranked = Param(
        Params._dummy(),
        "ranked",
        "give ranks and losses instead of logits",
        TypeConverters.toBoolean,
    )


class NextOrderModel(_NextOrderParams, Model):
    """Adds a bundle's ``logits``, ``top_products`` and scaled estimates to sequences or latest histories.

    If ``ranked`` is set, it omits the logits and, for labeled data, adds the label's rank and the losses.
    """

    bundle: Bundle

    @classmethod
    def of(cls, bundle: Bundle) -> "NextOrderModel":
        """Wrap any bundle as a pipeline stage, including one with a trained habit model or a saved network."""
        model = cls()
        model.bundle = bundle
        return model

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.bundle.save(spark, path)

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        self.bundle = Bundle.load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.getOrDefault("ranked"):
            return self.bundle.predict(dataset)
        return (
            self.bundle.judge(dataset)
            if "target_products" in dataset.columns
            else self.bundle.rank(dataset)
        )


class NextOrderEstimator(_NextOrderParams, Estimator):
    """Fits the vocabulary and the linear models for all four targets on sequences."""

    slots = Param(
        Params._dummy(),
        "slots",
        "lines of a basket that are read",
        TypeConverters.toInt,
    )
    inputSet = Param(
        Params._dummy(),
        "inputSet",
        "'basic' or 'full' history inputs",
        TypeConverters.toString,
    )
    weightDecay = Param(
        Params._dummy(),
        "weightDecay",
        "the penalty on squared weights",
        TypeConverters.toFloat,
    )

    def _fit(self, dataset: DataFrame) -> NextOrderModel:
        train_df = _select_train_rows(dataset)
        slots = self.getOrDefault("slots")
        spec = Recipe(*map(self.getOrDefault, ("inputSet", "weightDecay")))
        vocabulary = _fit_train_vocabulary(train_df)
        (model,) = fit_linear_models(
            build_examples(train_df, vocabulary, [spec], slots), vocabulary.size, [spec]
        )
        return self._copyValues(
            NextOrderModel.of(
                Bundle(model, vocabulary, settings=DataSettings(slots=slots))
            )
        )


class NextOrderEvaluator(_Stage, Evaluator):
    """Evaluates ``ranked`` predictions for MLlib model selection, on the validation split or all rows if unsplit."""

    metricName = Param(
        Params._dummy(),
        "metricName",
        "'hit_rate_5', 'hit_rate_10' or a loss",
        TypeConverters.toString,
    )

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metricName") not in LOSS_COLUMNS

    def _evaluate(self, dataset: DataFrame) -> float:
        val_df = (
            dataset.filter(col("split") == VAL)
            if "split" in dataset.columns
            else dataset
        )
        (metric,) = (
            summarize_metrics(val_df, [])
            .select(self.getOrDefault("metricName"))
            .first()
        )
        if metric is None:
            raise ValueError("there are no val sequences to judge a model by")
        return metric


def bundle_to_stages(bundle: Bundle) -> list[Model]:
    """Convert a bundle that has a scaler into ``PipelineModel`` stages that make the same predictions from orders."""
    sequence_builder = SequenceBuilderModel(
        historyLen=bundle.settings.history_len, statistics=bundle.scaler.statistics
    )
    return [sequence_builder, NextOrderModel.of(bundle)]


def _select_train_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(col("split") == TRAIN)
        if "split" in df.columns
        else df.withColumn("split", lit(TRAIN))
    )


def _fit_train_vocabulary(train_df: DataFrame) -> Vocabulary:
    return Vocabulary(
        materialize(fit_vocabulary(extract_sequence_codes(train_df)), "vocabulary")
    )
