"""Linear next-order models: a choice model for the first product and a linear regression for each estimate.

They are fitted in a few scans and applied without a shuffle.
"""

import dataclasses
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit

from basketcast.columns import PREDICTION_TO_TARGET, TOP_PRODUCTS, TRAIN
from basketcast.models.blocks import BlockDataset, pack_blocks
from basketcast.models.choice import (
    Chooser,
    build_choice_problem,
    compute_label_log_priors,
)
from basketcast.models.features import with_features
from basketcast.models.newton import minimize_with_aggregator
from basketcast.models.regression import Line, build_huber_problem
from basketcast.operators.samples import SLOTS, with_label
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import materialize, temporary_tables
from basketcast.settings import TRAIN_DEFAULTS
from basketcast.sources.files import FileSystem

# Huber delta per estimate: quantity uses Huber loss, while the others use squared error (infinite delta).
THRESHOLDS = {"pred_num_skus": math.inf, "pred_total_qty": 1.0, "pred_days": math.inf}
LINE_TOLERANCE = 1e-4

_SAMPLE_KEYS = ("sample_id", "split", "customer_id", "seq_no")


@dataclass(frozen=True)
class Recipe:
    """Configuration of a linear model: its input set, its weight decay, and which components to fit."""

    input_set: str = "basic"
    weight_decay: float = TRAIN_DEFAULTS.weight_decay
    products: bool = True
    estimates: bool = True

    @property
    def habits(self) -> str:
        """The name of the per-product feature column."""
        return f"{self.input_set}_habits"

    @property
    def sizes(self) -> str:
        """The name of the per-history feature column."""
        return f"{self.input_set}_sizes"

    @property
    def features(self) -> list[str]:
        """The feature columns required by the enabled components."""
        return (["seen", self.habits] if self.products else []) + (
            [self.sizes] if self.estimates else []
        )


@dataclass(frozen=True)
class LinearModel:
    """A fitted ``Recipe``. Estimates are clipped to the training target ``ranges`` to guard against outliers."""

    recipe: Recipe
    chooser: Chooser | None = None
    lines: dict[str, Line] = field(default_factory=dict)
    ranges: dict[str, list[float]] = field(default_factory=dict)

    kind = "linear"

    def outputs(self) -> dict[str, Column]:
        """Return column expressions for ``logits`` and the estimates, omitting any the model does not have."""
        outputs = (
            {"logits": self.chooser.logits(col("seen"), col(self.recipe.habits))}
            if self.chooser
            else {}
        )
        return outputs | self._estimates()

    def judged(self, label: Column) -> dict[str, Column]:
        """Like ``outputs``, but return the rank and loss of ``label`` instead of the logits."""
        return self._estimates() | self.chooser.judged(
            col("seen"), col(self.recipe.habits), label
        )

    def best(self) -> Column:
        """Return a column expression for the top products and their probabilities."""
        return self.chooser.best(col("seen"), col(self.recipe.habits), TOP_PRODUCTS)

    def apply(self, examples: DataFrame) -> DataFrame:
        """Replace the features with ``outputs`` and, given a choice model, ``top_products`` and their probabilities."""
        predictions_df = examples.withColumns(self.outputs())
        if self.chooser:
            top_k_cols = {
                "top_products": col("best.product_no"),
                "top_probabilities": col("best.probability"),
            }
            predictions_df = predictions_df.withColumn("best", self.best()).withColumns(
                top_k_cols
            )
        return predictions_df.drop(
            "best", "seen", self.recipe.habits, self.recipe.sizes
        )

    def predict(
        self, histories: DataFrame, vocabulary: Vocabulary, slots: int = SLOTS
    ) -> DataFrame:
        """Compute features for sequences or latest histories, then ``apply`` the model."""
        return self.apply(
            with_features(histories, vocabulary, [self.recipe.input_set], slots)
        )

    def rank(
        self,
        histories: DataFrame,
        label: Column,
        vocabulary: Vocabulary,
        slots: int = SLOTS,
    ) -> DataFrame:
        """Like ``predict``, but add the rank and loss of ``label`` instead of logits and probabilities."""
        if self.chooser is None:
            raise ValueError("this model has only estimates, so it ranks no products")
        outputs = {"top_products": self.best()["product_no"], **self.judged(label)}
        features_df = with_features(
            histories, vocabulary, [self.recipe.input_set], slots
        )
        return features_df.withColumns(outputs).select(*histories.columns, *outputs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        payload = json.loads(FileSystem(spark, path).read(f"{path}/weights.json"))
        regressors = {name: Line(**params) for name, params in payload["lines"].items()}
        choice_model = Chooser(**payload["chooser"]) if payload["chooser"] else None
        return cls(
            Recipe(**payload["recipe"]), choice_model, regressors, payload["ranges"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        FileSystem(spark, path).create(
            f"{path}/weights.json", json.dumps(dataclasses.asdict(self)).encode()
        )

    def _estimates(self) -> dict[str, Column]:
        estimates = {}
        for name, regressor in self.lines.items():
            low, high = map(lit, self.ranges[name])
            estimates[name] = least(
                greatest(regressor.estimate(col(self.recipe.sizes)), low), high
            )
        return estimates


def build_examples(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    recipes: Sequence[Recipe],
    slots: int = SLOTS,
) -> DataFrame:
    """Return the keys, label, targets and features for each sequence."""
    key_cols = [name for name in _SAMPLE_KEYS if name in sequences.columns]
    input_sets = sorted({spec.input_set for spec in recipes})
    feature_cols = sorted({name for spec in recipes for name in spec.features})
    examples = with_features(
        with_label(sequences, vocabulary), vocabulary, input_sets, slots
    )
    return examples.select(
        *key_cols, "label_no", *PREDICTION_TO_TARGET.values(), *feature_cols
    )


def materialize_examples(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    recipes: Sequence[Recipe],
    slots: int = SLOTS,
) -> DataFrame:
    """Materialize ``build_examples`` so that a job that fits and predicts on the same examples computes them once."""
    return materialize(
        build_examples(sequences, vocabulary, recipes, slots), "examples"
    )


@temporary_tables()
def fit_linear_models(
    examples: DataFrame, n_products: int, recipes: Sequence[Recipe]
) -> list[LinearModel]:
    """Fit one model per spec. Training examples are packed into blocks once, and all models share each scan of them."""
    target_cols = ["label_no", *PREDICTION_TO_TARGET.values()]
    feature_cols = {name for spec in recipes for name in spec.features}
    train_df = examples.filter(col("split") == TRAIN).select(
        *target_cols, *sorted(feature_cols)
    )
    train_blocks = BlockDataset(
        materialize(
            pack_blocks(train_df, target_cols), "example-blocks", large_rows=True
        )
    )
    if (example := train_blocks.first()) is None:
        raise ValueError("there are no train sequences to fit a model on")
    (first_row,) = example.to_pylist()
    log_priors = (
        compute_label_log_priors(train_blocks.outline, n_products)
        if any(spec.products for spec in recipes)
        else None
    )
    target_ranges = (
        _compute_target_ranges(train_blocks.outline)
        if any(spec.estimates for spec in recipes)
        else {}
    )

    problems = {}
    for spec in recipes:
        habits_col = spec.habits
        sizes_col = spec.sizes
        weight_decay = spec.weight_decay
        if spec.products:
            problems[spec, "logits"] = build_choice_problem(
                "seen",
                habits_col,
                len(first_row[habits_col][0]),
                log_priors,
                weight_decay,
            )
        for name, target in PREDICTION_TO_TARGET.items() if spec.estimates else ():
            n_sizes = len(first_row[sizes_col])
            problems[spec, name] = build_huber_problem(
                sizes_col,
                n_sizes,
                target,
                THRESHOLDS[name],
                weight_decay,
                LINE_TOLERANCE,
            )
    weights = dict(
        zip(problems, minimize_with_aggregator(train_blocks, list(problems.values())))
    )
    return [
        LinearModel(
            spec,
            (
                Chooser.from_weights(log_priors, weights[spec, "logits"])
                if spec.products
                else None
            ),
            {
                name: Line.from_weights(weights[spec, name])
                for name in PREDICTION_TO_TARGET
                if spec.estimates
            },
            target_ranges,
        )
        for spec in recipes
    ]


def _compute_target_ranges(train_df: DataFrame) -> dict[str, list[float]]:
    min_max_exprs = [
        array(F.min(target), F.max(target)).alias(name)
        for name, target in PREDICTION_TO_TARGET.items()
    ]
    return train_df.agg(*min_max_exprs).first().asDict()
