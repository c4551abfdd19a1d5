"""Jobs that prepare training data: raw lines to orders, to sequences, to fixed-shape samples.

Each stage is written before the next one starts, along with lineage metadata recording its inputs
and settings. With ``resume``, a stage whose lineage is unchanged is reused instead of recomputed.
"""

import dataclasses
import logging
import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from basketcast.columns import PREDICTION_TO_TARGET, UNLISTED_NO, require_columns
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.samples import (
    check_history_length,
    samples_from_orders,
    to_fixed_shape,
    with_label,
)
from basketcast.operators.scaling import Scaler, fit_scaler
from basketcast.operators.sequences import build_sequences, select_series_columns
from basketcast.operators.vectors import with_history_vector
from basketcast.operators.vocabulary import (
    Vocabulary,
    extract_order_codes,
    fit_vocabulary,
)
from basketcast.plans.load_report import ObservedLoad
from basketcast.plans.loading import load_exports, read_raw_lines
from basketcast.session import repartition_for_parallelism, temporary_tables
from basketcast.settings import DATA_DEFAULTS, DataSettings
from basketcast.sources.bucketed import BucketedOrders
from basketcast.sources.tables import VersionedTable, get_table_fingerprint, read_table

log = logging.getLogger(__name__)


class PreparedTables:
    """The tables that the preparation jobs write to one output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = VersionedTable(spark, f"{folder}/orders", partition_by=["split"])
        self.load_report = VersionedTable(spark, f"{folder}/load_report")
        self.scaler = VersionedTable(spark, f"{folder}/scaler")
        self.sequences = VersionedTable(
            spark, f"{folder}/sequences", partition_by=["split"]
        )
        self.vocabulary = VersionedTable(spark, f"{folder}/vocabulary")
        self.samples = VersionedTable(
            spark, f"{folder}/samples", partition_by=["split"]
        )
        self.features = VersionedTable(
            spark, f"{folder}/features", partition_by=["split"]
        )

    def settings(self) -> DataSettings:
        """Return the settings used to build the stored sequences."""
        return DataSettings(**self.sequences.notes()["basis"]["settings"])

    def account(self) -> DataFrame:
        """Summarize the stored orders, sequences and samples per split, along with the vocabulary size."""
        orders = self.orders.read().select("split", "num_skus", "total_qty")
        sequences = self.sequences.read().select("split", "seq_no")
        samples = self.samples.read().select("split", "label_no")
        return (
            orders.unionByName(sequences, allowMissingColumns=True)
            .unionByName(samples, allowMissingColumns=True)
            .groupBy("split")
            .agg(
                F.count("num_skus").alias("n_orders"),
                F.sum("num_skus").alias("n_lines"),
                F.sum("total_qty").alias("total_qty"),
                F.count("seq_no").alias("n_sequences"),
                F.count("label_no").alias("n_samples"),
                count_if(col("label_no") == UNLISTED_NO).alias("n_unknown_labels"),
            )
            .withColumn("vocab_size", self.vocabulary.read().agg(F.count("*")).scalar())
        )


def prepare_orders(
    spark: SparkSession,
    lines_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Clean raw lines, split them chronologically, aggregate them, and write ``orders`` and ``load_report``."""
    tables = PreparedTables(spark, output)
    lineage = _basis(spark, settings, lines_path)
    if (
        resume
        and tables.orders.is_made_from(lineage)
        and tables.load_report.is_made_from(lineage)
    ):
        return tables.orders.read()
    load = ObservedLoad(read_raw_lines(spark, lines_path), settings)
    orders = tables.orders.replace(load.orders(), basis=lineage)
    tables.load_report.replace(load.report(orders), basis=lineage)
    return orders


def prepare_orders_from_exports(
    spark: SparkSession,
    exports_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Parse CSV exports once into the ``raw_lines`` table, then run ``prepare_orders`` on it."""
    load_exports(spark, exports_path, output)
    return prepare_orders(spark, f"{output}/raw_lines", output, settings)


@temporary_tables()
def bucket_orders(
    spark: SparkSession, orders_path: str, output: str, n_buckets: int | None = None
) -> DataFrame:
    """Write orders to ``bucketed_orders`` so that ``prepare_sequences`` does not need to shuffle them again."""
    return BucketedOrders(spark, f"{output}/bucketed_orders", n_buckets).replace(
        read_table(spark, orders_path)
    )


@temporary_tables()
def prepare_sequences(
    spark: SparkSession,
    orders_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Build and write the ``scaler``, ``sequences`` and train-sequence ``vocabulary`` tables from split orders."""
    tables = PreparedTables(spark, output)
    orders = select_series_columns(read_table(spark, orders_path))
    require_columns(orders, ["split"], "orders")
    lineage = _basis(spark, settings, orders_path)
    scaler = Scaler.from_table(
        tables.scaler.ensure(
            lambda: fit_scaler(with_basket_measures(orders)), lineage, resume
        )
    )

    def compute_sequences() -> DataFrame:
        bucketed = BucketedOrders(spark, orders_path)
        if not bucketed.is_bucketed():
            return build_sequences(orders, scaler, settings.history_len)
        non_skewed = build_sequences(
            bucketed.ordinary(),
            scaler,
            settings.history_len,
            bucketed.longest_ordinary(),
        )
        return non_skewed.union(
            build_sequences(bucketed.busy(), scaler, settings.history_len)
        )

    sequences = tables.sequences.ensure(compute_sequences, lineage, resume)
    tables.vocabulary.ensure(
        lambda: fit_vocabulary(extract_order_codes(orders, settings.history_len)),
        lineage,
        resume,
    )
    return sequences


@temporary_tables()
def prepare_samples(
    spark: SparkSession,
    sequences_path: str,
    vocabulary_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Encode and pad sequences and store them as ``samples``; fails on histories of unequal length."""
    sequences = check_history_length(read_table(spark, sequences_path))
    samples = to_fixed_shape(
        repartition_for_parallelism(sequences),
        Vocabulary(read_table(spark, vocabulary_path)),
        settings.slots,
    )
    return _log_sample_counts(
        PreparedTables(spark, output).samples.replace(samples), settings
    )


@temporary_tables()
def prepare_features(
    spark: SparkSession,
    sequences_path: str,
    vocabulary_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
) -> DataFrame:
    """Write each sequence to ``features`` as one sparse vector and four targets, ready for MLlib estimators."""
    vocabulary = Vocabulary(read_table(spark, vocabulary_path))
    sequences = repartition_for_parallelism(
        check_history_length(read_table(spark, sequences_path))
    )
    key_cols = (
        ["sample_id"] if "sample_id" in sequences.columns else ["customer_id", "seq_no"]
    )
    vectors = with_history_vector(
        with_label(sequences, vocabulary), vocabulary, settings.slots
    )
    columns = [
        *key_cols,
        "split",
        "features",
        "label_no",
        *PREDICTION_TO_TARGET.values(),
    ]
    return PreparedTables(spark, output).features.replace(vectors.select(*columns))


@temporary_tables()
def prepare_training_data(
    spark: SparkSession,
    lines_path: str,
    output: str,
    settings: DataSettings = DATA_DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Run all preparation stages, from raw lines to the ``samples`` table."""
    tables = PreparedTables(spark, output)
    orders = prepare_orders(spark, lines_path, output, settings, resume)
    prepare_sequences(spark, tables.orders.path, output, settings, resume)

    def compute_samples() -> DataFrame:
        scaler = Scaler.from_table(tables.scaler.read())
        vocabulary = Vocabulary(tables.vocabulary.read())
        return samples_from_orders(orders, scaler, vocabulary, settings)

    lineage = _basis(
        spark, settings, tables.orders.path, tables.scaler.path, tables.vocabulary.path
    )
    return _log_sample_counts(
        tables.samples.ensure(compute_samples, lineage, resume), settings
    )


def _log_sample_counts(samples: DataFrame, settings: DataSettings) -> DataFrame:
    for split, count in samples.groupBy("split").count().collect():
        log.info(
            "%s: %d samples in %d batches",
            split,
            count,
            math.ceil(count / settings.batch_size),
        )
    return samples


def _basis(
    spark: SparkSession, settings: DataSettings, *input_paths: str
) -> dict[str, Any]:
    return {
        "inputs": [get_table_fingerprint(spark, path) for path in input_paths],
        "settings": dataclasses.asdict(settings),
    }
