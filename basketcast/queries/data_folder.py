"""Helpers for reading the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.models.bundle import Bundle
from basketcast.operators.scaling import Scaler
from basketcast.operators.splitting import clean_and_split
from basketcast.operators.vocabulary import Vocabulary
from basketcast.plans.forecasting import load_bundle_from_tables
from basketcast.session import new_work_dir
from basketcast.sources.exports import unpack_exports


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_stored_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary from ``product_vocab``."""
    return Vocabulary(load(spark, data_dir, "product_vocab"))


def load_stored_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    """Load the scaler from ``scaler_state``."""
    return Scaler.from_table(load(spark, data_dir, "scaler_state"))


def load_stored_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the network from ``network_weights`` and bundle it with its vocabulary and scaler."""
    paths = [
        table_path(data_dir, name)
        for name in ("network_weights", "product_vocab", "scaler_state")
    ]
    return load_bundle_from_tables(spark, *paths)


def load_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean ``order_lines`` and add the ``split`` column."""
    return clean_and_split(load(spark, data_dir, "order_lines"))


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived ``order_exports`` as CSV files into a new directory and return its path."""
    export_dir = new_work_dir(spark, "exports")
    unpack_exports(load(spark, data_dir, "order_exports"), export_dir)
    return export_dir
