"""Queries over raw order lines: cleaning, data quality checks and chronological splits."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import cleaning, sketches, splitting
from basketcast.plans.loading import quarantine_lines
from basketcast.queries.data_folder import load, load_split_lines, table_path
from basketcast.session import new_work_dir


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the order lines, keeping those with a valid date and a positive quantity."""
    return cleaning.clean_lines(load(spark, data_dir, "order_lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single audit row with counts of lines read, dropped and kept, plus control totals."""
    return cleaning.cleaning_audit(load(spark, data_dir, "order_lines"))


def quarantine_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines excluded from orders and return each with its rejection reason and the fields to correct."""
    rejected_df = quarantine_lines(
        spark, table_path(data_dir, "order_lines"), new_work_dir(spark, "quarantine")
    )
    return rejected_df.select(
        "line_seq", "reason", "customer_id", "order_id", "order_date", "quantity"
    )


def unknown_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that cleaning trims or replaces with 'UNKNOWN'."""
    return cleaning.unknown_value_profile(load(spark, data_dir, "order_lines"))


def split_lines_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned line to train, val or test using an exact chronological 60/20/20 split."""
    return load_split_lines(spark, data_dir).select("line_seq", "order_date", "split")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, line count and distinct customer count of each split."""
    return splitting.split_profile(load_split_lines(spark, data_dir))


def approx_split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the end dates of the train and val splits in a single pass."""
    return splitting.find_split_end_dates(load(spark, data_dir, "order_lines"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers and order IDs, per month and overall."""
    return sketches.approx_active_customers(clean_order_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least roughly 0.5% of lines, to limit the classes for a large catalogue."""
    return sketches.approx_frequent_products(clean_order_lines(spark, data_dir))
