"""Order queries: line-to-order aggregation, data quality checks, size statistics and feature scaling."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.columns import MEASURES, ORDER_KEY
from basketcast.operators import orders, scaling, sizing, sketches
from basketcast.plans import preparation
from basketcast.plans.load_report import report_orders
from basketcast.queries.data_folder import (
    load,
    load_split_lines,
    load_stored_scaler,
    table_path,
)
from basketcast.queries.lines import clean_order_lines
from basketcast.session import new_work_dir


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the merged raw lines, split them by time, aggregate them into orders and write the result."""
    return preparation.prepare_orders(
        spark, table_path(data_dir, "order_lines"), new_work_dir(spark, "prepared")
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order preparation and return its stored load report: per-split statistics and control totals for all lines."""
    output_dir = new_work_dir(spark, "prepared")
    preparation.prepare_orders(spark, table_path(data_dir, "order_lines"), output_dir)
    return preparation.PreparedTables(spark, output_dir).load_report.read()


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and mean order sizes per split; warn if actual and declared line counts differ."""
    return report_orders(_load_order_totals_by_split(spark, data_dir))


def sku_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose actual line count differs from the declared count."""
    return orders.find_mismatched_orders(_load_order_totals_by_split(spark, data_dir))


def fragmented_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that map to multiple orders because of a split boundary or conflicting fields."""
    return orders.find_fragmented_order_ids(
        _load_order_totals_by_split(spark, data_dir)
    )


def history_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible customers and samples for each history length from 1 to 20."""
    return sizing.sweep_history_lengths(
        _load_order_totals_by_split(spark, data_dir), range(1, 21)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, sample and batch counts and the vocabulary size that the stored orders would yield."""
    return sizing.dataset_summary(load(spark, data_dir, "stored_orders"))


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost and the padding added when stored baskets are resized to ten slots."""
    return sizing.truncation_report(load(spark, data_dir, "stored_orders"))


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of basket size, order quantity and orders per customer."""
    return sketches.approx_size_quantiles(_load_orders_with_measures(spark, data_dir))


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the stored training orders and write its means and standard deviations."""
    scaler_table = preparation.PreparedTables(
        spark, new_work_dir(spark, "scaler")
    ).scaler
    return scaler_table.replace(
        scaling.fit_scaler(_load_orders_with_measures(spark, data_dir))
    )


def scale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order's line count and total quantity, both raw and standardized with the stored scaler."""
    measures_df = _load_orders_with_measures(spark, data_dir).select(
        "split", *ORDER_KEY, *MEASURES
    )
    return scaling.scale_orders(measures_df, load_stored_scaler(spark, data_dir))


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of order sizes relative to the stored scaler."""
    totals_df = orders.aggregate_order_totals(clean_order_lines(spark, data_dir))
    return scaling.compute_scaler_drift(totals_df, load_stored_scaler(spark, data_dir))


def _load_order_totals_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.aggregate_order_totals(load_split_lines(spark, data_dir))


def _load_orders_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.with_basket_measures(load(spark, data_dir, "stored_orders"))
