"""Queries for customer order histories and the sliding-window sequences built from them."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import sequences
from basketcast.operators.orders import aggregate_orders
from basketcast.operators.scaling import Scaler, fit_scaler
from basketcast.operators.splitting import split_by_time
from basketcast.plans.preparation import bucket_orders, prepare_sequences
from basketcast.queries.data_folder import load, load_stored_scaler, table_path
from basketcast.session import materialize, new_work_dir
from basketcast.sources.warehouse import build_warehouse_lines

# Warehouse customers order too infrequently for the default history length of 15.
WAREHOUSE_HISTORY_LEN = 3


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences of 15 stored orders plus a target order, and write them with their scaler and vocabulary."""
    return prepare_sequences(
        spark, table_path(data_dir, "stored_orders"), new_work_dir(spark, "prepared")
    )


def build_sequences_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``build_sequences``, but bucket the orders by customer first so that windowing needs no shuffle."""
    output_dir = new_work_dir(spark, "prepared")
    bucket_orders(spark, table_path(data_dir, "stored_orders"), output_dir)
    return prepare_sequences(spark, f"{output_dir}/bucketed_orders", output_dir)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with enough orders in a split to yield a sequence."""
    return sequences.find_eligible_customers(load(spark, data_dir, "stored_orders"))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position in its customer's history and the gaps in days to the previous and next orders."""
    return sequences.compute_order_gaps(load(spark, data_dir, "stored_orders"))


def latest_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 15 most recent orders, scaled for inference."""
    return sequences.latest_histories(
        load(spark, data_dir, "stored_orders"), load_stored_scaler(spark, data_dir)
    )


def warehouse_order_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences of three orders plus a target order from the ``lineitem``, ``orders`` and ``part`` tables."""
    lines_df = build_warehouse_lines(
        *(load(spark, data_dir, name) for name in ("lineitem", "orders", "part"))
    )
    orders_df = aggregate_orders(
        split_by_time(materialize(lines_df, "warehouse-lines"))
    )
    orders_df = materialize(
        orders_df.drop("units", "declared_skus"), "warehouse-orders"
    )
    scaler = Scaler.from_table(fit_scaler(orders_df))
    return sequences.build_sequences(orders_df, scaler, WAREHOUSE_HISTORY_LEN).drop(
        "employee_id", "route_id"
    )
