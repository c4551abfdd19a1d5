"""Time series operators for customer orders: order gaps, sliding windows and latest histories.

A series is one customer's orders, further partitioned by ``split`` when that column is present.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from basketcast.columns import (
    MEASURES,
    ORDER_KEY,
    ORDER_SORT,
    require_columns,
    with_split_key,
)
from basketcast.functions.baskets import basket_measures
from basketcast.functions.days import log_days
from basketcast.operators.joins import KeySet, join_group_summary
from basketcast.operators.orders import with_basket_measures
from basketcast.operators.scaling import Scaler
from basketcast.operators.windows import apply_sliced_window
from basketcast.session import materialize
from basketcast.settings import DATA_DEFAULTS

HISTORY_LEN = DATA_DEFAULTS.history_len

_STEP_COLUMNS = (
    "employee_id",
    "route_id",
    "order_date",
    "products",
    "quantities",
    *MEASURES,
)


def select_series_columns(orders: DataFrame) -> DataFrame:
    """Select the columns required to build sequences, raising if any are missing."""
    required_cols = with_split_key(orders, *ORDER_KEY, "products", "quantities")
    require_columns(orders, required_cols, "orders")
    return orders.select(*required_cols)


def build_sequences(
    orders: DataFrame,
    scaler: Scaler,
    history_len: int = HISTORY_LEN,
    longest_series: int | None = None,
) -> DataFrame:
    """Build one row per window of ``history_len`` consecutive orders in a series, with the next order as the target.

    A series of n orders yields max(n - history_len, 0) rows with a zero-based ``seq_no``. Passing an upper bound
    as ``longest_series`` can avoid the scan for series that need slicing.
    """
    orders_with_measures = with_basket_measures(select_series_columns(orders))
    return build_sliding_windows(
        orders_with_measures, scaler, history_len, longest_series=longest_series
    )


def build_sliding_windows(
    orders: DataFrame,
    scaler: Scaler,
    history_len: int,
    carry: Sequence[str] = (),
    longest_series: int | None = None,
) -> DataFrame:
    """Like ``build_sequences``, but for orders with precomputed measures, whose arrays may be encoded or truncated.

    Columns in ``carry`` are passed through from each sequence's target order and also act as sort tie-breakers.
    """

    def with_history(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "history", collect_list("step").over(window.rowsBetween(-history_len, -1))
        )

    series_key = with_split_key(orders, "customer_id")
    # Scale each order once, before windowing, instead of once per window that contains it.
    step = _step({name: col(name) for name in _STEP_COLUMNS}, scaler)
    steps = orders.select(*series_key, *ORDER_SORT, *carry, step.alias("step"))
    sort_cols = [*ORDER_SORT, *carry]
    windowed = apply_sliced_window(
        steps,
        series_key,
        sort_cols,
        "order_no",
        with_history,
        before=history_len,
        n_rows=longest_series,
    )
    last_date = _last_history_date(history_len)
    return windowed.filter(col("order_no") >= history_len).select(
        *series_key,
        (col("order_no") - history_len).alias("seq_no"),
        *_history_columns(),
        col("step.products").alias("target_products"),
        col("step.quantities").alias("target_quantities"),
        col("step.total_qty").alias("target_total_qty"),
        col("step.num_skus").alias("target_num_skus"),
        log_days(datediff("order_date", last_date)).alias("days_until_next"),
        last_date.alias("last_hist_date"),
        col("order_date").alias("target_date"),
        *carry,
    )


def rescale_sequences(sequences: DataFrame, scaler: Scaler) -> DataFrame:
    """Recompute the scaled history and target measures using ``scaler``."""

    def scale_measure(measure: str, products: Column, quantities: Column) -> Column:
        return scaler.scale(measure, basket_measures(products, quantities)[measure])

    for name in MEASURES:
        history = zip_with(
            "hist_products", "hist_quantities", functools.partial(scale_measure, name)
        )
        target = scale_measure(name, col("target_products"), col("target_quantities"))
        sequences = sequences.withColumns(
            {f"hist_{name}": history, f"target_{name}": target}
        )
    return sequences


def rebuild_sequences(
    orders: DataFrame,
    changed_orders: DataFrame,
    scaler: Scaler,
    history_len: int = HISTORY_LEN,
) -> DataFrame:
    """Recompute the rows of ``build_sequences(orders)`` affected by ``changed_orders``, a subset of ``orders``.

    Sequences that end before a series' first changed date are unaffected. Earlier orders are therefore
    reprocessed only for enough lookback days to fill one history; the rest are counted to offset ``seq_no``.
    Orders from unchanged series are filtered out at read time.
    """
    series_key = with_split_key(orders, "customer_id")
    orders = KeySet(changed_orders.select(*series_key)).matching(orders)
    first_change_dates = changed_orders.groupBy(*series_key).agg(
        F.min("order_date").alias("since")
    )
    n_before_change = when(col("order_date") < col("since"), col("count")).otherwise(0)
    later_days_window = (
        Window.partitionBy(*series_key)
        .orderBy(desc("order_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    restart_points = (
        orders.groupBy(*series_key, "order_date")
        .count()
        .join(first_change_dates, series_key)
        .withColumn(
            "needed",
            coalesce(F.sum(n_before_change).over(later_days_window), lit(0))
            < history_len,
        )
        .groupBy(*series_key, "since")
        .agg(
            F.min(when(col("needed"), col("order_date"))).alias("first_needed"),
            F.sum(when(col("needed"), 0).otherwise(col("count"))).alias("skipped"),
            F.sum("count").alias("n_orders"),
        )
    )
    restart_points = materialize(restart_points, "restarts")
    # Filter on the earliest required date as a literal so predicate pushdown can skip older baskets.
    recent_orders = orders.filter(
        col("order_date") >= restart_points.agg(F.min("first_needed")).first()[0]
    )
    affected_orders = join_group_summary(
        select_series_columns(recent_orders), restart_points, series_key, "n_orders"
    )
    required_orders = materialize(
        affected_orders.filter(col("order_date") >= col("first_needed")),
        "needed-orders",
    )
    return (
        build_sliding_windows(
            with_basket_measures(required_orders),
            scaler,
            history_len,
            carry=["since", "skipped"],
        )
        .filter(col("target_date") >= col("since"))
        .withColumn("seq_no", col("seq_no") + col("skipped"))
        .drop("since", "skipped")
    )


def build_incremental_sequences(
    series_state: DataFrame,
    new_orders: DataFrame,
    scaler: Scaler,
    history_len: int = HISTORY_LEN,
) -> tuple[DataFrame, DataFrame]:
    """Return the append-only sequences produced by ``new_orders`` and the series that need a rebuild instead.

    For each series in ``new_orders``, ``series_state`` holds the prior order count (``n_orders``) and the last
    ``history_len`` orders (``recent``). A series is appendable if it has no sequences yet or all its new orders sort
    after the existing ones. Other series are returned with their first changed ``order_date``, for ``rebuild_sequences``.
    """
    series_key = with_split_key(new_orders, "customer_id")
    latest_order = try_element_at("recent", lit(-1))
    batch_summary = new_orders.groupBy(*series_key).agg(
        F.min(struct(*ORDER_SORT)).alias("first"), count("*").alias("n_new")
    )
    is_in_order = col("first") > struct(
        *(latest_order[name].alias(name) for name in ORDER_SORT)
    )
    status_columns = {
        "goes_on": (col("n_orders") <= history_len) | is_in_order,
        "skipped": col("n_orders") - size("recent"),
    }
    series_status = materialize(
        batch_summary.join(series_state, series_key).withColumns(status_columns),
        "known-series",
    )

    appendable = series_status.filter("goes_on")
    to_append = join_group_summary(
        new_orders,
        appendable.select(*series_key, "skipped", "n_new"),
        series_key,
        "n_new",
    ).drop("n_new")
    orders = materialize(
        to_append.unionByName(
            appendable.select(*series_key, "skipped", inline("recent"))
        ),
        "continued-orders",
    )
    new_sequences = build_sliding_windows(
        with_basket_measures(orders), scaler, history_len, carry=["skipped"]
    )
    renumbered = new_sequences.withColumn(
        "seq_no", col("seq_no") + col("skipped")
    ).drop("skipped")
    return renumbered, series_status.filter("NOT goes_on").select(
        *series_key, "first.order_date"
    )


def collect_recent_orders(
    orders: DataFrame, history_len: int = HISTORY_LEN
) -> DataFrame:
    """Collect each customer's latest ``history_len`` orders across all splits into ``recent``, oldest first."""
    order_struct = struct(
        *ORDER_SORT, *with_split_key(orders), "products", "quantities"
    )
    latest_orders = _select_latest_orders(
        select_series_columns(orders), ["customer_id"], history_len
    )
    return latest_orders.groupBy("customer_id").agg(
        sort_array(collect_list(order_struct)).alias("recent")
    )


def build_histories_from_recent(
    customers: DataFrame, scaler: Scaler, history_len: int = HISTORY_LEN
) -> DataFrame:
    """Replace ``recent`` with the model input columns, keeping only customers with a full history."""

    def to_step(order: Column) -> Column:
        return _step(
            {name: order[name] for name in _STEP_COLUMNS}
            | basket_measures(order.products, order.quantities),
            scaler,
        )

    return (
        customers.filter(size("recent") == history_len)
        .withColumn("history", transform("recent", to_step))
        .select(
            *customers.drop("recent").columns,
            *_history_columns(),
            _last_history_date(history_len).alias("last_hist_date"),
        )
    )


def latest_histories(
    orders: DataFrame, scaler: Scaler, history_len: int = HISTORY_LEN
) -> DataFrame:
    """Return the inference input: the latest history of each customer with at least ``history_len`` orders."""
    return build_histories_from_recent(
        collect_recent_orders(orders, history_len), scaler, history_len
    )


def compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Return each order's position in its series, the days since the previous order and the days until the next."""

    def with_gaps(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "days_since_previous": datediff(
                    "order_date", lag("order_date").over(window)
                ),
                "days_to_next": datediff(lead("order_date").over(window), "order_date"),
            }
        )

    order_key = with_split_key(orders, *ORDER_KEY)
    series_key = with_split_key(orders, "customer_id")
    gaps = apply_sliced_window(
        orders.select(*order_key),
        series_key,
        ORDER_SORT,
        "order_no",
        with_gaps,
        before=1,
        after=1,
    )
    log_days_to_next = log_days(col("days_to_next")).alias("log_days_to_next")
    return gaps.select(
        *order_key, "order_no", "days_since_previous", "days_to_next", log_days_to_next
    )


def find_eligible_customers(
    orders: DataFrame, history_len: int = HISTORY_LEN
) -> DataFrame:
    """Return the series with enough orders to yield at least one sequence."""
    return (
        orders.groupBy(*with_split_key(orders, "customer_id"))
        .agg(
            count("*").alias("n_orders"),
            (count("*") - history_len).alias("n_samples"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .filter(col("n_samples") > 0)
    )


def _select_latest_orders(
    orders: DataFrame, series_key: list[str], limit: int
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so no task receives an entire series.
    newest_first = Window.partitionBy(*series_key).orderBy(
        *map(desc, [*ORDER_SORT, *with_split_key(orders)])
    )
    return (
        orders.withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") <= limit)
        .drop("_age")
    )


def _step(order_fields: dict[str, Column], scaler: Scaler) -> Column:
    """Build the history step struct for an order, with its measures scaled."""
    scaled_fields = order_fields | {
        name: scaler.scale(name, order_fields[name]) for name in MEASURES
    }
    return struct(*(value.alias(name) for name, value in scaled_fields.items()))


def _last_history_date(history_len: int) -> Column:
    return get("history", history_len - 1)["order_date"]


def _history_columns() -> list[Column]:
    """Extract the model input columns from ``history``, an array of steps sorted oldest first."""

    def log_gap(step: Column, index: Column) -> Column:
        previous_step = get("history", greatest(index - 1, lit(0)))
        return log_days(datediff(step["order_date"], previous_step["order_date"]))

    oldest_step = get("history", 0)
    return [
        oldest_step["employee_id"].alias("employee_id"),
        oldest_step["route_id"].alias("route_id"),
        col("history.products").alias("hist_products"),
        col("history.quantities").alias("hist_quantities"),
        col("history.total_qty").alias("hist_total_qty"),
        col("history.num_skus").alias("hist_num_skus"),
        transform("history", log_gap).alias("hist_days_between"),
    ]
