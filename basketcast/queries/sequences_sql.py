"""DuckDB SQL equivalents of the ``sequences`` queries."""

from basketcast.queries.lines_sql import split_by_time
from basketcast.queries.orders_sql import (
    ORDER_KEY_SQL,
    ORDERS_WITH_MEASURES,
    fit_scaler_sql,
    aggregate_orders,
    standardize,
)

_ORDER_SORT_SQL = "order_date, order_id, employee_id, route_id"


def sequences(
    orders_sql: str, partition_key: str, scaler: str, history_len: int = 15
) -> str:
    """Return SQL that builds sequences from ``orders_sql``, which must include the measure columns.

    The ``scaler`` query can reference those orders through the ``measured`` CTE.
    """
    return f"""
    WITH measured AS ({orders_sql}), scaler AS ({scaler}),
    steps AS (
        SELECT *, {standardize("total_qty", "scaler")} AS qty, {standardize("num_skus", "scaler")} AS skus,
               row_number() OVER in_series - 1 AS order_no, lag(order_date) OVER in_series AS previous_date,
               ln(1 + order_date - previous_date) AS gap
        FROM measured WINDOW in_series AS (PARTITION BY {partition_key} ORDER BY {_ORDER_SORT_SQL}))
    SELECT {partition_key}, order_no - {history_len} AS seq_no,
           first(employee_id) OVER past AS employee_id, first(route_id) OVER past AS route_id,
           list(products) OVER past AS hist_products, list(quantities) OVER past AS hist_quantities,
           list(qty) OVER past AS hist_total_qty, list(skus) OVER past AS hist_num_skus,
           [0::DOUBLE] || (list(gap) OVER past)[2:] AS hist_days_between,
           products AS target_products, quantities AS target_quantities, qty AS target_total_qty,
           skus AS target_num_skus, gap AS days_until_next, previous_date AS last_hist_date, order_date AS target_date
    FROM steps
    WINDOW past AS (PARTITION BY {partition_key} ORDER BY order_no ROWS BETWEEN {history_len} PRECEDING AND 1 PRECEDING)
    QUALIFY order_no >= {history_len}"""


BUILD_SEQUENCES = sequences(
    ORDERS_WITH_MEASURES, "split, customer_id", fit_scaler_sql("FROM measured")
)
BUILD_SEQUENCES_FROM_BUCKETS = BUILD_SEQUENCES

ELIGIBLE_CUSTOMERS = """
SELECT split, customer_id, count(*) AS n_orders, count(*) - 15 AS n_samples,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM stored_orders GROUP BY split, customer_id HAVING count(*) > 15"""

ORDER_GAPS = f"""
SELECT split, {ORDER_KEY_SQL}, row_number() OVER in_series - 1 AS order_no,
       (order_date - lag(order_date) OVER in_series)::INT AS days_since_previous,
       (lead(order_date) OVER in_series - order_date)::INT AS days_to_next,
       ln(1 + days_to_next) AS log_days_to_next
FROM stored_orders WINDOW in_series AS (PARTITION BY split, customer_id ORDER BY {_ORDER_SORT_SQL})"""

LATEST_CUSTOMER_HISTORIES = f"""
WITH steps AS (
    SELECT *, {standardize("total_qty")} AS qty, {standardize("num_skus")} AS skus,
           row_number() OVER in_series - count(*) OVER (PARTITION BY customer_id) + 15 AS step,
           ln(1 + order_date - lag(order_date) OVER in_series) AS gap
    FROM ({ORDERS_WITH_MEASURES}) WINDOW in_series AS (PARTITION BY customer_id ORDER BY {_ORDER_SORT_SQL}, split))
SELECT customer_id, arg_min(employee_id, step) AS employee_id, arg_min(route_id, step) AS route_id,
       list(products ORDER BY step) AS hist_products, list(quantities ORDER BY step) AS hist_quantities,
       list(qty ORDER BY step) AS hist_total_qty, list(skus ORDER BY step) AS hist_num_skus,
       list(if(step = 1, 0, gap) ORDER BY step) AS hist_days_between, max(order_date) AS last_hist_date
FROM steps WHERE step >= 1 GROUP BY customer_id HAVING count(*) = 15"""

WAREHOUSE_LINES = """
SELECT row_number() OVER (ORDER BY l_orderkey, l_linenumber NULLS FIRST, l_partkey, l_quantity) AS line_seq,
       l_orderkey AS order_id, coalesce(o_custkey::VARCHAR, 'UNKNOWN') AS customer_id, o_orderdate::DATE AS order_date,
       coalesce(p_brand || '/' || p_type, 'UNKNOWN') AS product_code, l_quantity AS quantity,
       '' AS employee_id, '' AS route_id, '' AS unit, 0 AS declared_skus
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
WHERE o_orderdate IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0"""

WAREHOUSE_ORDERS = aggregate_orders(
    split_by_time(WAREHOUSE_LINES), f"split, {ORDER_KEY_SQL}"
)

WAREHOUSE_ORDER_SEQUENCES = f"""
SELECT * EXCLUDE (employee_id, route_id)
FROM ({sequences(WAREHOUSE_ORDERS, "split, customer_id", fit_scaler_sql("FROM measured"), history_len=3)})"""
