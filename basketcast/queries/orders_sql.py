"""DuckDB SQL equivalents of the ``orders`` queries."""

from basketcast.queries.lines_sql import (
    CLEAN_ORDER_LINES,
    CLEANING_AUDIT,
    SPLIT_LINES,
    SPLIT_PROFILE,
)

ORDER_KEY_SQL = "order_id, customer_id, employee_id, route_id, order_date"
BASKET_AGGREGATES = """
    list(product_code ORDER BY line_seq) AS products, list(quantity ORDER BY line_seq) AS quantities,
    list(unit ORDER BY line_seq) AS units, first(declared_skus ORDER BY line_seq) AS declared_skus,
    count(*) AS num_skus, sum(quantity) AS total_qty"""


def aggregate_orders(lines_sql: str, group_key: str) -> str:
    """Return SQL that aggregates the rows of ``lines_sql`` into one order per ``group_key``."""
    return f"SELECT {group_key}, {BASKET_AGGREGATES} FROM ({lines_sql}) WHERE order_id IS NOT NULL GROUP BY {group_key}"


def standardize(measure: str, scaler: str = "scaler_state") -> str:
    """Return a SQL expression for the z-score of ``measure``, using the statistics in the ``scaler`` table."""
    from_clause = f"FROM {scaler} WHERE measure_name = '{measure}'"
    return f"({measure} - (SELECT mean_value {from_clause})) / (SELECT std_value + 1e-8 {from_clause})"


def fit_scaler_sql(orders_sql: str) -> str:
    """Return SQL that fits the scaler on the train split of ``orders_sql``, which must include the measure columns."""
    return " UNION ALL".join(
        f"""
        SELECT '{measure}' AS measure_name, count(*) AS n_orders, coalesce(avg({measure}), 0) AS mean_value,
               coalesce(stddev_samp({measure}), 1) AS std_value
        FROM ({orders_sql}) WHERE split = 'train'"""
        for measure in ("num_skus", "total_qty")
    )


ORDERS_WITH_MEASURES = "SELECT *, len(products) AS num_skus, list_sum(quantities) AS total_qty FROM stored_orders"
UNSPLIT_ORDERS = aggregate_orders(CLEAN_ORDER_LINES, ORDER_KEY_SQL)
PREPARE_ORDERS = aggregate_orders(SPLIT_LINES, f"split, {ORDER_KEY_SQL}")
FIT_SCALER = fit_scaler_sql(ORDERS_WITH_MEASURES)

ORDER_PROFILE = f"""
SELECT split, count(*) AS n_orders, avg(num_skus) AS mean_num_skus, avg(declared_skus) AS mean_declared_skus,
       avg(total_qty) AS mean_total_qty, abs(avg(num_skus - declared_skus)) > 0.1 AS sku_mismatch
FROM ({PREPARE_ORDERS}) GROUP BY split"""

LOAD_REPORT = f"""
SELECT * REPLACE (coalesce(n_orders, 0) AS n_orders)
FROM ({SPLIT_PROFILE}) LEFT JOIN ({ORDER_PROFILE}) USING (split), ({CLEANING_AUDIT})"""

SKU_MISMATCH_ORDERS = f"""
SELECT split, {ORDER_KEY_SQL}, num_skus, declared_skus, num_skus - declared_skus AS line_difference,
       CASE WHEN declared_skus <= 0 THEN 'undeclared'
            WHEN num_skus < declared_skus THEN 'lines_missing'
            ELSE 'lines_extra' END AS finding
FROM ({PREPARE_ORDERS}) WHERE num_skus <> declared_skus"""

FRAGMENTED_ORDER_IDS = f"""
SELECT order_id, count(*) AS n_orders, sum(num_skus)::BIGINT AS n_lines, count(DISTINCT split) AS n_splits,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT employee_id) AS n_employees,
       count(DISTINCT route_id) AS n_routes, count(DISTINCT order_date) AS n_dates
FROM ({PREPARE_ORDERS}) GROUP BY order_id HAVING count(*) > 1"""

HISTORY_LENGTH_SWEEP = f"""
SELECT split, history_len::INT AS history_len, count(*) FILTER (n > history_len) AS n_eligible,
       sum(greatest(n - history_len, 0))::BIGINT AS n_samples, avg((n > history_len)::INT) AS customer_share
FROM (SELECT split, count(*) AS n, unnest(range(1, 21)) AS history_len
      FROM ({PREPARE_ORDERS}) GROUP BY split, customer_id)
GROUP BY split, history_len"""

ELIGIBLE_TRAIN_PRODUCT_CODES = """
SELECT DISTINCT product_code
FROM (SELECT unnest(products) AS product_code
      FROM (FROM stored_orders WHERE split = 'train' QUALIFY count(*) OVER (PARTITION BY customer_id) > 15))
WHERE product_code NOT IN ('UNKNOWN', '<PAD>', '<UNK>')"""

DATASET_SUMMARY = f"""
SELECT split, sum(n)::BIGINT AS n_orders, count(*) AS n_customers, count(*) FILTER (n > 15) AS n_eligible,
       sum(greatest(n - 15, 0))::BIGINT AS n_samples, ceil(n_samples / 128)::BIGINT AS n_batches,
       (SELECT count(*) + 2 FROM ({ELIGIBLE_TRAIN_PRODUCT_CODES})) AS vocab_size
FROM (SELECT split, count(*) AS n FROM stored_orders GROUP BY split, customer_id) GROUP BY split"""

TRUNCATION_LOSS = f"""
SELECT split, count(*) AS n_orders, sum(num_skus)::BIGINT AS n_lines, count(*) FILTER (num_skus > 10) AS n_truncated,
       sum(len(products[11:]))::BIGINT AS n_lines_cut, coalesce(sum(list_sum(quantities[11:])), 0) AS quantity_cut,
       quantity_cut / sum(total_qty) AS quantity_cut_share,
       sum(10 - len(products[:10])) / (10 * count(*)) AS padding_share
FROM ({ORDERS_WITH_MEASURES}) GROUP BY split"""

SCALE_ORDERS = f"""
SELECT split, {ORDER_KEY_SQL}, num_skus, total_qty,
       {standardize("num_skus")} AS num_skus_scaled, {standardize("total_qty")} AS total_qty_scaled
FROM ({ORDERS_WITH_MEASURES})"""

SCALER_DRIFT = f"""
SELECT month_start, measure_name, count(*) AS n_orders, avg(score) AS scaled_mean, stddev_samp(score) AS scaled_std
FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, unnest(['num_skus', 'total_qty']) AS measure_name,
             unnest([{standardize("num_skus")}, {standardize("total_qty")}]) AS score
      FROM ({UNSPLIT_ORDERS}))
GROUP BY month_start, measure_name"""
