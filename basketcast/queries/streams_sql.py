"""DuckDB SQL equivalents of the final tables produced by the ``streams`` queries."""

from basketcast.queries.evaluation_sql import HIT_RATES_5_AND_10, EVALUATED_SCORES
from basketcast.queries.exports_sql import LOAD_ORDER_EXPORTS
from basketcast.queries.lines_sql import PARSED_LINES, select_valid_lines
from basketcast.queries.orders_sql import ORDERS_WITH_MEASURES, UNSPLIT_ORDERS
from basketcast.queries.sequences_sql import sequences

STREAM_INGEST_EXPORTS = select_valid_lines(LOAD_ORDER_EXPORTS)
STREAM_ORDER_ROLLUP = UNSPLIT_ORDERS
STREAM_SEQUENCES = sequences(
    ORDERS_WITH_MEASURES, "split, customer_id", "FROM scaler_state"
)
STREAM_SEQUENCES_BY_DATE = STREAM_SEQUENCES

STREAM_DAILY_LINE_AUDIT = f"""
SELECT order_date, count(*) AS n_loaded, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND order_id IS NULL) AS n_no_order_id, sum(if(kept, quantity, 0)) AS kept_qty
FROM (SELECT *, order_date IS NOT NULL AND quantity > 0 AS kept FROM ({PARSED_LINES})) GROUP BY order_date"""

STREAM_MODEL_MONITOR = f"""
SELECT model_name, date_trunc('week', target_date)::DATE AS week_start, count(*) AS n_samples,
       avg(total_loss) AS total_loss, {HIT_RATES_5_AND_10}
FROM ({EVALUATED_SCORES}) GROUP BY model_name, week_start"""
