"""DuckDB reference SQL for the ``exports`` queries. Assumes CSV quotes always enclose whole fields."""

from basketcast.columns import REQUIRED_HEADERS
from basketcast.queries.lines_sql import (
    LINE_FIELDS_SQL,
    nullify_missing,
    split_by_time,
    select_valid_lines,
)
from basketcast.queries.orders_sql import (
    BASKET_AGGREGATES,
    ORDER_KEY_SQL,
    aggregate_orders,
)
from basketcast.queries.sequences_sql import sequences

_NAMES = list(REQUIRED_HEADERS)
_HEADERS = list(REQUIRED_HEADERS.values())
_FIELD_EXPRESSIONS = {
    name: f"record[list_position(header, '{header}')]"
    for name, header in REQUIRED_HEADERS.items()
}

PARSED_EXPORTS = rf"""
WITH cut AS (
    SELECT file_id, file_name,
           regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+') AS lines
    FROM order_exports),
tabled AS (
    SELECT file_id, file_name, list_transform(
        list_filter(lines, lambda line: NOT regexp_full_match(line, '[ \t]*')),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))) AS records
    FROM cut)
SELECT file_id, file_name, coalesce(records[1], []) AS header, records[2:] AS body,
       list_sort(list_filter({_NAMES}, lambda name, place: NOT list_contains(header, {_HEADERS}[place])))
           AS missing_columns,
       len(missing_columns) = 0 AS accepted
FROM tabled"""

CHECK_EXPORT_HEADERS = f"""
SELECT file_id, file_name, accepted, missing_columns, if(accepted, len(header) - 13, NULL) AS n_extra_columns,
       if(accepted, len(body), NULL) AS n_records,
       if(accepted, len(list_filter(body, lambda record: len(record) <> len(header))), NULL) AS n_ragged
FROM ({PARSED_EXPORTS})"""

LOAD_ORDER_EXPORTS = f"""
SELECT file_id, record_no, {", ".join(f"{nullify_missing(expr)} AS {name}" for name, expr in _FIELD_EXPRESSIONS.items())}
FROM (SELECT file_id, header, unnest(body) AS record, generate_subscripts(body, 1) AS record_no
      FROM ({PARSED_EXPORTS}) WHERE accepted)"""

NUMBERED_EXPORT_LINES = f"""
SELECT row_number() OVER (ORDER BY file_id, record_no) AS line_seq, file_id, {LINE_FIELDS_SQL} FROM ({LOAD_ORDER_EXPORTS})"""

PREPARE_ORDERS_FROM_EXPORTS = aggregate_orders(
    split_by_time(select_valid_lines(NUMBERED_EXPORT_LINES)), f"split, {ORDER_KEY_SQL}"
)

APPEND_EXPORTS_TO_LINES = f"""
SELECT line_seq, NULL::BIGINT AS file_id, {LINE_FIELDS_SQL} FROM order_lines
UNION ALL
SELECT line_seq + (SELECT coalesce(max(line_seq), 0) FROM order_lines), file_id, {LINE_FIELDS_SQL}
FROM ({NUMBERED_EXPORT_LINES})"""

MERGE_EXPORTS_INTO_ORDERS = f"""
SELECT {ORDER_KEY_SQL}, {BASKET_AGGREGATES},
       CASE count(file_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change_kind
FROM ({select_valid_lines(APPEND_EXPORTS_TO_LINES)}) WHERE order_id IS NOT NULL GROUP BY {ORDER_KEY_SQL}"""

REFRESH_SEQUENCES = sequences(
    MERGE_EXPORTS_INTO_ORDERS, "customer_id", "FROM scaler_state"
)
