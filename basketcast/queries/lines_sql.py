"""DuckDB reference SQL for the ``lines`` queries."""

from basketcast.columns import LINE_FIELDS, TEXT_FIELDS
from basketcast.functions.parsing import MISSING_MARKERS

LINE_FIELDS_SQL = ", ".join(LINE_FIELDS)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def nullify_missing(expr: str) -> str:
    """Return SQL that replaces missing-value markers in ``expr`` with NULL."""
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_text_column(name: str) -> str:
    trimmed = _strip_whitespace(nullify_missing(name))
    return f"CASE WHEN {trimmed} NOT IN ('', 'nan', 'None') THEN {trimmed} ELSE 'UNKNOWN' END AS {name}"


def _parse_numeric_column(name: str) -> str:
    trimmed = _strip_whitespace(f"replace({name}, ',', '')")
    is_decimal = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    parsed = f"try_cast({trimmed} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({parsed}) THEN {parsed} ELSE 0 END AS {name}"


def parse_lines(raw_sql: str) -> str:
    """Return SQL that parses and cleans the lines from ``raw_sql`` without dropping any rows."""
    return rf"""
    SELECT * REPLACE (
        {", ".join(map(_clean_text_column, TEXT_FIELDS))}, {_parse_numeric_column("quantity")}, {_parse_numeric_column("declared_skus")},
        {", ".join(f"{nullify_missing(name)} AS {name}" for name in ("order_id", "province", "district", "product_name"))},
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d\d\d\d')
              AND try_strptime(order_date, '%d/%m/%Y') BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date)
    FROM ({raw_sql})"""


def select_valid_lines(raw_sql: str) -> str:
    """Return SQL that parses ``raw_sql`` and keeps the lines with a valid date and a positive quantity."""
    return f"SELECT * FROM ({parse_lines(raw_sql)}) WHERE order_date IS NOT NULL AND quantity > 0"


RAW_LINES = f"SELECT line_seq, {LINE_FIELDS_SQL} FROM order_lines"
PARSED_LINES = parse_lines(RAW_LINES)
CLEAN_ORDER_LINES = select_valid_lines(RAW_LINES)

CLEANING_AUDIT = f"""
SELECT count(*) AS n_loaded,
       count(*) FILTER (order_date IS NULL) AS n_bad_date,
       count(order_date) FILTER (quantity <= 0) AS n_bad_quantity,
       count(order_date) FILTER (quantity > 0) AS n_kept,
       coalesce(sum(quantity), 0) AS quantity_sum,
       coalesce(sum(declared_skus), 0) AS declared_skus_sum
FROM ({PARSED_LINES})"""

QUARANTINE_LOST_LINES = f"""
SELECT line_seq,
       CASE WHEN typed.order_date IS NULL THEN 'bad_date'
            WHEN typed.quantity <= 0 THEN 'bad_quantity'
            ELSE 'no_order_id' END AS reason,
       raw.customer_id, raw.order_id, raw.order_date, raw.quantity
FROM order_lines raw JOIN ({PARSED_LINES}) typed USING (line_seq)
WHERE typed.order_date IS NULL OR typed.quantity <= 0 OR typed.order_id IS NULL"""

UNKNOWN_VALUE_PROFILE = f"WITH clean AS ({CLEAN_ORDER_LINES})" + " UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_lines,
           count(*) FILTER (clean.{name} = 'UNKNOWN') AS n_unknown,
           count(*) FILTER (clean.{name} NOT IN ('UNKNOWN', raw.{name})) AS n_stripped,
           count(DISTINCT nullif(clean.{name}, 'UNKNOWN')) AS n_distinct
    FROM clean JOIN order_lines raw USING (line_seq)""" for name in TEXT_FIELDS)


def split_by_time(lines_sql: str) -> str:
    """Return SQL that adds a chronological 60/20/20 ``split`` column to ``lines_sql``."""
    return f"""
    SELECT *, CASE WHEN row_number() OVER by_time <= count(*) OVER () * 3 // 5 THEN 'train'
                   WHEN row_number() OVER by_time <= count(*) OVER () * 4 // 5 THEN 'val'
                   ELSE 'test' END AS split
    FROM ({lines_sql}) WINDOW by_time AS (ORDER BY order_date, line_seq)"""


SPLIT_LINES = split_by_time(CLEAN_ORDER_LINES)
SPLIT_LINES_BY_TIME = f"SELECT line_seq, order_date, split FROM ({SPLIT_LINES})"

SPLIT_PROFILE = f"""
SELECT split, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers
FROM ({SPLIT_LINES}) GROUP BY split"""
