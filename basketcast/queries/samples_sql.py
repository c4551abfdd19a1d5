"""DuckDB SQL equivalents of the ``samples`` queries."""

from basketcast.queries.lines_sql import CLEAN_ORDER_LINES
from basketcast.queries.orders_sql import (
    ELIGIBLE_TRAIN_PRODUCT_CODES,
    ORDER_KEY_SQL,
    PREPARE_ORDERS,
    fit_scaler_sql,
)
from basketcast.queries.sequences_sql import sequences


def with_vocabulary_map(source_table: str, vocab_table: str = "product_vocab") -> str:
    """Return a subquery that adds the full vocabulary to each row of ``source_table`` as the map column ``numbers``."""
    return f"(SELECT *, (SELECT map(list(product_code), list(product_no)) FROM {vocab_table}) AS numbers FROM {source_table})"


def encode_basket(basket_expr: str) -> str:
    """Return a SQL expression that maps a list of product codes to vocabulary indices."""
    return f"list_transform({basket_expr}, lambda code: coalesce(numbers[code], 1))"


def _pad_basket(basket_expr: str, element_type: str) -> str:
    return f"list_resize({basket_expr}, 10, 0)::{element_type}[]"


def fit_vocabulary_sql(sequence_table: str) -> str:
    """Return SQL that fits the vocabulary on the train split of ``sequence_table``."""
    return f"""
    SELECT product_code, row_number() OVER (ORDER BY product_code) + 1 AS product_no
    FROM (SELECT DISTINCT unnest(flatten(hist_products) || target_products) AS product_code
          FROM {sequence_table} WHERE split = 'train')
    WHERE product_code NOT IN ('UNKNOWN', '<PAD>', '<UNK>')
    UNION ALL VALUES ('<PAD>', 0), ('<UNK>', 1)"""


FIXED_SHAPE_COLUMNS = f"""
    list_transform(hist_products, lambda basket: {_pad_basket(encode_basket("basket"), "BIGINT")}) AS hist_products,
    list_transform(hist_quantities, lambda basket: {_pad_basket("basket", "FLOAT")}) AS hist_quantities,
    hist_total_qty::FLOAT[] AS hist_total_qty, hist_num_skus::FLOAT[] AS hist_num_skus,
    hist_days_between::FLOAT[] AS hist_days_between,
    {_pad_basket(encode_basket("target_products"), "BIGINT")} AS target_products,
    {_pad_basket("target_quantities", "FLOAT")} AS target_quantities,
    target_total_qty::FLOAT AS target_total_qty, target_num_skus::FLOAT AS target_num_skus,
    days_until_next::FLOAT AS days_until_next, coalesce(numbers[target_products[1]], 1) AS label_no"""

LABELLED_SEQUENCES = """
SELECT stored_sequences.*, coalesce(product_no, 1) AS label_no
FROM stored_sequences LEFT JOIN product_vocab ON product_code = target_products[1]"""

FIT_VOCABULARY = fit_vocabulary_sql("stored_sequences")

EXTEND_VOCABULARY = f"""
SELECT product_code, product_no, false AS is_new FROM product_vocab
UNION ALL
SELECT product_code, row_number() OVER (ORDER BY product_code) + (SELECT max(product_no) FROM product_vocab), true
FROM ({ELIGIBLE_TRAIN_PRODUCT_CODES}) ANTI JOIN product_vocab USING (product_code)"""

VOCABULARY_COVERAGE = f"""
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_lines,
       count(*) FILTER (product_code = 'UNKNOWN') AS n_missing,
       count(nullif(product_code, 'UNKNOWN')) FILTER (product_no IS NULL) AS n_unlisted,
       count(DISTINCT nullif(product_code, 'UNKNOWN')) FILTER (product_no IS NULL) AS n_unlisted_codes,
       (n_lines - n_missing - n_unlisted) / n_lines AS covered_share
FROM ({CLEAN_ORDER_LINES}) LEFT JOIN product_vocab USING (product_code) GROUP BY month_start"""

ENCODE_ORDER_BASKETS = f"""
SELECT split, {ORDER_KEY_SQL}, {encode_basket("products")} AS product_nos,
       list_transform(products, lambda code: if(map_contains(numbers, code), code, '<UNK>')) AS decoded_products,
       len(list_filter(product_nos, lambda number: number = 1)) AS n_unknown
FROM {with_vocabulary_map("stored_orders")}"""

ENCODE_LINES_AS_BASKETS = f"""
SELECT line_seq, coalesce(product_no, 1) AS product_no,
       {_pad_basket("[coalesce(product_no, 1)]", "BIGINT")} AS product_slots,
       {_pad_basket("[quantity]", "FLOAT")} AS quantity_slots
FROM ({CLEAN_ORDER_LINES}) LEFT JOIN product_vocab USING (product_code)"""

ENCODE_FIXED_SHAPE_SAMPLES = f"SELECT sample_id, split, {FIXED_SHAPE_COLUMNS} FROM {with_vocabulary_map('stored_sequences')}"

_PREPARATION_CTES = f"""
WITH prepared_orders AS ({PREPARE_ORDERS}),
prepared_sequences AS ({sequences("FROM prepared_orders", "split, customer_id", fit_scaler_sql("FROM measured"))}),
prepared_vocabulary AS ({fit_vocabulary_sql("prepared_sequences")}),
prepared_samples AS (
    SELECT split, customer_id, seq_no, employee_id, route_id, {FIXED_SHAPE_COLUMNS}, last_hist_date, target_date
    FROM {with_vocabulary_map("prepared_sequences", "prepared_vocabulary")})"""

PREPARE_TRAINING_SAMPLES = f"{_PREPARATION_CTES} SELECT * FROM prepared_samples"

PREPARATION_ACCOUNT = f"""{_PREPARATION_CTES}
SELECT split, count(*) AS n_orders, sum(num_skus)::BIGINT AS n_lines, sum(total_qty) AS total_qty,
       (SELECT count(*) FROM prepared_sequences WHERE split = o.split) AS n_sequences,
       (SELECT count(*) FROM prepared_samples WHERE split = o.split) AS n_samples,
       (SELECT count(*) FROM prepared_samples WHERE split = o.split AND label_no = 1) AS n_unknown_labels,
       (SELECT count(*) FROM prepared_vocabulary) AS vocab_size
FROM prepared_orders o GROUP BY split"""

SAMPLE_METADATA = """
SELECT sample_id, split, row_number() OVER (PARTITION BY split ORDER BY customer_id, seq_no) - 1 AS sample_pos,
       customer_id, employee_id, route_id, last_hist_date AS last_date, target_date
FROM stored_sequences"""

BATCH_EVALUATION_SAMPLES = f"""
SELECT split, sample_pos // 128 AS batch_no, count(*) AS n_samples,
       list(sample_id ORDER BY sample_pos) AS sample_ids, list(label_no ORDER BY sample_pos) AS label_nos
FROM ({SAMPLE_METADATA}) JOIN ({LABELLED_SEQUENCES}) USING (sample_id, split)
WHERE split <> 'train' GROUP BY split, batch_no"""

LABEL_DISTRIBUTION = f"""
SELECT split, label_no, product_code, count(*) AS n_samples,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS sample_share
FROM ({LABELLED_SEQUENCES}) JOIN product_vocab ON product_no = label_no GROUP BY split, label_no, product_code"""

HISTORY_PRODUCT_WEIGHTS = f"""
WITH steps AS (
    SELECT sample_id, numbers, unnest(range(15)) AS step_no, unnest(hist_products) AS basket,
           unnest(hist_total_qty) AS total_qty_scaled
    FROM {with_vocabulary_map("stored_sequences")}),
slotted AS (SELECT *, list_filter({encode_basket("basket[:10]")}, lambda number: number <> 0) AS slots FROM steps)
SELECT sample_id, step_no::INT AS step_no, list_sort(list_distinct(slots)) AS product_nos,
       list_transform(product_nos, lambda number: len(list_filter(slots, lambda slot: slot = number)) / 10)
           AS product_weights,
       total_qty_scaled
FROM slotted"""

BUILD_SPARSE_FEATURE_TABLE = f"""
WITH weights AS (SELECT *, (SELECT count(*) FROM product_vocab) AS n_products FROM ({HISTORY_PRODUCT_WEIGHTS})),
entries AS (
    SELECT sample_id, step_no * n_products + unnest(product_nos) AS feature_no, unnest(product_weights) AS value
    FROM weights
    UNION ALL
    SELECT sample_id, 15 * n_products + step_no, total_qty_scaled FROM weights WHERE total_qty_scaled <> 0),
vectors AS (
    SELECT sample_id, list(feature_no ORDER BY feature_no) AS nos, list(value ORDER BY feature_no) AS entry_values
    FROM entries GROUP BY sample_id)
SELECT sample_id, split, (SELECT 15 * count(*) + 15 FROM product_vocab) AS n_features, coalesce(nos, []) AS feature_nos,
       coalesce(entry_values, []) AS feature_values, label_no, target_num_skus, target_total_qty, days_until_next
FROM ({LABELLED_SEQUENCES}) LEFT JOIN vectors USING (sample_id)"""

POOLED_BASKET_EMBEDDINGS = f"""
WITH slots AS (SELECT split, {ORDER_KEY_SQL}, unnest({encode_basket("products[:10]")}) AS row_no FROM {with_vocabulary_map("stored_orders")}),
entries AS (
    SELECT split, {ORDER_KEY_SQL}, unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) AS place
    FROM slots JOIN network_weights USING (row_no) WHERE layer_name = 'embedding')
SELECT split, {ORDER_KEY_SQL}, list(mean ORDER BY place) AS basket_vector
FROM (SELECT split, {ORDER_KEY_SQL}, place, sum(weight) / 10 AS mean FROM entries GROUP BY ALL) GROUP BY ALL"""
