"""DuckDB reference SQL for the model query metrics that do not depend on a fitted model."""

QUARTERLY_SAMPLE_COUNTS = """
WITH numbered AS (
    SELECT customer_id, products, date_trunc('quarter', order_date)::DATE AS own_quarter,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, employee_id, route_id, split) > 15
               AS is_target
    FROM stored_orders),
known AS (
    SELECT *, own_quarter < quarter_start AS is_train
    FROM numbered JOIN (SELECT DISTINCT own_quarter AS quarter_start FROM numbered) ON own_quarter <= quarter_start),
vocabularies AS (
    SELECT *, row_number() OVER (PARTITION BY quarter_start ORDER BY code) + 1 AS product_no
    FROM (SELECT DISTINCT quarter_start, unnest(products) AS code
          FROM (FROM known WHERE is_train QUALIFY bool_or(is_target) OVER (PARTITION BY quarter_start, customer_id)))
    WHERE code NOT IN ('UNKNOWN', '<PAD>', '<UNK>')),
labelled AS (
    SELECT quarter_start, is_train, coalesce(product_no, 1) AS label_no
    FROM (SELECT *, products[1] AS code FROM known WHERE is_target) LEFT JOIN vocabularies USING (quarter_start, code)),
commonest AS (
    SELECT quarter_start, label_no, true AS is_named FROM labelled WHERE is_train GROUP BY quarter_start, label_no
    QUALIFY row_number() OVER (PARTITION BY quarter_start ORDER BY count(*) DESC, label_no) <= 5)
SELECT quarter_start, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       (SELECT count(*) + 2 FROM vocabularies WHERE vocabularies.quarter_start = labelled.quarter_start) AS vocab_size,
       count(*) FILTER (NOT is_train AND label_no = 1) AS n_unknown_labels,
       count(*) FILTER (NOT is_train AND is_named) / n_test AS baseline_rate_5
FROM labelled LEFT JOIN commonest USING (quarter_start, label_no)
GROUP BY quarter_start HAVING n_train > 0 AND n_test > 0"""
