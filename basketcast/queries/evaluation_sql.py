"""DuckDB reference SQL for the ``evaluation`` queries."""

from basketcast.operators.run_history import METRICS
from basketcast.queries.samples_sql import (
    FIXED_SHAPE_COLUMNS,
    LABELLED_SEQUENCES,
    encode_basket,
    with_vocabulary_map,
)

HIT_RATE_5 = "avg((label_rank <= 5)::INT) AS hit_rate_5"
HIT_RATES_5_AND_10 = f"{HIT_RATE_5}, avg((label_rank <= 10)::INT) AS hit_rate_10"

_LOSS_COLUMNS = (
    "product_loss",
    "quantity_loss",
    "skus_loss",
    "days_loss",
    "total_loss",
)
_MEAN_LOSSES = ", ".join(f"avg({name}) AS {name}" for name in _LOSS_COLUMNS)


def judged(predictions_sql: str) -> str:
    """Return SQL that adds the label rank and loss columns to ``predictions_sql``."""
    return f"""
    SELECT *, 5 * product_loss + 2 * quantity_loss + skus_loss + 0.5 * days_loss AS total_loss
    FROM (
        SELECT *,
               1 + len(list_filter(logits, lambda x, place: x > own OR (x = own AND place <= label_no)))::INT
                   AS label_rank,
               ln(list_sum(list_transform(logits, lambda x: exp(x - highest)))) + highest - own AS product_loss,
               if(miss <= 1, miss * miss / 2, miss - 0.5) AS quantity_loss,
               (pred_num_skus - target_num_skus) ** 2 AS skus_loss, (pred_days - days_until_next) ** 2 AS days_loss
        FROM (SELECT *, logits[label_no + 1] AS own, list_max(logits) AS highest,
                     abs(pred_total_qty - target_total_qty) AS miss
              FROM ({predictions_sql})))"""


def _unscale_sql(measure: str) -> str:
    from_clause = f"FROM scaler_state WHERE measure_name = '{measure}'"
    return f"greatest(pred_{measure} * (SELECT std_value {from_clause}) + (SELECT mean_value {from_clause}), 0) AS {measure}"


SUCCESSFUL_SCORES = """
SELECT DISTINCT sample_id, model_name, logits::DOUBLE[] AS logits, pred_num_skus::DOUBLE AS pred_num_skus,
       pred_total_qty::DOUBLE AS pred_total_qty, pred_days::DOUBLE AS pred_days
FROM model_scores
WHERE isfinite(pred_num_skus) AND isfinite(pred_total_qty) AND isfinite(pred_days)
  AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)"""

EVALUATED_SCORES = judged(
    f"FROM ({SUCCESSFUL_SCORES}) JOIN ({LABELLED_SEQUENCES}) USING (sample_id)"
)

TOP_PRODUCTS = f"""
SELECT sample_id, model_name,
       row_number() OVER (PARTITION BY sample_id, model_name ORDER BY logit DESC, product_no)::INT AS rank_no,
       product_no, coalesce(product_code, '<UNK>') AS product_code, logit
FROM (SELECT sample_id, model_name, unnest(logits) AS logit, generate_subscripts(logits, 1) - 1 AS product_no
      FROM ({SUCCESSFUL_SCORES}))
LEFT JOIN product_vocab USING (product_no) QUALIFY rank_no <= 10"""

PREDICTIONS_IN_REAL_UNITS = f"""
SELECT sample_id, model_name, {_unscale_sql("num_skus")}, {_unscale_sql("total_qty")}, greatest(exp(pred_days) - 1, 0) AS wait_days
FROM ({SUCCESSFUL_SCORES})"""

SAMPLE_LOSSES = f"""
SELECT sample_id, model_name, split, label_no, label_rank, {", ".join(_LOSS_COLUMNS)} FROM ({EVALUATED_SCORES})"""

MULTI_TASK_LOSS = f"""
SELECT model_name, split, count(*) AS n_samples, {_MEAN_LOSSES} FROM ({EVALUATED_SCORES}) GROUP BY model_name, split"""

HIT_RATES = f"""
SELECT model_name, split, count(*) AS n_samples, count(*) FILTER (label_rank <= 5) AS hits_5,
       count(*) FILTER (label_rank <= 10) AS hits_10, {HIT_RATES_5_AND_10}
FROM ({EVALUATED_SCORES}) GROUP BY model_name, split"""

VALIDATION_REPORT = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name, split ORDER BY customer_id, seq_no) - 1) // 128 AS batch_no
    FROM ({EVALUATED_SCORES}) WHERE split <> 'train')
SELECT model_name, split, count(*) AS n_samples, count(DISTINCT batch_no) AS n_batches,
       sum(total_loss / batch_size) / n_batches AS batch_mean_loss, {HIT_RATES_5_AND_10}
FROM (SELECT *, count(*) OVER (PARTITION BY model_name, split, batch_no) AS batch_size FROM batched)
GROUP BY model_name, split"""

HIT_RATE_BY_PRODUCT = f"""
WITH labelled AS (SELECT sample_id, model_name, label_no AS product_no FROM ({EVALUATED_SCORES}) WHERE split <> 'train'),
named AS (FROM ({TOP_PRODUCTS}) SEMI JOIN labelled USING (sample_id, model_name) WHERE rank_no <= 5),
counts AS (
    SELECT model_name, product_no, count(labelled.sample_id) AS n_labels, count(named.sample_id) AS n_named,
           count(labelled.sample_id = named.sample_id) AS n_hits
    FROM labelled FULL JOIN named USING (sample_id, model_name, product_no) GROUP BY model_name, product_no)
SELECT model_name, product_no, product_code, n_labels, n_named, n_hits,
       n_hits / nullif(n_labels, 0) AS recall_5, n_hits / nullif(n_named, 0) AS precision_5
FROM counts JOIN product_vocab USING (product_no)"""

FORECAST_ERROR_BY_ROUTE = f"""
SELECT model_name, route_id, count(*) AS n_samples, avg(abs(num_skus - len(target_products))) AS mae_num_skus,
       avg(abs(total_qty - list_sum(target_quantities))) AS mae_total_qty,
       avg(abs(wait_days - (target_date - last_hist_date))) AS mae_days, {HIT_RATE_5}
FROM ({EVALUATED_SCORES}) JOIN ({PREDICTIONS_IN_REAL_UNITS}) USING (sample_id, model_name)
WHERE split <> 'train' GROUP BY model_name, route_id"""

COMPARE_MODELS = f"""
WITH verdicts AS (SELECT sample_id, split, model_name, label_rank <= 5 AS hit, total_loss FROM ({EVALUATED_SCORES}))
SELECT split, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_samples,
       count(*) FILTER (a.hit AND b.hit) AS both_hit, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_hit,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_hit, avg(a.total_loss) AS loss_a, avg(b.total_loss) AS loss_b
FROM verdicts a JOIN verdicts b USING (sample_id, split) WHERE a.model_name < b.model_name GROUP BY ALL"""

LOOKUP_MISSED_SAMPLES = f"""
SELECT sample_id, split, customer_id, n_models, best_rank, {FIXED_SHAPE_COLUMNS}
FROM {with_vocabulary_map("stored_sequences")}
JOIN (SELECT sample_id, count(*) AS n_models, min(label_rank) AS best_rank FROM ({EVALUATED_SCORES}) GROUP BY sample_id)
USING (sample_id) WHERE best_rank > 10"""

FETCH_WORST_SAMPLES = f"""
SELECT sample_id, split, customer_id, seq_no, {FIXED_SHAPE_COLUMNS}
FROM {with_vocabulary_map("stored_sequences")}
WHERE sample_id IN (SELECT sample_id FROM ({EVALUATED_SCORES})
                    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY label_rank DESC, sample_id) <= 10)"""

BASELINE_PREDICTIONS = f"""
SELECT *, list_transform(range(cardinality(numbers)::INT), lambda number: coalesce(seen[number], 0)::DOUBLE) AS logits,
       list_avg(hist_num_skus) AS pred_num_skus, list_avg(hist_total_qty) AS pred_total_qty,
       list_avg(hist_days_between[2:]) AS pred_days
FROM (SELECT *, list_histogram(flatten(list_transform(hist_products, lambda basket: {encode_basket("basket[:10]")}))) AS seen
      FROM {with_vocabulary_map(f"({LABELLED_SEQUENCES})")})"""

HISTORY_BASELINE_REPORT = f"""
SELECT split, count(*) AS n_samples, {_MEAN_LOSSES}, {HIT_RATES_5_AND_10}
FROM ({judged(BASELINE_PREDICTIONS)}) GROUP BY split"""

SELECT_BEST_EPOCH = """
WITH rated AS (SELECT DISTINCT *, if(isnan(val_top5), 0, coalesce(val_top5, 0)) AS rate FROM run_history),
marked AS (
    SELECT *, row_number() OVER in_run AS place,
           rate > greatest(0, max(rate) OVER (in_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gains
    FROM rated WINDOW in_run AS (PARTITION BY run_id ORDER BY epoch_no)),
counted AS (SELECT *, place - max(if(gains, place, 0)) OVER (PARTITION BY run_id ORDER BY place) AS idle FROM marked),
walked AS (FROM counted QUALIFY coalesce(place <= min(place) FILTER (idle = 15) OVER (PARTITION BY run_id), true))
SELECT run_id, max(epoch_no) FILTER (gains) AS best_epoch, coalesce(max(rate) FILTER (gains), 0) AS best_val_top5,
       arg_max_null(val_loss, epoch_no) FILTER (gains) AS best_val_loss, max(epoch_no) AS last_epoch,
       max(idle) = 15 AS stopped_early
FROM walked GROUP BY run_id"""

EXPORT_TRAINING_HISTORY = f"""
SELECT run_id, list(epoch_no ORDER BY epoch_no) AS epoch_nos,
       {", ".join(f"list({name} ORDER BY epoch_no) AS {name}" for name in METRICS)}
FROM (SELECT DISTINCT * FROM run_history) GROUP BY run_id"""
