"""Tests for the physical plan properties that scalability depends on."""

import contextlib
import io
import re

import pytest

from basketcast.operators.samples import to_fixed_shape
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.queries import evaluation, lines, orders, samples, sequences
from basketcast.queries.data_folder import load, load_stored_vocabulary


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        lines.unknown_value_profile,
        orders.history_length_sweep,
        orders.dataset_summary,
        orders.scaler_drift,
        samples.pooled_basket_embeddings,
        evaluation.compare_models,
        evaluation.lookup_missed_samples,
        evaluation.history_baseline_report,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_data, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_query_plan(query(spark, tiny_data)),
    )


def test_time_split_avoids_shuffle_prunes_columns_and_parses_once(spark, tiny_data):
    plan = get_query_plan(lines.split_lines_by_time(spark, tiny_data))
    assert "Exchange" not in plan
    assert (
        "ReadSchema: struct<line_seq:bigint,order_date:string,quantity:string>" in plan
    )
    assert (plan.count("regexp_replace("), plan.count("regexp_extract(")) == (1, 1)


def test_building_and_encoding_sequences_uses_one_shuffle(spark, tiny_data):
    sequences_df = build_sequences(
        load(spark, tiny_data, "stored_orders"), Scaler.unfitted()
    )
    assert (
        count_shuffles(
            to_fixed_shape(sequences_df, load_stored_vocabulary(spark, tiny_data))
        )
        == 1
    )


def test_skewed_customer_is_windowed_in_slices_with_filter_pushdown(
    spark, data, set_limits, set_options
):
    set_limits(minSliceRows=100)
    set_options({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_query_plan(
        build_sequences(load(spark, data, "stored_orders"), Scaler.unfitted())
    )
    assert re.search(r"hashpartitioning\(split#\d+, customer_id#\d+, _slice#", plan)
    assert re.search(r"WindowGroupLimit .*, 15, Partial", plan)
    assert (
        len(re.findall(r"PushedFilters: .*(?:In|EqualTo)\(customer_id", plan))
        == plan.count("FileScan") - 1
        == 2
    )


def test_latest_histories_drop_old_orders_before_shuffle(spark, tiny_data):
    histories_df = sequences.latest_customer_histories(spark, tiny_data)
    assert re.search(r"WindowGroupLimit .*, 15, Partial", get_query_plan(histories_df))
    assert count_shuffles(histories_df) == 1


def test_logits_and_top_k_candidates_are_each_sorted_once(spark, tiny_data):
    plan = get_query_plan(evaluation.top_products(spark, tiny_data))
    assert (plan.count("reverse(sort_array("), plan.count("sort_array(transform(")) == (
        1,
        1,
    )
