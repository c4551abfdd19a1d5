"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from basketcast.operators import sketches
from basketcast.operators.cleaning import clean_lines
from basketcast.operators.splitting import find_split_end_dates
from basketcast.queries import lines, orders
from basketcast.queries.lines_sql import CLEAN_ORDER_LINES
from basketcast.queries.orders_sql import ORDERS_WITH_MEASURES
from tests.support import make_raw_lines, run_sql


@pytest.fixture(scope="module")
def exact_lines(data):
    return run_sql(data, CLEAN_ORDER_LINES).to_pandas()


def assert_is_quantile(value, values, probability):
    assert (values == value).any()
    assert (values < value).sum() <= (probability + 0.001) * len(values)
    assert (values <= value).sum() >= (probability - 0.001) * len(values)


def test_split_dates(spark, data, exact_lines):
    cutoffs = lines.approx_split_dates(spark, data).collect()
    assert [cutoff[:3] for cutoff in cutoffs] == [
        ("train", 0.6, len(exact_lines)),
        ("val", 0.8, len(exact_lines)),
    ]
    for cutoff in cutoffs:
        assert_is_quantile(cutoff.last_date, exact_lines.order_date, cutoff.line_share)


def test_active_customers(spark, data, exact_lines):
    lines_by_period = {"all": exact_lines} | dict(
        list(exact_lines.groupby(exact_lines.order_date.map("{:%Y-%m}".format)))
    )
    estimates = lines.approx_active_customers(spark, data).collect()
    assert sorted(row.period_name for row in estimates) == sorted(lines_by_period)
    for row in estimates:
        period_pdf = lines_by_period[row.period_name]
        assert row.n_lines == len(period_pdf)
        assert row.approx_customers == pytest.approx(
            period_pdf.customer_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_order_ids == pytest.approx(
            period_pdf.order_id.nunique(), rel=0.05, abs=2
        )


def test_frequent_products(spark, data, exact_lines):
    counts = exact_lines.product_code.value_counts().drop("UNKNOWN")
    n_lines = len(exact_lines)
    estimates = lines.approx_frequent_products(spark, data).collect()
    assert {row.product_code for row in estimates} >= set(
        counts[counts >= 0.005 * n_lines].index
    )
    for row in estimates:
        assert row.n_lines == n_lines
        assert counts[row.product_code] >= 0.004 * n_lines
        assert row.approx_lines == pytest.approx(
            counts[row.product_code], abs=0.001 * n_lines
        )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    codes_df = spark.range(200_000).selectExpr(
        "if(id % 200 = 0, 'at the share', if(id % 271 = 1, 'below', string(id)))"
    )
    estimates = sketches.approx_frequent_products(
        codes_df.toDF("product_code")
    ).collect()
    assert estimates == [("at the share", pytest.approx(1_000, abs=200), 200_000)]


def test_order_size_quantiles(spark, data):
    orders_pdf = run_sql(data, ORDERS_WITH_MEASURES).to_pandas()
    estimates = orders.approx_order_size_quantiles(spark, data).collect()
    assert len(estimates) == orders_pdf.split.nunique() * 3 * 4
    for row in estimates:
        split_pdf = orders_pdf[orders_pdf.split == row.split]
        values = split_pdf.get(row.measure_name, split_pdf.customer_id.value_counts())
        assert row.n_values == len(values)
        assert_is_quantile(row.approx_value, values, row.percent_no / 100)


def test_estimates_are_empty_without_valid_lines(spark):
    raw_df = make_raw_lines(spark, [{"quantity": "0"}])
    assert find_split_end_dates(raw_df).collect() == []
    assert sketches.approx_active_customers(clean_lines(raw_df)).collect() == []
    assert sketches.approx_frequent_products(clean_lines(raw_df)).collect() == []


def test_order_count_is_zero_when_all_order_ids_are_null(spark):
    estimates_df = sketches.approx_active_customers(
        clean_lines(make_raw_lines(spark, [{"order_id": None}]))
    )
    assert sorted(estimates_df.collect()) == [("2025-03", 1, 1, 0), ("all", 1, 1, 0)]
