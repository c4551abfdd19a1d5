"""Tests for table layouts: point lookups skip row groups, and bucketing avoids the shuffle by customer."""

import re

import pytest
from pyspark.sql.functions import col

from basketcast import DataSettings
from basketcast.operators.joins import KeySet
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.plans.inspection import index_sequences
from basketcast.plans.preparation import bucket_orders, prepare_sequences
from basketcast.session import create_small_df
from basketcast.sources.bucketed import BucketedOrders
from tests.support import (
    ORDER_SCHEMA,
    assert_same_rows,
    random_orders,
    write_parquet,
    work_done,
)

ROWS_PER_ROW_GROUP = 1_000


@pytest.mark.parametrize(
    ("key", "n_keys"),
    [(["sample_id"], 3), (["sample_id"], 15), (["split", "customer_id", "seq_no"], 15)],
)
def test_point_lookups_prune_row_groups(spark, tmp_path, set_limits, key, n_keys):
    set_limits(lookupGroupRows=ROWS_PER_ROW_GROUP)
    key_exprs = [
        "'val' AS split",
        "'C' || id % 20000 AS customer_id",
        "id div 20000 AS seq_no",
    ]
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS sample_id", *key_exprs)
    indexed_df = index_sequences(
        spark, write_parquet(df, tmp_path / "sequences"), str(tmp_path)
    )
    lookup_ids = [13_001 * i for i in range(n_keys)]
    keys = KeySet(df.filter(col("id").isin(lookup_ids)).select(*key))
    with work_done(spark, tmp_path) as metrics:
        matched_rows = keys.matching(indexed_df).collect()
    assert sorted(row.id for row in matched_rows) == lookup_ids
    assert metrics["rows_read"] <= (n_keys + 2) * ROWS_PER_ROW_GROUP


@pytest.mark.parametrize("n_keys", [0, 5, 3_000])
def test_key_set_of_any_size_splits_rows_with_null_safe_matching(spark, n_keys):
    df = spark.range(5_000).selectExpr(
        "nullif(id, 2) AS number", "'it''s ' || nullif(id, 3) AS text"
    )
    keys = KeySet(df.limit(n_keys).union(df.limit(n_keys)))
    assert (keys.size, keys.matching(df).count(), keys.others(df).count()) == (
        n_keys,
        n_keys,
        5_000 - n_keys,
    )


def test_bucketed_windows_avoid_shuffle_and_slice_hot_customers(
    spark, tmp_path, set_limits, capsys
):
    set_limits(minSliceRows=60)
    orders = create_small_df(spark, random_orders(400, seed=2), ORDER_SCHEMA)
    settings = DataSettings(history_len=3)
    unbucketed_path = write_parquet(orders, tmp_path / "plain")
    assert_same_rows(
        bucket_orders(spark, unbucketed_path, str(tmp_path), n_buckets=3), orders
    )
    table = BucketedOrders(spark.newSession(), f"{tmp_path}/bucketed_orders")
    assert table.busy().select("customer_id").distinct().collect() == [("WALK-IN",)]

    build_sequences(
        table.ordinary(), Scaler.unfitted(), 3, table.longest_ordinary()
    ).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    build_sequences(
        BucketedOrders(spark, table.path).busy(), Scaler.unfitted(), 3
    ).explain()
    assert re.search(
        r"hashpartitioning\(split#\d+, customer_id#\d+, _slice#",
        capsys.readouterr().out,
    )

    bucketed_sequences = prepare_sequences(spark, table.path, f"{tmp_path}/a", settings)
    assert_same_rows(
        bucketed_sequences,
        prepare_sequences(spark, unbucketed_path, f"{tmp_path}/b", settings),
    )
    assert spark.catalog.listTables() == []
