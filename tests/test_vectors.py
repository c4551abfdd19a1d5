"""Tests for encoding histories as sparse vectors and fitting MLlib estimators on the stored feature table."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import desc

from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.operators.vectors import with_history_vector
from basketcast.plans.preparation import PreparedTables, prepare_features
from basketcast.session import create_small_df
from tests.support import (
    ORDER_SCHEMA,
    day,
    random_orders,
    write_parquet,
    make_vocabulary,
)


@pytest.mark.parametrize("inline_entries", [0, 100])
def test_encodes_histories_as_sparse_vectors(spark, set_limits, inline_entries):
    set_limits(maxInlineEntries=inline_entries)
    rows = [
        {
            "hist_products": [["B", "A", "B", "a", "A"], ["<PAD>", "B"]],
            "hist_total_qty": [0.0, -1 / 3],
        },
        {"hist_products": [["<PAD>"], ["<PAD>"]], "hist_total_qty": [-0.0, 0.0]},
    ]
    histories = create_small_df(
        spark, rows, "hist_products array<array<string>>, hist_total_qty array<double>"
    )
    vectors = with_history_vector(
        histories, make_vocabulary(spark, "A", "B"), slots=4
    ).orderBy(desc("hist_products"))
    actual = [row.features for row in vectors.collect()]
    assert actual == [
        SparseVector(10, {1: 0.25, 2: 0.25, 3: 0.5, 7: 0.25, 9: -1 / 3}),
        SparseVector(10, {}),
    ]
    assert [len(vector.indices) for vector in actual] == [5, 0]


def test_mllib_classifier_trains_on_split_read_as_plain_parquet(spark, tmp_path):
    base_order = random_orders(1, seed=1)[0] | {"quantities": [1.0]}
    orders = [
        base_order
        | {"split": split, "order_date": day(1 + week), "products": ["ABCD"[week % 4]]}
        for split in ("train", "test")
        for week in range(30)
    ]
    sequences_path = write_parquet(
        build_sequences(
            create_small_df(spark, orders, ORDER_SCHEMA), Scaler.unfitted(), 2
        ),
        tmp_path / "in",
    )
    vocabulary_path = write_parquet(
        make_vocabulary(spark, *"ABCD").table, tmp_path / "vocabulary"
    )
    prepare_features(spark, sequences_path, vocabulary_path, str(tmp_path))
    (features_dir,) = PreparedTables(spark, str(tmp_path)).features.folders()
    train_df, test_df = (
        spark.read.parquet(f"{features_dir}/split={split}")
        for split in ("train", "test")
    )
    model = LogisticRegression(labelCol="label_no", maxIter=10).fit(train_df)
    assert model.transform(test_df).filter("prediction = label_no").count() == 28


def test_vectors_preserve_exact_values_without_json_round_trip(spark, capsys):
    totals = [1e-310, 0.1 + 0.2, float("inf")]
    rows = [{"hist_products": [["A"], [], ["A", "A"]], "hist_total_qty": totals}]
    histories = create_small_df(
        spark, rows, "hist_products array<array<string>>, hist_total_qty array<double>"
    )
    vectors = with_history_vector(histories, make_vocabulary(spark, "A"), slots=3)
    assert vectors.first().features == SparseVector(
        12, [2, 8, 9, 10, 11], [1 / 3, 2 / 3, *totals]
    )
    vectors.explain("extended")
    assert "to_json" not in capsys.readouterr().out
