"""Tests for the vocabulary, fixed-shape sample encoding and batching."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, transform, when, xxhash64

from basketcast.operators.batching import shuffle_batches
from basketcast.operators.samples import (
    check_history_length,
    select_samples,
    to_fixed_shape,
)
from basketcast.operators.scaling import Scaler
from basketcast.operators.sequences import build_sequences
from basketcast.operators.vocabulary import (
    extract_sequence_codes,
    extend_vocabulary,
    fit_vocabulary,
)
from basketcast.queries.samples import shuffle_train_batches
from basketcast.session import create_small_df
from tests.support import (
    ORDER_SCHEMA,
    assert_same_rows,
    random_orders,
    run_sql,
    write_parquet,
    make_vocabulary,
)


def codes(spark, *values):
    return create_small_df(
        spark, [{"product_code": value} for value in values], "product_code string"
    )


@pytest.fixture
def sequences(spark):
    return build_sequences(
        create_small_df(spark, random_orders(40, seed=5), ORDER_SCHEMA),
        Scaler.unfitted(),
        2,
    )


@pytest.mark.parametrize("slice_rows", [2, 1_000])
def test_codes_are_indexed_in_code_point_order(spark, set_limits, slice_rows):
    set_limits(minSliceRows=slice_rows)
    product_codes = [
        "9",
        "10",
        "a",
        "B",
        " B",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{RED APPLE}",
    ]
    code_to_index = dict(
        fit_vocabulary(
            codes(spark, *product_codes, "UNKNOWN", "<PAD>", "<UNK>")
        ).collect()
    )
    assert code_to_index == {
        code: i for i, code in enumerate(["<PAD>", "<UNK>", *sorted(product_codes)])
    }


def test_extend_vocabulary_preserves_indices_and_is_idempotent(spark):
    new_codes_df = codes(spark, "Z", "A", "M", "UNKNOWN")
    extended_df = extend_vocabulary(make_vocabulary(spark, "M").table, new_codes_df)
    assert sorted(extended_df.collect())[2:] == [
        ("A", 3, True),
        ("M", 2, False),
        ("Z", 4, True),
    ]
    assert extend_vocabulary(extended_df, new_codes_df).where("is_new").isEmpty()


@pytest.mark.parametrize("inline_entries", [100, 1], ids=["shipped", "joined"])
def test_encode_and_decode_preserve_input_shape(spark, set_limits, inline_entries):
    set_limits(maxInlineEntries=inline_entries)
    special_chars = 'q"u\\o,{te}\n'
    vocabulary = make_vocabulary(spark, "A", special_chars, "")
    row = {
        "one": "a",
        "basket": [special_chars, "A", None, "A", "", "<PAD>"],
        "history": [["A"], [], ["?", special_chars]],
    }
    df = create_small_df(
        spark,
        [row, row, {}],
        "one string, basket array<string>, history array<array<string>>",
    )
    encoded_df = vocabulary.encode(df, **{name: col(name) for name in row})
    expected_row = {
        "one": 1,
        "basket": [3, 2, 1, 2, 4, 0],
        "history": [[2], [], [1, 3]],
    }
    assert_same_rows(
        encoded_df,
        [expected_row, expected_row, {"one": 1, "basket": None, "history": None}],
    )
    decoded_df = vocabulary.decode(spark.range(-1, 4), code=col("id"))
    assert dict(decoded_df.collect()) == {
        -1: "<UNK>",
        0: "<PAD>",
        1: "<UNK>",
        2: "A",
        3: special_chars,
    }
    assert vocabulary.size == 5


def test_scalars_are_encoded_like_single_item_baskets(spark, sequences):
    def encode_with(selector):
        histories = {
            name: transform(name, selector)
            for name in ("hist_products", "hist_quantities")
        }
        targets = {
            name: selector(col(name))
            for name in ("target_products", "target_quantities")
        }
        return to_fixed_shape(
            sequences.withColumns(histories | targets), make_vocabulary(spark, "A", "B")
        )

    assert_same_rows(
        encode_with(lambda basket: basket[0]),
        encode_with(lambda basket: F.slice(basket, 1, 1)),
    )


@pytest.mark.parametrize("column", ["hist_products", "hist_total_qty"])
def test_rejects_histories_of_unequal_length(sequences, column):
    truncated_col = when(col("seq_no") == 3, F.slice(column, 1, 1)).otherwise(
        col(column)
    )
    assert check_history_length(sequences).count() == sequences.count()
    with pytest.raises(Exception, match="histories of unequal length"):
        check_history_length(sequences.withColumn(column, truncated_col)).collect()


def test_epochs_are_uncorrelated_permutations_of_train_samples(spark, data):
    train_samples = run_sql(
        data,
        "SELECT sample_id FROM stored_sequences WHERE split = 'train' ORDER BY customer_id, seq_no",
    )
    ids = train_samples["sample_id"].to_numpy()
    shuffled_pdf = shuffle_train_batches(spark, data).toPandas()
    assert (shuffled_pdf.batch_no == shuffled_pdf.sample_pos // 128).all()
    positions = (
        shuffled_pdf.pivot(index="sample_id", columns="epoch_no", values="sample_pos")
        .loc[ids]
        .to_numpy()
        .T
    )
    assert len(shuffled_pdf) == positions.size == 3 * len(ids)
    assert (np.sort(positions) == np.arange(len(ids))).all()
    correlations = np.corrcoef(
        [*positions, np.arange(len(ids)), ids.argsort().argsort()]
    ) - np.eye(5)
    assert np.abs(correlations[:3]).max() <= 5 / math.sqrt(len(ids))


def test_batch_shuffle_depends_on_seed_not_partitioning(spark, set_limits):
    samples_df = spark.range(300).toDF("sample_id")
    baseline = sorted(shuffle_batches(samples_df, [1, 2]).collect())
    assert baseline != sorted(shuffle_batches(samples_df, [1, 2], seed=1).collect())
    set_limits(minSliceRows=40)
    assert baseline == sorted(
        shuffle_batches(samples_df.repartition(7), [1, 2]).collect()
    )


@pytest.mark.parametrize("target", ["'C'", "array('C')"])
@pytest.mark.parametrize(
    "history", ["array('b', 'UNKNOWN')", "array(array('b'), array('UNKNOWN'))"]
)
def test_vocabulary_treats_scalar_code_as_single_item_basket(spark, history, target):
    sequences_df = spark.sql(
        f"SELECT 'train' AS split, {history} AS hist_products, {target} AS target_products"
    )
    assert dict(fit_vocabulary(extract_sequence_codes(sequences_df)).collect()) == {
        "<PAD>": 0,
        "<UNK>": 1,
        "C": 2,
        "b": 3,
    }


def test_select_samples_does_not_broadcast_sequences(
    spark, sequences, tmp_path, capsys
):
    keyed_df = sequences.withColumn(
        "sample_id", xxhash64("split", "customer_id", "seq_no")
    )
    keyed_df = spark.read.parquet(write_parquet(keyed_df, tmp_path / "sequences"))
    vocabulary = make_vocabulary(spark, "A")
    first_id = keyed_df.first().sample_id
    selection = [
        {"sample_id": sample_id, "note": i}
        for i, sample_id in enumerate([first_id, first_id, None, first_id + 1])
    ]
    selected_df = select_samples(
        keyed_df,
        create_small_df(spark, selection, "sample_id long, note int"),
        vocabulary,
    )
    selected_df.explain()
    assert "Inner, Build" not in capsys.readouterr().out
    sample_df = to_fixed_shape(keyed_df.where(col("sample_id") == first_id), vocabulary)
    assert_same_rows(selected_df, sample_df.withColumn("note", explode(lit([0, 1]))))
