"""End-to-end tests that the pipeline output reflects every stage."""

import hashlib
import itertools
import os

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from basketcast.llm.bpe import decode
from basketcast.llm.queries import load_multilingual_ranks
from basketcast.session import materialize, get_shared_dir
from tests.llm.support import documents, generate_text

# Not a real card number.
TEST_CARD_NUMBER = "4111111111111111"


@pytest.fixture
def docs(spark):
    texts = [
        generate_text(200, 1),
        generate_text(199, 1),
        generate_text(200, 1),
        f"{generate_text(199, 2)} {TEST_CARD_NUMBER}",
        None,
        "",
        "1 2 3",
    ]
    texts += [generate_text(200, seed) for seed in range(3, 8)]
    df = documents(spark, texts, lang=["aa", None] * 6, source=["a"] * 7 + [None] * 5)
    return df.withColumn("n_chars", length("text").cast("long"))


def test_run(spark, docs, tmp_path):
    """Filtering leaves two documents from source a and five from the null source; 5:2 weights swap those counts."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    rows = decode(
        encoded_df, load_multilingual_ranks(), keep=encoded_df.columns
    ).collect()
    assert sorted(row.doc_id for row in rows if row.source) in (
        [1, 1, 1, 4, 4],
        [1, 1, 4, 4, 4],
    )
    assert len({row.doc_id for row in rows if not row.source}) == len(rows) - 5 == 2
    assert all(
        hashlib.sha256(row.decoded).hexdigest() == row.decoded_sha256 for row in rows
    )
    texts = {row.doc_id: row.decoded.decode() for row in rows}
    assert texts[1] == generate_text(200, 1)
    assert (
        texts[4][:-17] == generate_text(199, 2)
        and texts[4][-16:].isdigit()
        and TEST_CARD_NUMBER not in texts[4]
    )


@pytest.mark.parametrize("empty", [False, True])
def test_stages_preserve_colliding_columns_on_dirty_and_empty_input(spark, docs, empty):
    docs = (
        docs.union(docs)
        .union(docs.withColumn("doc_id", lit(None)))
        .filter(lit(not empty))
    )
    colliding_cols = (
        "row",
        "score",
        "component_id",
        "count",
        "n_replaced",
        "size",
        "n_tokens",
        "a.b",
    )
    docs = docs.withColumns({name: lit("mine") for name in colliding_cols})
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == expected_dtypes
        assert all(
            set(row[-len(colliding_cols) :]) == {"mine"} for row in docs.collect()
        )
    assert len(corpus_pipeline.encode_tokens(spark, docs, "").collect()) == (
        0 if empty else 7
    )


def test_run_preserves_mix_order_and_long_text_and_removes_intermediate_tables(
    spark, tmp_path
):
    texts = [
        f"{generate_text(30_000, 0)} {TEST_CARD_NUMBER}",
        *(generate_text(100, seed) for seed in range(1, 701)),
    ]
    df = documents(
        spark, texts, lang=["aa"] * 701, source=["a"] + ["b"] * 200 + ["c"] * 500
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    entries_before = set(os.listdir(get_shared_dir(spark)))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    assert len(set(os.listdir(get_shared_dir(spark))) - entries_before) == 1
    long_text = (
        decode(encoded_df.filter("doc_id = 1"), load_multilingual_ranks())
        .first()
        .decoded.decode()
    )
    assert long_text[:-16] == texts[0][:-16] and TEST_CARD_NUMBER not in long_text
    sources = [
        row.source
        for row in encoded_df.filter("source != 'a'")
        .orderBy("mix_order")
        .select("source")
        .collect()
    ]
    assert len(sources) > 300
    assert all(
        batch.count("c") in (9, 10, 11)
        for batch in itertools.batched(sources[:300], 30)
    )
