"""Tests for the corpus queries on the test datasets, null-filled tables and empty tables."""

import hashlib
import pathlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from basketcast.llm import queries, queries_sql
from basketcast.llm.bpe import encode
from basketcast.queries.data_folder import load
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = [
    queries.pii_pseudonyms,
    queries.source_mix,
    queries.embedding_near_dedup,
    queries.bpe_round_trip,
    queries.quality_rules,
    queries.quality_classifier,
    queries.warc_round_trip,
    queries.html_extraction,
    queries.ngram_jaccard_join,
    queries.language_id,
    queries.sequence_packing,
]


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_and_id_only_tables(
    spark, tiny_data, tmp_path, query, n_rows
):
    for name in ("documents", "embeddings", "pages", "labels"):
        schema = pq.read_schema(pathlib.Path(tiny_data, f"{name}.parquet"))
        rows = [{schema.names[0]: row_id} for row_id in range(n_rows)]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == n_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.ngram_jaccard_join,
        queries.lexical_search,
        queries.centroid_clustering,
    ],
)
def test_query_matches_reference_sql(spark, data, query):
    assert_matches_sql(
        query(spark, data), data, getattr(queries_sql, query.__name__.upper())
    )


@pytest.mark.parametrize("query", [queries.pii_pseudonyms, queries.quality_rules])
def test_native_query_plans_have_no_python_udfs_or_shuffles(spark, data, query, capsys):
    query(spark, data).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_quality_rules_agree_with_labels(spark, data):
    labelled_df = queries.quality_rules(spark, data).join(
        load(spark, data, "labels"), "doc_id"
    )
    assert (
        fraction_matching(labelled_df.where("NOT base_failed"), "kept = (quality = 1)")
        >= 0.98
    )


def test_quality_classifier_held_out_accuracy(spark, data):
    scored_df = queries.quality_classifier(spark, data).join(
        load(spark, data, "labels"), "doc_id"
    )
    assert fraction_matching(scored_df.where("held_out"), "predicted = quality") >= 0.97


def test_language_id_held_out_accuracy(spark, data):
    predictions_df = queries.language_id(spark, data).join(
        load(spark, data, "documents"), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.where("held_out"), "lang_pred = lang") >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "fold", "n_folds"),
    [
        (queries.quality_classifier, "labels", "quality", 2, 4),
        (queries.language_id, "documents", "lang", 0, 5),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tiny_data, tmp_path, query, table, column, fold, n_folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    for name in ("documents", "labels"):
        source_table = pq.read_table(pathlib.Path(tiny_data, f"{name}.parquet"))
        rows = source_table.to_pylist()
        for row in rows:
            if name == table and is_held_out(row["doc_id"]):
                row[column] = "xx" if column == "lang" else 1 - row[column]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    baseline_df = query(spark, tiny_data)
    assert all(row.held_out == is_held_out(row.doc_id) for row in baseline_df.collect())
    assert_same_rows(query(spark, str(tmp_path)), baseline_df)


def test_bpe_round_trip_digests_match_token_ids_and_original_text(spark, tiny_data):
    encoded_df = encode(
        load(spark, tiny_data, "documents"),
        queries.load_multilingual_ranks(),
        keep=["doc_id", "text"],
    )
    expected = [
        {
            "doc_id": row.doc_id,
            "n_tokens": len(row.token_ids),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, row.token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row.text or "").encode()).hexdigest(),
        }
        for row in encoded_df.collect()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, tiny_data), expected)
