"""Tests that packing concatenates documents into fixed-length sequences and records document boundaries."""

import collections
import itertools
import json
import os
import random
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from tokenizers import Tokenizer

from basketcast.llm import packing, queries
from basketcast.llm.bpe import encode
from basketcast.llm.packing import (
    PackingConfig,
    pack_sequences,
    pack_texts,
    unpack_sequences,
    with_positions,
)
from basketcast.llm.tokenizer_file import read_tokenizer_ranks
from basketcast.queries.data_folder import load
from basketcast.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER_FILE)
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def make_sorted_docs_df(spark, docs, n_partitions=5):
    rows = [
        {"part": doc_idx, "doc_id": doc_id, "token_ids": ids}
        for doc_idx, (doc_id, ids) in enumerate(docs)
    ]
    docs_df = create_small_df(
        spark, rows, "part long, doc_id long, token_ids array<int>"
    ).withColumn("tokens", lit("?"))
    return docs_df.repartitionByRange(n_partitions, "part").sortWithinPartitions("part")


def reference_packing(docs, length, end_id, pad_id):
    token_stream = []
    for doc_idx, (doc_id, ids) in enumerate(docs):
        ids = [*(token for token in ids or [] if token is not None), end_id]
        token_stream += [
            ((doc_idx, doc_id, len(ids)), start, token)
            for start, token in enumerate(ids)
        ]
    sequences = []
    for sequence_id, window in enumerate(itertools.batched(token_stream, length)):
        pieces = []
        for (_, doc_id, doc_tokens), group in itertools.groupby(
            enumerate(window), lambda entry: entry[1][0]
        ):
            (offset, (_, start, _)), *rest = group
            piece = {
                "offset": offset,
                "doc_id": doc_id,
                "start": start,
                "length": 1 + len(rest),
                "doc_tokens": doc_tokens,
            }
            pieces.append(piece)
        ids = [token for *_, token in window] + [pad_id] * (length - len(window)) * (
            len(window).bit_count() > 1
        )
        tokens = struct.pack(f"<{len(ids)}I", *ids)
        sequences.append(
            {
                "sequence_id": sequence_id,
                "n_tokens": len(window),
                "tokens": tokens,
                "pieces": pieces,
            }
        )
    return sequences


@pytest.mark.parametrize(("length", "run_sequences"), [(16, 3), (500, 1), (1, 16)])
def test_pack_sequences_matches_reference_implementation(
    spark, monkeypatch, length, run_sequences
):
    monkeypatch.setattr(packing, "RUN_SEQUENCES", run_sequences)
    rng = random.Random(length)
    docs = [
        (doc_id, [rng.randrange(2**31) for _ in range(rng.choice([0, 1, 15, 16, 31]))])
        for doc_id in range(60)
    ]
    docs += [
        (60, None),
        (None, [1, 2]),
        (61, [None, 3, None]),
        (62, list(range(3_000))),
        docs[7],
        docs[7],
    ]
    sequences_df = pack_sequences(
        make_sorted_docs_df(spark, docs), PackingConfig(length, end_id=9, pad_id=7)
    )
    assert collect_dicts(sequences_df.orderBy("sequence_id")) == reference_packing(
        docs, length, 9, 7
    )


@pytest.mark.parametrize(("n_ids", "stored"), [(0, 1), (7, 8), (8, 32), (31, 32)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_ids, stored):
    (sequence,) = pack_sequences(
        make_sorted_docs_df(spark, [(1, [5] * n_ids)]), PackingConfig(32)
    ).collect()
    assert (sequence.n_tokens, len(sequence.tokens)) == (n_ids + 1, 4 * stored)


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_sorted_docs_df(spark, [])).collect() == []


def test_pack_texts_matches_encode_then_pack(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 300_000], content=["?"] * 7)
    ranks = queries.load_packing_ranks()
    packed_dfs = pack_texts(docs_df, ranks), pack_sequences(encode(docs_df, ranks))
    assert collect_dicts(packed_dfs[0].orderBy("sequence_id")) == collect_dicts(
        packed_dfs[1].orderBy("sequence_id")
    )


def test_token_ids_match_huggingface_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    code_points = [code_point for code_point in range(0x3400) if code_point % 3] + list(
        range(0x1F300, 0x1F700)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        "it's  they'RE \n\n x  y\x1c\x85z  ",
        "=" * 3_000,
        "ab" * 2_000,
    ]
    texts += [
        "".join(
            rng.choice([chr(rng.choice(code_points)), *"a1 '"]) for _ in range(2_000)
        )
        for _ in range(30)
    ]
    encoded = collect_by_id(
        encode(documents(spark, texts), queries.load_packing_ranks())
    )
    for doc_id, text in enumerate(texts, start=1):
        assert (
            encoded[doc_id]["token_ids"]
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_rejects_unsupported_tokenizers(tokenizer, tmp_path):
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_tokenizer_ranks(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    # The merges are deliberately put out of order for the test.
    tokenizer_config = json.loads(tokenizer.to_str())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "shuffled.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="order of their merges"):
        read_tokenizer_ranks(str(tmp_path / "shuffled.json"))


def test_pieces_cover_every_token_once_and_fill_sequences(spark, data, tokenizer):
    texts = dict(load(spark, data, "documents").select("doc_id", "text").collect())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)
    }
    doc_offsets = collections.Counter()
    sequence_lengths = collections.Counter()
    for piece in (
        queries.sequence_packing(spark, data).orderBy("sequence_id", "offset").collect()
    ):
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_ids)
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert [
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    ] == [1024] * (len(sequence_lengths) - 1)


def test_boundary_metadata_recovers_documents_and_position_ids(spark):
    docs = [(1, [7, 0]), (1, [7, 0]), (None, None), (2, list(range(255, 306))), (3, [])]
    sequences_df = pack_sequences(
        make_sorted_docs_df(spark, docs), PackingConfig(length=4)
    )

    expected = [
        (doc_id, struct.pack(f"<{len(ids or [])}I", *ids or [])) for doc_id, ids in docs
    ]
    assert [
        row[1:]
        for row in sorted(
            unpack_sequences(sequences_df, PackingConfig(length=4)).collect()
        )
    ] == expected
    subset_df = unpack_sequences(
        sequences_df.filter("sequence_id IN (1, 2)"), PackingConfig(length=4)
    )
    assert subset_df.collect() == [(6, None, b"")]
    rows = (
        with_positions(sequences_df)
        .orderBy("sequence_id")
        .select("boundaries", "position_ids")
        .collect()
    )
    assert [*rows[:2], rows[-1]] == [
        ([0, 3, 4], [0, 1, 2, 0]),
        ([0, 2, 3, 4], [0, 1, 0, 0]),
        ([0, 3, 4], [0, 1, 2, 0]),
    ]


def test_preserves_partition_order_of_in_memory_dataframe(spark):
    docs = [(doc_id, [doc_id + 1] * (doc_id % 4)) for doc_id in range(12)]
    rows = [{"doc_id": doc_id, "token_ids": ids} for doc_id, ids in docs]
    docs_df = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    assert docs_df.rdd.getNumPartitions() > 1
    assert collect_dicts(
        pack_sequences(docs_df, PackingConfig(5)).orderBy("sequence_id")
    ) == reference_packing(docs, 5, 0, 0)


def test_large_partition_is_written_in_small_row_groups(spark):
    docs_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS doc_id", "sequence(1, 4095) AS token_ids"
    )
    sequences_df = pack_sequences(docs_df)
    files = [
        pq.ParquetFile(path.removeprefix("file:")) for path in sequences_df.inputFiles()
    ]
    row_group_bytes = [
        file.read_row_group(i).nbytes
        for file in files
        for i in range(file.num_row_groups)
    ]
    assert max(row_group_bytes) < 5 << 20 < 30 << 20 < sum(row_group_bytes)
    assert sequences_df.agg(count("*"), F.sum("n_tokens")).first() == (
        8_000,
        2_000 * 4096,
    )
