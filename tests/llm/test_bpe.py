"""Tests that BPE encoding matches tiktoken and that decoding round-trips byte for byte."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from basketcast.llm import bpe_merges
from basketcast.llm.bpe import decode, encode
from basketcast.llm.bpe_merges import BpeMerger, pair_ranks
from basketcast.llm.characters import decode_characters
from basketcast.llm.pretokenize import Splitter
from basketcast.llm.queries import load_multilingual_ranks
from basketcast.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("'srel1 \n!", repeat=length)
    ]
    characters = decode_characters(pa.array(texts))
    pieces = characters.slices(
        np.append(Splitter.build().piece_starts(characters), len(characters.codes))
    )
    assert pieces.cast(pa.string()).to_pylist() == [
        piece for text in texts for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


def test_ids_offsets_and_round_trip(spark, ranks, library):
    rng = random.Random(1)
    alphabet = "''''stremvldSa    \n\t\r\x0b\x1c\x85 　​019²Ⅷ٣.,!é́ßжの語😀\U00010d50\U0010ffff"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5_000 + "x",
        "語" * 3_000,
        *[generate_text(200_000, 1)] * 2,
    ]
    docs = documents(spark, texts, n_tokens=["clash"] * len(texts))

    encoded_df = encode(
        docs, ranks, keep=["doc_id", "n_tokens"], offsets=True, round_trip=True
    )

    encoded_by_id = collect_by_id(encoded_df)
    decoded_by_id = collect_by_id(decode(encoded_df, ranks))
    for doc_id, text in enumerate(texts, start=1):
        expected_ids = library.encode_ordinary(text or "")
        row = encoded_by_id[doc_id]
        assert (row["token_ids"], row["n_tokens"]) == (
            expected_ids,
            len(expected_ids),
        ), repr(text)[:200]
        assert (
            row["decoded"] == decoded_by_id[doc_id]["decoded"] == (text or "").encode()
        )
        expected_offsets = list(
            itertools.accumulate(
                map(len, library.decode_tokens_bytes(expected_ids)), initial=0
            )
        )[:-1]
        assert (
            row["token_offsets"]
            == decoded_by_id[doc_id]["token_offsets"]
            == expected_offsets
        )


def test_cache_overflow_does_not_change_token_ids(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe_merges, "MAX_CACHED_PIECES", 150)
    merger = BpeMerger(ranks, pair_ranks(ranks))
    for seed in (1, 1, 2, 1):
        words = sorted(set(generate_text(100, seed).split()))
        packed_ids = merger.token_ids([word.encode() for word in words]).to_pylist()
        assert [np.frombuffer(ids, "<i4").tolist() for ids in packed_ids] == [
            *map(library.encode_ordinary, words)
        ]


def test_invalid_ids_decode_to_replacement_character(spark, ranks):
    id_lists = [None, [], [ranks[b"a"], None, -1, 10**9]]
    df = create_small_df(
        spark,
        [{"token_ids": ids} for ids in id_lists],
        "doc_id long, token_ids array<int>",
    )
    assert [row.decoded.decode() for row in decode(df, ranks).collect()] == [
        "",
        "",
        "a���",
    ]
