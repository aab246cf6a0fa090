"""Test byte-level BPE against tiktoken and through encode/decode round trips."""

import hashlib
import struct
from itertools import product

import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm import bpe
from meterspark.llm.bpe import Vocabulary, decode, encode
from meterspark.llm.jobs import token_round_trip, vocabulary
from meterspark.llm.merging import BatchMerger, merge_bytes
from meterspark.operators.relational import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    passed_through,
    random_text,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
AB_STRINGS = [
    bytes(letters)
    for length in range(1, 8)
    for letters in product(b"ab", repeat=length)
]


@pytest.fixture(scope="module")
def library():
    vocab = vocabulary()
    return tiktoken.Encoding(
        "test", pat_str=vocab.pattern, mergeable_ranks=vocab.ranks, special_tokens={}
    )


def reference_bpe_merge(piece: bytes, ranks: dict) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from(AB_STRINGS[2:30]), unique=True))
def test_single_and_batch_merges_match_reference_for_any_ranks(tokens):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    reference_ids = [reference_bpe_merge(piece, ranks) for piece in AB_STRINGS]
    assert [merge_bytes(piece, ranks) for piece in AB_STRINGS] == reference_ids
    expected = [
        [ranks[piece]] if piece in ranks else ids
        for piece, ids in zip(AB_STRINGS, reference_ids)
    ]
    assert BatchMerger(ranks, BatchMerger.pair_table(ranks)).merge(
        [*AB_STRINGS, b""]
    ).to_pylist() == [*expected, []]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_IDS", 100)
    whitespace_text = "".join(
        f"a{space}{space}b {space}" for space in "\x0b\x1c\x1f\x85\xa0 ᠎ 　﻿"
    )
    texts = [
        whitespace_text,
        "it's WE'LL <|endoftext|> 12٣½ é   \n\n x  ",
        "=" * 3000,
        random_text(1, 3000),
    ]
    texts.append(
        " ".join(
            f"{chr(code_point)}'s"
            for code_point in (*range(0x500, 0x2100), *range(0x10000, 0x34000, 23))
        )
    )
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, text, None) for doc_id, text in enumerate(texts)
    ]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS token_ids", "2 AS decoded")
    result = decode(encode(docs_df, vocabulary()), vocabulary()).collect()
    assert len(result) == len(rows) and all(map(passed_through, result))
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [999_999]]
    rows = decode(
        create_small_df(spark, [(ids,) for ids in id_lists], "token_ids array<int>"),
        Vocabulary(BYTE_RANKS),
    ).collect()
    assert [row.decoded for row in rows] == [b"hi", b"", None, None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(
            encode(documents(spark, []), Vocabulary(BYTE_RANKS)), Vocabulary(BYTE_RANKS)
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_job_digests_match_tiktoken(spark, sample_corpus, library):
    texts = (
        pd.read_parquet(f"{sample_corpus}/documents.parquet").set_index("doc_id").text
    )
    rows = token_round_trip(spark, sample_corpus).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, ids_digest, text_digest in rows:
        ids = library.encode_ordinary(texts[doc_id])
        assert (n_tokens, ids_digest) == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
        )
        assert text_digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()
