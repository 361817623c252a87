"""Round-trip tests for sequence packing: reassembled pieces must equal the tokenizer's output."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.packing import (
    Encoder,
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from stallbook.llm.queries import END_ID, TOKENIZER, packed_pieces
from tests.llm.support import random_text, table, add_conflicting_columns

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *" \n\xa0\x1cΣeJ\u0301\u030cİ1.!🎁",
    "'s",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def decode_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert encoder.by_word
    assert decode_token_ids(encoder.encode(text.encode())) == tokenizer.encode(text).ids


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_through_contiguous_sequences(spark, name):
    rng = random.Random(1)
    rows = [(n, random_text(rng, rng.randint(1, 60))) for n in range(50)]
    rows += [(50, None), (51, ""), (None, "no  id"), *[(52, "twice")] * 2]
    rows.append((53, random_text(rng, 30_000)))
    docs_df = add_conflicting_columns(
        table(spark, rows), "ids part first offset"
    ).repartition(5)
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(name), END_ID, sequence_tokens=64
    ).collect()

    position, documents = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 64)
        assert 0 < piece.length == len(decode_token_ids(piece.ids)) <= 64 - piece.offset
        if not piece.start:
            documents.append((piece.doc_id, piece.doc_tokens))
        assert len(documents[-1]) == 2 + piece.start
        documents[-1] += tuple(decode_token_ids(piece.ids))
        position += piece.length
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    expected = [(doc_id, [*encode(text or "").ids, END_ID]) for doc_id, text in rows]
    assert Counter(documents) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )


@pytest.mark.parametrize(("documents", "last_length"), [(11, 8), (12, 4)])
def test_pads_only_last_sequence_unless_length_is_power_of_two(
    spark, documents, last_length
):
    docs_df = table(spark, [(n, None) for n in range(documents)])
    pieces_df = pack_documents(docs_df, resolve_tokenizer_path(TOKENIZER), END_ID, 8)
    first, last = sorted(
        assemble_sequences(pieces_df, pad_id=70_000, sequence_tokens=8).collect()
    )
    assert decode_token_ids(first.ids) == [END_ID] * 8
    assert (
        decode_token_ids(last.ids)
        == ([END_ID] * last.n_tokens + [70_000] * 8)[:last_length]
    )
    assert [boundary.offset for boundary in last.boundaries] == list(
        range(documents - 8)
    )


def test_sample_checksums_match_token_ids(spark, small_sample, tokenizer):
    docs = spark.read.parquet(f"{small_sample}/documents.parquet").collect()
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, END_ID], "<u4")
        for row in docs
    }
    pieces = packed_pieces(spark, small_sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_tokenizer_path(TOKENIZER), END_ID
        ).collect()
        == []
    )
