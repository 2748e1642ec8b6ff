import base64
import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from homereach.llm import bpe
from homereach.llm.prefix_encoder import PrefixEncoder
from homereach.llm.queries import token_digests, get_tokenizer_path
from homereach.llm.word_cache import SPLIT_PATTERN
from tests.building import create_df
from tests.llm.corpus import (
    TOKENIZER_EDGE_CASE_CHARS,
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
)

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_TEXT_STRATEGY = st.text(TOKENIZER_EDGE_CASE_CHARS, max_size=40)


@cache
def ranks(name):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def codec(name=ENGLISH):
    return bpe.Codec.from_file(get_tokenizer_path(name))


@cache
def library(name=ENGLISH, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks(name), special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    actual = codec(name).round_trip(pa.array(texts)).to_pylist()
    assert actual == [
        {"ids": library(name)(text), "decoded": text.encode()} for text in texts
    ]


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
def test_encoding_concatenated_vocabulary_matches_tiktoken(name):
    tokens = np.random.default_rng(0).permutation(np.array(list(ranks(name)), object))
    text = b"".join(tokens).decode(errors="ignore")
    texts = [text, text.replace(" ", "")]
    assert codec(name).encode(pa.array(texts)).to_pylist() == list(
        map(library(name), texts)
    )


def test_prefix_table_encodes_every_prefix_and_extends_incrementally():
    encoder = PrefixEncoder(ranks(ENGLISH))
    piece = "unbelievablenesses" * 9 + "=" * 150
    table = encoder.last_tokens(piece.encode())
    for prefix_len in range(len(piece) + 1):
        assert encoder.read_off(table[:prefix_len]) == library(pattern=".+")(
            piece[:prefix_len]
        )
        assert encoder.last_tokens(piece.encode(), table[:prefix_len]) == table


def test_token_unreachable_by_merges_only_matches_whole_piece():
    encoder = PrefixEncoder(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    assert encoder.encode(b"abc") == [256] and encoder.encode(b"abcd") == list(b"abcd")


@settings(deadline=None, max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_edit_matches_encoding_of_edited_text(prefix, old, suffix, new):
    ids = np.array(library()(prefix + old + suffix), np.int32)
    edited_ids = codec().edit(ids, len(prefix), len(prefix + old), new)
    assert edited_ids.tolist() == library()(prefix + new + suffix)


def test_apply_edits_appends_inserts_and_deletes_text(spark):
    ids = library()("we'l go over there")
    edits = [
        (ids, None, None, "!"),
        (ids, 4, None, "l"),
        (ids, 7, 12, None),
        (None, 3, 9, "new"),
    ]
    rows = [(i, *edit) for i, edit in enumerate(edits)]
    schema = "doc_id long, ids array<long>, start int, end int, replacement string"
    edits_df = create_df(spark, schema, rows)
    expected = ["we'l go over there!", "we'll go over there", "we'l go there", "new"]
    actual = [row.ids for row in bpe.apply_edits(edits_df, codec()).collect()]
    assert actual == list(map(library(), expected))


def test_apply_edits_returns_null_for_undecodable_ids(spark):
    # The invalid token ID lists are synthetic.
    id_lists = [[64, None], [50256], [-1], library()("😀")[:1], [64]]
    rows = [(i, ids, None, None, "!") for i, ids in enumerate(id_lists)]
    schema = "doc_id long, ids array<int>, start int, end int, replacement string"
    actual = bpe.apply_edits(create_df(spark, schema, rows), codec()).collect()
    assert [row.ids for row in actual] == [None, None, None, None, library()("a!")]


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(), (20, "<|endoftext|>"), (21, "a" * 20_000)]
    encoded_df = bpe.encode(create_documents_df(spark, rows), codec())
    assert encoded_df.collect() == [(i, library()(text or "")) for i, text in rows]
    decoded_rows = bpe.decode(encoded_df, codec()).collect()
    assert decoded_rows == [(i, (text or "").encode()) for i, text in rows]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    rows = list(enumerate([[64], None, [64, None], [50256], [-1]]))
    decoded_df = bpe.decode(
        create_df(spark, "doc_id long, ids array<int>", rows), codec()
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
    ]


def test_empty_table(spark):
    assert bpe.round_trip(create_documents_df(spark, []), codec()).isEmpty()


def test_token_digests_hashes_ids_and_decoded_bytes(spark, small_data):
    actual = collect_by_id(token_digests(spark, small_data))
    for doc in spark.read.parquet(f"{small_data}/documents.parquet").collect():
        ids = library()(doc.text)
        texts = " ".join(map(str, ids)), doc.text
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(actual[doc.doc_id]) == [doc.doc_id, len(ids), *digests]
