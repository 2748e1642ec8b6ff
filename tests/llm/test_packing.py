import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homereach.llm.best_two_fit import best_two_fit
from homereach.llm.packing import (
    DocumentTokenizer,
    assemble_sequences,
    salt_buckets_by_length,
    pack_documents,
    pack_chunks,
)
from homereach.llm.queries import packed_pieces, get_tokenizer_path
from tests.llm.corpus import (
    TOKENIZER_EDGE_CASE_CHARS,
    create_documents_df,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


def load_reference_encoder(name):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder("byte_bpe_50k.json")


def count_sequences(chunks, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    plan = list(best_two_fit(counts, 2048))
    assert len(plan) < 3 * 2048
    assert sum(pattern.total() * num_bins for pattern, num_bins in plan) == sum(
        counts.values()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    for pattern, num_bins in best_two_fit(Counter(lengths), 20):
        greedy, skipped = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 20 else skipped).append(length)
        swap_totals = [
            sum(greedy[:-1]) + a + b for i, a in enumerate(skipped) for b in skipped[:i]
        ]
        assert sum(pattern.elements()) == max(
            t for t in [sum(greedy), *swap_totals] if t <= 20
        )
        for length in list(pattern.elements()) * num_bins:
            remaining.remove(length)
    assert not remaining


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(TOKENIZER_EDGE_CASE_CHARS, max_size=20), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    texts = [*texts, "a <|endoftext|> b"]
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = ["Hello  World's\nend", ""]
    name = "word_bpe_49k.json"
    actual = DocumentTokenizer.from_file(get_tokenizer_path(name)).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == list(
        map(load_reference_encoder(name), texts)
    )


def test_edge_case_rows_are_chunked_and_packed_losslessly(spark, tokenizer, ids_of):
    rows = make_edge_case_rows() + [
        (20 + n, "a" + " a" * (n - 2)) for n in (2047, 2048, 2049, 4096)
    ]
    packed_df = pack_documents(create_documents_df(spark, rows), tokenizer)
    chunks, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        stops = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    assert sorted((row[:5] for row in chunks), key=str) == sorted(expected, key=str)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(chunks, 2048) == len(sequences)
    for row in chunks:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.offset in sequence.offsets
        )


def test_packs_documents_across_partitions(spark, tokenizer):
    rng = random.Random(0)
    sizes = [rng.randint(33, 60) for _ in range(200)]
    sizes += [64 - size for size in sizes]
    docs_df = create_documents_df(
        spark, [(i, "a" + " a" * (size - 2)) for i, size in enumerate(sizes)]
    )
    assert (
        count_sequences(pack_documents(docs_df, tokenizer, capacity=64).collect(), 64)
        == 200
    )


def test_duplicate_rows_get_distinct_slots(spark, many_tasks):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 5, id % 60 + 1) AS length", "0 AS offset"
    )
    packed_rows = pack_chunks(chunks_df, 64).collect()
    assert len(packed_rows) == 3000
    assert (
        count_sequences(packed_rows, 64)
        <= 1.01 * sum(row.length for row in packed_rows) / 64
    )
    with pytest.raises(ValueError, match="length from 1 to 32"):
        pack_chunks(chunks_df, 32)


def test_salting_spreads_empty_documents_despite_low_token_count():
    counts = {1: 10**9, 700: 10**9, 2048: 10**9}
    salt_buckets = salt_buckets_by_length(counts, 2048, 1600)
    total_tokens = sum(counts) * 10**9
    for length, num_chunks in counts.items():
        assert num_chunks / salt_buckets[length] <= 3 * 10**9 / 1600
        assert length * num_chunks / salt_buckets[length] <= total_tokens / 1600
    assert sum(salt_buckets) <= 2 * 1600 + len(counts)


def test_empty_table(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).isEmpty()


def test_packed_pieces_sequence_count_is_near_optimal(spark, medium_data, ids_of):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    ids = {doc.doc_id: np.array([*ids_of(doc.text), 0], "<u4") for doc in docs}
    chunks = packed_pieces(spark, medium_data).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in chunks) == total_tokens
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start :][: row.length].tobytes()
        )
    assert count_sequences(chunks, 2048) <= 1.01 * math.ceil(total_tokens / 2048)
