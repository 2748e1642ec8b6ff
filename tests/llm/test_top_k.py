import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from homereach.llm import sorted_lists
from homereach.llm.queries import nearest_vectors
from homereach.llm.sorted_lists import SortedLists
from homereach.llm.sql import NEAREST_VECTORS
from homereach.llm.top_k import quantize, top_inner_products
from tests.building import create_df
from tests.comparing import assert_matches_sql


def embeddings(spark, rows):
    df = create_df(spark, "vec_id long, embedding array<double>", rows)
    return df.withColumns(
        {name: F.lit(0) for name in ("vector", "shard", "score", "id")}
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
    st.sampled_from([1, 2, 40]),
    st.sampled_from([1, 7, 40]),
    st.sampled_from([np.int64, np.float64]),
)
def test_search_matches_brute_force_with_many_ties(
    vectors, k, batch_size, rows_per_product, dtype
):
    typed_vectors = vectors.astype(dtype)
    query_indices = np.arange(len(vectors))[:batch_size]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sorted_lists, "_ROWS_PER_PRODUCT", rows_per_product)
        top_k, _ = SortedLists(typed_vectors).search(
            typed_vectors[query_indices], k, query_indices
        )
    for query, rows, scores in zip(query_indices, top_k.rows, top_k.scores):
        candidates = (row for row in range(len(vectors)) if row != query)
        expected = sorted(
            (-int(vectors[query] @ vectors[row]), row) for row in candidates
        )
        valid_mask = rows != top_k.vacant
        assert list(zip(-scores[valid_mask], rows[valid_mask])) == expected[:k]


def test_search_terminates_early_per_query():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    queries = np.array([[5, -3, 2], [0, 0, -1]])
    top_k, depths = SortedLists(vectors).search(queries, 10, np.array([-1, -1]))
    assert (top_k.rows == np.argsort(-queries @ vectors.T, kind="stable")[:, :10]).all()
    assert depths[1] < depths[0] < 1000


def test_large_query_block_matches_brute_force(spark):
    int_vectors = np.random.default_rng(2).integers(-9, 10, (1200, 8))
    int_vectors[::3] = int_vectors[0]
    vectors_df = quantize(
        embeddings(spark, list(enumerate(int_vectors.astype(float).tolist()))), scale=1
    )
    neighbours = (
        top_inner_products(vectors_df, vectors_df, 3)
        .orderBy("query_id", "rank")
        .collect()
    )
    scores = int_vectors @ int_vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    assert [row.vec_id for row in neighbours] == list(
        np.argsort(-scores, kind="stable")[:, :3].flat
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [2.0**30, float(i + 1)]) for i in range(3)]
    vectors_df = quantize(embeddings(spark, rows), scale=1)
    neighbours = top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df
    ).collect()
    assert sorted(neighbours) == [(0, 1, 2, 2**60 + 3), (0, 2, 1, 2**60 + 2)]


def test_sharded_block_search_matches_brute_force_on_edge_case_vectors(
    spark, many_tasks
):
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate(rng.normal(size=(60, 4)).tolist()))
    valid_vectors |= {i: [0.5] * 4 for i in range(60, 90)} | {
        90: [],
        91: [-0.0001],
        -3: [0.0] * 6,
    }
    invalid_rows = [
        *enumerate([None, [1.0, None], [math.nan], [-math.inf]], 100),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        embeddings(
            spark, [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows]
        )
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, 16, 8
    )

    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    expected = []
    for query_id in (i for i in quantized if i % 3 == 0):
        scores = {
            i: sum(a * b for a, b in zip(quantized[query_id], quantized[i]))
            for i in quantized
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:5]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize("rows, results", [(0, 0), (1, 0), (3, 6)])
def test_returns_all_other_rows_when_table_is_smaller_than_k(spark, rows, results):
    vectors_df = quantize(embeddings(spark, [(i, [1.0]) for i in range(rows)]))
    assert top_inner_products(vectors_df, vectors_df).count() == results


def test_raises_on_int64_score_overflow(spark):
    vectors_df = quantize(embeddings(spark, [(0, [1e12]), (1, [1e12])]))
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_nearest_vectors_match_sql(spark, small_data):
    assert_matches_sql(nearest_vectors(spark, small_data), small_data, NEAREST_VECTORS)
