import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homereach.llm import alignment
from homereach.llm.near_duplicates import (
    deduplicate_documents,
    find_near_duplicate_clusters,
)
from homereach.llm.order_minhash import OrderMinHash
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


def edit_distance(source, target):
    row = np.arange(len(target) + 1)
    offsets = np.arange(len(target) + 1)
    for symbol in source:
        substitution_costs = row[:-1] + (np.array(target) != symbol)
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, substitution_costs))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(texts):
    words = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1))] for w in words
    ]
    shingle_counts, cluster_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_len = max(len(shingles[a]), len(shingles[b]))
        if (
            cluster_ids[a] != cluster_ids[b]
            and 2 * (shingle_counts[a] & shingle_counts[b]).total() >= max_len
        ):
            if 5 * edit_distance(shingles[a], shingles[b]) <= max_len:
                low, high = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, max_examples=400)
@given(
    *[st.lists(st.integers(0, 2), max_size=30)] * 2,
    st.integers(0, 20),
    st.integers(4, 9),
)
def test_banded_alignment_is_exact_within_its_band(source, target, band, strip_rows):
    distance = edit_distance(source, target)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP_ROWS", strip_rows)
        banded = alignment.banded_distance(source, target, band)
        assert banded == distance if distance <= band else banded >= distance
        assert alignment.within_distance(source, target, band) == (distance <= band)


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    texts = [f"{first} {second}", f"{first}\n{second.upper()}", f"{second} {first}"]
    texts += ["a b c " * 10, "a b c " * 100]
    sketches = np.array(OrderMinHash(sketches=400).sketch(pa.array(texts)).to_pylist())
    assert (sketches[0] == sketches[1]).all()
    assert (sketches[0] == sketches[2]).mean() == pytest.approx(0.25, abs=0.08)
    assert (sketches[3] == sketches[4]).mean() < 0.02


def test_clusters_match_brute_force(spark, many_tasks):
    rng = random.Random(0)
    passage = generate_text(1, 100)
    edit_chain = [generate_text(2, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, rng))
    shared_prefix_texts = [
        f"{passage} {generate_text(10 + i, rng.randint(15, 60))}" for i in range(60)
    ]
    texts = (
        edit_chain
        + shared_prefix_texts
        + [apply_random_edits(text, 3, rng) for text in shared_prefix_texts[:20]]
    )
    # The originals of these variants are omitted, so many are only connected transitively.
    texts += [
        apply_random_edits(generate_text(3 + i % 3, 100), rng.randint(2, 5), rng)
        for i in range(120)
    ]
    texts += [generate_text(100 + i, 80) for i in range(30)] + [
        generate_text(7, 50)
    ] * 130
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    clusters_df = find_near_duplicate_clusters(
        create_documents_df(spark, list(enumerate(texts))), tile_bytes=4000
    )
    assert (
        dict(clusters_df.collect()) == expected
        and 60 < len(set(expected.values())) < 200
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = make_edge_case_rows()
    long_near_duplicate = apply_random_edits(rows[8][1], 50, random.Random(0))
    return create_documents_df(
        spark, [*rows, (20, long_near_duplicate), (21, "SAME\ttext")]
    )


def test_clusters_edge_case_rows(odd_docs):
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
    ]
    expected += [(20, 8), (21, 6), (None, None)]
    assert Counter(
        map(tuple, find_near_duplicate_clusters(odd_docs).collect())
    ) == Counter(expected)


def test_deduplication_keeps_one_unmodified_row_per_cluster(odd_docs):
    deduplicated_rows = deduplicate_documents(odd_docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [0, 3, 4, 5, 6, 8, None]
    )
    assert set(deduplicated_rows) <= set(odd_docs.collect())


def test_empty_table(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).isEmpty()
