import math
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from homereach.llm.class_ngrams import Lexicon, fit_class_model, score_texts
from homereach.llm.exchange import exchange_classes
from homereach.llm.queries import language_model_scores
from homereach.llm.sharded_exchange import (
    Layout,
    _merge_partials,
    _relay_messages,
    _build_messages,
    _decompress_and_concat,
    build_neighbour_partials,
)
from homereach.llm.words import WordIndex
from tests.building import get_physical_plan
from tests.llm.corpus import collect_by_id, create_documents_df, make_edge_case_rows

GRAMMAR = [
    ["the", "a"],
    ["red", "old", "Élan"],
    ["dog", "cat", "fox", "hen"],
    ["runs", "sleeps"],
]


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), ""]


def unigram_score(text, counts, total):
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
    )


def generate_sentences(seed):
    rng = random.Random(seed)
    return (
        " ".join(rng.choice(words) for _ in range(6) for words in GRAMMAR)
        + f" Rare{seed % 40}"
    )


TRAINING_TEXTS = [generate_sentences(seed) for seed in range(100)] + [None, " "]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(spark, list(enumerate(TRAINING_TEXTS)))
    return fit_class_model(
        docs_df, classes=8, core_units=11, suffix_units=4, broadcast_words=15
    )


def get_word_classes(model, words):
    class_by_word = dict(model.words.table.select("word", "class").collect())
    suffix_classes = model.words.of_unit[
        model.words.lexicon.look_up(pa.array(words))[1]
    ].tolist()
    return [
        class_by_word.get(word, fallback)
        for word, fallback in zip(words, suffix_classes)
    ]


def test_exchange_converges_to_local_optimum():
    words = np.random.default_rng(0).zipf(1.5, 3000) % 12
    bigrams = np.zeros((12, 12), np.int64)
    np.add.at(bigrams, (words, np.roll(words, 1)), 1)

    def log_likelihood(word_classes):
        class_bigrams = np.eye(3)[word_classes].T @ bigrams @ np.eye(3)[word_classes]
        counts = class_bigrams[class_bigrams > 0]
        class_totals = class_bigrams.sum(axis=1).clip(1)
        return counts @ np.log(counts) - 2 * class_totals @ np.log(class_totals)

    classes = exchange_classes(bigrams, 3, 50)
    moves = (
        np.where(np.arange(12) == word, target, classes)
        for word in range(12)
        for target in range(3)
    )
    assert max(map(log_likelihood, moves)) == pytest.approx(
        log_likelihood(classes), abs=1e-5
    )


def test_no_class_mixes_parts_of_speech(model):
    class_sets = [set(get_word_classes(model, words)) for words in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))


def test_non_core_words_cluster_by_part_of_speech(spark):
    extra_texts = [generate_sentences(seed).replace("dog", "yak") for seed in range(8)]
    extra_texts += [generate_sentences(seed).replace("red", "shy") for seed in range(8)]
    docs_df = create_documents_df(spark, list(enumerate(TRAINING_TEXTS + extra_texts)))
    model = fit_class_model(docs_df, classes=7, core_units=11, suffix_units=1)
    yak_class, shy_class, suffix_class = get_word_classes(
        model, ["yak", "shy", "unseen"]
    )
    adj_classes = get_word_classes(model, GRAMMAR[1])
    noun_classes = get_word_classes(model, GRAMMAR[2])
    assert (
        yak_class in noun_classes
        and shy_class in adj_classes
        and suffix_class not in noun_classes + adj_classes
    )


def test_words_cluster_by_context_regardless_of_frequency_rank(spark):
    # All 22,000 words share a suffix, and both groups extend to the lowest frequency ranks.
    word_groups = [[f"{i:05d}ing" for i in range(start, 22_000, 2)] for start in (0, 1)]
    templates = ["the {} runs ", "we {} it "]
    texts = [
        template.format(word) * 4
        for template, words in zip(templates, word_groups)
        for word in words
    ]
    texts += ["the dog runs " * 50_000, "we see it " * 50_000, "the onceing runs"]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    model = fit_class_model(docs_df, classes=8, core_units=7, broadcast_words=100)
    noun_classes, verb_classes = (
        set(get_word_classes(model, words)) for words in word_groups
    )
    assert noun_classes.isdisjoint(verb_classes)
    assert get_word_classes(model, ["onceing"]) == get_word_classes(model, ["nevering"])

    eval_texts = [f"the {words[-1]} runs" for words in word_groups]
    scored = collect_by_id(
        score_texts(create_documents_df(spark, list(enumerate(eval_texts))), model)
    )
    assert scored[0].score > scored[1].score + 3


def test_model_is_independent_of_shard_count_and_broadcast_size(spark, configure):
    rng = random.Random(0)
    texts = [
        " ".join(f"{i % 5}w{int(rng.paretovariate(0.4))}" for i in range(50))
        for _ in range(200)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    models = []
    for num_shards, broadcast_words in ((1, 10_000), (7, 10)):
        configure({"spark.sql.shuffle.partitions": str(num_shards)})
        models.append(
            fit_class_model(
                docs_df, 6, core_units=10, sweeps=3, broadcast_words=broadcast_words
            )
        )
    single_shard, multi_shard = models
    assert sorted(single_shard.words.table.collect()) == sorted(
        multi_shard.words.table.collect()
    )
    assert np.array_equal(single_shard.log_weights, multi_shard.log_weights)


def test_scoring_plan_has_single_python_operator(spark, model):
    plan = get_physical_plan(
        score_texts(create_documents_df(spark, [(0, generate_sentences(1))]), model)
    )
    assert re.findall(r"- (\w*(?:Arrow|Python|Pandas)\w*)", plan) == ["ArrowEvalPython"]


def test_lexicon_lookup_does_not_retain_per_word_objects():
    words = pa.array([f"word{rank}" for rank in range(100_000)])
    lexicon = Lexicon(words, np.ones(len(words)), 10, 4)
    blocks_before = sys.getallocatedblocks()
    assert lexicon.look_up(pa.array(["word99999", "other"]))[0].tolist() == [99_999, -1]
    assert sys.getallocatedblocks() - blocks_before < 10_000


@pytest.mark.parametrize("listed", [0, 1, 3000])
def test_word_index_matches_dict_lookup(listed):
    rng = random.Random(0)
    suffixes = (
        "".join(rng.choices("ab\x00é😀", k=rng.randint(0, 4))) for _ in range(20_000)
    )
    words = ["a" * rng.randint(0, 18) + suffix for suffix in suffixes]
    positions = {word: i for i, word in enumerate([*dict.fromkeys(words)][:listed])}
    index = WordIndex(pa.array(list(positions), pa.string()))
    assert index.find(pa.array(words)[5:]).tolist() == [
        positions.get(word, -1) for word in words[5:]
    ]
    assert index.find(pa.array([], pa.string())).tolist() == []


def test_relay_delivers_all_neighbour_symbols_without_all_to_all_messages():
    def group_by_shard(*tables):
        combined = pa.concat_tables(tables)
        shard_ids = combined["shard"].to_numpy()
        return {
            shard_id: combined.filter(shard_ids == shard_id)
            for shard_id in set(shard_ids.tolist())
        }

    layout = Layout(units=1, classes=2, shards=97)
    keys = np.arange(1, 3001)
    token_ids = np.random.default_rng(0).integers(len(keys), size=40_000)
    partials = build_neighbour_partials(layout, token_ids, keys, 0 * keys, 0 * keys)
    shards = {
        shard_id: _merge_partials(layout, group)
        for shard_id, group in group_by_shard(partials).items()
    }
    sent = [
        _build_messages(layout, shard_id, shard, shard.keys)
        for shard_id, shard in shards.items()
    ]
    relayed = [_relay_messages(messages) for messages in group_by_shard(*sent).values()]
    assert sum(map(len, sent + relayed)) < layout.shards**2 / 4

    bigram_counts = Counter()
    for shard_id, received in group_by_shard(*relayed).items():
        shard, (symbols,) = shards[shard_id], _decompress_and_concat(
            received.sort_by("sender")
        )
        rows = np.repeat(np.arange(len(shard.sizes)), shard.sizes)
        neighbours = symbols[len(shard.keys) + shard.places - layout.units]
        for row, neighbour, count in zip(rows, neighbours, shard.counts):
            bigram_counts[symbols[row // 2], neighbour] += count * (row % 2)
    assert bigram_counts == Counter(zip(keys[token_ids], keys[np.roll(token_ids, -1)]))


def test_probabilities_sum_to_one_for_every_context(model):
    counts = dict(model.vocabulary.collect())
    assert counts == Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed = np.bincount(
        get_word_classes(model, list(counts)), [n + 0.1 for n in counts.values()], 8
    )
    assert 10**model.log_weights @ (smoothed + 0.1) == pytest.approx(np.ones((8, 8)))


def test_edge_case_scores_match_per_token_reference(spark, model):
    rows = [
        *make_edge_case_rows(),
        (30, generate_sentences(1000)),
        (31, "THE\x0bdog\u00a0runs élan rare39 rare39 new"),
    ]
    counts = Counter(dict(model.vocabulary.collect()))
    texts = dict(rows)
    scored = score_texts(create_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        words = tokens(texts[row.doc_id])
        classes = get_word_classes(model, ["", "", *words])
        score = sum(
            math.log10(counts[word] + 0.1) + model.log_weights[*classes[i : i + 3]]
            for i, word in enumerate(words)
        )
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum(word in counts for word in words),
        )
        expected_unigram_score = unigram_score(
            texts[row.doc_id], counts, counts.total()
        )
        assert row.unigram_score == pytest.approx(expected_unigram_score)
        assert (row.score, row.perplexity) == pytest.approx(
            (score, 10 ** (-score / len(words)))
        )


def test_shuffling_words_increases_perplexity(spark, model):
    words = generate_sentences(2000).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    scored = collect_by_id(
        score_texts(create_documents_df(spark, list(enumerate(texts))), model)
    )
    assert scored[0].perplexity < 5 and scored[1].perplexity > 50


def test_model_fit_on_empty_table_treats_all_tokens_as_unknown(spark):
    model = fit_class_model(
        empty_df := create_documents_df(spark, []), core_units=3, suffix_units=2
    )
    assert score_texts(empty_df, model).isEmpty()
    row = score_texts(create_documents_df(spark, [(0, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, model.tokens) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_language_model_scores_uses_exact_counts_excluding_held_out_fold(
    spark, medium_data
):
    docs = dict(
        row[:2]
        for row in spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    )
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(token for i in docs.keys() - held_out for token in tokens(docs[i]))
    scored = collect_by_id(language_model_scores(spark, medium_data))
    total = counts.total()
    for i, text in docs.items():
        assert (scored[i].held_out, scored[i].train_tokens) == (i in held_out, total)
        assert scored[i].base_score == pytest.approx(
            unigram_score(text, counts, total), rel=1e-10
        )
    assert sum(scored[i].score - scored[i].base_score for i in held_out) > 0
