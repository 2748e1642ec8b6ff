"""A class-based n-gram language model (Brown et al., Computational Linguistics 18, 1992).

    P(word | history) = P(word's class | preceding classes) * P(word | word's class)

Exchange clustering assigns each word seen more than once to a class based on its neighbours.
Singletons and unseen words share the class of the singletons with the same suffix. All counts are
computed over the full training corpus. The vocabulary, with each word's count and class, grows with
the corpus and stays in a DataFrame. The class and frequent-word lookup tables have a fixed size and
are broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from homereach.llm.expressions import sanitize_text
from homereach.llm.sharded_exchange import (
    PARTIALS_SCHEMA,
    Layout,
    run_sharded_exchange,
    build_neighbour_partials,
)
from homereach.llm.tasks import (
    make_model_udf,
    count_cells,
    prepare_workers,
    iter_slices,
)
from homereach.llm.words import Ragged, WordIndex, splitmix64
from homereach.operators.joins import skew_join
from homereach.workspace import (
    materialize,
    clean_up_shuffles,
    get_shuffle_partitions,
    temporary_scratch,
)

SMOOTHING = 0.1

# The end-of-text token is the empty string. It is unit 0 and also pads the first word's history.
_END_UNIT = 0
_SUFFIX_BYTES = 3
_COUNTING_SLICE = 8 << 20
_SHARD_TOKENS = 2_000_000
_PARTIAL_TEXT_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, classes binary, "
    "rare array<struct<word string, place long>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words in descending order, their counts, and the word-to-unit mapping.

    Each of the first ``core_units`` words is its own clustering unit. Every other word is initially
    assigned to a unit by hashing its suffix.
    """

    words: pa.Array
    counts: np.ndarray
    core_units: int
    suffix_units: int

    @property
    def units(self) -> int:
        """The total number of units."""
        return 1 + self.core_units + self.suffix_units

    @cached_property
    def log_counts(self) -> np.ndarray:
        """The log10 of each smoothed count."""
        return np.log10(self.counts + SMOOTHING)

    def ranks_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it is not in the lexicon."""
        return self._index.find(words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank and unit."""
        ranks = self.ranks_of(words)
        return ranks, self.units_of(words, ranks)

    def units_of(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return each word's unit, given its rank."""
        word_bytes = Ragged.of_bytes(words)
        suffix = np.zeros(len(words), np.uint64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            in_bounds = word_bytes.sizes >= offset
            positions = word_bytes.bounds[1:][in_bounds] - offset
            suffix[in_bounds] = suffix[in_bounds] << 8 | word_bytes.values[positions]
        suffix_ids = self.core_units + (splitmix64(suffix) % self.suffix_units).astype(
            np.int64
        )
        units = 1 + np.where(
            (ranks >= 0) & (ranks < self.core_units), ranks, suffix_ids
        )
        return np.where(word_bytes.sizes, units, _END_UNIT)

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex(self.words)


@dataclass(frozen=True)
class WordClasses:
    """The vocabulary table (``word``, ``n``, ``class``), with class lookups by rank and by unit.

    The table's ``has_moved`` column flags words whose class differs from their unit's class.
    """

    table: DataFrame
    lexicon: Lexicon
    of_rank: np.ndarray
    of_unit: np.ndarray
    classes: int


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: word classes, class n-gram weights, and training token and type counts.

    For each class n-gram, ``log_weights`` holds log10(P(last class | history) / smoothed size of
    that class). Adding the log10 of a word's smoothed count gives the word's log probability.
    """

    words: WordClasses
    log_weights: np.ndarray
    tokens: int
    types: int

    @property
    def vocabulary(self) -> DataFrame:
        """The ``(word, n)`` counts of all training tokens."""
        return self.words.table.select("word", "n")


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    order: int = 3,
    core_units: int = 1535,
    suffix_units: int = 512,
    sweeps: int = 10,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Fit a class n-gram model on the ``text`` column; see `tokenize` for the tokenization rules.

    Exchange clustering runs for up to ``sweeps`` sweeps over all words seen more than once. The top
    ``core_units`` words are frequent enough to shift a class's statistics, so they and the suffix
    groups are reassigned sequentially with exact updates. The remaining words start in their
    suffix's class and are reassigned in parallel in Spark.

    ``broadcast_words`` is the number of frequent words broadcast for map-side lookup. The counts
    and classes of all other words come from a join, so it only affects performance.
    """
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary = materialize(count_words(texts))
    frequent = _most_frequent_words(vocabulary, max(broadcast_words, core_units))
    lexicon = Lexicon(
        frequent[0].combine_chunks(), frequent[1].to_numpy(), core_units, suffix_units
    )
    clean_up_shuffles(docs.sparkSession)
    words = _cluster_words(texts, vocabulary, lexicon, classes, sweeps)
    clean_up_shuffles(docs.sparkSession)

    shape = (classes,) * order
    with temporary_scratch(docs.sparkSession):
        moved_words = replace(words, table=words.table.filter("has_moved"))
        classified = _classify_tokens(texts, moved_words).select("classes")
        ngrams = count_cells(classified, _text_cells, shape, classes**order).reshape(
            shape
        )

    type_counts = np.zeros(classes, np.int64)
    for class_id, count in words.table.groupBy("class").count().collect():
        type_counts[class_id] = count
    # Reserve smoothing mass for one unknown word per class.
    class_sizes = ngrams.reshape(-1, classes).sum(axis=0) + SMOOTHING * (
        type_counts + 1
    )
    log_weights = np.log10(
        witten_bell(ngrams, class_sizes / class_sizes.sum()) / class_sizes
    )
    return ClassModel(words, log_weights, int(ngrams.sum()), int(type_counts.sum()))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document under the unigram and class models.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.
    The scores are log10 probabilities of the whole text, under the smoothed word counts alone and
    under the class model. Null or empty text consists of just the end-of-text token. Rows are not
    deduplicated, and other columns are ignored. A model fitted on no data treats every token as
    unknown.
    """
    class_score_udf = make_model_udf(
        docs.sparkSession, _sum_class_log_weights, model.log_weights, "double"
    )
    classified = _classify_tokens(
        docs.select("doc_id", sanitize_text().alias("text")), model.words
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts")
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    return classified.withColumn(
        "score", log_counts + class_score_udf("classes")
    ).select(
        "doc_id",
        n_tokens,
        "n_known",
        (log_counts - n_tokens * log_total).alias("unigram_score"),
        "score",
        F.pow(F.lit(10), -F.col("score") / n_tokens).alias("perplexity"),
    )


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace, and append an empty end-of-text token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, n)`` token counts for the ``text`` column, pre-aggregating in each task."""
    prepare_workers(texts.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _COUNTING_SLICE):
                counts = tokenize(batch["text"][chunk]).flatten().value_counts()
                yield pa.record_batch(counts.flatten(), ["word", "n"])
        pa.default_memory_pool().release_unused()

    return (
        texts.mapInArrow(count_partition, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def witten_bell(ngrams: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to Witten-Bell interpolated probabilities along the last axis."""
    if ngrams.ndim == 1:
        return unigram
    n_distinct = np.maximum(np.count_nonzero(ngrams, axis=-1, keepdims=True), 1)
    lower_order = witten_bell(ngrams.sum(axis=0), unigram)
    return (ngrams + n_distinct * lower_order) / (
        ngrams.sum(axis=-1, keepdims=True) + n_distinct
    )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, pruning the long tail by a log2 histogram before sorting."""
    magnitude = F.floor(F.log2("n"))
    histogram = sorted(vocabulary.groupBy(magnitude).count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (bucket for (bucket, _), total in zip(histogram, totals) if total >= limit), 0
    )
    return (
        vocabulary.filter(magnitude >= cutoff)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _dictionary_encode_tokens(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's token indices and the dictionary of distinct words they refer to."""
    tokens = tokenize(texts)
    encoded = tokens.flatten().dictionary_encode()
    return (
        Ragged(encoded.indices.to_numpy(), tokens.offsets.to_numpy()),
        encoded.dictionary,
    )


def _look_up_words(lexicon: Lexicon, words: pa.Array) -> pa.StructArray:
    """Return each word's rank, unit, hash bucket (``lot``) and join key.

    Only unranked words use a hash as their key. Two words whose 61-bit hashes collide would share
    a class but keep separate counts.
    """
    ranks, units = lexicon.look_up(words)
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
    hashes = (hashes >> 3).astype(np.int64)
    keys = np.where(ranks >= 0, lexicon.units + ranks, hashes | 1 << 61)
    keys = np.where(units <= lexicon.core_units, units, keys)
    columns = {"rank": ranks, "unit": units, "lot": hashes >> 53, "key": keys}
    return pa.record_batch(columns).to_struct_array()


def _cluster_words(
    texts: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, classes: int, sweeps: int
) -> WordClasses:
    spark = texts.sparkSession
    n_tokens = vocabulary.agg(F.sum("n")).first()[0] or 0
    layout = Layout(
        lexicon.units,
        classes,
        max(get_shuffle_partitions(spark), n_tokens // _SHARD_TOKENS),
    )
    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    def emit_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _COUNTING_SLICE):
                # Each end-of-text token is also the next text's history, so the sequence is cyclic.
                tokens, words = _dictionary_encode_tokens(batch["text"][chunk])
                _, units, buckets, keys = map(
                    np.asarray, _look_up_words(lexicon_bc.value, words).flatten()
                )
                yield from build_neighbour_partials(
                    layout, tokens.values, keys, units, buckets
                ).to_batches()
        pa.default_memory_pool().release_unused()

    class_by_unit, assignments = run_sharded_exchange(
        texts.mapInArrow(emit_partials, PARTIALS_SCHEMA), layout, sweeps
    )

    lookup_schema = "rank long, unit long, lot long, key long"
    lookup_udf = make_model_udf(spark, _look_up_words, lexicon, lookup_schema)
    keyed_words = vocabulary.withColumn("identity", lookup_udf("word")).select(
        "word", "n", "identity.*"
    )
    unit_class = F.get(F.lit(class_by_unit), F.col("unit").cast("int"))
    word_class = F.coalesce("class", unit_class)
    columns = (
        "word",
        "n",
        word_class.alias("class"),
        (word_class != unit_class).alias("has_moved"),
        "rank",
    )
    table = materialize(keyed_words.join(assignments, "key", "left").select(*columns))
    ranked = table.filter(F.col("rank") >= 0).select("rank", "class").toArrow()
    class_by_rank = np.zeros(len(lexicon.counts), np.int64)
    class_by_rank[ranked["rank"].to_numpy()] = ranked["class"].to_numpy()
    return WordClasses(
        table.drop("rank"), lexicon, class_by_rank, class_by_unit, classes
    )


def _classify_tokens(docs: DataFrame, words: WordClasses) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``log_counts`` and per-token ``classes``.

    The downstream UDF merges in the rare words' classes with `_token_classes`. A separate UDF for
    that would add a second Python worker per task, and executors keep idle workers in memory.
    """
    classes = words.classes
    dtype = _class_dtype(words.classes)
    tables = words.lexicon, words.of_rank.astype(dtype), words.of_unit.astype(dtype)
    classify_udf = make_model_udf(
        docs.sparkSession, _classify_frequent_words, tables, _PARTIAL_TEXT_SCHEMA
    )
    other_cols = docs.drop("text").columns
    row_id = F.monotonically_increasing_id().alias("row")
    partials = materialize(
        docs.withColumn("part", classify_udf("text")).select(
            *other_cols, "part.*", row_id
        )
    )

    rare_words = skew_join(
        partials.select("row", F.inline("rare")), words.table, ["word"]
    )
    override = F.when(
        F.col("has_moved"), F.col("place") * classes + F.col("class")
    ).alias("found")
    # A text's rare words are spread across tasks, so partial aggregation would save nothing.
    by_row = rare_words.select("row", "n", override).repartition("row")
    rare_stats = by_row.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_log_counts"),
        F.collect_list("found").alias("found"),
    )
    joined = partials.join(rare_stats, "row", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    n_known = F.col("n_known") + F.col("rare_known")
    unknown_log_counts = (F.col("n_tokens") - n_known) * float(np.log10(SMOOTHING))
    return joined.select(
        *other_cols,
        "n_tokens",
        n_known.alias("n_known"),
        (F.col("log_counts") + F.col("rare_log_counts") + unknown_log_counts).alias(
            "log_counts"
        ),
        F.struct("classes", "found").alias("classes"),
    )


def _classify_frequent_words(
    tables: tuple[Lexicon, np.ndarray, np.ndarray], texts: pa.Array
) -> pa.Array:
    """Compute each text's partial result from the lexicon and list its rare words for the join.

    Rare words get a provisional class based on their suffix.
    """
    lexicon, class_by_rank, class_by_unit = tables
    tokenized = tokenize(texts)
    words = tokenized.flatten()
    ranks = Ragged(lexicon.ranks_of(words), tokenized.offsets.to_numpy())
    # Rank -1 indexes the appended placeholder entries.
    classes = np.append(class_by_rank, class_by_unit[:1])[ranks.values]
    log_counts = np.append(lexicon.log_counts, 0)

    rare_indices = np.flatnonzero(ranks.values < 0)
    rare_words = words.take(rare_indices)
    classes[rare_indices] = class_by_unit[
        lexicon.units_of(rare_words, ranks.values[rare_indices])
    ]
    rare_offsets = np.searchsorted(rare_indices, ranks.bounds)
    positions = pa.array(
        rare_indices - np.repeat(ranks.bounds[:-1], np.diff(rare_offsets))
    )
    rare_entries = pa.StructArray.from_arrays(
        [rare_words, positions], ["word", "place"]
    )
    columns = {
        "n_tokens": ranks.sizes.astype(np.int64),
        "n_known": ranks.sizes - np.diff(rare_offsets),
        "log_counts": ranks.totals(log_counts[ranks.values]),
        "classes": Ragged(classes, ranks.bounds).to_bytes(),
        "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
    }
    return pa.record_batch(columns).to_struct_array()


def _class_dtype(classes: int) -> np.dtype:
    return np.min_scalar_type(classes - 1)


def _token_classes(classes: int, classified: pa.StructArray) -> Ragged:
    """Return each text's token classes, with the overrides from the rare-word join applied."""
    provisional, overrides = classified.flatten()
    tokens = Ragged.of_bytes(provisional, _class_dtype(classes))
    positions, class_ids = np.divmod(overrides.flatten().to_numpy(), classes)
    starts = np.repeat(
        tokens.bounds[:-1], overrides.value_lengths().fill_null(0).to_numpy()
    )
    merged = Ragged(tokens.values.copy(), tokens.bounds)
    merged.values[starts + positions] = class_ids
    return merged


def _text_cells(shape: tuple, classified: pa.StructArray) -> np.ndarray:
    return _ngram_cells(shape, _token_classes(shape[0], classified))


def _ngram_cells(shape: tuple, tokens: Ragged) -> np.ndarray:
    """Return the flat index of the class n-gram ending at each token."""
    class_ids = tokens.values.astype(np.int64)
    cells = class_ids.copy()
    end_classes = class_ids[tokens.bounds[1:] - 1]
    for lag in range(1, len(shape)):
        class_ids = np.roll(class_ids, 1)
        class_ids[tokens.bounds[:-1]] = end_classes
        cells += class_ids * shape[0] ** lag
    return cells


def _sum_class_log_weights(
    log_weights: np.ndarray, classified: pa.StructArray
) -> pa.Array:
    tokens = _token_classes(len(log_weights), classified)
    return pa.array(
        tokens.totals(log_weights.take(_ngram_cells(log_weights.shape, tokens)))
    )
