"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The network is trained on a bounded sample, with text as its only input. Thresholds are calibrated
on all labelled documents, each scored by a network that wasn't trained on it. Scoring requires no
shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.llm.convolution import TextCNN, NetworkConfig
from homereach.llm.expressions import fold_by_text, sanitize_text
from homereach.llm.sampling import SampleBound, sample_texts
from homereach.llm.tasks import make_model_udf
from homereach.llm.words import Ragged, hash_words, hash_shingles
from homereach.operators.ordering import first_row_per_group
from homereach.workspace import materialize

DEFAULT_THRESHOLD = 0.5

_CALIBRATION_FOLDS = 6
_THRESHOLD_STEPS = 100
_MIN_EXAMPLES = 20
_MAX_LANGUAGES = 2_000
_DEDUP_SHINGLE_WIDTHS = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network (or a constant score for a single-class sample) and its thresholds."""

    network: TextCNN | float
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic."""
        if not isinstance(self.network, TextCNN):
            return F.lit(self.network)
        return make_model_udf(spark, _predict, self.network, "double", 1 << 19)(
            sanitize_text()
        )

    def threshold(self) -> Column:
        """Return a column with the minimum score that counts as toxic for each row's ``lang``."""
        threshold_map = F.create_map(
            *(F.lit(x) for pair in self.thresholds.items() for x in pair)
        )
        lang_threshold = F.try_element_at(
            threshold_map.cast("map<string, double>"), "lang"
        )
        return F.coalesce(lang_threshold, F.lit(DEFAULT_THRESHOLD))


class _Example(NamedTuple):
    """A sampled training example. ``lot`` is the text hash, used as the join key to its rows."""

    words: np.ndarray
    toxic: bool
    lot: int
    fold: int
    is_copy: bool


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_sample: SampleBound = SampleBound(texts=4_000, megabytes=14),
    clean_sample: SampleBound = SampleBound(texts=8_000, megabytes=28),
    config: NetworkConfig = NetworkConfig(),
    steps: int = 400,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic as 0 or 1).

    The two sample bounds limit driver memory use during training. Null labels are ignored. With
    no toxic examples every score is 0; with only toxic examples every score is 1.

    Every labelled row is used to calibrate its language's threshold. Texts outside the sample use
    the final network's score, and sampled texts use their out-of-fold score. One of the six folds
    is held out from sampling. See `calibrate_thresholds` for the minimum rows per language.
    """
    is_holdout = fold_by_text(_CALIBRATION_FOLDS) == 0
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    toxic_examples = _sample_examples(
        docs.filter(~is_holdout), valid_labels, True, toxic_sample
    )
    clean_examples = _sample_examples(
        docs.filter(~is_holdout), valid_labels, False, clean_sample
    )
    network = _fit_network(toxic_examples + clean_examples, config, steps)
    if not isinstance(network, TextCNN):
        return ToxicityModel(network)

    out_of_fold = _score_out_of_fold(
        docs.sparkSession, toxic_examples + clean_examples, config, steps
    )
    score = ToxicityModel(network).score(docs.sparkSession)
    text_hash = F.xxhash64(sanitize_text())
    # Score before joining the labels to keep the text column out of the shuffle.
    scored = docs.select(
        "doc_id", "lang", text_hash.alias("lot"), score.alias("score")
    ).distinct()
    labelled = scored.join(valid_labels.distinct(), "doc_id").join(
        F.broadcast(out_of_fold), "lot", "left"
    )
    unbiased_scores = labelled.withColumn("score", F.coalesce("out_of_fold", "score"))
    return ToxicityModel(network, calibrate_thresholds(unbiased_scores))


def calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Return the ``score`` threshold that maximizes F1 on the ``toxic`` label for each ``lang``.

    Ties go to the threshold closest to the default. Null languages, and languages with fewer than
    20 toxic or 20 clean rows, are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("reached")
    histogram = scored.dropna(subset="lang").groupBy("lang", "toxic", score_bin).count()
    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )

    def count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    toxic = F.col("toxic")
    flagged = F.col("reached") >= F.col("step")
    metrics = candidates.groupBy(
        "lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.try_divide(
            2 * count_if(toxic & flagged), count_if(toxic) + count_if(flagged)
        ).alias("f1"),
        F.least(count_if(toxic), count_if(~toxic)).alias("examples"),
    )
    order_by = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        F.col("threshold"),
    ]
    best = first_row_per_group(
        metrics.filter(F.col("examples") >= _MIN_EXAMPLES), ["lang"], order_by
    )
    thresholds = (
        best.select("lang", "threshold").orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(thresholds) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values; is it a language?"
        )
    return dict(thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``threshold`` and ``flagged`` (score >= threshold) per row.

    Null or empty text is scored as text with no words. A null or unknown ``lang`` uses the default
    threshold. Duplicate rows are each scored, and other columns are ignored.
    """
    score = model.score(docs.sparkSession)
    scored = docs.select(
        "doc_id", score.alias("score"), model.threshold().alias("threshold")
    )
    return scored.withColumn("flagged", F.col("score") >= F.col("threshold"))


def keep_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return docs.filter(model.score(docs.sparkSession) < model.threshold())


def _words(texts: pa.Array) -> Ragged:
    return hash_words(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))


def _predict(network: TextCNN, texts: pa.Array) -> pa.Array:
    return pa.array(network.predict(_words(texts)))


def _extract_features(_: None, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    shingles = [hash_shingles(words, width) for width in _DEDUP_SHINGLE_WIDTHS]
    min_hashes = np.stack(
        [np.minimum.reduceat(s.values, s.bounds[:-1]) for s in shingles], axis=1
    )
    signatures = Ragged.of_rows(min_hashes.view(np.int64))
    return pa.StructArray.from_arrays(
        [words.to_bytes(), signatures.to_lists()], ["words", "marks"]
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, toxic: bool, bound: SampleBound
) -> list[_Example]:
    """Sample training examples of one class.

    A text that shares a MinHash value with an earlier one is marked as a near-duplicate and
    assigned to the same fold.
    """
    features_udf = make_model_udf(
        docs.sparkSession, _extract_features, None, "words binary, marks array<long>"
    )
    sample = sample_texts(docs, bound, labels.filter(F.col("toxic") == toxic)).select(
        features_udf("text").alias("example"),
        F.xxhash64("text").alias("lot"),
        fold_by_text(_CALIBRATION_FOLDS).alias("fold"),
    )
    fold_by_hash, examples = {}, []
    for words, signature, text_hash, default_fold in sorted(
        sample.select("example.*", "lot", "fold").collect()
    ):
        matched_folds = [
            fold_by_hash[min_hash] for min_hash in signature if min_hash in fold_by_hash
        ]
        fold = matched_folds[0] if matched_folds else default_fold
        examples.append(
            _Example(
                np.frombuffer(words, np.uint32),
                toxic,
                text_hash,
                fold,
                bool(matched_folds),
            )
        )
        fold_by_hash.update(dict.fromkeys(signature, fold))
    return examples


def _fit_network(
    examples: list[_Example], config: NetworkConfig, steps: int
) -> TextCNN | float:
    """Train a network on the deduplicated examples, or return a constant if a class is missing.

    Near-duplicates are dropped because many variants of one toxic page would make the network
    overfit to that page's rare words.
    """
    deduplicated = [example for example in examples if not example.is_copy]
    labels = np.array([example.toxic for example in deduplicated], bool)
    if labels.all() or not labels.any():
        return float(labels.any())
    network = TextCNN(config)
    network.fit([example.words for example in deduplicated], labels, steps)
    return network


def _score_out_of_fold(
    spark: SparkSession, examples: list[_Example], config: NetworkConfig, steps: int
) -> DataFrame:
    """Return ``(lot, out_of_fold)`` scores, training each fold's network in a separate task."""
    broadcast_examples = spark.sparkContext.broadcast(examples)
    folds = sorted({e.fold for e in examples})

    def score_folds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (folds[i] for batch in batches for i in batch["id"].to_pylist()):
            network = _fit_network(
                [e for e in broadcast_examples.value if e.fold != fold], config, steps
            )
            holdout = [e for e in broadcast_examples.value if e.fold == fold]
            scores = np.empty(len(holdout))
            words = Ragged.of_rows([e.words for e in holdout])
            scores[:] = (
                network.predict(words) if isinstance(network, TextCNN) else network
            )
            yield pa.record_batch({"lot": [e.lot for e in holdout], "score": scores})

    fold_indices = spark.range(0, len(folds), numPartitions=len(folds))
    scored = fold_indices.mapInArrow(score_folds, "lot long, score double")
    # A text with conflicting labels appears in the sample twice, so average its scores.
    return materialize(scored.groupBy("lot").agg(F.avg("score").alias("out_of_fold")))
