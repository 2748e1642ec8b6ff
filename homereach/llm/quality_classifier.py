"""Text quality classifier trained by positive-unlabelled (PU) learning, without negative examples.

Web text is a mixture of high-quality (positive) and low-quality (negative) text. Given the class
prior (the fraction of positives), the loss on negatives is the loss on all text minus the prior
times the loss on trusted text. Training minimises this unbiased risk under a non-negativity
constraint (Kiryo et al., NeurIPS 2017). The prior is estimated from the same two datasets (Garg et
al., NeurIPS 2021). The positive set is a bounded sample of trusted texts. The unlabelled set is
every distinct text, stored as a DataFrame of features.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.llm.descent import Adam, sigmoid
from homereach.llm.expressions import sanitize_text
from homereach.llm.sampling import SampleBound, sample_texts
from homereach.llm.tasks import make_model_udf
from homereach.llm.words import (
    Ragged,
    hash_words,
    count_prior_occurrences,
    splitmix64,
    hash_shingles,
)
from homereach.workspace import materialize, temporary_scratch

# Features are the fraction of bytes in each character group and the fractions of repeated n-grams.
_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    "aeiouAEIOU",
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*|<>",
    "+/=@[\\]^_`{}~",
)
_REPEAT_WIDTHS = (1, 2, 3, 5, 10)
_NUM_FEATURES = len(_CHARACTER_GROUPS) + len(_REPEAT_WIDTHS)

# Smoothing terms added to each text's length, so one unusual character can't dominate a short text.
_EXTRA_BYTES, _EXTRA_WORDS = 30, 5

_STEPS, _RATE, _WEIGHT_DECAY = 600, 0.05, 2e-4
_PRIOR_ERROR_LEVEL = 0.1
_STEPS_PER_PASS = 20

# Maps a function over every batch of unlabelled rows and sums the resulting vectors.
type Total = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over text features, with the estimated fraction of high-quality web text."""

    weights: np.ndarray
    bias: float
    prior: float


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    sample: SampleBound = SampleBound(texts=20_000, megabytes=80),
    prior: float | None = None,
) -> QualityModel:
    """Fit a model with the ``doc_id`` values in ``trusted`` as positive and all ``docs`` unlabelled.

    ``sample`` limits both the positive sample and the unlabelled sample used for gradient steps
    between full passes. ``prior`` is the fraction of high-quality texts in ``docs``; if omitted, it
    is estimated from all of them. Duplicate texts count once. With no trusted documents, every
    score is 0.5.
    """
    positive, unlabelled = (
        _sample_features(docs, sample, doc_ids) for doc_ids in (trusted, None)
    )
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(_NUM_FEATURES), 0.0, 0.5)

    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02

    def standardize(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([(rows - mean) / scale, np.ones(len(rows))])

    positive = standardize(positive)
    unlabelled = standardize(unlabelled)
    with temporary_scratch(docs.sparkSession):
        features = materialize(_extract_all_features(docs))
        sum_batches = (
            partial(_total, features, standardize)
            if features.count() > len(unlabelled)
            else None
        )
        prior = (
            estimate_prior(positive, unlabelled, sum_batches)
            if prior is None
            else prior
        )
        coefficients = _minimize_risk(positive, unlabelled, prior, sum_batches)
    weights = coefficients[:-1] / scale
    return QualityModel(weights, float(coefficients[-1] - weights @ mean), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1; higher is more like trusted text.

    Null and empty texts are scored as all-zero feature vectors. Duplicate rows are scored
    independently, and other columns are ignored. Does not trigger a shuffle.
    """
    score_udf = make_model_udf(docs.sparkSession, _predict, model, "double")
    return docs.select("doc_id", score_udf(sanitize_text()).alias("score"))


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, sum_batches: Total | None = None
) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best bin estimation.

    A positive-versus-unlabelled classifier is trained on half of each sample. Only positives score
    above a high threshold, so the prior is the ratio of the held-out unlabelled and positive
    fractions above it. The folds are then swapped and the estimates averaged. One standard error is
    subtracted: overestimating the prior admits low-quality text, while underestimating costs little.

    If ``unlabelled`` is a sample, ``sum_batches`` computes the score histogram over all rows.
    """
    folds = [(positive[half::2], _select_half(unlabelled, half)) for half in (0, 1)]
    if not all(len(subset) for fold in folds for subset in fold):
        return 0.5
    ratios, num_rows = [], 0
    for half in (0, 1):
        weights = _fit_logistic_regression(*folds[1 - half])
        positive_scores = np.sort(positive[half::2] @ weights)
        compute_histogram = partial(_score_histogram, half, weights, positive_scores)
        histogram = (
            sum_batches(compute_histogram)
            if sum_batches
            else compute_histogram(unlabelled)
        )
        ratios.append(_best_bin_ratio(positive_scores, histogram))
        num_rows += histogram.sum()
    ratio = min(np.mean(ratios), 1.0)
    return float(np.clip(ratio - np.sqrt(ratio * (1 - ratio) / num_rows), 0.01, 0.99))


def risk_gradient(
    weights: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    correction: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the gradient used to minimise the non-negative PU risk under the sigmoid loss.

    A negative-class risk estimate below zero can only come from overfitting, so in that case the
    step moves it back towards zero. ``correction`` is added to the unlabelled loss and its gradient.
    """
    positive_term = prior * _loss_and_gradient(weights, positive) / len(positive)
    negative_term = (
        _loss_and_gradient(weights, unlabelled) / len(unlabelled)
        + correction
        - positive_term
    )
    return (
        negative_term[1:] - positive_term[1:]
        if negative_term[0] >= 0
        else -negative_term[1:]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Square roots stabilize the variance of small fractions."""
    text_bytes = Ragged.of_bytes(texts)
    word_hashes = hash_words(texts)
    byte_counts = np.bincount(
        text_bytes.owners * 256 + text_bytes.values, minlength=len(texts) * 256
    )
    byte_freqs = byte_counts.reshape(-1, 256) / (
        text_bytes.sizes[:, None] + _EXTRA_BYTES
    )
    features = [
        np.sqrt(byte_freqs[:, list(group.encode())].sum(axis=1))
        for group in _CHARACTER_GROUPS
    ]
    for width in _REPEAT_WIDTHS:
        ngrams = hash_shingles(word_hashes, width)
        features.append(
            ngrams.totals(count_prior_occurrences(ngrams) > 0)
            / (ngrams.sizes + _EXTRA_WORDS)
        )
    return np.column_stack(features)


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that separates the positive sample from the unlabelled sample."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - sigmoid(
            -positive @ weights
        ) @ positive / len(positive)

    return _run_gradient_descent(compute_gradient, positive.shape[1])


def _select_half(rows: np.ndarray, half: int) -> np.ndarray:
    """Select one of two folds by row hash, so a row falls in the same fold in every sample."""
    return rows[splitmix64(rows.view(np.uint64).sum(axis=1)) % 2 == half]


def _score_histogram(
    half: int, direction: np.ndarray, cuts: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a histogram of one fold's scores, using the sorted ``cuts`` as bin edges."""
    bin_indices = np.searchsorted(cuts, _select_half(rows, half) @ direction, "right")
    return np.bincount(bin_indices, minlength=len(cuts) + 1)


def _best_bin_ratio(positive_scores: np.ndarray, histogram: np.ndarray) -> float:
    """Return the unlabelled-to-positive tail ratio with the lowest upper confidence bound."""
    num_below = np.searchsorted(positive_scores, positive_scores)
    positive_tail = 1 - num_below / len(positive_scores)
    ratios = (1 - np.cumsum(histogram)[num_below] / histogram.sum()) / positive_tail
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_ERROR_LEVEL) / (2 * n))
        for n in (len(positive_scores), histogram.sum())
    )
    return ratios[np.argmin(ratios + error_bound / positive_tail)]


def _loss_and_gradient(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the sum of the rows' sigmoid scores followed by its gradient, as one vector."""
    scores = sigmoid(rows @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ rows)


def _minimize_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    sum_batches: Total | None,
) -> np.ndarray:
    """Minimise the risk over all unlabelled rows, using the sample as a control variate.

    A full pass computes the exact loss and gradient. Between passes, the sample is only used to
    estimate how they change (based on SVRG; Johnson and Zhang, NeurIPS 2013).
    """
    step_counter, correction = count(), 0.0

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        nonlocal correction
        if sum_batches and next(step_counter) % _STEPS_PER_PASS == 0:
            sums = sum_batches(
                lambda rows: np.append(_loss_and_gradient(weights, rows), len(rows))
            )
            correction = sums[:-1] / sums[-1] - _loss_and_gradient(
                weights, unlabelled
            ) / len(unlabelled)
        return risk_gradient(weights, positive, unlabelled, prior, correction)

    return _run_gradient_descent(compute_gradient, positive.shape[1])


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Optimize zero-initialized weights with Adam and return them. The last weight is the bias."""
    weights = np.zeros(num_weights)
    decay = np.append(np.full(num_weights - 1, _WEIGHT_DECAY), 0)
    optimizer = Adam([weights], _RATE)
    for _ in range(_STEPS):
        optimizer.step([gradient_fn(weights) + decay * weights])
    return weights


def _predict(model: QualityModel, texts: pa.Array) -> pa.Array:
    return pa.array(sigmoid(text_features(texts) @ model.weights + model.bias))


def _serialize_features(_: None, texts: pa.Array) -> pa.Array:
    return Ragged.of_rows(text_features(texts)).to_bytes()


def _sample_features(
    docs: DataFrame, bound: SampleBound, doc_ids: DataFrame | None
) -> np.ndarray:
    features_udf = make_model_udf(
        docs.sparkSession, _serialize_features, None, "binary"
    )
    rows = sample_texts(docs, bound, doc_ids).select(features_udf("text")).collect()
    return np.frombuffer(b"".join(sorted(row[0] for row in rows))).reshape(
        -1, _NUM_FEATURES
    )


def _extract_all_features(docs: DataFrame) -> DataFrame:
    """Return the serialized ``features`` of every distinct text."""
    features_udf = make_model_udf(
        docs.sparkSession, _serialize_features, None, "binary"
    )
    keyed_features = docs.select(
        F.xxhash64(sanitize_text()), features_udf(sanitize_text()).alias("features")
    )
    return keyed_features.distinct().select("features")


def _total(features: DataFrame, scaled: Callable, measure: Callable) -> np.ndarray:
    """Apply ``measure`` to each batch of scaled features and sum the resulting vectors."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (Ragged.of_bytes(batch[0], np.float64).values for batch in batches)
        sums = sum(
            (measure(scaled(values.reshape(-1, _NUM_FEATURES))) for values in arrays),
            np.zeros(1),
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    totals = (
        features.mapInArrow(sum_partition, "place long, amount double")
        .groupBy("place")
        .sum("amount")
    )
    return np.array([value for _, value in sorted(totals.collect())])
