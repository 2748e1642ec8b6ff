"""A convolutional text classifier in NumPy (Kim, EMNLP 2014), using hashed word embeddings.

A word's embedding concatenates rows from several hash tables. No vocabulary is needed, and a benign
word that collides with a toxic word in one table is still distinguished by the others.
"""

from dataclasses import dataclass

import numpy as np

from homereach.llm.descent import Adam, sigmoid
from homereach.llm.words import Ragged, splitmix64

_BATCH_TEXTS, _BLOCK_WORDS = 32, 1 << 15
_FILTER_RATE, _EMBEDDING_RATE = 0.01, 0.3
_LABEL_NOISE = 0.01

# The prior assumes that one word in a thousand is a marker, i.e. indicates a positive label.
_MARKER_ODDS = 1e-3
_MARKER_PRECISION = 0.95
_CERTAIN_LOG_ODDS = 5.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The defaults use 16 MB of embeddings."""

    tables: int = 4
    row_bits: int = 18
    dimensions_per_table: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


class TextCNN:
    """A text CNN with embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, config: NetworkConfig = NetworkConfig(), seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._shape = config
        self._span = max(config.widths)
        widths = np.repeat(sorted(config.widths), config.filters_per_width)
        # Filter tap t reads the word t positions back. Taps beyond a filter's width are masked.
        self._taps = (np.arange(self._span)[:, None] < widths)[:, :, None]
        embedding_dim = config.tables * config.dimensions_per_table
        n_rows = config.tables << config.row_bits
        self.embeddings = self._noise(0.02, n_rows, config.dimensions_per_table)
        self.filters = (
            self._noise(0.3, self._span, len(widths), embedding_dim) * self._taps
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.weights = self._noise(0.3, len(widths))
        self.bias = np.zeros(1, np.float32)

    def predict(self, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each row of word hashes."""
        padded = texts.padded(0, self._span)
        text_ids = padded.owners
        pooled = np.zeros((len(texts), len(self.weights)))
        # Blocks bound activation memory for any text length. They overlap to keep the left context.
        for start in range(0, len(text_ids), _BLOCK_WORDS):
            stop = start + _BLOCK_WORDS
            overlap = min(start, self._span)
            activations = self._convolve(
                self._embed(padded.values[start - overlap : stop])
            )
            text_starts = np.flatnonzero(np.diff(text_ids[start:stop], prepend=-1))
            block_max = np.maximum.reduceat(
                activations, overlap + text_starts, axis=1
            ).T
            np.maximum.at(pooled, text_ids[start + text_starts], block_max)
        return sigmoid(pooled @ self.weights + self.bias)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Train all layers with cross-entropy loss on ``steps`` random batches of whole texts."""
        self._start_from(*_marker_log_odds(texts, labels))
        optimizer = Adam(
            [self.filters, self.filter_bias, self.weights, self.bias], _FILTER_RATE
        )
        targets = np.where(labels, 1 - _LABEL_NOISE, _LABEL_NOISE)
        for _ in range(steps):
            batch = self._random.integers(len(texts), size=_BATCH_TEXTS)
            dense_grads, rows, embedding_grads = self.gradients(
                Ragged.of_rows([texts[i] for i in batch]), targets[batch]
            )
            optimizer.step(dense_grads)
            # Plain SGD keeps updates to rare words small, to avoid memorizing mislabelled texts.
            np.subtract.at(self.embeddings, rows, _EMBEDDING_RATE * embedding_grads)

    def gradients(
        self, texts: Ragged, targets: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Returns the dense layer gradients, the embedding row indices, and those rows' gradients.
        """
        padded = texts.padded(0, self._span)
        vectors = self._embed(padded.values)
        activations = self._convolve(vectors)
        by_text = np.split(activations, padded.bounds[1:-1], axis=1)
        max_indices = (
            np.array([x.argmax(axis=1) for x in by_text]) + padded.bounds[:-1, None]
        )
        pooled = np.maximum(activations[np.arange(len(activations)), max_indices], 0)

        d_logits = (sigmoid(pooled @ self.weights + self.bias) - targets) / len(texts)
        d_max = (np.outer(d_logits, self.weights) * (pooled > 0)).astype(np.float32)
        window_indices = max_indices - np.arange(self._span)[:, None, None]
        d_filters = (
            np.einsum("bf,tbfd->tfd", d_max, vectors[window_indices]) * self._taps
        )
        d_vectors = np.einsum("bf,tfd->tbfd", d_max, self.filters)
        words = padded.values[window_indices]
        return (
            [
                d_filters,
                d_max.sum(axis=0),
                d_logits @ pooled,
                d_logits.sum(keepdims=True),
            ],
            self._rows(words[words != 0]).ravel(),
            d_vectors[words != 0].reshape(-1, self._shape.dimensions_per_table),
        )

    def _start_from(self, words: np.ndarray, log_odds: np.ndarray) -> None:
        """Initialize the first filter to detect likely marker words.

        Max pooling backpropagates to one position per text. With random initialization, that is
        rarely the one toxic word among a thousand.
        """
        config = self._shape
        probs = sigmoid(log_odds)
        is_likely = probs > 0.1
        np.maximum.at(
            self.embeddings[:, 0], self._rows(words[is_likely]), probs[is_likely, None]
        )
        self.filters[:, :, :: config.dimensions_per_table] = 0
        self.filters[:, 0] = 0
        self.filters[0, 0, :: config.dimensions_per_table] = 1 / config.tables
        self.filter_bias[0], self.weights[0], self.bias[0] = -1 / config.tables, 10, -3

    def _rows(self, words: np.ndarray) -> np.ndarray:
        table_ids = np.arange(self._shape.tables, dtype=np.uint64)
        buckets = (words[:, None] * (splitmix64(table_ids) | 1)) >> (
            64 - self._shape.row_bits
        )
        return (buckets | (table_ids << self._shape.row_bits)).view(np.int64)

    def _embed(self, words: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(self._rows(words), axis=0).reshape(
            len(words), -1
        )
        vectors[words == 0] = 0
        return vectors

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        activations = self.filters[0] @ vectors.T + self.filter_bias[:, None]
        for tap in range(1, self._span):
            activations[:, tap:] += self.filters[tap] @ vectors[:-tap].T
        return activations

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * scale


def _marker_log_odds(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in the positive texts and the log odds that each is a marker.

    A text containing a high-confidence marker gives no evidence about its other words. Such texts
    are excluded and the counts recomputed until no new high-confidence marker is found.
    """
    positive = Ragged.of_rows([np.unique(texts[i]) for i in np.flatnonzero(labels)])
    negative = np.sort(
        np.concatenate([np.unique(texts[i]) for i in np.flatnonzero(~labels)])
    )
    words = np.unique(positive.values)
    word_ids = np.searchsorted(words, positive.values)
    text_ids = positive.owners
    negative_counts = np.searchsorted(negative, words, "right") - np.searchsorted(
        negative, words
    )

    is_marker = np.zeros(len(words), bool)
    while True:
        base_rate = np.clip(
            len(word_ids) / (len(word_ids) + len(negative) + 1), _LABEL_NOISE, 0.9
        )
        log_odds = (
            np.log(_MARKER_ODDS)
            + np.bincount(word_ids, minlength=len(words))
            * np.log(_MARKER_PRECISION / base_rate)
            + negative_counts * np.log((1 - _MARKER_PRECISION) / (1 - base_rate))
        )
        is_new_marker = log_odds > _CERTAIN_LOG_ODDS
        if not is_new_marker.any():
            return words, np.where(is_marker, _CERTAIN_LOG_ODDS, log_odds)
        is_marker |= is_new_marker
        keep_mask = ~np.isin(text_ids, text_ids[is_new_marker[word_ids]])
        word_ids = word_ids[keep_mask]
        text_ids = text_ids[keep_mask]
