"""Exchange clustering of words (Martin, Liermann and Ney, Speech Communication 24, 1998)."""

import numpy as np


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix with matching row and column sums.

    Each word in turn moves to the class that maximizes the class bigram likelihood, until
    convergence or for at most ``sweeps`` sweeps. The likelihood never decreases.
    """
    assignments = np.empty(len(bigrams), np.int64)
    assignments[np.argsort(-bigrams.sum(axis=1), kind="stable")] = (
        np.arange(len(bigrams)) % n_classes
    )
    return refine_classes(bigrams, assignments, n_classes, sweeps, len(bigrams))


def refine_classes(
    bigrams: np.ndarray,
    initial: np.ndarray,
    n_classes: int,
    sweeps: int,
    n_movable: int,
) -> np.ndarray:
    """Run exchange clustering from ``initial``, reassigning only the first ``n_movable`` words."""
    frequency = bigrams[:n_movable].sum(axis=1)
    by_frequency = np.argsort(-frequency, kind="stable")
    assignments = initial.copy()
    class_bigrams = count_class_bigrams(bigrams, initial, n_classes)
    for _ in range(sweeps):
        previous = assignments.copy()
        for word in by_frequency[: np.count_nonzero(frequency)]:
            _reassign_word(word, bigrams, assignments, class_bigrams)
        if np.array_equal(previous, assignments):
            break
    return assignments


def find_best_classes(
    neighbours: np.ndarray, assignments: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return the best class for each word in a batch, given the class bigram counts.

    ``neighbours[word, 0]`` counts the classes preceding the word, and ``[word, 1]`` those following
    it. Each word must be rare relative to a class, so that reassigning it barely changes the class
    counts. A word is reassigned only if the gain is unlikely to be due to chance.
    """
    context_counts = np.stack([class_bigrams.T, class_bigrams], axis=1) + 1
    log_probs = np.log(context_counts / context_counts.sum(axis=-1, keepdims=True))
    scores = np.tensordot(neighbours, log_probs, ([1, 2], [1, 2]))
    scores[np.arange(len(scores)), assignments] += 2 * np.log(len(class_bigrams))
    return scores.argmax(axis=1)


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    class_bigrams = np.zeros((n_classes, n_classes))
    for word, class_id in enumerate(assignments):
        class_bigrams[class_id] += np.bincount(assignments, bigrams[word], n_classes)
    return class_bigrams


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class bigram log-likelihood, omitting terms independent of the assignments."""
    return float(
        _n_log_n_delta(0, class_bigrams).sum()
        - 2 * _n_log_n_delta(0, class_bigrams.sum(axis=1)).sum()
    )


def _reassign_word(
    word: int, bigrams: np.ndarray, assignments: np.ndarray, class_bigrams: np.ndarray
) -> None:
    """Move a word to its best class, updating ``assignments`` and ``class_bigrams`` in place."""
    current_class = assignments[word]
    self_count = bigrams[word, word]
    next_counts = np.bincount(assignments, bigrams[word], len(class_bigrams))
    prev_counts = np.bincount(assignments, bigrams[:, word], len(class_bigrams))
    next_counts[current_class] -= self_count
    prev_counts[current_class] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * self_count

    update_counts(current_class, -1)
    row_gains = _n_log_n_delta(class_bigrams, next_counts)
    col_gains = _n_log_n_delta(class_bigrams, prev_counts[:, None])
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
        + _n_log_n_delta(
            class_bigrams.diagonal(), next_counts + prev_counts + self_count
        )
        - 2
        * _n_log_n_delta(
            class_bigrams.sum(axis=1) + prev_counts, next_counts.sum() + self_count
        )
    )
    if gains.max() > gains[current_class] + 1e-9 * abs(gains[current_class]):
        assignments[word] = gains.argmax()
    update_counts(assignments[word], 1)


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in n log n when ``increments`` is added to ``counts``."""
    updated = counts + increments
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
