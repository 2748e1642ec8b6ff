"""Top-k inner product search with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

The algorithm scans one sorted list per dimension and scores each row it visits. The values at the
current depth give an upper bound on the score of every unseen row, and a query terminates once that
bound cannot beat its k-th result. Queries are batched so that each row is fetched once and scored
against all of them in one matrix multiplication. Each query has its own bound and terminates
independently.
"""

import numpy as np

_ROWS_PER_PRODUCT = 2048
_NO_SCORE = -np.iinfo(np.int64).max


class RunningTopK:
    """Tracks the current top ``k`` ``rows`` and ``scores`` per query, in descending score order.

    Ties are broken by the lower row index. Unfilled slots hold the sentinel row index ``vacant``.
    """

    def __init__(self, queries: np.ndarray, k: int, vacant: int):
        self.rows = np.full((len(queries), k), vacant)
        self.scores = np.full((len(queries), k), _NO_SCORE, queries.dtype)
        self.vacant, self._k = vacant, k

    def would_enter(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the scored rows that would displace their query's k-th result."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (rows < self.rows[query_indices, -1])
        )

    def offer(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-row ``scores`` matrix into the top k.

        ``query_indices`` must be ascending, and ``rows`` must not have been offered to them before.
        """
        min_scores = self.scores[query_indices, -1:]
        if len(rows) > self._k and (min_scores == _NO_SCORE).any():
            min_scores = np.partition(scores, -self._k)[:, [-self._k]]
        query_pos, row_pos = np.divmod(np.flatnonzero(scores >= min_scores), len(rows))
        row_queries = query_indices[query_pos]
        rows = rows[row_pos]
        scores = scores[query_pos, row_pos]
        qualifies = (scores != _NO_SCORE) & self.would_enter(row_queries, rows, scores)

        changed = np.unique(row_queries[qualifies])
        row_queries = np.append(changed.repeat(self._k), row_queries[qualifies])
        rows = np.append(self.rows[changed], rows[qualifies])
        scores = np.append(self.scores[changed], scores[qualifies])
        order = np.lexsort((rows, -scores, row_queries))
        top_k = order[
            np.searchsorted(row_queries[order], changed)[:, None] + np.arange(self._k)
        ]
        self.rows[changed], self.scores[changed] = rows[top_k], scores[top_k]


class SortedLists:
    """Index of an integer-valued matrix, with rows sorted by each dimension in both directions."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self._dimensions = np.tile(np.arange(vectors.shape[1]), 2)

    def search(
        self, queries: np.ndarray, k: int, self_rows: np.ndarray
    ) -> tuple[RunningTopK, np.ndarray]:
        """Return the top ``k`` rows and the scan depth for each query.

        ``self_rows`` holds each query's own row index (-1 for none), which is excluded.
        """
        num_rows = len(self._vectors)
        top_k = RunningTopK(queries, k, vacant=num_rows)
        depths = np.zeros(len(queries), int)
        # Negative components scan the ascending lists; positive components scan the descending ones.
        weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        scan_mask = weights != 0
        # An all-zero query selects no list but still has to visit rows, so assign it the first list.
        scan_mask[~scan_mask.any(axis=1), 0] = True
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active):
            scanned = np.zeros(num_rows, bool)
            next_depth = min(num_rows, depth + depth // 2 + k)
            scanned[self._lists[scan_mask[active].any(axis=0), depth:next_depth]] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            for start in range(0, len(new_rows), _ROWS_PER_PRODUCT):
                rows = new_rows[start : start + _ROWS_PER_PRODUCT]
                scores = queries[active] @ self._vectors[rows].T
                self_matches = np.flatnonzero(np.isin(self_rows[active], rows))
                scores[
                    self_matches, np.searchsorted(rows, self_rows[active[self_matches]])
                ] = _NO_SCORE
                top_k.offer(active, rows, scores)

            seen |= scanned
            depths[active] = depth = next_depth
            if seen.all():
                break
            upper_bounds = (
                weights[active] @ self._vectors[self._lists[:, depth], self._dimensions]
            )
            # In the best case, the unseen row with the lowest index attains the upper bound.
            active = active[top_k.would_enter(active, seen.argmin(), upper_bounds)]
        return top_k, depths
