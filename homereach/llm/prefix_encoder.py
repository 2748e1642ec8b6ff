"""Byte pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens encodes to
itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix therefore has
exactly one valid last token: the one compatible with the last token of the bytes before it.
Appending bytes only extends the table of last tokens, and the encoding of any prefix is recovered
by backtracking through the table.
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

_START_TOKEN = -1
_MAX_PAIRS = 300_000


class PrefixEncoder:
    """Encodes individual pieces of text using a ``bytes -> rank`` vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._verdicts: dict[int, bool] = {}
        self._matcher = ahocorasick.Automaton()
        for token, rank in sorted(
            ranks.items(), key=lambda item: (len(item[0]) > 1, item[1])
        ):
            merge_pair = self._last_merge(token, rank)
            if merge_pair or len(token) == 1:
                self._halves[rank] = merge_pair
                self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self._matcher.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece. An exact vocabulary match is one token, even if no merge produces it."""
        token_id = self._ranks.get(piece)
        return (
            self.read_off(self.last_tokens(piece)) if token_id is None else [token_id]
        )

    def last_tokens(self, piece: bytes, cached_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each non-empty prefix of the piece.

        ``cached_table`` holds entries already computed for a prefix of the piece. Pass the whole
        previous table after an append, or the entries before the change after an edit.
        """
        table = [_START_TOKEN, *cached_table]
        pair_cache = self._verdicts
        next_end = len(cached_table)
        matches = self._matcher.iter(
            piece.decode("latin-1"), max(0, next_end - self._longest)
        )
        for end, (token, size) in matches:
            if end == next_end:
                prev_token = table[-size]
                is_valid = pair_cache.get(prev_token << 32 | token)
                if is_valid or is_valid is None and self._may_follow(prev_token, token):
                    table.append(token)
                    next_end += 1
        return table[1:]

    def read_off(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a table of last tokens."""
        ids, end = [], len(table)
        while end:
            token = table[end - 1]
            ids.append(token)
            end -= len(self._spelling[token])
        ids.reverse()
        return ids

    def _may_follow(self, prev_token: int, token: int) -> bool:
        if len(self._verdicts) > _MAX_PAIRS:
            self._verdicts.clear()
        is_valid = prev_token == _START_TOKEN or self._stay_apart(
            prev_token, token, math.inf
        )
        self._verdicts[prev_token << 32 | token] = is_valid
        return is_valid

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens, in reverse order. At each step, the two tokens at
        the boundary must not have a merge with higher priority than the one just undone. On equal
        ranks, the leftmost merge is applied first.
        """
        while (
            self._ranks.get(self._spelling[left] + self._spelling[right], math.inf)
            >= rank_limit
        ):
            left_pair = self._halves[left]
            right_pair = self._halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """Return the two earlier tokens that merge into this one, or None if no merge produces it."""
        for split_idx in range(1, len(token)):
            left = self._ranks.get(token[:split_idx])
            right = self._ranks.get(token[split_idx:])
            if left in self._halves and right in self._halves:
                if self._stay_apart(left, right, rank):
                    return left, right
        return None
