"""Banded edit distance between sequences of hashes."""

from collections.abc import Sequence

_STRIP_ROWS = 512


def within_distance(
    source: Sequence[int], target: Sequence[int], max_distance: int, hint: int = 0
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_distance``.

    The band starts at ``hint``, the expected distance, and doubles up to ``max_distance``, so the
    cost scales with the actual distance rather than the maximum.
    """
    band = max(
        abs(len(source) - len(target)), min(max(hint, _STRIP_ROWS // 4), max_distance)
    )
    while band <= max_distance:
        if banded_distance(source, target, band) <= max_distance:
            return True
        band = max_distance + 1 if band == max_distance else min(2 * band, max_distance)
    return False


def banded_distance(source: Sequence[int], target: Sequence[int], band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    The DP matrix is computed in horizontal strips, limited to the columns that overlap the band.
    Each strip column is stored as bit vectors of +1 and -1 vertical deltas (Myers, J. ACM 46, 1999).
    """
    # Horizontal deltas between adjacent cells in the bottom row of the processed strips.
    bottom_deltas = [1] * len(target)
    corner_distance = prev_start = 0
    for row_offset in range(0, len(source), _STRIP_ROWS):
        strip = source[row_offset : row_offset + _STRIP_ROWS]
        start = min(max(0, row_offset - band), len(target))
        corner_distance += sum(bottom_deltas[prev_start:start]) + len(strip)
        prev_start = start

        match_masks: dict[int, int] = {}
        for row, symbol in enumerate(strip):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
        last_row = len(strip) - 1
        strip_mask = vert_pos = (2 << last_row) - 1
        vert_neg = 0
        for column in range(start, min(len(target), row_offset + len(strip) + band)):
            carry_in = bottom_deltas[column]
            match_or_neg = (
                match_masks.get(target[column], 0) | vert_neg | (carry_in < 0)
            )
            diag_zero = (
                ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
            ) & strip_mask
            horiz_pos = vert_neg | strip_mask ^ (diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            bottom_deltas[column] = (horiz_pos >> last_row) - (horiz_neg >> last_row)
            horiz_pos = horiz_pos << 1 | (carry_in > 0)
            vert_pos = (
                horiz_neg << 1 | (carry_in < 0) | ~(diag_zero | horiz_pos)
            ) & strip_mask
            vert_neg = horiz_pos & diag_zero
    return corner_distance + sum(bottom_deltas[prev_start:])
