"""Best-two-fit bin packing (Friesen and Langston, SIAM J. Discrete Math. 4, 1991).

Items of equal length are interchangeable, so packing is planned from counts alone. Each layout at
least halves the remaining count of some length, which keeps the plan small even for large counts.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin layout (``length -> item count``) with the number of bins that use it.

    Each bin is filled greedily with the largest remaining item that fits. Its smallest item is then
    swapped for the best-fitting pair of remaining items if that leaves less free space. The layout
    is repeated while enough items remain. Lengths range from 1 to ``capacity``.
    """
    remaining = _LengthCounts(counts, capacity)
    while remaining.largest(capacity):
        lengths, free_space = [], capacity
        while length := remaining.largest(free_space):
            remaining.add(length, -1)
            lengths.append(length)
            free_space -= length
        if pair := remaining.best_pair(lengths[-1] + 1, lengths[-1] + free_space):
            remaining.add(lengths.pop(), 1)
            for length in pair:
                remaining.add(length, -1)
                lengths.append(length)

        layout = Counter(lengths)
        repeats = min(
            remaining.counts[length] // count for length, count in layout.items()
        )
        for length, count in layout.items():
            remaining.add(length, -count * repeats)
        yield layout, 1 + repeats


class _LengthCounts:
    """Item counts by length, with forward and reversed bitsets for fast lookup of available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = Counter()
        self._capacity = capacity
        self._present = self._mirrored = 0
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        was_present = self.counts[length] > 0
        self.counts[length] += delta
        if was_present != (self.counts[length] > 0):
            self._present ^= 1 << length
            self._mirrored ^= 1 << (self._capacity - length)

    def largest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return (self._present & ((2 << limit) - 1) | 1).bit_length() - 1

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the lengths of the two items with the largest sum in the inclusive range, if any.

        Ties go to the most balanced pair, which saves small items for later bins.
        """
        for total in range(max_total, min_total - 1, -1):
            complements = self._mirrored >> (self._capacity - total)
            half = total // 2
            limit = half - (total % 2 == 0 and self.counts[half] < 2)
            if candidates := self._present & complements & ((2 << limit) - 1):
                shorter_length = candidates.bit_length() - 1
                return total - shorter_length, shorter_length
        return None
