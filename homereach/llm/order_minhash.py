"""Order MinHash sketches (Marçais et al., Bioinformatics 35, 2019) and exact similarity checks.

Each text is represented as a sequence of word shingles. Two texts are similar if
``1 - distance / longer length`` meets the threshold, using the edit distance between the sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homereach.llm.alignment import within_distance
from homereach.llm.words import (
    Ragged,
    hash_words,
    count_prior_occurrences,
    splitmix64,
    hash_shingles,
)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for finding near-duplicate candidates.

    With the defaults, two long texts right at the threshold share no sketch with a probability of
    about 1 in 5,000. At a shingle Jaccard index of 0.8 it is below one in a million.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    minima: int = 3

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's sketches. A sketch hashes the lowest-rank shingles in text order."""
        labelled = self.sequences(hash_words(texts))[1]
        starts = labelled.bounds[:-1]
        sizes = labelled.sizes
        seeds = splitmix64(np.arange(self.sketches, dtype=np.uint64)) | 1
        sketches = np.tile(seeds, (len(texts), 1))
        for sketch_idx, seed in enumerate(seeds):
            ranks, positions = labelled.values * seed, []
            for _ in range(self.minima):
                min_positions = np.flatnonzero(
                    ranks == np.minimum.reduceat(ranks, starts).repeat(sizes)
                )
                positions.append(min_positions[np.searchsorted(min_positions, starts)])
                ranks[positions[-1]] = np.iinfo(np.uint64).max
            for min_shingles in labelled.values[np.sort(positions, axis=0)]:
                sketches[:, sketch_idx] = splitmix64(
                    sketches[:, sketch_idx] + min_shingles
                )
        return Ragged.of_rows(sketches.view(np.int64)).to_lists()

    def sequences(self, word_hashes: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text's shingle hashes, both plain and labelled with their occurrence index."""
        shingles = hash_shingles(word_hashes, self.shingle_words)
        return shingles, Ragged(
            splitmix64(shingles.values + count_prior_occurrences(shingles)),
            shingles.bounds,
        )

    def unpack(self, packed: pa.Array) -> tuple[Ragged, Ragged]:
        """Deserialize a binary column of word hashes and return its shingle `sequences`."""
        return self.sequences(Ragged.of_bytes(packed, np.uint32))

    def allowed_edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for a match, given the longer text's shingle count."""
        return np.floor(length * (1 - self.similarity) + 1e-9).astype(np.int64)

    def are_similar(self, left: np.ndarray, right: np.ndarray, overlap: int) -> bool:
        """Check exact similarity of plain shingles. ``overlap`` counts shared labelled shingles."""
        max_length = max(len(left), len(right))
        # Each shingle of the longer text that is missing from the other costs one edit.
        min_edits = max_length - overlap
        max_edits = int(self.allowed_edits(max_length))
        return min_edits <= max_edits and within_distance(
            left.tolist(), right.tolist(), max_edits, min_edits
        )
