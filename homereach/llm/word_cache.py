"""Word-level tokenization cache, so that each frequent word is tokenized once per worker.

Under `SPLIT_PATTERN`, a space followed by a non-whitespace character always starts a new match, and
the text on one side does not affect how the other is split. A text can therefore be split at these
positions, and concatenating the token ids of the parts gives the token ids of the full text.
"""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from homereach.llm.words import Ragged

# Byte-level BPE pre-tokenization pattern. Matches contractions, letters, numbers,
# other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

_MOST_WORDS, _LONGEST_WORD = 500_000, 40

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def find_safe_split_offsets(text_bytes: np.ndarray) -> np.ndarray:
    """Return the offsets at which UTF-8 bytes can be split without changing their tokenization."""
    space_offsets = np.flatnonzero(text_bytes[:-1] == ord(" "))
    return space_offsets[~_MAY_BE_SPACE[text_bytes[space_offsets + 1]]]


class WordCache:
    """Bounded cache around a function that encodes words as packed token ids."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[find_safe_split_offsets(text_bytes.values)] = is_boundary[
            text_bytes.bounds
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(text_bytes.values, word_offsets).to_bytes().dictionary_encode()
        packed_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.of_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(word_offsets, text_bytes.bounds)]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MOST_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in list(islice(self._known, _MOST_WORDS * 3 // 4, None)):
                del self._known[word]
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode_words([words[i] for i in cache_misses])
        for i, ids in zip(cache_misses, encoded, strict=True):
            packed_ids[i] = ids
            if len(words[i]) <= _LONGEST_WORD:
                self._known[words[i]] = ids
        return packed_ids
