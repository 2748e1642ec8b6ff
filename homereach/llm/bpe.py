"""Byte-level BPE for a corpus: encoding, decoding and incremental re-encoding after edits.

Token ids are computed by `prefix_encoder` and equal those from rank-based merging of each split
pattern match, without special tokens. None of these operations shuffle.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.llm.expressions import sanitize_text
from homereach.llm.prefix_encoder import PrefixEncoder
from homereach.llm.tasks import make_model_udf, prepare_workers, iter_slices
from homereach.llm.word_cache import SPLIT_PATTERN, WordCache, find_safe_split_offsets
from homereach.llm.words import Ragged

_SPLIT = regex.compile(SPLIT_PATTERN)
_ID_LISTS = pa.list_(pa.int32())


class Codec:
    """BPE tokenizer for Arrow arrays, built from a ``bytes -> rank`` vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._pieces = PrefixEncoder(ranks)
        self._words = WordCache(self._encode_words)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a vocabulary with a base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids = self._words.encode(texts)
        return Ragged(ids.values.view("<i4"), ids.bounds).to_lists()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if it contains a null or unknown id."""
        id_lists = Ragged.of_sizes(
            ids.flatten().fill_null(-1).to_numpy(),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        tokens = self._spell(id_lists.values)
        token_bytes = Ragged.of_bytes(
            tokens.fill_null(b"") if tokens.null_count else tokens
        )
        decoded = Ragged(
            token_bytes.values, token_bytes.bounds[id_lists.bounds]
        ).to_bytes()
        if not tokens.null_count:
            return decoded
        has_invalid_id = (
            id_lists.totals(tokens.is_null().to_numpy(zero_copy_only=False)) > 0
        )
        return decoded.take(pa.array(np.arange(len(id_lists)), mask=has_invalid_id))

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and then decode each text, returning its ``ids`` and ``decoded`` bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def edit(
        self, ids: np.ndarray, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray | None:
        """Return the ids after replacing characters ``start`` to ``end``; see `apply_edits`."""
        tokens = self._spell(ids)
        if tokens.null_count:
            return None
        token_bytes = Ragged.of_bytes(tokens)
        try:
            text = token_bytes.values.tobytes().decode()
        except UnicodeDecodeError:
            return None
        start = len(text) if start is None else max(start, 0)
        prefix = text[:start].encode()
        suffix = text[max(start, end or 0) :].encode()

        # A split offset remains safe if its space and the next byte are outside the edited range.
        split_offsets = find_safe_split_offsets(token_bytes.values)
        num_bytes = len(token_bytes.values)
        left = split_offsets[split_offsets + 2 <= len(prefix)].max(initial=0)
        right = split_offsets[split_offsets >= num_bytes - len(suffix)].min(
            initial=num_bytes
        )
        edited_span = (
            prefix[left:]
            + replacement.encode()
            + suffix[: len(suffix) - (num_bytes - right)]
        )
        token_start, token_end = np.searchsorted(token_bytes.bounds, [left, right])
        (packed_ids,) = self._encode_words([edited_span])
        return np.concatenate(
            [ids[:token_start], np.frombuffer(packed_ids, "<i4"), ids[token_end:]]
        )

    def _spell(self, ids: np.ndarray) -> pa.Array:
        """Look up the bytes of each token id, returning null for unknown ids."""
        return self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed_ids = []
        for word in words:
            ids = []
            for piece in _SPLIT.findall(word.decode()):
                ids += self._pieces.encode(piece.encode())
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``ids`` (empty for null or empty text).

    Special token strings are treated as ordinary text. Duplicate rows are each encoded, and other
    columns are ignored.
    """
    encode_udf = make_model_udf(docs.sparkSession, Codec.encode, codec, "array<int>")
    return docs.select("doc_id", encode_udf(sanitize_text()).alias("ids"))


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list is treated as empty. A list with a null or out-of-vocabulary id decodes to null.
    """
    decode_udf = make_model_udf(encoded.sparkSession, Codec.decode, codec, "binary")
    return encoded.select(
        "doc_id", decode_udf(F.col("ids").cast("array<int>")).alias("decoded")
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Run `encode` and `decode` in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    round_trip_udf = make_model_udf(
        docs.sparkSession, Codec.round_trip, codec, "ids array<int>, decoded binary"
    )
    return docs.select("doc_id", round_trip_udf(sanitize_text()).alias("both")).select(
        "doc_id", "both.*"
    )


def apply_edits(edits: DataFrame, codec: Codec) -> DataFrame:
    """Apply one edit per row and return ``doc_id`` and ``ids``, re-encoding only the nearby words.

    Each row has the ``ids`` from `encode` and a ``replacement`` for the characters from ``start``
    to ``end`` (exclusive). A null start appends, a null end inserts, and a null replacement
    deletes. The result is identical to re-encoding the full edited text. It is null if the ids
    contain a null or unknown id, or end partway through a UTF-8 character.
    """
    prepare_workers(edits.sparkSession)
    broadcast_codec = edits.sparkSession.sparkContext.broadcast(codec)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["ids"])
        ):
            edit_args = zip(
                *(chunk[name].to_pylist() for name in ("start", "end", "replacement"))
            )
            edited_ids = [
                broadcast_codec.value.edit(ids.values.fill_null(-1).to_numpy(), *args)
                for ids, args in zip(chunk["ids"], edit_args)
            ]
            yield pa.record_batch(
                {"doc_id": chunk[0], "ids": pa.array(edited_ids, _ID_LISTS)}
            )

    return edits.select(
        F.col("doc_id").cast("long"),
        F.coalesce("ids", F.array()).cast("array<int>").alias("ids"),
        "start",
        "end",
        sanitize_text("replacement").alias("replacement"),
    ).mapInArrow(edit_batches, "doc_id long, ids array<int>")
