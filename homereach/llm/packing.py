"""Pack tokenized documents into fixed-length training sequences using best-two-fit bin packing.

Packing is global across the corpus, so a short document in one file can fill the space left by a
long one in another. Planning uses only the chunk count for each length, and the plan is bounded in
size. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homereach.functions.literals import constant_array
from homereach.llm.best_two_fit import best_two_fit
from homereach.llm.expressions import sanitize_text
from homereach.llm.tasks import prepare_workers, iter_slices
from homereach.llm.word_cache import ID_TYPE, WordCache, find_safe_split_offsets
from homereach.llm.words import Ragged
from homereach.workspace import materialize, get_shuffle_partitions

CAPACITY = 2048

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 64
_SALT_BUCKETS_PER_TASK = 8


class DocumentTokenizer:
    """Tokenizes Arrow columns using a JSON definition from the ``tokenizers`` library.

    Special tokens are not added, and any that appear in a text are encoded as ordinary text. The
    vocabulary is built lazily, so the driver holds only the definition.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str) -> "DocumentTokenizer":
        """Load a tokenizer definition. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return DocumentTokenizer, (self._definition,)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without truncation."""
        return (
            self._words.encode(texts)
            if self._words
            else self._encode(texts.to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _words(self) -> WordCache | None:
        is_cacheable = _is_plain_byte_level(json.loads(self._definition))
        return WordCache(self._encode_words) if is_cacheable else None

    def _encode(self, texts: list[str]) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return Ragged.of_sizes(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), list(map(len, ids))
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the ids by word using the tokens' byte lengths."""
        joined = b"".join(words)
        word_bytes = Ragged.of_sizes(
            np.frombuffer(joined, np.uint8), list(map(len, words))
        )
        is_batch_boundary = ~np.isin(
            word_bytes.bounds, find_safe_split_offsets(word_bytes.values)
        )
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batch_ranges = pairwise(word_bytes.bounds[is_batch_boundary].tolist())
        ids = self._encode(
            [joined[start:stop].decode() for start, stop in batch_ranges]
        ).values
        word_bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_bytes.bounds, "right"
        )
        return (
            Ragged(ids, word_bounds).to_bytes().to_numpy(zero_copy_only=False).tolist()
        )


def chunk_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and chunk documents, returning ``(doc_id, piece, start, length, ids)`` per chunk.

    ``eos_id`` is appended to every document, so a null or empty text yields just that token. Only
    documents longer than ``capacity`` are split: the first chunk holds any remainder and the rest
    are full. ``ids`` are little-endian unsigned 32-bit integers, and ``start`` is their token offset
    in the document. Duplicate rows are chunked independently, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids = tokenizer_bc.value.encode(batch["text"][row_slice]).padded(
                    eos_id, 1
                )
                yield _chunk_token_ids(batch["doc_id"][row_slice], ids, capacity)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only a ``length`` column with values from 1 to ``capacity`` is required; other columns pass
    through. Every chunk, including duplicates, gets its own slot among those planned for its length.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    keyed_chunks = materialize(
        chunks.select("length", row_id, F.struct("*").alias("row"))
    )
    length_counts = dict(keyed_chunks.groupBy("length").count().take(capacity + 1))
    if not set(length_counts) <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    plan = chunks.sparkSession.createDataFrame(
        _build_packing_plan(length_counts, capacity)
    )
    slot = F.col("rank") - F.col("first_rank")
    joined = _with_rank(keyed_chunks, length_counts, capacity).join(
        F.broadcast(plan), "length"
    )
    assigned = joined.withColumn("slot", slot).filter("slot >= 0 AND slot < slots")
    return assigned.select(
        *(
            F.col("row")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        F.expr("first_sequence + slot div per_sequence AS sequence_id"),
        F.expr("first_offset + slot % per_sequence * length AS offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Run `chunk_documents` followed by `pack_chunks`."""
    return pack_chunks(chunk_documents(docs, tokenizer, capacity, eos_id), capacity)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return each sequence's ``sequence_id``, concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def salt_buckets_by_length(
    length_counts: dict[int, int], capacity: int, target_buckets: int
) -> list[int]:
    """Return the number of salt buckets for each chunk length from 0 to ``capacity``.

    Buckets are sized to hold at most ``1 / target_buckets`` of all tokens and of all chunks. Both
    limits matter: empty documents have very few tokens, but may be too numerous for one task.
    """
    chunk_counts = np.array(
        [length_counts.get(length, 0) for length in range(capacity + 1)]
    )
    token_counts = chunk_counts * np.arange(capacity + 1)
    fractions = np.maximum(
        chunk_counts / max(chunk_counts.sum(), 1),
        token_counts / max(token_counts.sum(), 1),
    )
    return np.ceil(fractions * target_buckets).astype(int).tolist()


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for a byte-level BPE tokenizer with the standard split regex and no extra processing."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition["added_tokens"])
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_ids.sizes // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    stop = token_ids.sizes[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    chunk_bytes = Ragged.of_sizes(token_ids.values, stop - start).to_bytes()
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx.astype(np.int32),
        start,
        stop - start,
        chunk_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _build_packing_plan(length_counts: dict[int, int], capacity: int) -> pa.Table:
    """Build the packing plan, with one row describing the slots for each layout and chunk length."""
    plan_rows = []
    next_rank = Counter()
    sequence_id = 0
    for layout, num_sequences in best_two_fit(length_counts, capacity):
        offset = 0
        for length, num_chunks in layout.items():
            plan_rows.append(
                (
                    length,
                    next_rank[length],
                    num_chunks * num_sequences,
                    sequence_id,
                    num_chunks,
                    offset,
                )
            )
            next_rank[length] += num_chunks * num_sequences
            offset += num_chunks * length
        sequence_id += num_sequences
    column_names = [
        "length",
        "first_rank",
        "slots",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(plan_rows, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


def _with_rank(
    chunks: DataFrame, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    To avoid skew, frequent lengths are salted into several buckets (``lane``) that are ranked in
    separate tasks. The bucket count is at most the number of lengths plus a few per task.
    """
    bucket_counts = salt_buckets_by_length(
        length_counts,
        capacity,
        _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(chunks.sparkSession),
    )
    first_buckets = list(accumulate(bucket_counts, initial=0))

    length = F.col("length").cast("int")
    first_bucket = F.get(constant_array(first_buckets, "int"), length)
    salt = F.pmod(F.hash("serial"), F.get(constant_array(bucket_counts, "int"), length))
    salted = chunks.withColumns(
        {"first_lane": first_bucket, "lane": first_bucket + salt}
    )
    bucket_sizes = dict(salted.groupBy("lane").count().collect())
    starts = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(first_buckets[-1])), initial=0
    )
    offsets = constant_array(starts, "long")
    local_rank = F.row_number().over(Window.partitionBy("lane").orderBy("serial")) - 1
    return salted.withColumn(
        "rank", F.get(offsets, "lane") - F.get(offsets, "first_lane") + local_rank
    )
