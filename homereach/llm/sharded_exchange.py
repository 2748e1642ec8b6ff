"""Distributed exchange clustering for a vocabulary of any size.

A fixed number of *units* represent the most frequent words and the groups of singleton words. Every
other word is assigned to one shard, a Spark row that stores all its neighbours and their counts.
A word's *symbol* is its unit, or ``units + class`` once it has its own class assignment. Shards
exchange symbols through a separate message table. Only the symbol bigram counts are collected to
the driver.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from homereach import files
from homereach.llm.exchange import (
    count_class_bigrams,
    find_best_classes,
    exchange_classes,
    refine_classes,
    log_likelihood,
)
from homereach.llm.words import Ragged, splitmix64
from homereach.workspace import new_scratch_path, temporary_scratch

PARTIALS_SCHEMA = "shard int, sender int, packed binary"

_PARTIALS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sender": pa.int32(), "packed": pa.binary()}
)
_BEFORE, _AFTER = 0, 1
_BANDS = 32
_BLOCK_WORDS = 2048


@dataclass(frozen=True)
class Layout:
    """Unit, class and shard counts for a clustering run."""

    units: int
    classes: int
    shards: int

    @property
    def symbols(self) -> int:
        """The number of symbols."""
        return self.units + self.classes

    @property
    def district(self) -> int:
        """The size of a relay group: consecutive shards whose messages are batched together."""
        return math.isqrt(self.shards - 1) + 1


class _Shard(NamedTuple):
    """Words sorted by key, adjacency lists by word and direction, and the words each shard needs."""

    keys: np.ndarray
    starts: np.ndarray
    lots: np.ndarray
    movable: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    readers: np.ndarray
    wanted: np.ndarray

    def blocks(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each block's word slice, neighbour slice and per-neighbour row indices.

        A row index is twice the word's index within the block plus the direction.
        """
        stop = 0
        for offset in range(0, len(self.keys), _BLOCK_WORDS):
            sizes = self.sizes[2 * offset : 2 * (offset + _BLOCK_WORDS)]
            rows = np.repeat(np.arange(len(sizes)), sizes)
            start, stop = stop, stop + len(rows)
            yield slice(offset, offset + _BLOCK_WORDS), slice(start, stop), rows


class _ShardMessages:
    """Messages relayed to their destination shards and co-partitioned with the shard table."""

    def __init__(self, outgoing_df: DataFrame, layout: Layout):
        self._spark = outgoing_df.sparkSession
        self._path = new_scratch_path(self._spark, "post")
        outgoing_df.groupBy("shard").applyInArrow(
            _relay_messages, PARTIALS_SCHEMA
        ).write.parquet(self._path)
        relayed_df = self._spark.read.schema(PARTIALS_SCHEMA).parquet(self._path)
        self.rows = relayed_df.repartition(layout.shards, "shard").persist(
            StorageLevel.DISK_ONLY
        )

    def discard(self) -> None:
        """Unpersist the messages and delete their scratch files."""
        self.rows.unpersist()
        files.discard(self._spark, self._path)


def build_neighbour_partials(
    layout: Layout,
    tokens: np.ndarray,
    keys: np.ndarray,
    initial_units: np.ndarray,
    hashes: np.ndarray,
) -> pa.Table:
    """Count neighbours in a circular token sequence and return `PARTIALS_SCHEMA` rows.

    ``tokens`` holds indices into the other arrays. A word that is a unit uses its unit id as its
    key, and all other keys are above the unit ids. ``initial_units`` holds each word's starting
    unit, and ``hashes`` the hash of its text. To avoid hot shards, a bigram of a unit and a
    non-unit word is stored only with the non-unit word.
    """
    order = np.lexsort((keys, keys % layout.shards))
    keys = keys[order]
    initial_units = initial_units[order]
    hashes = hashes[order]
    tokens = np.argsort(order)[tokens]
    next_tokens = np.roll(tokens, -1)
    is_unit = keys < layout.units
    width = len(keys)
    cells = np.concatenate(
        [
            ((2 * tokens + _AFTER) * width + next_tokens)[
                ~is_unit[tokens] | is_unit[next_tokens]
            ],
            ((2 * next_tokens + _BEFORE) * width + tokens)[~is_unit[next_tokens]],
        ]
    )
    del tokens, next_tokens
    cells, counts = np.unique(cells, return_counts=True)
    rows, neighbours = np.divmod(cells, width)
    words, sizes = np.unique(rows >> 1, return_counts=True)
    edges = Ragged.of_sizes(2 * keys[neighbours] + (rows & 1), sizes)
    partials = []
    for shard, run in _iter_runs(keys[words] % layout.shards):
        shard_words = words[run]
        span = slice(edges.bounds[run.start], edges.bounds[run.stop])
        columns = (
            keys[shard_words],
            initial_units[shard_words],
            hashes[shard_words],
            sizes[run],
            edges.values[span],
            counts[span],
        )
        partials.append((shard, _compress_columns(*columns)))
    return _pieces(0, partials)


def run_sharded_exchange(
    partials_df: DataFrame, layout: Layout, max_sweeps: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the class of each unit, and ``(key, class)`` for all other words seen more than once.

    Classes are initialized by clustering the units. Each sweep then reassigns all other words in
    parallel within their shards, and the units sequentially. A parallel update that lowers the
    likelihood is rolled back, and the next sweep samples half as many words. Iteration stops early
    once no assignments change.
    """
    spark = partials_df.sparkSession
    path = new_scratch_path(spark, "classes")

    def merge(group: pa.Table) -> pa.Table:
        return _pieces(
            0,
            [
                (
                    group["shard"][0].as_py(),
                    _compress_columns(*_merge_partials(layout, group)),
                )
            ],
        )

    merged_df = (
        partials_df.repartition(layout.shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge, PARTIALS_SCHEMA)
    )
    # Unlike writing to files, caching preserves partitioning, so sweeps shuffle only the messages.
    shards_df = merged_df.repartition(layout.shards, "shard").persist(
        StorageLevel.DISK_ONLY
    )
    with temporary_scratch(spark), ExitStack() as cleanup:
        cleanup.callback(shards_df.unpersist)
        class_of, messages = _run_sweeps(shards_df, layout, max_sweeps, cleanup)
        list_classes = partial(_list_classes, class_of)
        schema = "key long, class long"
        _map_shards(shards_df, messages, layout, list_classes, schema).write.parquet(
            path
        )
    return class_of[: layout.units], spark.read.schema(schema).parquet(path)


def _run_sweeps(
    shards_df: DataFrame, layout: Layout, max_sweeps: int, cleanup: ExitStack
) -> tuple[np.ndarray, _ShardMessages]:
    """Return each symbol's class and the final messages, which are cached until ``cleanup`` exits."""

    def build_initial_messages(group: pa.Table) -> pa.Table:
        shard = _Shard(*_decompress_and_concat(group))
        return _build_messages(layout, group["shard"][0].as_py(), shard, shard.starts)

    def deliver(outgoing_df: DataFrame) -> _ShardMessages:
        delivered = _ShardMessages(outgoing_df, layout)
        cleanup.callback(delivered.rows.unpersist)
        return delivered

    n_units, n_classes = layout.units, layout.classes
    messages = deliver(
        shards_df.groupBy("shard").applyInArrow(build_initial_messages, PARTIALS_SCHEMA)
    )
    bigrams = _count_symbol_bigrams(shards_df, messages, layout)
    class_of = np.append(
        exchange_classes(bigrams[:n_units, :n_units], n_classes, max_sweeps),
        range(n_classes),
    )
    class_bigrams = count_class_bigrams(bigrams, class_of, n_classes)
    downsample_factor = 1
    for sweep in range(max_sweeps):
        reassign = partial(
            _reassign_words, layout, class_of, class_bigrams, sweep, downsample_factor
        )
        new_messages = deliver(_map_shards(shards_df, messages, layout, reassign))
        bigrams = _count_symbol_bigrams(shards_df, new_messages, layout)
        gain = log_likelihood(
            count_class_bigrams(bigrams, class_of, n_classes)
        ) - log_likelihood(class_bigrams)
        if gain < 0:
            new_messages.discard()
            downsample_factor *= 2
            continue
        messages.discard()
        prev_class_of = class_of
        class_of = refine_classes(bigrams, class_of, n_classes, 1, n_units)
        messages = new_messages
        class_bigrams = count_class_bigrams(bigrams, class_of, n_classes)
        if (
            downsample_factor == 1
            and gain == 0
            and np.array_equal(prev_class_of, class_of)
        ):
            break
        downsample_factor = max(downsample_factor // 2, 1)
    return class_of, messages


def _merge_partials(layout: Layout, partials: pa.Table) -> _Shard:
    """Merge a shard's partial counts. Neighbours are indexed units first, then by shard and key.

    Adjacency is symmetric, so a shard can determine locally which of its words other shards need.
    """
    keys, initial_units, hashes, sizes, edges, counts = _decompress_and_concat(partials)
    keys, first_indices, words = np.unique(keys, return_index=True, return_inverse=True)
    initial_units = initial_units[first_indices]
    hashes = hashes[first_indices]
    cells = np.repeat(2 * words, sizes)
    # Per-neighbour arrays dominate peak worker memory, so update them in place or free them early.
    cells += edges & 1
    edges >>= 1
    encoded = pa.array(edges).dictionary_encode()
    neighbour_keys = encoded.dictionary.to_numpy().astype(np.int64)
    non_units = np.flatnonzero(neighbour_keys >= layout.units)
    non_units = non_units[
        np.lexsort(
            (neighbour_keys[non_units], neighbour_keys[non_units] % layout.shards)
        )
    ]
    index_lookup = neighbour_keys.copy()
    width = layout.units + len(non_units)
    index_lookup[non_units] = np.arange(layout.units, width)
    del words, sizes, edges

    cells *= width
    cells += index_lookup[encoded.indices.to_numpy()]
    del encoded
    pa.default_memory_pool().release_unused()
    cells, counts = _sum_by_cell(cells, counts)
    rows, neighbour_indices = np.divmod(cells, width)
    frequencies = np.bincount(rows, counts, 2 * len(keys))[_BEFORE::2]
    sizes = np.bincount(rows, minlength=2 * len(keys))

    is_non_unit = neighbour_indices >= layout.units
    neighbour_shards = (neighbour_keys[non_units] % layout.shards)[
        neighbour_indices[is_non_unit] - layout.units
    ]
    routes, _ = np.unique(
        neighbour_shards * len(keys) + (rows[is_non_unit] >> 1), return_counts=True
    )
    word_columns = keys, initial_units, hashes, np.flatnonzero(frequencies > 1)
    return _Shard(
        *word_columns, sizes, neighbour_indices, counts, *np.divmod(routes, len(keys))
    )


def _build_messages(
    layout: Layout, number: int, shard: _Shard, symbols: np.ndarray
) -> pa.Table:
    """Build a shard's messages: all its symbols for itself (sender -1), and those recipients need.

    The latter are batched by destination relay group and sent to the relay between the source and
    destination groups. One row per recipient would be quadratic in the number of shards.
    """
    first_relay = number - number % layout.district
    batches = []
    for relay_group, run in _iter_runs(shard.readers // layout.district):
        recipients = shard.readers[run]
        offsets = np.flatnonzero(np.diff(recipients, prepend=-1))
        batch = _compress_columns(
            recipients[offsets], offsets, symbols.take(shard.wanted[run])
        )
        batches.append((first_relay + relay_group, batch))
    return pa.concat_tables(
        [_pieces(-1, [(number, _compress_columns(symbols))]), _pieces(number, batches)]
    )


def _relay_messages(group: pa.Table) -> pa.Table:
    """Regroup message batches into one row per recipient. Relay ids preserve sender order."""
    relay_id = group["shard"][0].as_py()
    self_messages = []
    by_recipient = defaultdict(list)
    for message in group.sort_by("sender").to_pylist():
        if message["sender"] < 0:
            self_messages.append((relay_id, message["packed"]))
            continue
        recipients, offsets, symbols = _decompress_columns(message["packed"])
        for recipient, chunk in zip(
            recipients.tolist(), np.split(symbols, offsets[1:]), strict=True
        ):
            by_recipient[recipient].append(chunk)
    merged = [
        (recipient, _compress_columns(np.concatenate(chunks)))
        for recipient, chunks in by_recipient.items()
    ]
    return pa.concat_tables([_pieces(-1, self_messages), _pieces(relay_id, merged)])


def _map_shards(
    shards_df: DataFrame,
    messages: _ShardMessages,
    layout: Layout,
    func: Callable,
    schema: str = PARTIALS_SCHEMA,
) -> DataFrame:
    """Apply ``func(number, shard, own, beside)`` to every shard.

    ``number`` is the shard id, ``own`` holds the symbols of the shard's words, and ``beside`` holds
    the symbols of their neighbours.
    """

    def process_shard(group: pa.Table, received: pa.Table) -> pa.Table:
        shard = _Shard(*_decompress_and_concat(group))
        word_symbols, relayed_symbols = np.split(
            _decompress_and_concat(received.sort_by("sender"))[0], [len(shard.keys)]
        )
        neighbour_symbols = np.concatenate(
            [np.arange(layout.units, dtype=np.int32), relayed_symbols]
        )[shard.places]
        return func(group["shard"][0].as_py(), shard, word_symbols, neighbour_symbols)

    return (
        shards_df.groupBy("shard")
        .cogroup(messages.rows.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def _reassign_words(
    layout: Layout,
    class_of: np.ndarray,
    between: np.ndarray,
    sweep: int,
    one_in: int,
    number: int,
    shard: _Shard,
    own: np.ndarray,
    beside: np.ndarray,
) -> pa.Table:
    movable, n_classes = shard.movable, layout.classes
    current = class_of[own[movable]]
    best = np.empty(len(movable), np.int64)
    for words, span, rows in shard.blocks():
        run = slice(
            *np.searchsorted(
                movable, np.array([words.start, words.stop], movable.dtype)
            )
        )
        n_movable = run.stop - run.start
        # Words that inherit their unit's class share one extra slot, which is discarded below.
        slots = np.full(_BLOCK_WORDS, n_movable)
        slots[movable[run] - words.start] = np.arange(n_movable)
        row_offsets = (2 * slots[:, None] + [_BEFORE, _AFTER]).ravel() * n_classes
        cells = row_offsets[rows] + class_of.take(beside[span])
        neighbour_counts = np.bincount(
            cells, shard.counts[span], (n_movable + 1) * 2 * n_classes
        )
        best[run] = find_best_classes(
            neighbour_counts.reshape(-1, 2, n_classes)[:-1], current[run], between
        )
    hashes = splitmix64(
        splitmix64(shard.lots[movable].astype(np.uint64)) + np.uint64(sweep)
    )
    own[movable] = layout.units + np.where(hashes <= 2**64 / one_in, best, current)
    return _build_messages(layout, number, shard, own)


def _list_classes(
    class_of: np.ndarray,
    number: int,
    shard: _Shard,
    own: np.ndarray,
    beside: np.ndarray,
) -> pa.Table:
    keys = shard.keys[shard.movable].astype(np.int64)
    return pa.table({"key": keys, "class": class_of[own[shard.movable]]})


def _count_symbol_bigrams(
    shards_df: DataFrame, messages: _ShardMessages, layout: Layout
) -> np.ndarray:
    """Count symbol bigrams across the whole corpus."""
    width = layout.symbols
    band_size = width**2 // _BANDS + 1

    def count_shard_bigrams(
        number: int, shard: _Shard, own: np.ndarray, beside: np.ndarray
    ) -> pa.Table:
        counts = shard.counts.astype(
            np.min_scalar_type(shard.counts.sum(dtype=np.int64))
        )
        totals = np.zeros(width**2, counts.dtype)
        for words, span, rows in shard.blocks():
            word = own[words].astype(np.int64)[rows >> 1]
            neighbour = beside[span].astype(np.int64)
            is_after = rows & 1 == _AFTER
            # A bigram of two non-unit words is stored twice, so count it only with its first word.
            should_count = is_after | (shard.places[span] < layout.units)
            cells = np.where(
                is_after, word * width + neighbour, neighbour * width + word
            )
            np.add.at(totals, cells, counts[span] * should_count)
        cells = np.flatnonzero(totals > 0)
        bands = [
            (
                band,
                _compress_columns(
                    np.diff(cells[run], prepend=band * band_size), totals[cells[run]]
                ),
            )
            for band, run in _iter_runs(cells // band_size)
        ]
        return _pieces(number, bands)

    def sum_band(group: pa.Table) -> pa.Table:
        totals = np.zeros(band_size, np.int64)
        for deltas, counts in (
            _decompress_columns(packed.as_py()) for packed in group["packed"]
        ):
            totals[np.cumsum(deltas)] += counts
        return _pieces(0, [(group["shard"][0].as_py(), _compress_columns(totals))])

    bands_df = (
        _map_shards(shards_df, messages, layout, count_shard_bigrams)
        .groupBy("shard")
        .applyInArrow(sum_band, PARTIALS_SCHEMA)
    )
    bigrams = np.zeros((_BANDS, band_size), np.int64)
    for band, _, packed in bands_df.collect():
        bigrams[band] = _decompress_columns(packed)[0]
    return bigrams.ravel()[: width**2].reshape(width, width)


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed counts. Sorts ``cells`` in place."""
    counts = counts[np.argsort(cells)]
    cells.sort()
    offsets = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[offsets], np.add.reduceat(counts, offsets, dtype=np.int64)


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted array."""
    boundaries = [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    return (
        (int(values[start]), slice(start, stop)) for start, stop in pairwise(boundaries)
    )


def _pieces(sender: int, shard_payloads: Iterable[tuple[int, bytes]]) -> pa.Table:
    rows = [
        {"shard": shard, "sender": sender, "packed": packed}
        for shard, packed in shard_payloads
    ]
    return pa.Table.from_pylist(rows, _PARTIALS_ARROW_SCHEMA)


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer arrays using byte stream split encoding and zstd."""
    planes = []
    for column in columns:
        width = (int(column.max(initial=1)).bit_length() + 7) // 8
        values = np.ascontiguousarray(column, _signed_int_dtype(width))
        byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
        planes.append(
            [byte_matrix[:, byte_idx].copy().tobytes() for byte_idx in range(width)]
        )
    serialized = pickle.dumps(planes)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def _decompress_columns(packed: bytes) -> list[np.ndarray]:
    columns = []
    for planes in pickle.loads(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    ):
        values = np.zeros(len(planes[0]), _signed_int_dtype(len(planes)))
        for byte_idx, plane in enumerate(planes):
            values.view(np.uint8)[byte_idx :: values.itemsize] = np.frombuffer(
                plane, np.uint8
            )
        columns.append(values)
    return columns


def _signed_int_dtype(width: int) -> str:
    """Return a signed dtype that can hold an unsigned integer of ``width`` bytes."""
    return "<i4" if width < 4 else "<i8"


def _decompress_and_concat(partials: pa.Table) -> list[np.ndarray]:
    """Decompress every row's payload and concatenate the corresponding columns."""
    unpacked = [_decompress_columns(packed.as_py()) for packed in partials["packed"]]
    return unpacked[0] if len(unpacked) == 1 else [*map(np.concatenate, zip(*unpacked))]
