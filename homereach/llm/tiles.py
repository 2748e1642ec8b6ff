"""Cross-cluster text comparison within each bucket, partitioned into tiles of bounded size.

A cluster (the ``clan`` column) is a set of texts already known to be connected. Texts outside a
bucket's largest cluster are hash-partitioned into grid rows as queries (``asks``). All texts in the
bucket are hash-partitioned into grid columns as candidates (``answers``). A tile compares one row
with one column and emits only the links that merge its clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.llm.order_minhash import OrderMinHash
from homereach.llm.words import Ragged
from homereach.operators.joins import skew_join
from homereach.workspace import get_shuffle_partitions

_TILES_PER_TASK, _FEWEST_TEXTS = 4, 100


def find_cross_cluster_links(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash, tile_bytes: int
) -> DataFrame:
    """Return enough ``(node, other)`` links to connect all clusters with similar texts in a bucket.

    ``members`` is a materialized table of ``bucket``, ``node``, ``clan`` and text size in ``bytes``.
    """
    with_layout = skew_join(
        members, _plan_tile_layouts(members, tile_bytes), ["bucket"]
    ).join(words, "node")
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    tile = F.col("tile")
    row_idx, col_idx = (
        F.pmod(F.xxhash64("node"), num_splits) for num_splits in (num_rows, num_cols)
    )
    row_tiles = F.sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    col_tiles = F.sequence(col_idx, num_rows * num_cols - 1, num_cols)
    is_minor = F.col("clan") != F.col("largest")
    tiles = F.when(is_minor, F.array_union(row_tiles, col_tiles)).otherwise(col_tiles)
    tile_members = with_layout.withColumn("tile", F.explode(tiles)).select(
        *("bucket", "tile", "node", "clan", "words"),
        is_minor.alias("is_minor"),
        (is_minor & (F.expr("tile div columns") == row_idx)).alias("asks"),
        (tile % num_cols == col_idx).alias("answers"),
    )

    def find_links(tile_table: pa.Table) -> pa.Table:
        return _link_tile(tile_table, minhash)

    return tile_members.groupBy("bucket", "tile").applyInArrow(
        find_links, "node long, other long"
    )


def _plan_tile_layouts(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each multi-cluster bucket's ``largest`` cluster and its grid ``rows`` and ``columns``."""
    # Larger tiles replicate texts less, but there must be enough tiles to balance the tasks.
    (total_bytes,) = members.agg(F.zeroifnull(F.sum("bytes"))).first()
    balanced_bytes = max(
        total_bytes / (_TILES_PER_TASK * get_shuffle_partitions(members.sparkSession)),
        1,
    )

    def count_splits(num_bytes: Column, num_texts: Column) -> Column:
        balanced_splits = F.least(num_bytes / balanced_bytes, num_texts / _FEWEST_TEXTS)
        return F.ceil(
            F.least(F.greatest(num_bytes / tile_bytes, balanced_splits), num_texts)
        )

    cluster_sizes = members.groupBy("bucket", "clan").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("texts")
    )
    num_bytes = F.sum("bytes")
    num_texts = F.sum("texts")
    largest = F.max(F.struct("bytes", "texts", "clan"))
    layouts = cluster_sizes.groupBy("bucket").agg(
        largest["clan"].alias("largest"),
        count_splits(num_bytes - largest["bytes"], num_texts - largest["texts"]).alias(
            "rows"
        ),
        count_splits(num_bytes, num_texts).alias("columns"),
    )
    return layouts.filter("rows > 0")


def _link_tile(tile: pa.Table, minhash: OrderMinHash) -> pa.Table:
    """Find links by aligning each query text with the candidates that share enough shingles."""
    sequences, labelled_shingles = minhash.unpack(tile["words"].combine_chunks())
    nodes, clusters, is_minor, is_query, is_candidate = (
        tile[name].to_numpy().copy()
        for name in ("node", "clan", "is_minor", "asks", "answers")
    )
    index = _ShingleIndex(labelled_shingles)
    sizes = sequences.sizes
    links = []
    for query in np.flatnonzero(is_query):
        # Prefix filter: a similar text can lack at most `allowed_edits` of the query's shingles.
        candidates = index.holders_of_rarest(
            query, minhash.allowed_edits(sizes[query]) + 1
        )
        # Two texts outside the largest cluster are paired twice, once per direction. Keep only one.
        should_compare = is_candidate[candidates] & (
            ~is_minor[candidates] | (nodes[candidates] > nodes[query])
        )
        candidates = candidates[
            should_compare & (clusters[candidates] != clusters[query])
        ]
        overlaps = index.shared(query, candidates)
        max_sizes = sizes[candidates].clip(sizes[query])
        may_match = max_sizes - overlaps <= minhash.allowed_edits(max_sizes)
        for other, overlap in zip(candidates[may_match], overlaps[may_match].tolist()):
            if clusters[other] != clusters[query] and minhash.are_similar(
                sequences[query], sequences[other], overlap
            ):
                links.append((nodes[query], nodes[other]))
                clusters[clusters == clusters[other]] = clusters[query]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "other"])


class _ShingleIndex:
    """Inverted index from each labelled shingle to the texts in a tile that contain it."""

    def __init__(self, shingles: Ragged):
        _, shingle_ids, counts = np.unique(
            shingles.values, return_inverse=True, return_counts=True
        )
        self._shingles = Ragged(shingle_ids, shingles.bounds)
        self._counts = counts
        self._holders = Ragged.of_sizes(
            shingles.owners[np.argsort(shingle_ids)], counts
        )

    def holders_of_rarest(self, query: int, count: int) -> np.ndarray:
        """Return the texts that contain any of the query text's ``count`` rarest shingles."""
        shingle_ids = self._shingles[query]
        return np.unique(
            self._holders.take(
                shingle_ids[np.argsort(self._counts[shingle_ids])[:count]]
            ).values
        )

    def shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles the query text shares with each candidate."""
        shingle_ids = self._shingles.take(candidates)
        return shingle_ids.totals(
            np.isin(shingle_ids.values, self._shingles[query])
        ).astype(np.int64)
