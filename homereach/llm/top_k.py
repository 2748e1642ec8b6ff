"""Exact maximum inner product search using the threshold algorithm in `sorted_lists`.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and the per-shard results are merged. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from homereach.llm.sorted_lists import SortedLists
from homereach.llm.tasks import prepare_workers
from homereach.operators.ordering import top_n_per_group
from homereach.workspace import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_QUERY_BATCH_SIZE = 512


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    by_id = valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min(vector).alias("vector")))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 16,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``.

    Both inputs must be in the format `quantize` returns. Ranks start at 1, with ties broken by the
    smaller id. A candidate with the query's own id is excluded. If fewer than ``k`` candidates
    remain, all are returned; if none remain, the query has no output rows. Shorter vectors are
    zero-padded. Scores that could overflow 64 bits raise an error.
    """
    spark = candidates.sparkSession
    prepare_workers(spark)
    num_blocks = math.ceil(max(queries.count() / block_rows, 1))
    shards_for_parallelism = spark.sparkContext.defaultParallelism / num_blocks
    num_shards = math.ceil(max(candidates.count() / shard_rows, shards_for_parallelism))

    def group_vectors(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        replicated = df.select(
            "vec_id", "vector", shard.alias("shard"), block.alias("block")
        )
        return replicated.toDF("id", "components", "shard", "block").groupBy(
            "shard", "block"
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("id"), block, k)

    cogrouped = group_vectors(
        candidates, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    ).cogroup(
        group_vectors(
            queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
        )
    )
    shard_results = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(
        shard_results, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    vectors, queries = _cast_to_exact_dtype(
        *_to_matrices(shard["components"], block["components"])
    )
    vec_ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    self_rows = (
        pc.index_in(block["id"], shard["id"].combine_chunks()).fill_null(-1).to_numpy()
    )
    index, results = SortedLists(vectors), []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_k, _ = index.search(queries[batch], k, self_rows[batch])
        filled_slots = np.nonzero(top_k.rows != top_k.vacant)
        scores = top_k.scores[filled_slots].astype(np.int64)
        results.append(
            [
                query_ids[batch][filled_slots[0]],
                vec_ids[top_k.rows[filled_slots]],
                scores,
            ]
        )
    return pa.table(list(np.concatenate(results, axis=1)), _RESULT_SCHEMA)


def _cast_to_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Cast both matrices to doubles if their inner products stay exact, otherwise keep integers.

    Matrix multiplication is much faster on doubles, and is exact for sums below 2**53.
    """
    score_bound = np.abs(vectors, dtype=float).max(axis=0) @ np.abs(
        queries, dtype=float
    ).max(axis=0)
    if score_bound >= 2**63:
        raise OverflowError(
            "Inner products may not fit into 64 bits; quantize at a smaller scale"
        )
    return [
        matrix.astype(float) if score_bound < 2**52 else matrix
        for matrix in (vectors, queries)
    ]


def _to_matrices(first: pa.ChunkedArray, second: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two list columns to matrices, zero-padded to the same width."""
    vectors = pa.concat_arrays([*first.chunks, *second.cast(first.type).chunks])
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.split(matrix, [len(first)])
