"""Backfilling a streaming job from archived feeds."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.sources.inputs import read_input
from homereach.store.catalog import Store
from homereach.streaming.runner import StreamOptions, read_feed
from homereach.workspace import (
    run_concurrently,
    new_scratch_path,
    get_shuffle_partitions,
)


def replay(
    store: Store,
    data_dir: str,
    feed_names: Sequence[str],
    start_job: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay complete archived feeds through a streaming job, unchanged and in arrival order.

    ``start_job`` receives one stream per feed, and ``options``. Each iteration writes the next
    chunk of every archive file to a landing directory. The job then resumes from its checkpoint
    and stops when it has caught up, as it would under a scheduler.
    """
    spark = store.spark
    row_index = F.col("_metadata.row_index")
    archives = {name: read_input(spark, data_dir, name) for name in feed_names}
    max_file_rows = {
        name: df.agg(F.max(row_index) + 1).first()[0] or 1
        for name, df in archives.items()
    }
    landing_dirs = {name: new_scratch_path(spark, name) for name in feed_names}
    # Every partition commits its state in every micro-batch, so use at most one per core.
    options = StreamOptions(
        tasks=min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )

    def stage_chunk(name: str, chunk_id: int) -> DataFrame:
        chunk = archives[name].filter(
            F.floor(row_index * num_chunks / max_file_rows[name]) == chunk_id
        )
        chunk.write.parquet(landing_dirs[name], mode="append")
        return read_feed(spark, landing_dirs[name], name)

    for chunk_id in range(num_chunks):
        streams = run_concurrently(
            spark, (partial(stage_chunk, name, chunk_id) for name in feed_names)
        )
        start_job(*streams, options=options).awaitTermination()
