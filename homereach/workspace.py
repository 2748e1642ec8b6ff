"""Helpers for storing intermediate results and running independent Spark actions concurrently."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homereach import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homereach-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/homereach-{app_id}/{prefix}-{uuid.uuid4().hex}"
    if (scratch_paths := _scratch_scope.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch directories created in the block, including via `run_concurrently`.

    DataFrames read these directories lazily, so write or collect results inside the block.
    """
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in scratch_paths:
            files.discard(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. It also gives downstream steps column
    pruning and accurate size statistics for join strategy selection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Run `materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def write_and_count(rows: DataFrame, path: str, **options: str) -> int:
    """Overwrite ``path`` with Parquet and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(**options).parquet(path, mode="overwrite")
    return observation.get["rows"]


def clean_up_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete unreferenced shuffle files.

    Spark only detects them after a GC, which it otherwise requests every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure, so none is left running.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
