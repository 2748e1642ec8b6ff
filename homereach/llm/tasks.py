"""Helpers for running NumPy code over a column in Spark tasks, in slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach import files
from homereach.workspace import get_checkpoint_dir

_SLICE_SIZE = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def iter_slices(values: pa.Array, slice_size: int = _SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into slices of about ``slice_size`` bytes or elements.

    Individual values are never split. Structs are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = pc.list_value_length if hasattr(values, "values") else pc.binary_length
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def make_model_udf[Model](
    spark: SparkSession,
    batch_fn: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    return_type: str,
    slice_size: int = _SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Wrap ``batch_fn(model, values)`` in a single-column Arrow UDF.

    The model is broadcast, so its size must be bounded.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_slices(values, slice_size):
                yield batch_fn(broadcast_model.value, values[chunk])

    # Mark as nondeterministic so Spark doesn't inline the UDF into every filter and projection
    # that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def count_cells[Model](
    df: DataFrame,
    cell_index_fn: Callable[[Model, pa.Array], np.ndarray],
    model: Model,
    num_cells: int,
) -> np.ndarray:
    """Compute a histogram of the indices ``cell_index_fn`` returns for a single-column DataFrame.

    Each task aggregates locally, and only the non-zero counts are shuffled and summed.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch[0]):
                np.add.at(
                    counts, cell_index_fn(broadcast_model.value, batch[0][chunk]), 1
                )
        nonzero_cells = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = df.mapInArrow(count_partition, "cell int, n long")
    totals = np.zeros(num_cells, np.int64)
    for batch in (
        partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_batches()
    ):
        totals[batch["cell"].to_numpy()] = batch["n"].to_numpy()
    return totals


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, once per session.

    By default Spark sends a Python worker 64 MB of text per batch, and both the JVM and the worker
    hold several off-heap copies of it. A limit already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
