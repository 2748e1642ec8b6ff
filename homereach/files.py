"""File operations that Spark's writers lack, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths differently."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def save_as_single_file(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Save a single-partition DataFrame as one file instead of a directory of part files."""
    file_system, target_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(
        spark, f"{target_path.getParent().toString()}/_export-{uuid.uuid4().hex}"
    )
    try:
        writer.save(staging_path.toString())
        (part_file,) = file_system.globStatus(staging_path.suffix("/part-*"))
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            file_system.open(part_file.getPath()),
            file_system.create(target_path),
            file_system.getConf(),
        )
    finally:
        file_system.delete(staging_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
