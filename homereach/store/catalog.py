"""A store: a directory of tables, and the database that exposes them to Spark SQL.

::

    <root>/tables/<name>/        keyed tables, overwritten in full
    <root>/partitioned/<name>/   histories and logs, overwritten by partition
    <root>/layered/<name>/       keyed tables upserted by streaming queries
    <root>/snapshots/<name>/     CSV copies
    <root>/quarantine/<name>/    rejected input, with reasons
    <root>/checkpoints/<name>/   streaming checkpoints
    <root>/views.json            published view definitions

A keyed table has two Parquet version directories and a metadata record pointing to the current one.
New rows are staged in the other, where they can be validated, and become visible when the record
is updated.

The root directory is the source of truth. Opening a store registers the tables and views found
there, so it works the same with a shared metastore or a session-scoped catalog.
"""

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from homereach import files
from homereach.functions.literals import constant_rows
from homereach.model.tables import ALL_TABLES, Table
from homereach.store.csv import csv_writer, read_csv
from homereach.store.layered import LayeredTable
from homereach.store.partitioned import PartitionedTable
from homereach.store.record import DoubleBufferedRecord
from homereach.workspace import new_scratch_path, write_and_count

_VERSION_DIRS = ("edition-a", "edition-b")


@dataclass(frozen=True)
class StagedVersion:
    """A table version that is fully written but not yet visible to readers of the store."""

    table: Table
    name: str
    rows: DataFrame
    count: int


class Store:
    """The tables, views, snapshots and quarantine under one root directory."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"homereach_{digest[:12]}"
        self._declared: dict[str, dict] = {}
        self._declare_database()
        self._declare_contents()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Open the store at ``root``, or create one in the shared scratch directory if omitted."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def contents(self) -> dict[str, str]:
        """Map each object name in the store to its type: 'table' or 'view'."""
        tables = self._sql("SHOW TABLES IN {database}").collect()
        views = {
            row.viewName for row in self._sql("SHOW VIEWS IN {database}").collect()
        }
        persistent_names = (row.tableName for row in tables if not row.isTemporary)
        return {name: "view" if name in views else "table" for name in persistent_names}

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the store."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.{name}"

    def read(self, table: Table | str) -> DataFrame:
        """Read a table or view, including changes by other writers. Re-read it after any change."""
        name = table if isinstance(table, str) else table.name
        if not self._sync(name):
            for base_table in ALL_TABLES:
                self._sync(base_table.name)
        return self.spark.table(self.qualified(name))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table's current version, or return an empty DataFrame if it does not exist."""
        if self._sync(table.name):
            return self.read(table)
        return constant_rows(self.spark, [], table.schema)

    def stage(self, table: Table, rows: DataFrame) -> StagedVersion:
        """Write a table's next version. The current one is untouched, so ``rows`` may read it.

        Files are sorted by the last key column, which is the one that lookups filter on, and have
        a Bloom filter on it. A lookup therefore reads one page of one file, without a shuffle.
        """
        current_version = self._record(table.name).read().get("edition")
        next_version = next(
            version for version in _VERSION_DIRS if version != current_version
        )
        path = self._folder(table.name, next_version)
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{table.key[-1]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        sorted_rows = table.conform(rows).sortWithinPartitions(*reversed(table.key))
        row_count = write_and_count(sorted_rows, path, **bloom_filter_options)
        return StagedVersion(
            table,
            next_version,
            self.spark.read.schema(table.schema).parquet(path),
            row_count,
        )

    def publish(self, staged: StagedVersion) -> None:
        """Make a staged version the table's current version. No data is moved."""
        self._point(staged.table, staged.name)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite a table using `stage` and `publish`, and return the row count."""
        staged = self.stage(table, rows)
        self.publish(staged)
        return staged.count

    def create(self, table: Table) -> None:
        """Create an empty table."""
        self.replace(table, constant_rows(self.spark, [], table.schema))

    def withdraw(self, table: Table) -> None:
        """Unregister a table if it exists, leaving any staged version usable."""
        record = self._record(table.name)
        if record.read():
            record.write({})
            self._sql(f"DROP TABLE IF EXISTS {{database}}.{table.name}")

    def drop(self, table: Table) -> None:
        """Drop a table if it exists, and truncate both of its versions."""
        self.withdraw(table)
        for path in (self._folder(table.name, version) for version in _VERSION_DIRS):
            if files.exists(self.spark, path):
                write_and_count(constant_rows(self.spark, [], table.schema), path)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, matching columns by name. Keys are not validated here."""
        if metadata := self._record(table.name).read():
            path = self._folder(table.name, metadata["edition"])
            table.conform(rows).write.parquet(path, mode="append")
            self._point(table, metadata["edition"])
        else:
            self.replace(table, rows)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. ``{database}`` in the query expands to the store's database."""
        self._sql(f"CREATE OR REPLACE VIEW {{database}}.{name} AS {query}")
        self._record_views(self._recorded_views() | {name: query})

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        views = self._recorded_views()
        if views.pop(name, None):
            self._record_views(views)
        self._sql(f"DROP VIEW IF EXISTS {{database}}.{name}")

    def partitioned(self, table: Table) -> PartitionedTable:
        """Return a table in this store whose partitions are overwritten individually."""
        return PartitionedTable(
            self.spark, f"{self.root}/partitioned/{table.name}", table
        )

    def layered(
        self, table: Table, resolve: Callable[[DataFrame], DataFrame]
    ) -> LayeredTable:
        """Return a merge-on-read table in this store, for batch upserts without a full rewrite."""
        return LayeredTable(
            self.spark, f"{self.root}/layered/{table.name}", table, resolve
        )

    def snapshot_folder(self, name: str) -> str:
        """Return the directory of the named CSV snapshot."""
        return f"{self.root}/snapshots/{name}"

    def write_snapshot(self, name: str, rows: DataFrame) -> None:
        """Write rows to a directory of CSV files, overwriting any snapshot with the same name."""
        csv_writer(rows).mode("overwrite").save(self.snapshot_folder(name))

    def renew_snapshot(self, table: Table) -> None:
        """Refresh a table's snapshot, if it has one."""
        if files.exists(self.spark, self.snapshot_folder(table.name)):
            self.write_snapshot(table.name, self.read(table))

    def read_snapshot(self, table: Table) -> DataFrame:
        """Read a table's CSV snapshot using the table's schema."""
        return read_csv(self.spark, self.snapshot_folder(table.name), table.schema)

    def quarantine(
        self, name: str, rejects: DataFrame, batch_id: int | str | None = None
    ) -> int:
        """Save rejected rows for inspection and return the row count.

        Rerunning the same job, or the same ``batch_id`` within it, overwrites its earlier rejects.
        """
        path = f"{self.root}/quarantine/{name}" + (
            "" if batch_id is None else f"/batch={batch_id}"
        )
        return write_and_count(rejects, path)

    def read_quarantine(self, name: str) -> DataFrame:
        """Read the rows quarantined under this name, across all batches."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{name}")

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location of the named streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def _folder(self, name: str, version: str) -> str:
        return f"{self.root}/tables/{name}/{version}"

    def _record(self, name: str) -> DoubleBufferedRecord:
        return DoubleBufferedRecord(self.spark, f"{self.root}/tables/{name}")

    def _declare_database(self) -> None:
        self._sql(
            "CREATE DATABASE IF NOT EXISTS {database} LOCATION :path", path=self.root
        )
        location = self.spark.catalog.getDatabase(self.database).locationUri
        if self.root not in (
            location,
            files.qualify_path(self.spark, unquote(location)),
        ):
            raise ValueError(
                f"Database {self.database} belongs to {location}, not {self.root}"
            )

    def _declare_contents(self) -> None:
        existing_tables = set(
            filter(self._sync, files.list_folder(self.spark, f"{self.root}/tables"))
        )
        if existing_tables >= {table.name for table in ALL_TABLES}:
            for name, query in self._recorded_views().items():
                self._sql(f"CREATE VIEW IF NOT EXISTS {{database}}.{name} AS {query}")

    def _point(self, table: Table, version: str) -> None:
        metadata = {
            "schema": table.schema,
            "edition": version,
            "change": uuid.uuid4().hex,
        }
        self._record(table.name).write(metadata)
        self._sync(table.name)

    def _sync(self, name: str) -> bool:
        """Sync the catalog with a table's metadata record, and return whether the table exists."""
        metadata = self._record(name).read()
        if metadata and metadata != self._declared.get(name):
            table = f"{{database}}.{name}"
            create_sql = f"CREATE TABLE IF NOT EXISTS {table} ({metadata['schema']}) USING parquet"
            statement = f"ALTER TABLE {table} SET" if self.has(name) else create_sql
            self._sql(
                f"{statement} LOCATION :path",
                path=self._folder(name, metadata["edition"]),
            )
        elif not metadata and self._declared.get(name):
            self._sql(f"DROP TABLE IF EXISTS {{database}}.{name}")
        self._declared[name] = metadata
        return bool(metadata)

    def _recorded_views(self) -> dict[str, str]:
        return json.loads(
            files.read_text(self.spark, f"{self.root}/views.json") or "{}"
        )

    def _record_views(self, views: dict[str, str]) -> None:
        files.write_text(self.spark, f"{self.root}/views.json", json.dumps(views))

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(
            statement.format(database=f"`{self.database}`"), params or None
        )
