"""Versioned Parquet tables with atomic multi-table overwrites and appends.

Overwriting a Parquet folder in place loses the table if the job fails partway, and a job cannot read the
folder it is overwriting. Instead, every write goes to a new folder and is committed by a small manifest
file that lists the folders of each table::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_versions/<version>.json

A job that fails before writing its manifest leaves the tables unchanged. This module never deletes folders;
``unused_folders`` lists the candidates for a retention job to clean up.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanprism.functions.columns import conform_columns
from loanprism.sources import filesystem
from loanprism.sources.buckets import BucketSpec, quote_identifier
from loanprism.sources.tables import require_columns

SMALL_FOLDER_BYTES = 1 << 30


class StaleStoreError(RuntimeError):
    """Raised when another job has committed to the store since this job loaded it."""


@dataclass(frozen=True)
class Table:
    schema: StructType
    folders: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def to_json(self, root: str) -> dict[str, Any]:
        """Serialize the table metadata. Folders under ``root`` use relative paths so the store can be copied."""
        folders = [path.removeprefix(f"{root}/") for path in self.folders]
        return {
            "schema": self.schema.jsonValue(),
            "folders": folders,
            "buckets": self.buckets and asdict(self.buckets),
        }

    @classmethod
    def from_json(cls, data: dict[str, Any], root: str) -> "Table":
        folders = [
            path if urlsplit(path).scheme else f"{root}/{path}"
            for path in data["folders"]
        ]
        return cls(
            StructType.fromJson(data["schema"]),
            folders,
            data["buckets"] and BucketSpec(**data["buckets"]),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.folders and not self.buckets:
            return spark.read.schema(self.schema).parquet(*self.folders)
        return spark.sql(self.query(spark))

    def query(self, spark: SparkSession) -> str:
        """Return a SQL query that reads the table, for use in a catalog view."""
        if not self.folders:
            nulls = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        if self.buckets:
            sources = [self.buckets.catalog_table(spark, self.folders, self.schema)]
        else:
            sources = [f"parquet.{quote_identifier(path)}" for path in self.folders]
        return " UNION ALL ".join(
            f"SELECT {', '.join(self.schema.names)} FROM {source}" for source in sources
        )


class TableStore:
    """A snapshot of the tables under ``root``. Its version advances only on ``change`` and ``refresh``.

    Tables declared in ``schemas`` start out empty and have a fixed schema. ``marks`` holds small metadata
    values committed with the tables, such as the last batch that a stream applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.schemas = dict(schemas or {})
        self.version = 0
        self.tables = {name: Table(schema) for name, schema in self.schemas.items()}
        self.marks: dict[str, Any] = {}
        if manifest_paths := filesystem.glob_paths(
            spark, f"{self.root}/_versions/*.json"
        ):
            self._load(
                int(posixpath.basename(manifest_paths[-1]).removesuffix(".json"))
            )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def refresh(self) -> None:
        """Load the latest version, picking up commits from other jobs."""
        latest_version = self.version
        while filesystem.exists(self.spark, self._pointer(latest_version + 1)):
            latest_version += 1
        if latest_version > self.version:
            self._load(latest_version)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction whose writes are committed atomically when the block exits without an error."""
        change = Change(self)
        yield change
        self._publish(change)

    def adopt(self, **paths: str) -> None:
        """Register existing Parquet data as declared tables. The data is read in place and never modified."""
        with self.change() as change:
            for name, path in paths.items():
                require_columns(self.spark, path, self.schemas[name])
                change.tables[name] = Table(
                    self.schemas[name], [filesystem.qualify_path(self.spark, path)]
                )

    def compact(self) -> None:
        """Compact the small folders of every table."""
        with self.change() as change:
            for name in self.tables:
                change.compact(name)

    def unused_folders(self) -> list[str]:
        """List folders this version does not reference: superseded, orphaned or still being written by a job."""
        referenced = {
            folder for table in self.tables.values() for folder in table.folders
        }
        return [
            path
            for path in filesystem.glob_paths(self.spark, f"{self.root}/[^_]*/*")
            if path not in referenced
        ]

    def _pointer(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _load(self, version: int) -> None:
        data = json.loads(filesystem.read_text(self.spark, self._pointer(version)))
        self.tables = self.tables | {
            name: Table.from_json(table, self.root)
            for name, table in data["tables"].items()
        }
        self.marks = data["marks"]
        self.version = version

    def _publish(self, change: "Change") -> None:
        tables = {
            name: table.to_json(self.root) for name, table in change.tables.items()
        }
        manifest = {"tables": tables, "marks": change.marks}
        try:
            filesystem.create_text(
                self.spark, self._pointer(change.version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise StaleStoreError(
                f"{self.root} changed while this job ran; run the job again"
            ) from error
        self.version, self.tables, self.marks = (
            change.version,
            change.tables,
            change.marks,
        )


class Change:
    """Uncommitted writes to a store. Each write returns its rows, read back from disk.

    Columns are matched by name; missing columns are filled with nulls and unknown ones raise an error.
    ``audit_columns`` are written and returned with the rows but are not added to the table schema.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.version + 1
        self.tables = dict(store.tables)
        self.marks = dict(store.marks)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this change's uncommitted writes."""
        return self.tables[name].read(self.store.spark)

    def replace(
        self, name: str, df: DataFrame, audit_columns: Sequence[str] = ()
    ) -> DataFrame:
        if name in self.store.schemas:
            self.empty(name)
        else:
            self.tables[name] = Table(df.drop(*audit_columns).schema)
        return self.append(name, df, audit_columns)

    def append(
        self, name: str, df: DataFrame, audit_columns: Sequence[str] = ()
    ) -> DataFrame:
        if name not in self.tables:
            return self.replace(name, df, audit_columns)
        table = self.tables[name]
        if unknown_columns := sorted(
            set(df.columns) - {*table.schema.names, *audit_columns}
        ):
            raise ValueError(f"table {name} has no column {', '.join(unknown_columns)}")
        df = df.select(*conform_columns(df.columns, table.schema), *audit_columns)
        folder = f"{self.store.root}/{name}/{self.version:010d}-{uuid.uuid4().hex}"
        if table.buckets:
            table.buckets.write(df, folder)
        else:
            df.write.parquet(folder)
        self.tables[name] = Table(table.schema, [*table.folders, folder], table.buckets)
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def compact(self, name: str) -> None:
        """Compact the small folders left by appends into one. Large folders are not rewritten."""
        spark, table = self.store.spark, self.tables[name]
        small_folders = [
            path
            for path in table.folders
            if filesystem.size(spark, path) < SMALL_FOLDER_BYTES
        ]
        if len(small_folders) > 1:
            large_folders = [
                path for path in table.folders if path not in small_folders
            ]
            self.tables[name] = Table(table.schema, large_folders, table.buckets)
            self.append(name, spark.read.schema(table.schema).parquet(*small_folders))

    def empty(self, name: str) -> None:
        """Truncate a table, keeping its schema and bucketing."""
        table = self.tables[name]
        self.tables[name] = Table(table.schema, buckets=table.buckets)
