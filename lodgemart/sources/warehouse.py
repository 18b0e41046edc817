"""Tables stored as plain Parquet folders and updated with the write-audit-publish pattern.

Spark can't overwrite a Parquet table atomically, or while reading it. Every write therefore goes to a new folder
and produces a `TableVersion` visible only to its writer. Publishing creates the next release: a small JSON
manifest listing the folders of every table. Releases are atomic for readers, and a failed run leaves only
unreferenced folders behind. No files are overwritten or deleted.

Each table must have a single writer at a time. Jobs that write different tables may run concurrently.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.sources.filesystem import FileSystem
from lodgemart.sources.scratch import new_scratch_path

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
# Hex-encoded hash keys dominate a mart's size. Snappy doesn't compress them, whereas Zstandard's fastest level
# halves them. This works best with Parquet v2 pages, which store string lengths separately from the data.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_PUBLISHING = Lock()


class TableNotFoundError(LookupError):
    """Raised when a table has never been published in this warehouse."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has changed a table since this job read it. Nothing was published; retry the job."""


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    `partition_by` is a low-cardinality SQL expression, such as a month, that groups rows commonly read together.
    `rebalance` shuffles before writing to produce well-sized files; it isn't worth the cost for only one or two
    partitions. `order_by` is the sort column within each file, which enables data skipping on lookups.
    """

    area: str
    name: str
    partition_by: str | None = None
    rebalance: bool = field(default=True, compare=False)
    order_by: str | None = field(default=None, compare=False)

    @property
    def path(self) -> str:
        return f"{self.area}/{self.name}"

    def partition_label(self) -> Column:
        """Return each row's partition value as a string that is safe in a folder name."""
        if self.partition_by is None:
            return F.lit(DEFAULT_PARTITION)
        label = F.coalesce(F.expr(self.partition_by).cast("string"), F.lit("none"))
        return F.regexp_replace(label, r"[^\w-]|^$", "_")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in `df`."""
        return [
            row[0] for row in df.select(self.partition_label()).distinct().collect()
        ]


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its schema and the folders in each partition.

    `as_of` is the input high-water mark, for tables where it can't be derived from the rows.
    """

    table: Table
    schema: StructType
    folders: Mapping[str, list[str]]
    as_of: datetime | None = None

    def to_json(self) -> dict:
        return {
            "table": [self.table.area, self.table.name, self.table.partition_by],
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "as_of": self.as_of.isoformat() if self.as_of else None,
        }

    @classmethod
    def from_json(cls, entry: Mapping) -> TableVersion:
        as_of = datetime.fromisoformat(entry["as_of"]) if entry["as_of"] else None
        return cls(
            Table(*entry["table"]),
            StructType.fromJson(entry["schema"]),
            entry["folders"],
            as_of,
        )


@dataclass(frozen=True)
class _Release:
    number: int = 0
    tables: Mapping[str, TableVersion] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """One job's view of the tables under a root folder.

    The view is pinned to the latest release at the time it is opened, so reads are consistent across tables.
    It advances only when the job publishes or calls `refresh`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        release_numbers = self._release_numbers()
        self._release = (
            self._load(release_numbers[-1]) if release_numbers else _Release()
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def refresh(self) -> Warehouse:
        """Advance to the latest release, picking up changes published by other jobs."""
        while self._files.exists(self._release_path(self._release.number + 1)):
            self._release = self._load(self._release.number + 1)
        return self

    def __contains__(self, table: Table) -> bool:
        return table.path in self._release.tables

    def tables(self, area: str | None = None) -> list[Table]:
        """List the published tables, optionally filtered by area."""
        return [
            version.table
            for version in self._release.tables.values()
            if area in (None, version.table.area)
        ]

    def note(self, key: str) -> str | None:
        """Return a release metadata value, such as the last batch ID committed by a stream."""
        return self._release.notes.get(key)

    def published(self, table: Table) -> TableVersion | None:
        """Return the table's published version, or None if it has never been published."""
        return self._release.tables.get(table.path)

    def as_of(self, table: Table) -> datetime | None:
        """Return the table's published `as_of`, or None if it is unset or the table doesn't exist."""
        return self._existing(table).as_of if table in self else None

    def read(
        self, table: Table | TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a published table or a given version, optionally by partition. Later releases don't affect the result."""
        version = table if isinstance(table, TableVersion) else self._existing(table)
        labels = version.folders if partitions is None else partitions
        paths = [
            f"{self.root}/{folder}"
            for label in labels
            for folder in version.folders.get(label, [])
        ]
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in version.schema)
            )
        return self.spark.read.schema(version.schema).parquet(*paths)

    def write(self, table: Table, df: DataFrame) -> TableVersion:
        """Write `df` as the full contents of a new, unpublished table version."""
        folder = f"{table.path}/{uuid4().hex}"
        location = f"{self.root}/{folder}"
        if table.partition_by is None:
            sorted_df = (
                df.sortWithinPartitions(table.order_by) if table.order_by else df
            )
            sorted_df.write.options(**FILE_OPTIONS).parquet(location)
            return TableVersion(table, df.schema, {DEFAULT_PARTITION: [folder]})
        partitioned_df = df.withColumn(PARTITION_COLUMN, table.partition_label())
        if table.rebalance:
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        if table.order_by:
            partitioned_df = partitioned_df.sortWithinPartitions(
                PARTITION_COLUMN, table.order_by
            )
        partitioned_df.write.options(**FILE_OPTIONS).partitionBy(
            PARTITION_COLUMN
        ).parquet(location)
        subfolders = [
            name
            for name in self._files.names_in(location)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return TableVersion(
            table,
            df.schema,
            {name.partition("=")[2]: [f"{folder}/{name}"] for name in subfolders},
        )

    def append(
        self, table: Table, df: DataFrame, dropping: Collection[str] = ()
    ) -> TableVersion:
        """Create an unpublished version that drops the existing partitions in `dropping` and appends `df`."""
        if table not in self:
            return self.write(table, df)
        current = self._existing(table)
        if (
            current.table != table
            or current.schema.simpleString() != df.schema.simpleString()
        ):
            raise ValueError(
                f"the columns or partitions of {table.path} have changed; write the whole table anew"
            )
        folders = {
            label: paths
            for label, paths in current.folders.items()
            if label not in dropping
        }
        for label, new_folders in self.write(table, df).folders.items():
            folders[label] = folders.get(label, []) + new_folders
        return TableVersion(table, current.schema, folders)

    def publish(
        self, *versions: TableVersion, notes: Mapping[str, str] | None = None
    ) -> None:
        """Atomically commit table versions and notes. Fails if another job has changed any of these tables."""
        updates = {version.table.path: version for version in versions}
        base_release = self._release
        while True:
            # Retry if another process claims the next release number first for its own tables.
            with _PUBLISHING, suppress(FileExistsError):
                latest = self.refresh()._release
                if conflicts := [
                    path
                    for path in updates
                    if base_release.tables.get(path) != latest.tables.get(path)
                ]:
                    raise ConcurrentModificationError(
                        f"another job has changed {', '.join(conflicts)}"
                    )
                tables = [
                    version.to_json()
                    for version in {**latest.tables, **updates}.values()
                ]
                manifest = {
                    "tables": tables,
                    "notes": {**latest.notes, **(notes or {})},
                }
                self._files.create_text(
                    self._release_path(latest.number + 1), json.dumps(manifest)
                )
                self.refresh()
                return

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write and publish `df` as the table's full contents, and return the stored table."""
        self.publish(self.write(table, df))
        return self.read(table)

    def unused_paths(self) -> list[str]:
        """List old manifests and folders unreferenced by the latest release, for a retention job to delete between runs."""
        versions = self.refresh()._release.tables.values()
        referenced = {
            folder
            for version in versions
            for folders in version.folders.values()
            for folder in folders
        }

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in self._files.names_in(f"{self.root}/{parent}"):
                folder = f"{parent}/{name}"
                if any(path.startswith(f"{folder}/") for path in referenced):
                    yield from find_unreferenced(folder)
                elif folder not in referenced and not name.startswith(("_", ".")):
                    yield f"{self.root}/{folder}"

        old_releases = [
            self._release_path(number) for number in self._release_numbers()[:-1]
        ]
        return old_releases + [
            folder
            for version in versions
            for folder in find_unreferenced(version.table.path)
        ]

    def _existing(self, table: Table) -> TableVersion:
        if table not in self:
            raise TableNotFoundError(f"{self.root} holds no table {table.path}")
        return self._release.tables[table.path]

    def _load(self, number: int) -> _Release:
        manifest = json.loads(self._files.read_text(self._release_path(number)))
        versions = map(TableVersion.from_json, manifest["tables"])
        return _Release(
            number,
            {version.table.path: version for version in versions},
            manifest["notes"],
        )

    def _release_numbers(self) -> list[int]:
        names = self._files.names_in(f"{self.root}/_releases")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}.json"
