"""Versioned tables in a plain directory, with atomic multi-table commits.

Spark's file writers can neither overwrite a table while reading it nor update a table and its ledger
atomically. Here every write is a regular Spark output in a new subdirectory, and a small JSON
manifest, committed last, lists the subdirectories that make up the new version::

    <path>/_versions/0000000007.json
    <path>/purchases/0000000007-<id>/part-*.parquet
    <path>/ledger/0000000007-<id>/part-*.parquet

An interrupted job leaves orphaned subdirectories that are invisible to readers. Files are never
overwritten or deleted. Each store supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from reelstage import schemas
from reelstage.sources.storage import Location


@dataclass(frozen=True)
class Table:
    """The name, schema and file format of a table in a :class:`TableFolder`."""

    name: str
    schema: StructType
    file_format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def mask(self) -> "Table":
        """Position deletes for rows replaced by merges but still on disk; small enough to broadcast."""
        return Table(
            f"{self.name}_mask", schemas.schema(_file=schemas.TEXT, _row=schemas.COUNT)
        )


class TableFolder:
    """A directory of tables. ``read`` uses the latest version and ``change`` commits the next."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.versions = Location(spark, self.path) / "_versions"

    def current(self) -> "Version":
        """Return the latest committed version, or an empty one if there are no commits."""
        manifest = self.versions.last("*.json")
        return (
            Version(self, **json.loads(manifest.read_text()))
            if manifest
            else Version(self)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of a table at the current version, unaffected by later commits."""
        return self.current().read(table)

    def change(self) -> AbstractContextManager["Version"]:
        """Start a transaction on the current version; see :meth:`Version.change`."""
        return self.current().change()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as stored."""
        with self.change() as draft:
            return draft.replace(table, df)

    def compact(self, table: Table) -> None:
        """Rewrite a table into one subdirectory to speed up reads after many small appends."""
        with self.change() as draft:
            draft.replace(table, draft.read(table).hint("rebalance"))


@dataclass
class Version:
    """A snapshot of the tables in a store.

    ``parts`` lists each table's subdirectories and ``retired`` the files in them that an update has
    superseded. ``marks`` holds small metadata values that must be committed atomically with the
    data, such as the last micro-batch ID.
    """

    folder: TableFolder
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    retired: dict[str, list[str]] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)

    @contextmanager
    def change(self) -> Iterator["Version"]:
        """Yield a draft of the next version, committing it only if the block exits normally.

        The commit fails if another writer has committed since this version was read.
        """
        state = copy.deepcopy((self.parts, self.retired, self.marks))
        draft = Version(self.folder, self.number + 1, *state)
        yield draft
        manifest = {
            name: value for name, value in vars(draft).items() if name != "folder"
        }
        manifest_json = json.dumps(manifest, indent=1)
        self.folder.versions.publish_text(f"{draft.number:010d}.json", manifest_json)

    def paths(self, name: str) -> list[str]:
        """List a table's active directories and files, for programs that read them directly."""
        if self.parts.get(f"{name}_mask"):
            raise ValueError(
                f"The files of {name} hold replaced rows until it is compacted."
            )
        retired = set(self.retired.get(name, []))
        active_paths = []
        for part in self._folders(name):
            part_files = Location(self.folder.spark, part).names() if retired else []
            active_files = [
                f"{part}/{file}" for file in part_files if file not in retired
            ]
            active_paths += (
                [part] if len(active_files) == len(part_files) else active_files
            )
        return active_paths

    def has(self, table: Table) -> bool:
        """Return whether the table has any data directories in this version."""
        return bool(self.parts.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if not self.has(table):
            return create_empty_df(self.folder.spark, table.schema)
        df = self._scan(table, self._folders(table.name))
        if self.has(table.mask):
            deletes_df = self.read(table.mask).select(
                xxhash64("_file").alias("_file"), "_row"
            )
            metadata = df.metadataColumn("_metadata")
            join_condition = [
                xxhash64(metadata.file_name) == col("_file"),
                metadata.row_index == col("_row"),
            ]
            df = df.join(broadcast(deletes_df), join_condition, "anti")
        retired = self.retired.get(table.name)
        return df.filter(~col("_metadata.file_name").isin(retired)) if retired else df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name, and return only the appended rows as stored."""
        part = f"{table.name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        path = Location(self.folder.spark, self.folder.path).own(part).uri
        typed_df = df.select(*table.schema.names).to(table.schema)
        typed_df.write.save(path, format=table.file_format, **table.options)
        self.parts.setdefault(table.name, []).append(part)
        return self._scan(table, [path])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.drop(table)
        return self.append(table, df)

    def drop(self, table: Table) -> None:
        """Drop a table from this version. Its files are retained for earlier versions."""
        self.parts.pop(table.name, None)
        self.parts.pop(table.mask.name, None)
        self.retired.pop(table.name, None)

    def retire(self, table: Table, file_names: list[str]) -> None:
        """Logically remove files from the table. Append any rows to retain from them first."""
        retired = {*self.retired.get(table.name, []), *file_names}
        for part in list(self.parts[table.name]):
            part_files = set(
                Location(self.folder.spark, f"{self.folder.path}/{part}").names()
            )
            if part_files <= retired:
                self.parts[table.name].remove(part)
                retired -= part_files
        self.retired[table.name] = sorted(retired)

    def _folders(self, name: str) -> list[str]:
        return [f"{self.folder.path}/{part}" for part in self.parts.get(name, [])]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.load(
            paths, table.file_format, table.schema, **table.options
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_cols).limit(0)
