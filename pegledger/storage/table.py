"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are committed. Instead, each
write goes to a new folder, and a small pointer file, written last, lists the folders that make up
the new version:

    <location>/_writes/write=000002-5f0c/block_date=2025-06-30/part-....parquet
    <location>/_versions/000002.json

A job that fails before writing the pointer leaves the table unchanged. Files are never deleted;
`unused_folders` lists those a retention job may expire. Concurrent writers are not supported.

Reading `<location>` as plain Parquet would mix all versions. Such a read fails instead, because
readers ignore underscore-prefixed paths and find only a non-Parquet notice file.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pegledger.storage.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITES, _WRITE = "_writes", "write="
_NOTICE_FILE = "read-this-table-through-its-versions.txt"

Properties = Mapping[str, str | int | None]


@dataclass(frozen=True)
class Version:
    """Version metadata stored in a pointer file. `properties` track the writer's progress."""

    number: int
    published_at: float
    schema_json: str
    partition_by: str | None
    folders: list[str]
    properties: Properties

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(json.loads(self.schema_json))


def get_write_id(folder: str) -> str:
    """Return the ID of the write that created a table folder."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return a table folder's partition value as a string, empty if unpartitioned."""
    return unquote(folder.partition("/")[2].partition("=")[2])


class Table:
    """A versioned Parquet table at `location`. `partition_by` is only needed to create it."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._folder = Folder(spark, self.location)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._folder.has(_pointer_path(1))

    def current(self) -> Version | None:
        """Return the latest published version, or None if the table does not exist."""
        # Version numbers are contiguous. Exponential search stays fast even when a streaming job
        # has produced too many versions to list.
        upper_bound = 1
        while self._folder.has(_pointer_path(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._folder.has(_pointer_path(n)),
        )
        return self._version(first_missing - 1) if first_missing > 1 else None

    def published(self) -> Version:
        """Return the latest published version, or raise `FileNotFoundError` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        return version

    def properties(self) -> Properties:
        """Return the table properties stored with the current version."""
        version = self.current()
        return version.properties if version else {}

    @property
    def partition_by(self) -> str | None:
        """The table's partition column, if any."""
        if self._partition_by:
            return self._partition_by
        version = self.current()
        return version.partition_by if version else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.published()
        return self.read_folders(version.folders, version.schema)

    def replace(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Overwrite the whole table with `df`, even if `df` is empty."""
        base = self.current()
        self.publish(base, self.stage(df), df.schema, properties or {})

    def stage(self, df: DataFrame, max_rows_per_file: int | None = None) -> list[str]:
        """Write `df` without committing it and return the folders to pass to `publish`."""
        write_id = (
            f"{_WRITE}{_next_version_number(self.current()):06d}-{uuid4().hex[:12]}"
        )
        partition_col = self.partition_by
        options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        df.write.options(**options).parquet(
            self.path(write_id), partitionBy=partition_col
        )
        return self._partitions_in(write_id) if partition_col else [write_id]

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given table folders, whether published or only staged."""
        paths = [self.path(folder) for folder in folders]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path(""))
        return reader.parquet(*paths).select(*schema.names)

    def publish(
        self,
        base: Version | None,
        folders: list[str],
        schema: StructType,
        properties: Properties,
    ) -> None:
        """Commit `folders` as a new version. Fails if another writer has published since `base`."""
        version_number = _next_version_number(base)
        version = Version(
            version_number,
            time.time(),
            schema.json(),
            self.partition_by,
            folders,
            dict(properties),
        )
        if base is None and not self._folder.has(_NOTICE_FILE):
            self._folder.write_text(
                _NOTICE_FILE, "The last file in _versions names the current rows.\n"
            )
        temp_path = f"{_pointer_path(version_number)}.{uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(asdict(version)))
        self._folder.rename(temp_path, _pointer_path(version_number))

    def unused_folders(self, retention: timedelta = timedelta(days=7)) -> list[str]:
        """List folders unreferenced for at least `retention`, including those of failed writes."""
        cutoff = time.time() - retention.total_seconds()
        retained_versions = [self.published()]
        while (
            retained_versions[-1].published_at > cutoff
            and retained_versions[-1].number > 1
        ):
            retained_versions.append(self._version(retained_versions[-1].number - 1))
        referenced_folders = {
            folder for version in retained_versions for folder in version.folders
        }
        old_write_ids = (
            name
            for name in self._folder.list(_WRITES)
            if name.startswith(_WRITE)
            and int(name.removeprefix(_WRITE).partition("-")[0])
            <= retained_versions[-1].number
        )
        folders = (
            folder
            for write_id in old_write_ids
            for folder in self._partitions_in(write_id) or [write_id]
        )
        return [
            self.path(folder) for folder in folders if folder not in referenced_folders
        ]

    def path(self, folder: str) -> str:
        """Return the full path of a table folder."""
        return f"{self.location}/{_WRITES}/{folder}"

    def _partitions_in(self, write_id: str) -> list[str]:
        names = self._folder.list(f"{_WRITES}/{write_id}")
        return [f"{write_id}/{name}" for name in names if "=" in name]

    def _version(self, version_number: int) -> Version:
        return Version(
            **json.loads(self._folder.read_text(_pointer_path(version_number)))
        )


def _pointer_path(version_number: int) -> str:
    return f"_versions/{version_number:06d}.json"


def _next_version_number(version: Version | None) -> int:
    return version.number + 1 if version else 1
