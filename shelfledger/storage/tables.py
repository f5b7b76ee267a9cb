"""Versioned Parquet tables.

Each version is a small JSON manifest listing Parquet folders: a base and the change batches written since. Spark
writes each batch to a new folder before the manifest is published. Readers therefore never see a partial write,
published versions are immutable, and a load writes only its batch rather than the entire table. Each table supports
one writer at a time.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfledger.operators.keyed import validate_primary_key
from shelfledger.schemas import BOOLEAN, INT, SOURCE, SOURCE_TYPE, TableSpec, struct_of
from shelfledger.session import run_concurrently
from shelfledger.storage.locations import Location, ManagedFolder

log = logging.getLogger(__name__)

VERSION_COLUMN = "_version"
DELETED = "_deleted"

# Deduplication order: the row with the latest source takes precedence, with ties broken by the latest write.
RECENCY_COLUMNS = (SOURCE, VERSION_COLUMN)

# Label for a compaction, which stores the same rows as the previous version in fewer folders.
COMPACTED = "compacted"

_METADATA_SCHEMA = struct_of(
    **{SOURCE: SOURCE_TYPE, VERSION_COLUMN: INT, DELETED: BOOLEAN}
)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, key and folders, plus the ``label`` and ``counts`` of the load that produced it."""

    column_types: dict[str, str]
    key: list[str]
    number: int = 0
    label: str = ""
    counts: dict[str, int] = field(default_factory=dict)
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    replaced_days: list[int] = field(default_factory=list)
    sizes: dict[str, int] | None = None
    """Row counts for each part of the table, if known at write time."""

    @property
    def folders(self) -> list[str]:
        return self.base + self.changes

    def followed_by(self, **overrides: object) -> Version:
        return replace(self, number=self.number + 1, sizes=None, **overrides)

    def with_paths(self, convert: Callable[[str], str]) -> Version:
        return replace(
            self,
            base=list(map(convert, self.base)),
            changes=list(map(convert, self.changes)),
        )


@dataclass
class StagedWrite:
    """Table versions whose data has been written to ``folder`` but not yet published."""

    table: Table
    folder: Location
    versions: list[Version]

    def read_written(self) -> DataFrame:
        """Read the staged rows, including their metadata columns."""
        return self.table.scan([self.folder.uri])

    def publish_next(
        self,
        label: str = "",
        counts: Mapping[str, int] | None = None,
        sizes: dict[str, int] | None = None,
    ) -> Version:
        return self.table.publish(
            replace(
                self.versions.pop(0),
                label=label,
                counts=dict(counts or {}),
                sizes=sizes,
            )
        )


@contextmanager
def drafted_together(
    spark: SparkSession, writes: Sequence[AbstractContextManager[StagedWrite]]
) -> Iterator[list[StagedWrite]]:
    """Stage writes to multiple tables concurrently. Unpublished data is deleted on exit."""
    with ExitStack() as stack:
        yield run_concurrently(
            spark, *(partial(stack.enter_context, write) for write in writes)
        )


def publish_in_order(
    spark: SparkSession,
    writes: Sequence[AbstractContextManager[StagedWrite]],
    label: str,
) -> None:
    """Publish one version per table in the given order. If staging fails for any table, nothing is published."""
    with drafted_together(spark, writes) as staged_writes:
        for staged_write in staged_writes:
            staged_write.publish_next(label)


class Table(ABC):
    """Base class for a versioned table stored under ``root``."""

    def __init__(self, root: Location, spec: TableSpec) -> None:
        self.spark = root.spark
        self.spec = spec
        self._data = Location(root.spark, root.qualified) / spec.name / "data"
        self._versions = root / spec.name / "versions"
        self._file_schema = StructType([*spec.schema, *_METADATA_SCHEMA])
        self._versions_seen = 0

    @abstractmethod
    def read_with_source(self, number: int | None = None) -> DataFrame:
        """Read a version with its metadata columns, including the source record of each row."""

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        return self.read_with_source(number).to(self.spec.schema)

    def scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        """Read all rows in the given data folders, including superseded rows."""
        if not paths:
            return self.spark.range(0).limit(0).to(self._file_schema)
        return (
            self.spark.read.schema(self._file_schema).options(**options).parquet(*paths)
        )

    def version_numbers(self) -> range:
        """Return the published version numbers. They are contiguous, so exponential search avoids a full listing."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        step = 1
        while not is_missing(self._versions_seen + step - 1):
            self._versions_seen += step
            step *= 2
        search_range = range(self._versions_seen, self._versions_seen + step - 1)
        self._versions_seen += bisect_left(search_range, True, key=is_missing)
        return range(self._versions_seen)

    def version(self, number: int | None = None) -> Version:
        """Load the manifest of a published version, defaulting to the latest."""
        published_numbers = self.version_numbers()
        if number is None:
            number = published_numbers[-1] if published_numbers else 0
        if number not in published_numbers:
            raise FileNotFoundError(
                f"{self.spec.name} has no version {number} in {self._versions.uri}"
            )
        return Version(**json.loads(self._version_file(number).read_text())).with_paths(
            self._absolute
        )

    def last_load(self) -> Version:
        """Return the latest non-compaction version. A restarted job uses its label to detect a completed load."""
        versions = map(self.version, reversed(self.version_numbers()))
        return next(version for version in versions if version.label != COMPACTED)

    def create(
        self, existing_data: Location | None = None, *, copy: bool = False
    ) -> None:
        """Publish version 0 if the table does not exist, either empty or from existing Parquet files.

        Existing files have their primary key validated, are read in place and are never modified. Set ``copy`` to
        copy them into the table instead. Raises ``ValueError`` if the table exists with a different schema or key.
        """
        column_types = {
            column.name: column.dataType.simpleString() for column in self.spec.schema
        }
        initial_version = Version(column_types, list(self.spec.key), label="created")
        if self.version_numbers():
            current_version = self.version()
            if (current_version.column_types, current_version.key) != (
                initial_version.column_types,
                initial_version.key,
            ):
                raise ValueError(
                    f"{self.spec.name} exists with the columns {current_version.column_types} and key {current_version.key}"
                )
        elif existing_data is None:
            self.publish(initial_version)
        elif copy:
            with self._new_folder(0) as folder:
                self._write_copy(self.scan([existing_data.uri]), folder / "base")
                self.create(folder / "base")
        else:
            validate_primary_key(
                self.scan([existing_data.uri]), self.spec.key, self.spec.name
            )
            self.publish(replace(initial_version, base=[existing_data.qualified]))

    def restore(self, number: int) -> Version:
        """Republish an earlier version as the latest version without copying data."""
        target_version = self.version(number)
        return self.publish(
            replace(
                target_version,
                number=len(self.version_numbers()),
                label=f"restored {number}",
                counts={},
            )
        )

    def publish(self, version: Version) -> Version:
        """Make a version visible to readers. Raises ``FileExistsError`` if another writer already used its number."""
        self._version_file(version.number).publish_text(
            json.dumps(asdict(version.with_paths(self._relative)))
        )
        log.info(
            "%s: published version %d (%s)",
            self.spec.name,
            version.number,
            version.label,
        )
        return version

    def unused_folders(self, min_version: int = 0) -> list[str]:
        """List folders not referenced by ``min_version`` or any later version, for a retention policy to delete."""
        write_folders = (self._data / name for name in self._data.names())
        locations = (
            location
            for folder in write_folders
            for location in [folder / name for name in folder.names()] or [folder]
        )
        return sorted(
            {location.uri for location in locations} - self._folders_since(min_version)
        )

    @contextmanager
    def _new_folder(self, first_version: int) -> Iterator[Location]:
        """Yield a folder for one write. On exit, delete any contents that no published version references."""
        # Use a Hive-style partition name so Spark reads date partitions from multiple writes as one partitioned table.
        folder = ManagedFolder(self._data, f"write=v{first_version}")
        try:
            yield folder
        finally:
            folder.remove(keep=self._folders_since(first_version))

    def _folders_since(self, min_version: int) -> set[str]:
        return {
            path
            for number in self.version_numbers()[min_version:]
            for path in self.version(number).folders
        }

    def _relative(self, path: str) -> str:
        """Make paths under the table's data folder relative, so the table can be moved or copied."""
        return path.removeprefix(f"{self._data.uri}/")

    def _absolute(self, path: str) -> str:
        return path if urlsplit(path).scheme else (self._data / path).uri

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"

    def _write_copy(self, df: DataFrame, folder: Location) -> None:
        df.write.parquet(folder.uri)

    def _as_stored(self, batch: DataFrame, version: Column) -> DataFrame:
        if unknown_columns := set(batch.columns) - set(self._file_schema.fieldNames()):
            raise ValueError(
                f"{self.spec.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return batch.withColumn(VERSION_COLUMN, version.cast(INT)).to(self._file_schema)
