"""A versioned table with one row per key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from shelfledger.functions.calendar import date_position
from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import (
    find_new_rows,
    first_per_key,
    latest_per_key,
    enforce_non_null_key,
    replace_keys,
    union_all,
    upsert,
)
from shelfledger.schemas import SOURCE, SOURCE_RUN
from shelfledger.storage.locations import Location
from shelfledger.storage.tables import (
    COMPACTED,
    DELETED,
    RECENCY_COLUMNS,
    VERSION_COLUMN,
    StagedWrite,
    Table,
    Version,
)

# Once there are MAX_CHANGE_FOLDERS change folders, the next write compacts them into one. If their size is at least
# REWRITE_SHARE of the base size, they are compacted into the base instead.
MAX_CHANGE_FOLDERS = 16
REWRITE_SHARE = 0.25

NOT_DELETED_PREDICATE = f"{DELETED} IS NOT TRUE"
_MERGED = "merged"


class KeyedTable(Table):
    """A merge-on-read table that resolves each key to the row with the latest source, regardless of write order."""

    def read_with_source(self, number: int | None = None) -> DataFrame:
        version = self.version(number)
        if version.base and version.changes:
            # Only a compacted base has source metadata, and thus rows that late-arriving changes must not overwrite.
            merge_fn = (
                upsert
                if any(path.endswith(f"/{_MERGED}") for path in version.base)
                else replace_keys
            )
            df = merge_fn(
                self.scan(version.base),
                self.scan(version.changes),
                self.spec.key,
                RECENCY_COLUMNS,
            )
        elif len(version.changes) > 1:
            df = latest_per_key(
                self.scan(version.changes), self.spec.key, RECENCY_COLUMNS
            )
        else:
            df = self.scan(version.folders)
        return df.filter(NOT_DELETED_PREDICATE)

    def read_versions(self, numbers: Collection[int]) -> DataFrame:
        """Read multiple versions, identified by a ``version`` column. Shared folders are scanned only once."""
        versions_by_path: dict[str, list[str]] = {}
        for version in map(self.version, numbers):
            for path in version.folders:
                versions_by_path.setdefault(path, []).append(str(version.number))
        dfs = [self.scan([]).withColumn("version", lit(0))]
        for path, versions in versions_by_path.items():
            dfs.append(
                self.scan([path]).selectExpr(
                    "*", f"explode(array({', '.join(versions)})) AS version"
                )
            )
        latest_df = latest_per_key(
            union_all(dfs), [*self.spec.key, "version"], RECENCY_COLUMNS
        )
        return latest_df.filter(NOT_DELETED_PREDICATE).select(
            "version", *self.spec.columns
        )

    def upsert(
        self, batch: DataFrame, label: str = "", *, rewrite: bool = False
    ) -> Version:
        """Stage and publish an upsert. Set ``rewrite`` to rewrite the entire table, which suits large batches."""
        with (
            self._draft_fold(batch, whole=True) if rewrite else self.draft_upsert(batch)
        ) as staged_write:
            return staged_write.publish_next(label)

    def insert_absent(
        self, batch: DataFrame, label: str = "", *, rewrite: bool = False
    ) -> Version:
        """Insert rows with new keys, leaving existing rows unchanged."""
        return self.upsert(self._first_of_absent(batch), label, rewrite=rewrite)

    def compact(self, *, whole: bool = True) -> Version:
        """Compact the changes into the base, or into one change folder if ``whole`` is false. Rows are unchanged."""
        with self._draft_fold(self.scan([]), whole=whole) as staged_write:
            return staged_write.publish_next(COMPACTED, sizes=self.version().sizes)

    @contextmanager
    def draft_upsert(
        self, batch: DataFrame, runs: Sequence[dt.date] | None = None
    ) -> Iterator[StagedWrite]:
        """Stage an upsert that inserts new keys and updates existing ones, unless the existing row has a later source.

        The batch may contain duplicate keys. Missing columns keep their current values, and a row with ``_deleted``
        set is a tombstone for its key. If the batch's ``runs`` are given, a single write stages one version per run.
        """
        version = self.version()
        if len(version.changes) >= MAX_CHANGE_FOLDERS:
            version = self.compact(
                whole=self._bytes(version.changes)
                >= REWRITE_SHARE * self._bytes(version.base)
            )
        version_offset = lit(1) if runs is None else date_position(runs, SOURCE_RUN)
        df = self._completed(batch, version.number + version_offset)
        with self._new_folder(version.number + 1) as folder:
            df = self._one_per_key(df, VERSION_COLUMN).withColumn(
                "part", col(VERSION_COLUMN)
            )
            self._writer(df, "part").parquet(folder.uri)
            written_partitions, versions = folder.names(), []
            for _ in range(1 if runs is None else len(runs)):
                partition = f"part={version.number + 1}"
                added_paths = (
                    [(folder / partition).uri]
                    if partition in written_partitions
                    else []
                )
                version = version.followed_by(changes=version.changes + added_paths)
                versions.append(version)
            yield StagedWrite(self, folder, versions)

    @contextmanager
    def draft_insert_absent(
        self, batch: DataFrame, runs: Sequence[dt.date] | None = None
    ) -> Iterator[StagedWrite]:
        """Like ``draft_upsert``, but insert only new keys, each from the earliest run that contains it."""
        with self.draft_upsert(self._first_of_absent(batch), runs) as staged_write:
            yield staged_write

    @contextmanager
    def _draft_fold(self, batch: DataFrame, *, whole: bool) -> Iterator[StagedWrite]:
        version = self.version()
        df = self._completed(batch, lit(version.number + 1))
        df = df.unionByName(self.scan(version.folders if whole else version.changes))
        with self._new_folder(version.number + 1) as folder:
            merged_folder = folder / _MERGED
            self._writer(self._one_per_key(df)).parquet(merged_folder.uri)
            base, changes = (
                ([merged_folder.uri], [])
                if whole
                else (version.base, [merged_folder.uri])
            )
            yield StagedWrite(
                self, merged_folder, [version.followed_by(base=base, changes=changes)]
            )

    def _writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        return df.write.partitionBy(*partition_by)

    def _one_per_key(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return enforce_non_null_key(
            latest_per_key(df, [*self.spec.key, *extra_keys], RECENCY_COLUMNS),
            self.spec.key,
            self.spec.name,
        )

    def _completed(self, batch: DataFrame, version: Column) -> DataFrame:
        """Conform the batch to the file schema, filling missing columns with the table's current values."""
        df = self._as_stored(batch, version)
        if missing_columns := [
            name for name in self.spec.columns if name not in batch.columns
        ]:
            updates_df = self._one_per_key(df, VERSION_COLUMN).drop(*missing_columns)
            return lookup(
                updates_df,
                self.read().select(*self.spec.key, *missing_columns),
                self.spec.key,
            ).select(df.columns)
        return df

    def _first_of_absent(self, batch: DataFrame) -> DataFrame:
        order_by = [SOURCE] if SOURCE in batch.columns else self.spec.key
        return find_new_rows(
            first_per_key(batch, self.spec.key, order_by), self.read(), self.spec.key
        )

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(Location(self.spark, path).size() for path in paths)
