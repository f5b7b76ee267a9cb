"""A versioned table of daily price records."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfledger.functions.calendar import python_date_to_id
from shelfledger.operators.keyed import latest_per_key, enforce_non_null_key, union_all
from shelfledger.schemas import DAILY_PRICE_KEY
from shelfledger.storage.locations import Location
from shelfledger.storage.tables import RECENCY_COLUMNS, StagedWrite, Table, Version

# Once a date partition has this many change folders, the next merge into it compacts them into one.
MAX_PIECES_PER_DAY = 16


class DailyTable(Table):
    """The price history, partitioned by ``date_id``. Loading a date supersedes only that date's rows in the base."""

    def read_with_source(self, number: int | None = None) -> DataFrame:
        version = self.version(number)
        is_replaced = coalesce(col("date_id").isin(version.replaced_days), lit(False))
        dfs = [self.scan(version.base).filter(~is_replaced)]
        folder_counts = Counter(map(_parse_partition_date_id, version.changes))
        if single_write_paths := [
            path
            for path in version.changes
            if folder_counts[_parse_partition_date_id(path)] == 1
        ]:
            dfs.append(self._scan_days(single_write_paths))
        if multi_write_paths := [
            path
            for path in version.changes
            if folder_counts[_parse_partition_date_id(path)] > 1
        ]:
            dfs.append(
                latest_per_key(
                    self._scan_days(multi_write_paths), DAILY_PRICE_KEY, RECENCY_COLUMNS
                )
            )
        return union_all(dfs)

    def replace_days(
        self, batch: DataFrame, runs: Sequence[dt.date], label: str = ""
    ) -> None:
        """Stage and publish an overwrite of the partitions for the given run dates."""
        with self.draft_replace_days(batch, runs) as staged_write:
            for _ in runs:
                staged_write.publish_next(label)

    @contextmanager
    def draft_replace_days(
        self, batch: DataFrame, runs: Sequence[dt.date]
    ) -> Iterator[StagedWrite]:
        """Stage one version per run, overwriting its date partition with the batch's latest row per product.

        A run date with no rows in the batch ends up with an empty partition.
        """
        version = self.version()
        date_ids = [python_date_to_id(run_date) for run_date in runs]
        with self._new_folder(version.number + 1) as folder:
            written_paths = self._write_days(
                self._as_stored(batch, lit(version.number + 1)), date_ids, folder
            )
            versions = []
            for date_id in date_ids:
                version = _replace_partitions(
                    version, [date_id], written_paths, dropped=[date_id]
                )
                versions.append(version)
            yield StagedWrite(self, folder, versions)

    @contextmanager
    def draft_merge_days(
        self, batch: DataFrame, runs: Sequence[dt.date]
    ) -> Iterator[StagedWrite]:
        """Stage one version that merges a partial batch into its date partitions.

        Rows from earlier batches are retained. For duplicate keys, the row with the latest source takes precedence.
        """
        version = self.version()
        date_ids = [python_date_to_id(run_date) for run_date in runs]
        folder_counts = Counter(map(_parse_partition_date_id, version.changes))
        dates_to_compact = [
            date_id
            for date_id in date_ids
            if folder_counts[date_id] >= MAX_PIECES_PER_DAY
        ]
        df = self._as_stored(batch, lit(version.number + 1))
        df = df.unionByName(
            self._scan_days(
                [
                    path
                    for path in version.changes
                    if _parse_partition_date_id(path) in dates_to_compact
                ]
            )
        )
        with self._new_folder(version.number + 1) as folder:
            written_paths = self._write_days(df, date_ids, folder)
            yield StagedWrite(
                self,
                folder,
                [
                    _replace_partitions(
                        version, date_ids, written_paths, dropped=dates_to_compact
                    )
                ],
            )

    def _write_days(
        self, df: DataFrame, days: Collection[int], folder: Location
    ) -> list[str]:
        """Write the latest row per product and date, and return the paths of the non-empty partitions."""
        deduplicated_df = enforce_non_null_key(
            latest_per_key(df, DAILY_PRICE_KEY, RECENCY_COLUMNS),
            DAILY_PRICE_KEY,
            self.spec.name,
        )
        deduplicated_df.write.partitionBy("date_id").parquet(folder.uri)
        written_paths = [(folder / name).uri for name in folder.names()]
        if unexpected_date_ids := sorted(
            set(map(_parse_partition_date_id, written_paths)) - set(days)
        ):
            raise ValueError(
                f"{self.spec.name}: the batch has rows for other days: {unexpected_date_ids}"
            )
        return written_paths

    def _write_copy(self, df: DataFrame, folder: Location) -> None:
        df.hint("rebalance", "date_id").write.partitionBy("date_id").parquet(folder.uri)

    def _scan_days(self, paths: Sequence[str]) -> DataFrame:
        return self.scan(paths, basePath=self._data.uri).to(self._file_schema)


def _replace_partitions(
    version: Version,
    days: Collection[int],
    written_paths: Sequence[str],
    dropped: Collection[int],
) -> Version:
    """Return the next version, adding the new paths for ``days`` and removing the existing paths for ``dropped``."""
    retained_paths = [
        path
        for path in version.changes
        if _parse_partition_date_id(path) not in dropped
    ]
    added_paths = [
        path for path in written_paths if _parse_partition_date_id(path) in days
    ]
    return version.followed_by(
        changes=retained_paths + added_paths,
        replaced_days=sorted({*version.replaced_days, *days}),
    )


def _parse_partition_date_id(day_folder: str) -> int:
    return int(day_folder.rpartition("=")[2])
