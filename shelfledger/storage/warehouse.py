"""The file-based warehouse: four dimension tables, two fact tables, rejected records and a log of completed runs."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    PRICES,
    PRODUCTS,
    REJECTS,
    REVIEWS,
    SELLERS,
    TableSpec,
)
from shelfledger.storage.daily_table import DailyTable
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.locations import Location, ManagedFolder
from shelfledger.storage.tables import Table


@dataclass(frozen=True)
class FinishedRun:
    """A completed load for a run date, with the version it published for each table."""

    run_date: dt.date
    versions: dict[str, int]
    sample_size: int | None = None


def sample_covers(loaded_size: int | None, requested_size: int | None) -> bool:
    """Return whether the loaded product sample includes the requested one. ``None`` means all products."""
    return loaded_size is None or (
        requested_size is not None and requested_size <= loaded_size
    )


class RunLog:
    """A durable log of completed runs, stored as one small JSON file per load."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def times_loaded(self, run_date: dt.date) -> int:
        return len((self._folder / run_date.isoformat()).names())

    def last_load(self, run_date: dt.date) -> FinishedRun:
        entry = json.loads(
            self._file(run_date, self.times_loaded(run_date)).read_text()
        )
        # Without a recorded sample size the coverage is unknown, so assume no products were loaded.
        sample_size = entry.pop("sample_size", 0)
        return FinishedRun(run_date, entry, sample_size)

    def covers(self, run_date: dt.date, sample_size: int | None) -> bool:
        """Return whether the latest load for ``run_date`` covered at least the given sample size."""
        return self.times_loaded(run_date) > 0 and sample_covers(
            self.last_load(run_date).sample_size, sample_size
        )

    def record(self, run: FinishedRun) -> None:
        entry = json.dumps(run.versions | {"sample_size": run.sample_size})
        self._file(run.run_date, self.times_loaded(run.run_date) + 1).publish_text(
            entry
        )

    def _file(self, run_date: dt.date, load_number: int) -> Location:
        return self._folder / run_date.isoformat() / f"load-{load_number}.json"


class Warehouse:
    """The warehouse tables under one root folder. All state is persisted there, so any process can resume loading."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.root = Location(spark, folder)
        self.products = KeyedTable(self.root, PRODUCTS)
        self.sellers = KeyedTable(self.root, SELLERS)
        self.customers = KeyedTable(self.root, CUSTOMERS)
        self.dates = KeyedTable(self.root, DATES)
        self.prices = DailyTable(self.root, PRICES)
        self.reviews = KeyedTable(self.root, REVIEWS)
        self.rejects = KeyedTable(self.root, REJECTS)
        self.runs = RunLog(self.root / "runs")
        self._staging = self.root / "staging"

    @property
    def tables(self) -> tuple[Table, ...]:
        return (
            self.products,
            self.sellers,
            self.customers,
            self.dates,
            self.prices,
            self.reviews,
            self.rejects,
        )

    def table(self, spec: TableSpec) -> Table:
        return next(table for table in self.tables if table.spec == spec)

    def create_missing_tables(self) -> None:
        for table in self.tables:
            table.create()

    def staging_folder(self) -> ManagedFolder:
        """Return a staging folder for one load attempt. When used as a context manager, it is deleted on exit."""
        return ManagedFolder(self._staging, "attempt")

    def leftovers(self) -> list[str]:
        """List orphaned folders that no version references. Loads clean up their own unless the process is killed."""
        staging_paths = [(self._staging / name).uri for name in self._staging.names()]
        return staging_paths + [
            folder for table in self.tables for folder in table.unused_folders()
        ]
