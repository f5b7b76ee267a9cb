"""The audit step of write-audit-publish: validate a load's keys and compute each table's row counts.

Cost scales with the batch. Row counts are carried forward between table versions, and only stored keys that also
occur in the batch are shuffled, unless the table is no larger than its first batch.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from shelfledger.functions.calendar import python_date_to_id, date_position
from shelfledger.operators.keyed import KeyViolation, union_all
from shelfledger.schemas import PRICES, SOURCE_RUN, TableSpec
from shelfledger.session import run_concurrently
from shelfledger.storage.tables import Table
from shelfledger.storage.warehouse import Warehouse

_WHOLE_TABLE_PARTITION = "all"


class LoadCounts(NamedTuple):
    """The number of keys in a run's batch, and the table's row count before and after the run."""

    batch_rows: int
    rows_before: int
    rows_after: int


class TableAudit(NamedTuple):
    """A run's load counts for a table, and the resulting row counts in ``sizes``: per day for prices, else in total."""

    growth: LoadCounts
    sizes: dict[str, int]


def audit_runs(
    warehouse: Warehouse,
    batches: Mapping[TableSpec, DataFrame],
    runs: Sequence[dt.date],
    full_join_specs: Collection[TableSpec] = (),
) -> dict[tuple[dt.date, str], TableAudit]:
    """Return audits keyed by run and table name. Raise ``KeyViolation`` if a run has null or duplicate keys.

    For keyed tables in ``full_join_specs``, all stored keys are joined to the batch, which suits large batches. The
    result is the same, but this avoids rescanning the batch to filter stored keys and the table to count its rows.
    """
    key_places = [
        _build_table_presence_masks(warehouse.table(spec), batches[spec], runs)
        for spec in full_join_specs
    ]
    if semi_join_batches := {
        spec: batch for spec, batch in batches.items() if spec not in full_join_specs
    }:
        key_places.append(
            _build_presence_masks(
                get_key_occurrences(warehouse, semi_join_batches, runs), "table_name"
            )
        )
    key_counts, stored_row_counts = run_concurrently(
        warehouse.spark,
        partial(_count_keys_by_presence, union_all(key_places), runs),
        partial(_get_stored_row_counts, warehouse, semi_join_batches),
    )
    for spec in full_join_specs:
        stored_row_counts[spec.name] = {
            _WHOLE_TABLE_PARTITION: sum(
                count
                for positions, count in key_counts[spec.name].items()
                if 0 in positions
            )
        }
    audits = {}
    for spec in batches:
        presence_counts, row_counts = key_counts[spec.name].items(), Counter(
            stored_row_counts[spec.name]
        )
        for position, run in enumerate(runs, start=1):
            rows_before = row_counts.total()
            batch_rows = sum(
                count for positions, count in presence_counts if position in positions
            )
            if spec == PRICES:
                row_counts[str(python_date_to_id(run))] = batch_rows
            else:
                row_counts[_WHOLE_TABLE_PARTITION] += sum(
                    count
                    for positions, count in presence_counts
                    if position == min(positions)
                )
            audits[run, spec.name] = TableAudit(
                LoadCounts(batch_rows, rows_before, row_counts.total()),
                dict(row_counts),
            )
    return audits


def get_key_occurrences(
    warehouse: Warehouse,
    batches: Mapping[TableSpec, DataFrame],
    runs: Sequence[dt.date],
) -> DataFrame:
    """Return each batch ``key`` with its 1-based run position as ``place``, plus a row at 0 if it is already stored."""
    occurrences = []
    for spec, batch in batches.items():
        key_columns = lit(spec.name).alias("table_name"), col(spec.columns[0]).alias(
            "key"
        )
        occurrences.append(
            batch.select(*key_columns, date_position(runs, SOURCE_RUN).alias("place"))
        )
        if spec.key:
            table = warehouse.table(spec)
            existing = table.scan(table.version().folders).join(
                batch.select(*spec.key), list(spec.key), "left_semi"
            )
            occurrences.append(existing.select(*key_columns, lit(0).alias("place")))
    return union_all(occurrences)


def _build_presence_masks(occurrences: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate each ``key`` into a bitmask of positions (``places``) and a count of batch rows (``brought``)."""
    return occurrences.groupBy(*group_columns, "key").agg(
        expr("bit_or(shiftleft(1L, place)) AS places"),
        expr("count_if(place > 0) AS brought"),
    )


def _build_table_presence_masks(
    table: Table, batch: DataFrame, runs: Sequence[dt.date]
) -> DataFrame:
    """Build a presence mask for every key in the batch or the table. Both sides of the join have one row per key."""
    key = col(table.spec.columns[0]).alias("key")
    batch_masks = _build_presence_masks(
        batch.select(key, date_position(runs, SOURCE_RUN).alias("place"))
    )
    return batch_masks.join(
        table.read().select(key, lit(1).alias("stored")), "key", "full"
    ).select(
        lit(table.spec.name).alias("table_name"),
        "key",
        (zeroifnull("places") + zeroifnull("stored")).alias("places"),
        zeroifnull("brought").alias("brought"),
    )


def _count_keys_by_presence(
    key_places: DataFrame, runs: Sequence[dt.date]
) -> Mapping[str, dict[frozenset[int], int]]:
    """Count each table's keys by the set of positions they occur in: 0 for the stored table, 1 onward for the runs."""
    presence_counts = key_places.groupBy("table_name", "places").agg(
        F.count("*"),
        expr("count_if(key IS NULL OR brought > bit_count(shiftright(places, 1)))"),
    )
    key_counts = defaultdict(dict)
    for table_name, mask, count, violation_count in presence_counts.collect():
        if violation_count:
            raise KeyViolation(f"{table_name} would get null or repeated keys")
        key_counts[table_name][
            frozenset(
                position for position in range(len(runs) + 1) if mask >> position & 1
            )
        ] = count
    return key_counts


def _get_stored_row_counts(
    warehouse: Warehouse, specs: Collection[TableSpec]
) -> dict[str, dict[str, int]]:
    """Return row counts by table name, scanning only tables whose last writer did not record them."""

    def select_partition_labels(spec: TableSpec) -> DataFrame:
        partition = (
            coalesce(col("date_id").cast("string"), lit("undated"))
            if spec == PRICES
            else lit(_WHOLE_TABLE_PARTITION)
        )
        return (
            warehouse.table(spec)
            .read()
            .select(lit(spec.name).alias("table_name"), partition.alias("part"))
        )

    recorded_counts = {spec: warehouse.table(spec).version().sizes for spec in specs}
    row_counts = {spec.name: counts or {} for spec, counts in recorded_counts.items()}
    if uncounted_specs := [
        spec for spec, counts in recorded_counts.items() if counts is None
    ]:
        for table_name, partition, count in (
            union_all(map(select_partition_labels, uncounted_specs))
            .groupBy("table_name", "part")
            .count()
            .collect()
        ):
            row_counts[table_name][partition] = count
    return row_counts
