"""Spark session setup and utilities."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Target number of narrow rows per sort or aggregation task.
ROWS_PER_TASK = 500_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads, streams and iterative jobs rerun the same plans. The next two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL settings of ``spark``, overridden by ``values``. The original is unaffected."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **values}.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's checkout to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[1]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a high fan-out stage. Spark would choose too few based on input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count for sorting or grouping many narrow rows.

    Spark sizes partitions by compressed bytes, which would put too many rows in each.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so the caller can safely clean up.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
