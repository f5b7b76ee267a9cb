"""Helpers for running Arrow transformations and limiting disk usage in corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.llm.arrays import CHUNK_BYTES, chunk_slices
from shelfledger.session import add_library_to_worker_path, temporary_settings
from shelfledger.storage.scratch import materialize_result

ColumnBatch = Mapping[str, object]

_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def run_with_shuffle_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run an operator with several materialized steps, retaining only the final result.

    Each step's shuffle files are deleted as soon as its table is written, so peak disk usage is that of the largest
    step rather than the sum of all steps. Losing an executor requires recomputing at most the current step.
    """
    with temporary_settings(spark, _EARLY_SHUFFLE_CLEANUP):
        return materialize_result(spark, compute)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to lists, NumPy or Arrow arrays."""
    arrow_schema = _prepare(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``, to bound memory usage."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"], chunk_bytes)
        )

    return map_partitions(df, process_batches, schema)


def map_groups(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group sizes."""
    arrow_schema = _prepare(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., ColumnBatch],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from chunks of ``text`` and ``extra_cols``."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def compute(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    struct_col = arrow_schema.names[0]
    struct_df = df.withColumn(struct_col, compute_udf("text", *extra_cols))
    return struct_df.withColumns(
        {name: col(struct_col)[name] for name in arrow_schema.names}
    )


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    """Make the library importable on Python workers and convert the DDL schema to an Arrow schema."""
    add_library_to_worker_path(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
