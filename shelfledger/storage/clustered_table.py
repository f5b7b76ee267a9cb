"""A keyed table clustered for streaming jobs that repeatedly look up a few values of one column."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import latest_per_key
from shelfledger.schemas import INT, TableSpec
from shelfledger.storage.keyed_table import NOT_DELETED_PREDICATE, KeyedTable
from shelfledger.storage.locations import Location
from shelfledger.storage.tables import DELETED, RECENCY_COLUMNS, VERSION_COLUMN

_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 256
_ROWS_PER_PAGE = 1000


class ClusteredTable(KeyedTable):
    """A keyed table with files sorted by a hash bucket of ``column``, so Parquet's page index can prune buckets.

    Upserts must not change a row's value in the clustering column.
    """

    def __init__(self, root: Location, spec: TableSpec, column: str) -> None:
        super().__init__(root, spec)
        self._column = column

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the clustering column, including their source lineage.

        Only the matching buckets are read.
        """
        keys_df = lookup_df.select(self._column)
        folders = self.version().folders
        matched_df = self.scan([])
        if folders:
            buckets = sorted(
                bucket
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            )
            stored_df = self.spark.read.schema(
                StructType([*self._file_schema]).add(_BUCKET_COLUMN, INT)
            ).parquet(*folders)
            matched_df = lookup(
                stored_df.filter(_bucket_predicate(buckets)).drop(_BUCKET_COLUMN),
                keys_df,
                self._column,
                "left_semi",
            )
        return (
            latest_per_key(matched_df, self.spec.key, RECENCY_COLUMNS)
            .filter(NOT_DELETED_PREDICATE)
            .drop(VERSION_COLUMN, DELETED)
        )

    def _writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        sorted_df = df.withColumn(_BUCKET_COLUMN, self._bucket()).sortWithinPartitions(
            *partition_by, _BUCKET_COLUMN
        )
        return (
            super()
            ._writer(sorted_df, *partition_by)
            .option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._column), lit(_NUM_BUCKETS)).cast(INT)


def _bucket_predicate(buckets: list[int]) -> str:
    """Build a range predicate for Parquet page pruning. Files without a bucket column are read in full."""
    bucket_ranges = (
        [bucket for _, bucket in group]
        for _, group in groupby(enumerate(buckets), lambda pair: pair[1] - pair[0])
    )
    return " OR ".join(
        [
            f"{_BUCKET_COLUMN} IS NULL",
            *(
                f"{_BUCKET_COLUMN} BETWEEN {bucket_range[0]} AND {bucket_range[-1]}"
                for bucket_range in bucket_ranges
            ),
        ]
    )
