"""Web archives stored as seekable Zstandard bundles of WARC records, with an index from record to frame and offset.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Packing several records into
a frame compresses far better than compressing them individually, and fetching a record still reads only one frame.

Tasks write bundles directly, under content-addressed names. A bundle is part of the archive only if the index
references it, and Spark commits the index, so failed or repeated task attempts add no extra records.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha2, unhex, when

from shelfledger.llm.arrays import chunk_slices
from shelfledger.llm.corpus import null_to_empty
from shelfledger.llm.execution import ColumnBatch, map_partitions
from shelfledger.llm.seekable_zstd import SeekableReader, SeekableWriter
from shelfledger.llm.warc_records import format_record, parse_record
from shelfledger.operators.joins import lookup
from shelfledger.session import full_parallelism
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import materialize, temporary_steps

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)
_RECORDS_PER_BUNDLE = 100_000
_FRAMES_PER_READ = 4


class WebArchive:
    """A web archive stored in a folder that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._bundles = Location(spark, folder) / "bundles"
        self._index = Location(spark, folder) / "index"

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: dt.datetime | None = None,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**25,
        compression_level: int = 3,
    ) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row. Never overwrites an existing archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
        response record and the rest become revisit records. Null html becomes an empty payload, a null url becomes
        ``about:blank``, and whitespace in a url is percent-encoded. A page with a null id is always a response.
        Duplicate rows each produce a record. Other columns are ignored.
        """
        date = f"{(captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
        self._bundles.make_folder()
        uri = self._bundles.arrow_uri

        def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in chunk_slices(batch["payload"])
            )
            pending_pages = (page for chunk in chunks for page in chunk.to_pylist())
            while entries := _fill_bundle(
                writer := SeekableWriter(frame_bytes, compression_level),
                pending_pages,
                date,
                bundle_bytes,
            ):
                yield _rows_to_columns(entries) | {
                    "bundle": [_write_bundle_atomically(uri, writer.finish())]
                    * len(entries)
                }

        with temporary_steps(self._spark):
            map_partitions(
                _with_revisits(pages, min_revisit_bytes), write_bundles, _INDEX_SCHEMA
            ).write.parquet(self._index.uri)

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, and in-frame ``offset`` and ``length``."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index.uri)

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries (all by default), loading only the frames that contain them.

        Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, and either the ``payload``,
        verified against its digest, or ``refers_to_record``. A corrupt bundle fails the job.
        """
        uri = self._bundles.arrow_uri

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            file_system, root = FileSystem.from_uri(uri)
            partition_entries = (
                entry for batch in batches for entry in batch.to_pylist()
            )
            for bundle, bundle_entries in groupby(
                partition_entries, itemgetter("bundle")
            ):
                with file_system.open_input_file(f"{root}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame, byte_ranges = reader.frame(frame_index), map(
                            itemgetter("offset", "length"), frame_entries
                        )
                        yield _rows_to_columns(
                            parse_record(frame[offset : offset + length])
                            for offset, length in byte_ranges
                        )

        sorted_entries = (
            (self.index() if entries is None else entries)
            .select("bundle", "frame", "offset", "length")
            .repartition(
                full_parallelism(self._spark),
                "bundle",
                floor(col("frame") / _FRAMES_PER_READ),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
        )
        return map_partitions(sorted_entries, read_frames, _RECORD_SCHEMA)


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the response's page id in ``refers_to``."""
    payloads = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    responses = materialize(
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("earliest"))
        .filter("earliest < response")
        .drop("earliest")
    )
    refers_to = when(col("page_id") < col("response"), col("response"))
    return lookup(hashed, responses, "content").select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )


def _fill_bundle(
    writer: SeekableWriter, pages: Iterator[dict], date: str, bundle_bytes: int
) -> list[dict]:
    """Append pages until the bundle is full or the iterator is exhausted, and return their index entries."""
    entries = []
    for page in pages:
        record_id, record = format_record(**page, date=date)
        frame, offset = writer.append(record)
        position = {"frame": frame, "offset": offset, "length": len(record)}
        entries.append({"record_id": record_id, "page_id": page["page_id"], **position})
        if (
            writer.compressed_bytes >= bundle_bytes
            or len(entries) == _RECORDS_PER_BUNDLE
        ):
            break
    return entries


def _write_bundle_atomically(folder_uri: str, bundle: bytes) -> str:
    """Write a bundle atomically via a temporary file and return its file name."""
    file_system, root = FileSystem.from_uri(folder_uri)
    name = f"{xxhash.xxh3_128_hexdigest(bundle)}.warc.zst"
    temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(bundle)
    file_system.move(temp_path, f"{root}/{name}")
    return name


def _rows_to_columns(rows: Iterable[dict]) -> dict[str, list]:
    columns = defaultdict(list)
    for row in rows:
        for name, value in row.items():
            columns[name].append(value)
    return columns
