"""Replay archived responses through a streaming job to rebuild its tables or test checkpoint recovery."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql.functions import lit, pmod, xxhash64

from shelfledger.schemas import Feed
from shelfledger.session import run_concurrently
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import create_scratch_folder
from shelfledger.streaming.jobs import StreamJob

# Batch IDs written before the job's first run, followed by those written before its restart.
BATCH_GROUPS = ((0, 1), (2,))


def create_landing_dataset(archive: Dataset) -> Dataset:
    """Create a dataset backed by an empty landing folder in shared scratch storage."""
    return Dataset(archive.spark, create_scratch_folder(archive.spark, "landing").uri)


def replay(archive: Dataset, job: StreamJob) -> None:
    """Replay all archived responses unchanged in several batches, restarting the job once partway through.

    Responses are assigned to batches by a hash of ``fetch_id``, so runs arrive interleaved and out of order.
    """
    for wave in BATCH_GROUPS:
        file_counts = run_concurrently(
            job.spark,
            *(
                partial(_land_batches, archive, job.landing, feed, wave)
                for feed in job.feeds
            ),
        )
        job.catch_up(files_per_batch=max(file_counts))


def _land_batches(
    archive: Dataset, landing: Dataset, feed: Feed, wave: tuple[int, ...]
) -> int:
    """Append the batches in ``wave`` to the feed's landing folder in order and return the maximum files per batch."""
    batch_id_col = pmod(xxhash64("fetch_id"), lit(sum(map(len, BATCH_GROUPS))))
    folder = landing.feed_location(feed)
    file_counts = [len(folder.names())]
    for batch_id in wave:
        archive.responses_to_parse(feed).filter(batch_id_col == batch_id).write.mode(
            "append"
        ).parquet(folder.uri)
        file_counts.append(len(folder.names()))
    return max(after - before for before, after in pairwise(file_counts))
