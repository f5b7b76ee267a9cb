"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from shelfledger.session import is_local
from shelfledger.storage.locations import Location, ManagedFolder

_steps_folder: ContextVar[Location | None] = ContextVar("steps_folder", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory.

    Only local sessions may fall back to a temporary directory, which is deleted when the process exits.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return Location(spark, checkpoint_dir)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="shelfledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder under the checkpoint directory."""
    return ManagedFolder(shared_folder(spark), prefix)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, prefix: str
) -> Location:
    """Return the location of ``output_path`` if given, otherwise a new scratch folder."""
    return (
        Location(spark, output_path)
        if output_path
        else create_scratch_folder(spark, prefix)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage by writing it to scratch storage.

    The result survives executor loss, supports column pruning and gives Spark accurate size statistics.
    """
    return _new_step_folder(df.sparkSession).write_table(df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    result_folder = _new_step_folder(spark)
    with temporary_steps(spark):
        return result_folder.write_table(compute())


def leaving_no_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that only its result remains in scratch storage. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return materialize_result(spark, partial(job, spark, *args, **kwargs))

    return wrapper


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within the context on exit. Final results must be written elsewhere."""
    with create_scratch_folder(spark, "steps") as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def _new_step_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(_steps_folder.get() or shared_folder(spark), "step")
