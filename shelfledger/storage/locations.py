"""Files and folders on any file system accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from contextlib import closing
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The URI formatted for ``pyarrow.fs.FileSystem.from_uri``, for tasks that open files directly."""
        return quote(self.qualified, safe="/:@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
        temp_path = self._path.getParent().suffix(f"/.pending-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self.uri)

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
        df.write.partitionBy(*partition_by).parquet(self.uri)
        written_df = self.spark.read.schema(df.schema).parquet(self.uri)
        return written_df.select(df.columns) if partition_by else written_df


class ManagedFolder(Location):
    """A folder with a unique random name. These are the only folders that the library deletes.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the folder. If ``keep`` contains any of its child paths, delete only the other children."""
        children = [self / name for name in self.names()] if keep else []
        to_delete = [child for child in children if child.uri not in keep]
        for folder in to_delete if len(to_delete) < len(children) else [self]:
            self._file_system.delete(folder._path, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
