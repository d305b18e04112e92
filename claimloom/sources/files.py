"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader. Files must be added atomically, e.g. by a rename.

    ``maxFileAge`` is raised because by default Spark ignores files a week older than the latest.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


class Location:
    """A file or folder, addressed by a Hadoop path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path must not be empty")
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path without a scheme, authority or trailing slash."""
        return self._fs.makeQualified(self._handle).toUri().getPath().rstrip("/")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def find(self, pattern: str) -> Iterator[str]:
        """Recursively yield the relative paths whose base name matches a glob pattern."""
        prefix_length = len(self.absolute_path()) + 1
        parent_glob = ""
        while self._glob(f"{parent_glob}*"):
            for status in self._glob(parent_glob + pattern):
                yield status.getPath().toUri().getPath()[prefix_length:]
            parent_glob += "*/"

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except FileExistsError:
            self._fs.delete(temp_file._handle, False)
            raise

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            if target.exists():
                raise FileExistsError(target.path)
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder without creating it."""
        return OwnedFolder(self, prefix)

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._handle) or []

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/")

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A randomly named folder owned by this run. A run may only delete folders it owns."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits. The folder must already exist."""
        self._fs.deleteOnExit(self._handle)
