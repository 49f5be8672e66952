"""File utilities for any file system that Spark can write to (HDFS, object store, local)."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. `str()` returns its absolute URI."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` non-atomically. Use only for files not yet visible to readers."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with `text`. The file must not already exist."""
        staging = self.draft()
        staging.write_bytes(text.encode())
        staging.rename_to(self)

    def draft(self) -> "Location":
        """Return a unique sibling staging path that Spark's readers ignore."""
        return Location(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )

    def rename_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising FileExistsError if `target` already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class TemporaryFolder(Location):
    """A new temporary folder that is deleted by `remove()` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_partition(self, column: str, value: int) -> None:
        """Delete the `<column>=<value>` partition of the table in this folder, if it exists."""
        for status in self._files.listStatus(self._path):
            if status.getPath().getName() == f"{column}={value}":
                self._files.delete(status.getPath(), True)


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Location` string to an Arrow file system and path, for use on executors."""
    if re.match(r"\w+:/", location):
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
        )
    return fs.LocalFileSystem(), location
