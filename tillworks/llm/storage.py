"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from tillworks.sources.files import Location, resolve_arrow_path
from tillworks.sources.scratch import create_scratch_folder


def resolve_empty_folder(spark: SparkSession, folder: str) -> Location:
    """Return the absolute location of an output folder, which must be empty or not exist."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{location} is not empty")
    return location


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_arrow_path(location)
    return fs.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `location` on success.

    A failed task leaves at most a hidden temporary file, and a retry rewrites the same target.
    """
    fs, path = resolve_arrow_path(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


class FileBroadcast:
    """A large value that each task loads from one compressed file in a scratch folder.

    A Spark broadcast would leave an uncompressed copy on disk for every process in the cluster.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._location = f"{create_scratch_folder(spark)}/value"
        with create_file(self._location) as file, pa.CompressedOutputStream(
            file, "zstd"
        ) as stream:
            pickle.dump(value, stream, pickle.HIGHEST_PROTOCOL)

    @cached_property
    def value(self) -> object:
        with open_file(self._location) as file, pa.CompressedInputStream(
            file, "zstd"
        ) as stream:
            return pickle.load(stream)
