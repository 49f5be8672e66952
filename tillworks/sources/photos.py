"""Build the `photo_files` table by listing a folder of product photos.

Spark's file sources skip empty files and names starting with `_` or `.`, which cameras can produce.
Tasks therefore query the file system directly. Any file system supported by Arrow works.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, timestamp_micros

from tillworks.session import shuffle_partitions
from tillworks.sources.files import Location, resolve_arrow_path


def scan_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, size and modification time of each file in `folder`, non-recursively.

    Files are never opened or modified. The listing cannot be split, so it runs in a single task.
    Fetching metadata takes one call per file, so it is distributed across tasks.
    """
    location = Location(spark, folder)
    if not location.is_folder():
        raise FileNotFoundError(f"there is no photo folder {folder}")
    filesystem, path = resolve_arrow_path(str(location))

    def list_names(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if isinstance(filesystem, fs.LocalFileSystem):
            names = (entry.name for entry in os.scandir(path))
        else:
            names = (
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(path))
            )
        while batch_names := list(islice(names, 10_000)):
            yield pa.record_batch({"photo": batch_names})

    def fetch_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            infos = filesystem.get_file_info(
                [f"{path}/{name}" for name in batch["photo"].to_pylist()]
            )
            sizes = pa.array(
                [info.size if info.is_file else None for info in infos], pa.int64()
            )
            mtimes = pa.array(
                [(info.mtime_ns or 0) // 1000 for info in infos], pa.int64()
            )
            yield pa.record_batch(
                {"photo": batch["photo"], "size_bytes": sizes, "time": mtimes}
            )

    modified_at = timestamp_micros("time").cast("timestamp_ntz").alias("modified_at")
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_names, "photo string")
        .repartition(shuffle_partitions(spark), "photo")
        .mapInArrow(fetch_metadata, "photo string, size_bytes long, time long")
        .filter(isnotnull("size_bytes"))
        .select("photo", "size_bytes", modified_at)
    )
