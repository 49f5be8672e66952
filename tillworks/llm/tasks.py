"""Helpers for running vectorised Python in Spark tasks on slices of a few megabytes of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.files import TemporaryFolder
from tillworks.sources.scratch import get_shared_folder

# A task's working memory is tens of times this size, or that of its longest text if larger.
SLICE_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[object]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps texts to one array per output field.

    The UDF returns a struct matching `schema_ddl`. Nulls are passed to `func` as empty strings.
    """
    _configure_arrow_batch_size(spark)
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        pa.default_memory_pool().release_unused()

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(
                list(func(texts[start:end])), schema=schema
            ).to_struct_array()
            for start, end in chunk_ranges_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            )
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    udf = arrow_udf(process_partition, result_type)
    return lambda text: udf(coalesce(text, lit("")))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Map each slice of `df` to zero or more rows. Null `text` is passed as an empty string."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in chunk_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy()
            ):
                yield func(batch[start:end])

    return map_batches(
        df.withColumn("text", coalesce("text", lit(""))), process_partition, schema_ddl
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema_ddl` order."""
    _configure_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema_ddl)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples, converting one slice at a time."""
    for batch in batches:
        step = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges whose `sizes` each sum to about `target_size`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return equal_value_ranges(chunk_ids)


def equal_value_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) range of each run of equal `values`."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return pairwise([0, *boundaries, len(values)] if len(values) else [])


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to SLICE_BYTES unless already configured, and ship the package.

    Executors hold several copies of each batch off-heap, where they cannot spill to disk.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip so executors can import it without the source checkout."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _initialized_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    zip_path = folder / f"{package.name}-{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _initialized_contexts.add(spark.sparkContext)
