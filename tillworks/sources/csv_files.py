"""CSV I/O in the store's dialect: UTF-8, header row, commas, doubled quotes, CRLF line endings."""

import csv
import io
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StructType

from tillworks.sources.files import Location

LINE_TERMINATOR = "\r\n"

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_PARTITION_STRIDE = 1 << 33


def write_csv(
    df: DataFrame, path: str, labels: Mapping[str, str] | None = None
) -> None:
    """Write `df` to a new folder of CSV part files that preserve row order when sorted by name.

    `labels` maps the columns to write to their headers. Part files keep their Spark-assigned names.
    Each non-empty file starts with the header, and an empty result contains only the header. Nulls
    and empty strings are both written as empty fields. The folder appears only when complete.

    Records are formatted with column expressions because Spark's CSV writer also rewrites line
    feeds inside values when the line separator is CRLF.
    """
    labels = labels or {name: name for name in df.columns}
    header = _format_header(labels.values())
    record = _record([df[name].cast("string") for name in labels])
    is_first_row = monotonically_increasing_id() % _PARTITION_STRIDE == 0
    lines = df.select(concat_ws(LINE_TERMINATOR, when(is_first_row, header), record))

    target = Location(df.sparkSession, path)
    staging = target.draft()
    lines.write.options(lineSep=LINE_TERMINATOR, maxRecordsPerFile=0).text(str(staging))
    if staging.size() == 0:
        (staging / staging.names()[0]).write_bytes((header + LINE_TERMINATOR).encode())
    staging.rename_to(target)


def write_partitioned_csv(df: DataFrame, path: str, column: str) -> None:
    """Write CSV partitioned by `column` to `<path>/<column>=<value>`, with LF line endings."""
    writer = df.hint("rebalance", column).write.partitionBy(column)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer.csv(path, header=True, escape='"', emptyValue="", **whitespace_options)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files in the store's dialect. Without a schema, all columns are strings.

    Empty fields are read as null. A header/schema mismatch or a malformed record raises an error.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep=LINE_TERMINATOR,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema)


def _format_header(labels: Iterable[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=LINE_TERMINATOR).writerow(labels)
    return buffer.getvalue().removesuffix(LINE_TERMINATOR)


def _record(fields: list[Column]) -> Column:
    record = concat_ws(",", *(_escape_field(field) for field in fields))
    # Quote a single empty field; otherwise the record is a blank line, which readers skip.
    return when(record == "", '""').otherwise(record) if len(fields) == 1 else record


def _escape_field(field: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.rlike('[,"\r\n]'), quoted).otherwise(coalesce(field, lit("")))
