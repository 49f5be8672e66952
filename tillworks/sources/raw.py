"""Strict readers for exported tables: missing data and type mismatches raise errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillworks.sources.csv_files import read_csv
from tillworks.sources.files import Location
from tillworks.sources.schema import Table

FORMATS = ("parquet", "orc", "csv")


class SchemaError(ValueError):
    """Raised when an export is missing a required table or column."""


def has_export(
    spark: SparkSession, folder: str, table: Table, file_format: str
) -> bool:
    return Location(spark, _path(folder, table, file_format)).exists()


def read_export(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read `<folder>/<table>.<format>` and conform it to the table's declared schema.

    A missing column is filled with its declared default, if any. Existing nulls are preserved.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format}; choose from {FORMATS}")
    path = _path(folder, table, file_format)
    if not has_export(spark, folder, table, file_format):
        raise SchemaError(f"table {table.name} is missing: there is no {path}")
    if file_format == "csv":
        return conform_to_schema(read_csv(spark, path), table)
    source_columns = spark.read.format(file_format).load(path).columns
    read_schema = StructType(
        [field for field in table.schema() if field.name in source_columns]
    )
    return conform_to_schema(
        spark.read.format(file_format).schema(read_schema).load(path), table
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's declared columns. A value that cannot be cast is an error."""
    absent_columns = [name for name in table.columns if name not in df.columns]
    if missing := [name for name in absent_columns if name not in table.defaults]:
        raise SchemaError(
            f"table {table.name} is missing the columns: {', '.join(missing)}"
        )
    filled_df = df.withColumns(
        {name: lit(table.defaults[name]) for name in absent_columns}
    )
    return filled_df.select(
        *(col(field.name).cast(field.dataType) for field in table.schema())
    )


def _path(folder: str, table: Table, file_format: str) -> str:
    return f"{folder}/{table.name}.{file_format}"
