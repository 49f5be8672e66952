"""Row replication that avoids huge arrays and spreads a row's copies across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.session import shuffle_partitions

STRETCH = 4096


def replicate_rows(df: DataFrame, count: ColumnOrName, index_col: str) -> DataFrame:
    """Repeat each row `count` times, adding a zero-based `index_col`. `count` must be at least 1.

    A row's copies are split into chunks, which are repartitioned before they are exploded.
    """
    first = col("_first")
    last = as_column(count) - 1
    return (
        df.withColumn("_first", explode(sequence(lit(0), last, lit(STRETCH))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, first)
        .withColumn(
            index_col, explode(sequence(first, least(first + (STRETCH - 1), last)))
        )
        .drop("_first")
    )
