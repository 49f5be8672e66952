"""Synthetic texts and document DataFrames for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    size digest version token shingle key start length offset rank row run score toxic item_id words
    codes hash tree slice shard block kind value place count payload original _slice
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "a\x00b \U0001f600 é  　 İß ΟΔΟΣ 漢字 x",
    "it's  2,048 %\n\n\nend <|endoftext|>  \n",
]


def make_text(seed, word_count, letters="abcdefghijklmnop", vocabulary=3000):
    """Generate random words from a synthetic vocabulary over the alphabet `letters`."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary), letters) for _ in range(word_count))


def word(number, letters):
    encoded, number = "", number + len(letters) ** 2
    while number:
        number, digit = divmod(number, len(letters))
        encoded += letters[digit]
    return encoded


def documents(spark, rows, extra=()):
    """Build a (doc_id, text, *extra) DataFrame with at most three partitions.

    Rows given as plain text use their position as the doc_id.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
