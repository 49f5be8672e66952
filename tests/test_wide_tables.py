"""Tests that tables with wide rows are written without an extra shuffle."""

from tests.support import collect_rows
from tillworks.sources.tables import StoredTable, publish_table


def test_wide_rows_are_written_without_repartitioning(spark, tmp_path):
    df = spark.range(12, numPartitions=3).selectExpr(
        "id", "make_date(2025, 1 + id % 2, 1) day"
    )
    assert publish_table(df, str(tmp_path), "day", wide=True).count() == 12
    february_df = StoredTable(spark, str(tmp_path)).read(["2025-02"])
    assert sorted(collect_rows(february_df, "id")) == [(n,) for n in range(1, 12, 2)]
    assert len(list(tmp_path.glob("*/month=2025-02/*.zstd.parquet"))) == 3
