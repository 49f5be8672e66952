"""Test helpers for comparing results, running cases concurrently and injecting failures."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pytest

from tillworks.sources.schema import TABLES

# Disable automatic broadcast joins and lower the skew thresholds so test data triggers skew joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.maxMetadataStringLength": 1000,
}

_steps_until_failure = {}


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_final_plan(df, capsys):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def connect_duckdb(store_dir):
    """Open an in-process DuckDB connection with the store's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(store_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, comparing floats with a tolerance and other values exactly."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df, store_dir, sql, ordered=False):
    cursor = connect_duckdb(store_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(collect_rows(df), cursor.fetchall(), ordered)


@contextmanager
def side_by_side(request, test, run):
    """Call `run(**parameters)` concurrently for every selected case of `test`.

    Small jobs spend most of their time waiting, so overlapping them saves time.
    Yields a function that returns the result for a case's `request`.
    """
    cases = [item for item in request.session.items if item.function is test]
    with ThreadPoolExecutor(6) as pool:
        futures = {case: pool.submit(run, **case.callspec.params) for case in cases}
        yield lambda case_request: futures[case_request.node].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_at(step, folder):
    """Inject a failure before the `step`th file commit in `folder` and expect the block to raise."""
    _steps_until_failure[f"{folder}/"] = count(step - 1, -1)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _steps_until_failure[f"{folder}/"]


def with_failure_injection(rename_fn):
    """Wrap the rename that commits a file so that `stopped_at` can make it fail."""

    def rename_or_fail(staging_path, target_path):
        for folder, countdown in list(_steps_until_failure.items()):
            if folder in str(target_path) and next(countdown) <= 0:
                raise OSError("stopped by the test")
        rename_fn(staging_path, target_path)

    return rename_or_fail


def _sort_key(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
