"""Check that every job runs and that its output matches its SQL definition, if it has one."""

import inspect

import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_rows, side_by_side
from tillworks import year_review
from tillworks.cli import discover_jobs
from tillworks.definitions import list_sql_jobs, get_sql_definition
from tillworks.plans.reports import REPORT_NAMES

JOBS = discover_jobs()
REVIEW_JOBS = JOBS | dict(inspect.getmembers(year_review, inspect.isfunction))
SORTED_JOBS = {*REPORT_NAMES, "orders_in_period", "audit_history"}


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, odd_dir):
    return {"sample": sample_dir, "messy": messy_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_job(name, store):
        df = REVIEW_JOBS[name](spark, folders[store])
        return df.columns, collect_rows(df)

    with side_by_side(request, test_job_matches_its_statement, run_job) as result:
        yield result


@pytest.fixture(scope="module")
def rows_when_empty(request, spark, empty_dir):
    def run_job(name):
        return collect_rows(JOBS[name](spark, empty_dir))

    with side_by_side(request, test_job_runs_on_an_empty_store, run_job) as result:
        yield result


@pytest.mark.parametrize("store", ["sample", "messy", "odd"])
@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_its_statement(request, result_of, folders, name, store):
    if folders[store] is None:
        pytest.skip(f"TEST_DATA_DIR has no store named {store}")
    columns, rows = result_of(request)
    expected = connect_duckdb(folders[store]).execute(get_sql_definition(name))
    assert columns == [column[0] for column in expected.description]
    # Rows with null keys can tie in the messy store, so only check row order for the sample store.
    assert_same_rows(
        rows, expected.fetchall(), name in SORTED_JOBS and store == "sample"
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_an_empty_store(request, rows_when_empty, name):
    expected_counts = dict(
        load_store=43, report_batch_export=8, save_changes=3, store_day_close=12
    )
    assert len(rows_when_empty(request)) == expected_counts.get(name, 0)
