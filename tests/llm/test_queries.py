"""Every job on corpora with next to nothing in them, and the helpers that the jobs share."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.support import collect_rows, side_by_side
from tillworks.llm import queries
from tillworks.llm.corpus import sample_per_group
from tillworks.llm.storage import create_file

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def rows_of_job(request, spark, sample_dir, tmp_path_factory):
    def run(job, size):
        folder = root / f"{job.__name__}-{size}"
        folder.mkdir()
        for name in ("documents", "labels", "benchmark", "pages"):
            schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
            only_ids = [{schema.names[0]: n} for n in range(size)]
            pq.write_table(
                pa.Table.from_pylist(only_ids, schema), folder / f"{name}.parquet"
            )
        return collect_rows(job(spark, folder))

    root = tmp_path_factory.mktemp("corpora")
    with side_by_side(
        request, test_tables_of_nothing_but_ids_give_a_row_per_id, run
    ) as result:
        yield result


@pytest.mark.parametrize("size", [0, 3])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_of_nothing_but_ids_give_a_row_per_id(request, rows_of_job, job, size):
    assert sorted(row[0] for row in rows_of_job(request)) == list(range(size))


def test_a_sample_is_the_lowest_hashes_of_each_group(spark):
    group = when(col("id") < 5, "rare").when(col("id") > 100, "hot")
    rows = spark.range(30_000).withColumn("group", group)
    ranked = sorted(collect_rows(rows, xxhash64("id", "group"), "group", "id"))
    expected = [
        [n for _, own, n in ranked if own == name][:20]
        for name in ("rare", "hot", None)
    ]
    sample = sample_per_group(rows.union(rows), "group", 20)
    assert sorted(n for (n,) in collect_rows(sample, "id")) == sorted(sum(expected, []))


def test_a_lost_attempt_leaves_no_file_and_a_repeated_one_a_whole_file(tmp_path):
    target = tmp_path / "part.bin"
    with pytest.raises(ConnectionError), create_file(str(target)) as file:
        file.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for _ in range(2):
        with create_file(str(target)) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]
