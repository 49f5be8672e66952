from datetime import date, datetime

import pytest

from tillworks import cli
from tillworks.plans import reports


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_to_job_parameter_types():
    options = cli.build_parser().parse_args(
        "report_batch_export in --output-dir out --run-time 2026-02-01T07:30 --as-of 2026-01-31 "
        "--names low_stock top_products".split()
    )
    assert options.job is reports.report_batch_export
    assert (options.store_dir, options.output_dir) == ("in", "out")
    assert (options.run_time, options.as_of) == (
        datetime(2026, 2, 1, 7, 30),
        date(2026, 1, 31),
    )
    assert options.names == ["low_stock", "top_products"]


def test_today_is_parsed_as_current_date():
    start_date = date.today()
    options = cli.build_parser().parse_args("low_stock in --as-of today".split())
    assert start_date <= options.as_of <= date.today()


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "store_dir" in capsys.readouterr().out


def test_prints_result_to_stdout(run, small_dir, capsys):
    run("catalog_browse", small_dir, "--manufacturer", 2, "--text", "кабель")
    stdout = capsys.readouterr().out
    assert "Кабель" in stdout and "Мышь" not in stdout


def test_saves_result_as_parquet(run, spark, small_dir, tmp_path):
    run(
        "catalog_browse",
        small_dir,
        "--manufacturer",
        "all",
        "--save-parquet",
        tmp_path / "view",
    )
    assert spark.read.parquet(str(tmp_path / "view")).count() == 6
