"""Tests for listing and running jobs from the command line."""

import pytest

from salesweave.cli import main
from salesweave.jobs import all_jobs
from tests.support import collect_rows


def test_every_job_is_listed_with_its_parameters(capsys):
    assert main(["jobs"]) == 0
    headings = [
        line
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    ]
    assert [heading.split()[0] for heading in headings] == list(all_jobs())
    assert "backfill_month [month=2023-06] [rate=82.25]" in headings


def test_run_passes_parameters_and_lake_to_job(spark, example_dir, lake, tmp_path):
    output = str(tmp_path / "result")
    args = [
        "run",
        "top_products",
        "--data",
        example_dir,
        "--set",
        "top_n=1",
        "--output",
        output,
    ]
    assert main(["--lake", lake.root, *args]) == 0
    assert collect_rows(spark.read.parquet(output).select("product_name")) == [("Oil",)]
    assert lake.has("gold/top_products")


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["profits"], "no job 'profits'"),
        (["top_products", "--set", "colour=red"], "it takes top_n"),
        (["backfill_month", "--set", "rate=high"], "written like 82.25"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main(["run", *arguments, "--data", str(tmp_path)]) == 1
    assert complaint in capsys.readouterr().err


def test_stage_requires_lake_option(capsys):
    assert main(["aggregate"]) == 1
    assert "--lake" in capsys.readouterr().err
