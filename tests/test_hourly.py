import json

import pytest

from garoa import cli
from garoa.functions.clock import SAO_PAULO
from garoa.plans import gold
from garoa.plans.load import SILVER
from tests.support import at, collect_sorted_tuples

NOON = at("2018-11-25 12:00")


def test_reprocessing_requests_is_idempotent_across_runs(
    spark, warehouse, awkward_dataset
):
    def run_hourly(hour):
        request_args = ["--requests", f"{awkward_dataset}/api_requests.parquet"]
        service_args = [
            "--responses",
            f"{awkward_dataset}/api_responses.parquet",
            "--retry-delay",
            "0",
        ]
        cli.main(
            [
                "hourly",
                warehouse.root.path,
                *request_args,
                *service_args,
                "--hour",
                hour,
            ]
        )
        return [
            collect_sorted_tuples(warehouse.read(layout.name))
            for layout in (SILVER, *gold.GOLD_TABLES)
        ]

    first_snapshot = run_hourly("2018-11-29T00")
    assert all(first_snapshot)
    assert run_hourly("2018-11-29T00") == run_hourly("2018-11-29T01") == first_snapshot


def test_cli_lists_and_runs_queries_by_name(spark, awkward_dataset, tmp_path, capsys):
    cli.main(["list"])
    assert "wind_rose" in capsys.readouterr().out
    cli.main(
        ["query", "wind_rose", awkward_dataset, "--output", str(tmp_path / "rose")]
    )
    assert "sector" in spark.read.parquet(str(tmp_path / "rose")).columns
