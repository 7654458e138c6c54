"""Tests on small data for query plan properties and settings that only matter on a cluster."""

import re
from types import SimpleNamespace

import pytest

from garoa.catalog import QUERIES
from garoa.plans import load, marts
from garoa.session import ensure_checkpoint_dir
from garoa.sources.dataset import read_observations
from garoa.sources.table import Table
from tests.support import at, collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["silver_observations", "convert_time_zone"])
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, dataset, plan_of, name
):
    operators = set(parse_plan_operators(plan_of(QUERIES[name](spark, dataset))))
    assert operators <= {"Scan", "ColumnarToRow", "Project"}


@pytest.mark.parametrize(
    "mart",
    [marts.daily_temperature, marts.thermal_amplitude, marts.feels_like_divergence],
)
def test_daily_mart_uses_one_pruned_scan_and_one_shuffle(spark, dataset, plan_of, mart):
    plan = plan_of(mart(read_observations(spark, dataset)))
    assert [
        parse_plan_operators(plan).count(name) for name in ("Scan", "Exchange")
    ] == [1, 1]
    assert "PushedFilters: [IsNotNull(coletado_em)]" in plan
    assert "humidity" not in plan


def test_thermal_amplitude_plan_has_no_sort(spark, dataset, plan_of):
    plan = plan_of(marts.thermal_amplitude(read_observations(spark, dataset)))
    assert not {"Sort", "SortAggregate"} & set(parse_plan_operators(plan))


@pytest.mark.parametrize(
    "name", ["json_parse_payload", "silver_metric_units", "daily_precipitation"]
)
def test_json_body_is_not_parsed_redundantly(spark, dataset, plan_of, name):
    plan = plan_of(QUERIES[name](spark, dataset))
    assert plan.count("from_json(StructField(coord") == 1
    assert plan.count("from_json(") <= 3


@pytest.mark.parametrize(
    "name",
    [
        "window_lag_delta",
        "temperature_spikes",
        "stuck_sensor_runs",
        "condition_spells",
        "pressure_tendency_3h",
        "smoothed_pressure",
        "time_weighted_daily_temperature",
    ],
)
def test_time_series_queries_scan_once_and_partition_first_window_by_time(
    spark, dataset, plan_of, name
):
    df = QUERIES[name](spark, dataset)
    df.collect()
    plan = plan_of(df)
    executed_plan = plan.partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 1
    assert re.search(r"_day#|_block#", re.search(r"windowspecdefinition\(.*", plan)[0])
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["daily_city_ranking", "sample_readings_by_condition"])
def test_top_n_limit_is_applied_before_shuffle(spark, dataset, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, dataset))
    )


@pytest.mark.parametrize(
    "name",
    [
        "neighbour_temperature_check",
        "nearest_reporting_cities",
        "temperature_grid",
        "pressure_alert_skill",
        "collection_gaps",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, dataset, plan_of, name):
    operators = set(parse_plan_operators(plan_of(QUERIES[name](spark, dataset))))
    assert not operators & {"CartesianProduct", "BroadcastNestedLoopJoin"}


def make_fake_cluster_session(**settings):
    """Build a fake cluster session that records calls to ``setCheckpointDir``."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs://shared/checkpoints"}
    )
    assert (
        [ensure_checkpoint_dir(session)]
        == session.sparkContext.chosen
        == ["hdfs://shared/checkpoints"]
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_cluster_session())
