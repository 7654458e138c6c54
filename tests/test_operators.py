"""Tests for the generic operators, against pure Python references that process whole groups."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from garoa.operators import columns, groups, series
from garoa.operators.components import label_connected_components
from tests.support import (
    assert_rows_equal,
    at,
    find_connected_components,
    make_df,
    collect_sorted_tuples,
)

START = at("1969-12-29")


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', named_struct('c.d', 1), 'e', array(2)) AS a"
    )
    flat_df = columns.flatten(nested_df)
    assert flat_df.columns == ["a.b.c.d", "a.e"]
    assert collect_sorted_tuples(flat_df) == [(1, [2])]


def test_renames_apply_simultaneously_and_skip_missing_columns(spark):
    renamed_df = columns.rename(
        spark.sql("SELECT 1 AS a, 2 AS b"), {"a": "b", "b": "c", "x": "y"}
    )
    assert renamed_df.columns == ["b", "c"]


def test_conform_adds_missing_columns_and_upcasts_but_rejects_downcasts(spark):
    target_schema = {"a": "bigint", "b": "string"}
    assert collect_sorted_tuples(
        columns.conform_to_schema(spark.sql("SELECT 1 AS a"), target_schema)
    ) == [(1, None)]
    with pytest.raises(ValueError, match="a is double"):
        columns.conform_to_schema(spark.sql("SELECT 2.7D AS a"), target_schema)


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = spark.sql("VALUES (NULL, 1), ('a', 2) AS t(k, x)")
    right_df = spark.sql("VALUES (NULL, 3), ('b', 4) AS t(k, y)")
    joined_df = groups.null_safe_join(left_df, right_df, ["k"], "full")
    assert collect_sorted_tuples(joined_df) == [
        ("a", 2, None),
        ("b", None, 4),
        (None, 1, 3),
    ]


@pytest.fixture(scope="module")
def walks():
    """Time series by key, with gaps from 1 second to 400 days, crossing midnights and the epoch."""
    rng = random.Random(3)
    gap_seconds = [
        1,
        600,
        1800,
        1800,
        3600,
        3600,
        7200,
        14400,
        14401,
        86400,
        400 * 86400,
    ]
    series_by_key = {
        "single": [(START, 1)],
        "daily": [(START + timedelta(days=n), 4) for n in range(9)],
    }
    for key in ("a", None):
        timestamp, value, series_by_key[key] = START, 0, []
        for _ in range(400):
            timestamp += timedelta(seconds=rng.choices(gap_seconds, [30] * 10 + [1])[0])
            value = rng.choice([value] * 4 + [0, 1, 7])
            series_by_key[key].append((timestamp, value))
    return series_by_key


@pytest.fixture(scope="module")
def walked(spark, walks):
    rows = [
        {"k": key, "coletado_em": t, "v": v}
        for key, readings in walks.items()
        for t, v in readings
    ]
    schema = {"k": "string", "coletado_em": "timestamp", "v": "int"}
    return make_df(spark, schema, rows).repartition(3)


def test_previous_reading_is_found_across_any_gap(walks, walked):
    expected = [
        (key, *current, *previous)
        for key, readings in walks.items()
        for previous, current in pairwise([(None, None), *readings])
    ]
    result_df = series.with_previous(walked, ["k"], "v").select(
        *walked.columns, "previous.*"
    )
    assert_rows_equal(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("reach", [14400, 2 * 86400])
def test_adjacent_readings_within_max_gap_are_found_across_midnight(
    walks, walked, reach
):
    def keep_if_within_gap(current, other):
        is_within_gap = other and abs((current[0] - other[0]).total_seconds()) <= reach
        return other if is_within_gap else (None, None)

    expected = [
        (
            key,
            *current,
            *keep_if_within_gap(current, previous),
            *keep_if_within_gap(current, following),
        )
        for key, readings in walks.items()
        for previous, current, following in zip(
            [None, *readings], readings, [*readings[1:], None]
        )
    ]
    result_df = series.with_previous_and_next(walked, ["k"], reach, "v")
    assert_rows_equal(
        collect_sorted_tuples(
            result_df.select(*walked.columns, "previous.*", "next.*")
        ),
        expected,
    )


@pytest.mark.parametrize("max_gap", [None, 14400])
def test_runs_are_merged_across_days(walks, walked, max_gap):
    expected = []
    for key, readings in walks.items():
        runs = [[readings[0]]]
        for previous, current in pairwise(readings):
            if current[1] != previous[1] or (
                max_gap and (current[0] - previous[0]).total_seconds() > max_gap
            ):
                runs.append([])
            runs[-1].append(current)
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append(
                (key, run[0][1], run[0][0], run[-1][0], len(run), *next_run[0])
            )
    assert_rows_equal(
        collect_sorted_tuples(series.find_runs(walked, ["k"], "v", max_gap)), expected
    )


def test_lookback_finds_nearest_reading_within_tolerance(walks, walked):
    expected = []
    for key, readings in walks.items():
        for timestamp, value in readings:
            offset, *nearest = min(
                (abs((timestamp - t).total_seconds() - 10800), t, v)
                for t, v in readings
            )
            expected.append(
                (key, timestamp, value, *(nearest if offset <= 1800 else (None, None)))
            )
    result_df = series.with_lookback(walked, ["k"], "v", 10800, 1800)
    assert_rows_equal(
        collect_sorted_tuples(result_df.select("k", "coletado_em", "v", "earlier.*")),
        expected,
    )


@pytest.mark.parametrize("half_life", [60, 10800, 30 * 86400])
def test_ema_matches_recursive_formula(walks, walked, half_life):
    expected = []
    for key, readings in walks.items():
        previous_timestamp, ema = readings[0]
        for timestamp, value in readings:
            weight = 0.5 ** (
                (timestamp - previous_timestamp).total_seconds() / half_life
            )
            previous_timestamp = timestamp
            ema = weight * ema + (1 - weight) * value
            expected.append((key, timestamp, value, ema))
    assert_rows_equal(
        collect_sorted_tuples(series.with_ema(walked, ["k"], "v", half_life)), expected
    )


def test_connected_components_of_paths_stars_and_isolated_nodes(spark):
    rng = random.Random(5)
    nodes = range(1200)
    edges = [*pairwise(range(400)), *((400, n) for n in range(400, 700))]
    edges += [(rng.randrange(700, 1100), rng.randrange(700, 1100)) for _ in range(250)]
    labelled_df = label_connected_components(
        spark.range(len(nodes)).withColumn("part", col("id")),
        "part",
        spark.createDataFrame(edges, "one bigint, other bigint"),
    )
    components = defaultdict(set)
    for node, component_id in collect_sorted_tuples(labelled_df):
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )
    assert all(component_id in members for component_id, members in components.items())
