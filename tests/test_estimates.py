"""Test that estimates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from garoa.climate import queries, summaries
from garoa.quality import collection
from garoa.quality.queries import approx_distinct_readings
from garoa.sources.dataset import read_observations
from tests.support import collect_dicts, run_sql, collect_sorted_tuples


def read_non_null_rows(dataset, *columns):
    rows = run_sql(dataset, "FROM observations").to_pylist()
    return [row for row in rows if all(row[name] is not None for name in columns)]


def test_approx_percentiles_are_within_rank_error(spark, each_dataset):
    groups = defaultdict(list)
    for row in read_non_null_rows(each_dataset, "coletado_em", "temperatura"):
        for day in (row["coletado_em"].date(), None):
            groups[row["pais"], day].append(row["temperatura"])
    actual = collect_sorted_tuples(
        queries.approx_temperature_percentiles(spark, each_dataset)
    )
    assert len(actual) == len(groups)
    for country, day, count, *estimates in actual:
        values = sorted(groups[country, day])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, value in zip((0.05, 0.5, 0.95), estimates):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, each_dataset):
    rows_by_day = defaultdict(list)
    for row in read_non_null_rows(each_dataset, "city_id", "coletado_em"):
        rows_by_day[row["carregado_em"].date()].append(row)
    actual = collect_sorted_tuples(approx_distinct_readings(spark, each_dataset))
    assert [row[0] for row in actual] == sorted(rows_by_day)
    seen_readings, seen_stations = set(), set()
    for day, row_count, *estimates in actual:
        daily_readings = {
            (row["city_id"], row["coletado_em"]) for row in rows_by_day[day]
        }
        seen_readings |= daily_readings
        seen_stations |= {row["sys_id"] for row in rows_by_day[day]} - {None}
        assert row_count == len(rows_by_day[day])
        assert estimates == pytest.approx(
            [len(daily_readings), len(seen_readings), len(seen_stations)], rel=0.03
        )


def test_sketches_merge_across_loads(spark, warehouse, awkward_dataset):
    null_station_id = lit(None).cast("bigint")
    history_df = read_observations(spark, awkward_dataset).withColumn(
        "sys_id", null_station_id
    )
    sketches = warehouse.table(collection.LOAD_SKETCHES)
    for label in ("first", "second", "second"):
        collection.record_load_sketches(sketches, history_df, label)
    single_load = collect_sorted_tuples(
        approx_distinct_readings(spark, awkward_dataset)
    )
    expected = [
        (day, 2 * row_count, daily, cumulative, 0)
        for day, row_count, daily, cumulative, _ in single_load
    ]
    assert (
        collect_sorted_tuples(collection.estimate_distinct_counts(sketches.read()))
        == expected
    )


def test_approx_frequent_conditions_match_exact_top_k(spark, each_dataset):
    key_columns = ("city_nome", "weather_description")
    counts = Counter(
        tuple(row[name] for name in key_columns)
        for row in read_non_null_rows(each_dataset, *key_columns)
    )
    top_keys = sorted(counts, key=lambda key: (-counts[key], key))[:20]
    assert collect_sorted_tuples(
        queries.approx_frequent_conditions(spark, each_dataset)
    ) == [
        (rank, *key, counts[key], counts.total())
        for rank, key in enumerate(top_keys, 1)
    ]


def test_sample_covers_each_stratum_evenly(spark, each_dataset):
    strata = defaultdict(dict)
    samples = defaultdict(list)
    for row in read_non_null_rows(each_dataset):
        strata[row["pais"], row["weather_main"]][row["id"]] = row
    for row in collect_dicts(
        queries.sample_readings_by_condition(spark, each_dataset).orderBy("id")
    ):
        samples[row["pais"], row["weather_main"]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        ids = sorted(strata[stratum])
        assert [row["slot"] for row in sample] == list(range(1, min(100, len(ids)) + 1))
        for row in sample:
            assert row["temperatura"] == strata[stratum][row["id"]]["temperatura"]
            assert (row["stratum_rows"], row["weight"]) == (
                len(ids),
                len(ids) / len(sample),
            )
            assert (
                abs(row["slot"] / len(sample) - bisect_right(ids, row["id"]) / len(ids))
                < 0.25
            )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dataset):
    history_df = read_observations(spark, awkward_dataset)
    sample = collect_sorted_tuples(summaries.stratified_sample(history_df, 5, seed=1))
    assert sample == collect_sorted_tuples(
        summaries.stratified_sample(history_df.repartition(7), 5, seed=1)
    )
    assert sample != collect_sorted_tuples(
        summaries.stratified_sample(history_df, 5, seed=2)
    )
