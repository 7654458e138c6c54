"""Model tests that compare against NumPy references or measure accuracy on held-out days."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from garoa.functions.clock import midnight
from garoa.functions.sql import HAS_CITY_AND_TIMESTAMP, HAS_VALID_TEMPERATURE, hour_of
from garoa.models import climates, faults, forecasts, normals, queries, sql
from garoa.sources.dataset import TABLES, read_observations
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    make_observations_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

START = at("2018-10-01")


def compute_clipped_stats(values):
    inliers, iterations = np.array(values), 0
    while len(inliers) > 1:
        mask = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        if mask.all():
            break
        inliers = inliers[mask]
        iterations = iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        iterations,
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


def test_clipped_normals_match_numpy(spark, each_dataset):
    groups_sql = f"""SELECT city_id, {hour_of()}, list(temperatura) FROM observations
        WHERE {HAS_CITY_AND_TIMESTAMP} AND temperatura IS NOT NULL GROUP BY ALL"""
    groups = collect_sorted_tuples(run_sql(each_dataset, groups_sql))
    expected = [
        (city, hour, *compute_clipped_stats(values)) for city, hour, values in groups
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.clipped_temperature_normals(spark, each_dataset)),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [0, 20, 1000])
def test_clipping_is_consistent_for_large_and_small_groups(spark, rows_per_task):
    groups = {
        1: [19.0, 21.0] * 15 + [40.0, 300.0, 9000.0],
        2: [5.0],
        3: [0.1] * 12 + [9.0],
    }
    rows = [
        {"city_id": city, "coletado_em": START, "temperatura": value}
        for city, values in groups.items()
        for value in values
    ]
    normals_df = normals.compute_clipped_normals(
        make_observations_df(spark, rows), rows_per_task=rows_per_task
    )
    assert_rows_equal(
        collect_sorted_tuples(normals_df),
        [(city, 0, *compute_clipped_stats(values)) for city, values in groups.items()],
    )


def test_large_group_clipping_converges_after_many_iterations(spark):
    values = [19.0, 21.0] * 10 + [100.0**power for power in range(1, 15)]
    rows = [{"coletado_em": START, "temperatura": value} for value in values]
    normals_df = normals.compute_clipped_normals(
        make_observations_df(spark, rows), rows_per_task=0
    )
    assert collect_sorted_tuples(normals_df, "kept", "rounds", "temp_normal") == [
        (20, 14, 20.0)
    ]


def test_daily_cycles_match_least_squares_fit(spark, each_dataset):
    series_sql = f"""SELECT city_id, list([epoch(coletado_em) % 86400, temperatura]) FROM observations
        WHERE {HAS_VALID_TEMPERATURE} GROUP BY ALL HAVING count(DISTINCT {hour_of()}) >= 8"""
    expected = []
    for city, points in collect_sorted_tuples(run_sql(each_dataset, series_sql)):
        seconds, values = np.array(points).T
        angle = 2 * np.pi * seconds / 86400
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        (intercept, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
            design_matrix, values
        )
        peak_hour = math.atan2(sin_coef, cos_coef) * 12 / math.pi % 24
        rmse = math.sqrt(rss / len(values))
        expected.append(
            (
                city,
                len(values),
                intercept,
                math.hypot(cos_coef, sin_coef),
                peak_hour,
                rmse,
            )
        )
    assert_rows_equal(
        collect_sorted_tuples(queries.fit_daily_cycle(spark, each_dataset)), expected
    )


def test_constant_temperature_has_no_peak_hour(spark):
    rows = [
        {"coletado_em": START + timedelta(hours=n), "temperatura": 21.3}
        for n in range(8)
    ]
    too_few_hours = [{**row, "city_id": 2} for row in rows[:7]]
    cycles_df = normals.fit_daily_cycles(
        make_observations_df(spark, rows + too_few_hours)
    )
    assert_rows_equal(collect_sorted_tuples(cycles_df), [(1, 8, 21.3, 0.0, None, 0.0)])


def test_feels_like_model_beats_air_temperature_baseline(spark, dataset):
    predictions_df = queries.learn_feels_like(spark, dataset)
    assert_matches_sql(predictions_df.drop("predicted"), dataset, sql.HELD_OUT_READINGS)
    predictions_pdf = predictions_df.toPandas()
    assert np.isfinite(predictions_pdf.predicted).all()
    model_mae = (predictions_pdf.predicted - predictions_pdf.feels_like).abs().mean()
    baseline_mae = (
        (predictions_pdf.temperatura - predictions_pdf.feels_like).abs().mean()
    )
    assert model_mae < 0.25 * baseline_mae


def test_forecasts_beat_persistence_baseline(spark, dataset):
    forecast_df = queries.forecast_temperature(spark, dataset)
    assert_matches_sql(forecast_df.drop("forecast"), dataset, sql.HELD_OUT_HOURLY_MEANS)
    assert all(
        math.isfinite(value)
        for (value,) in collect_sorted_tuples(forecast_df, "forecast")
    )
    ((_, model_error, baseline_error),) = collect_sorted_tuples(
        forecasts.compute_forecast_errors(forecast_df)
    )
    assert model_error < 0.6 * baseline_error


def test_rain_onset_auc_exceeds_threshold(spark, dataset):
    predictions_df = queries.predict_rain_onset(spark, dataset)
    assert_matches_sql(
        predictions_df.drop("probability"), dataset, sql.HELD_OUT_DRY_HOURS
    )
    outcomes = collect_sorted_tuples(predictions_df, "turned_wet", "probability")
    assert all(0 <= probability <= 1 for _, probability in outcomes)
    wet_probs, dry_probs = (
        np.array([p for turned_wet, p in outcomes if turned_wet is label])
        for label in (True, False)
    )
    assert (wet_probs[:, None] > dry_probs).mean() > 0.85


@pytest.mark.parametrize("model", [forecasts.temperature, forecasts.rain_onset])
def test_predictions_do_not_depend_on_future_readings(spark, dataset, model):
    history_df = read_observations(spark, dataset)
    holdout_start = midnight("2018-11-12")
    cutoff = at("2018-11-12 02:00")
    full_predictions_df = model(history_df, holdout_start).filter(
        col("hour_start") < cutoff
    )
    as_of_predictions_df = model(
        history_df.filter(col("coletado_em") < cutoff), holdout_start
    )
    columns = ("city_id", "hour_start", as_of_predictions_df.columns[-1])
    assert_rows_equal(
        collect_sorted_tuples(full_predictions_df, *columns),
        collect_sorted_tuples(as_of_predictions_df, *columns),
        tolerance=1e-8,
    )


def test_feels_like_model_does_not_leak_held_out_labels(spark, dataset):
    history_df = read_observations(spark, dataset)
    holdout_start = midnight("2018-11-12")
    masked_label = when(col("coletado_em") < holdout_start, col("feels_like"))
    with_labels_df = forecasts.feels_like(history_df, holdout_start)
    without_labels_df = forecasts.feels_like(
        history_df.withColumn("feels_like", masked_label), holdout_start
    )
    assert_rows_equal(
        collect_sorted_tuples(with_labels_df, "id", "predicted"),
        collect_sorted_tuples(without_labels_df, "id", "predicted"),
    )


@pytest.mark.parametrize(
    "model", [forecasts.feels_like, forecasts.temperature, forecasts.rain_onset]
)
@pytest.mark.parametrize("hours_to_learn_from", [0, 12])
def test_models_handle_empty_or_constant_training_data(
    spark, model, hours_to_learn_from
):
    constant_values = {
        "temperatura": 20.0,
        "feels_like": 21.0,
        "humidity": 50,
        "vento_velocidade": 1.0,
    }
    rows = [
        {
            "coletado_em": START + timedelta(hours=n),
            "weather_main": "Clear",
            **constant_values,
        }
        for n in range(-hours_to_learn_from, 2)
    ]
    predictions = [
        row[-1]
        for row in collect_sorted_tuples(
            model(make_observations_df(spark, rows), lit(START))
        )
    ]
    assert len(predictions) == 2 and all(map(math.isfinite, predictions))


def test_climate_clusters_are_compact_converged_and_deterministic(spark, dataset):
    clusters_df = queries.cluster_city_climates(spark, dataset)
    assert_matches_sql(clusters_df.drop("cluster"), dataset, sql.CITY_MEANS)
    data = np.array(collect_sorted_tuples(clusters_df))
    features = data[:, 1:4] / data[:, 1:4].std(axis=0)
    labels = data[:, 4].astype(int) - 1
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    )

    repartitioned_df = climates.cluster_climates(
        read_observations(spark, dataset).repartition(5)
    )
    assert collect_sorted_tuples(
        repartitioned_df, "city_id", "cluster"
    ) == collect_sorted_tuples(clusters_df, "city_id", "cluster")


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [
        ([], []),
        ([3, 3], [1, 1]),
        ([9, 1, 9], [1, 2, 1]),
        ([0] * 40 + [50, 0.01, 0.02, 0.03], [1] * 40 + [2, 3, 4, 5]),
    ],
)
def test_up_to_k_distinct_climates_get_separate_clusters(spark, temperatures, clusters):
    rows = [
        {"city_id": city, "temperatura": value, "humidity": 50, "vento_velocidade": 0.1}
        for city, value in enumerate(temperatures)
    ]
    clusters_df = climates.cluster_climates(make_observations_df(spark, rows))
    assert collect_sorted_tuples(clusters_df, "city_id", "cluster") == list(
        enumerate(clusters)
    )


def test_injected_faults_rank_highest_with_expected_symptoms(spark):
    rng = random.Random(11)

    def make_reading(city, hour):
        base_temp = (
            20 + 5 * math.sin(hour / 24 * 2 * math.pi) + 3 * math.sin(hour / 100)
        )
        true_temp = base_temp - 0.65 * (city % 9) + rng.gauss(0, 0.5)
        faulty_temps = {
            0: true_temp + 7,
            2: 20.0 if hour < 120 else true_temp,
            31: true_temp + hour / 32,
        }
        faulty_temps |= dict.fromkeys((1, 6, 7), true_temp + (hour - 240) / 50)
        reported_temp = faulty_temps.get(city, true_temp)
        return {
            "city_id": city,
            "coletado_em": START + timedelta(hours=hour),
            "temperatura": reported_temp
            + (city == 3 and hour % 9 == 0) * rng.choice([-12, 12]),
            "feels_like": reported_temp - 1,
            "humidity": 255 if city == 4 and hour % 9 == 0 else rng.randint(55, 65),
            "pressure": 1012 + 15 * (city == 5),
            "vento_velocidade": rng.uniform(1, 3),
        }

    # The cities are close together but differ in altitude, which must not be flagged as a fault.
    cities = [
        {"city_id": n, "latitude": n / 200, "longitude": 0.0, "altitude": 100 * (n % 9)}
        for n in range(30)
    ]
    # City 6 reports every six hours and city 7 has no altitude. Cities 30 and up have no
    # neighbours, and city 32's temperature drifts away from its feels-like temperature.
    cities[7]["altitude"] = None
    rows = [
        make_reading(c, hour)
        for c in range(33)
        for hour in range(0, 480, 6 if c == 6 else 3)
    ]
    for row in rows[-160:]:
        row["temperatura"] += (row["coletado_em"] - START) / timedelta(hours=32)
    ranking_df = faults.rank_stations(
        make_observations_df(spark, rows), make_df(spark, TABLES["cities"], cities)
    )
    ranking = collect_dicts(ranking_df.orderBy("rank"))

    assert [row["rank"] for row in ranking] == list(range(1, 34))
    assert {row["city_id"]: row["main_symptom"] for row in ranking[:10]} == {
        0: "temperature_bias",
        1: "temperature_drift",
        2: "stuck_share",
        3: "inconsistent_share",
        4: "impossible_share",
        5: "pressure_bias",
        **dict.fromkeys((6, 7, 31, 32), "temperature_drift"),
    }
    assert (
        ranking[9]["fault_likelihood"] > 0.9 and ranking[10]["fault_likelihood"] < 0.1
    )


def test_every_station_is_ranked(spark, each_dataset):
    ranking_df = queries.detect_faulty_stations(spark, each_dataset)
    stations_df = ranking_df.select("city_id", "sys_id", "readings")
    assert_matches_sql(stations_df, each_dataset, sql.STATION_READINGS)
    ranks, scores = zip(*collect_sorted_tuples(ranking_df, "rank", "score"))
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
