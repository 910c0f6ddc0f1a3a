"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from tests.builders import seconds_after_noon, collect_row_counts, facts
from tests.comparison import duck
from tripworks.functions.sql import seconds_between
from tripworks.learning import anomalies, clustering, forecast, queries
from tripworks.learning.regression import DurationModel, TipModel
from tripworks.models.sql import FACT_TRIPS
from tripworks.session import create_local_dataframe

TIPS = f"""
SELECT service_type, tripid, tip_amount::DOUBLE AS actual FROM ({FACT_TRIPS})
WHERE payment_type = 1 AND fare_amount > 0 AND fare_amount <= 500 AND tip_amount >= 0"""

DURATIONS = f"""
SELECT service_type, tripid, {seconds_between()}::DOUBLE AS actual FROM ({FACT_TRIPS})
WHERE trip_distance > 0 AND actual BETWEEN 60 AND 10800"""


@pytest.fixture(params=["small_data_dir", "data_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "trips", "allowed"),
    [(queries.predict_tip, TIPS, 0.8), (queries.predict_trip_duration, DURATIONS, 0.7)],
    ids=["tip", "duration"],
)
def test_predictions_beat_median_baseline_on_holdout_set(
    spark, sample_dir, query, trips, allowed
):
    eligible_trips = duck(sample_dir).sql(trips)
    (median,) = eligible_trips.filter("tripid >= '3'").median("actual").fetchall()[0]
    predictions = query(spark, sample_dir).collect()
    holdout_rows = sorted(eligible_trips.filter("tripid < '3'").fetchall())
    assert sorted((*row[:2], float(row[2])) for row in predictions) == holdout_rows
    actual, predicted = np.array([row[2:] for row in predictions], dtype=float).T
    assert np.abs(actual - predicted).mean() <= allowed * np.abs(actual - median).mean()


@pytest.mark.parametrize("training_trips", [0, 1, 40])
@pytest.mark.parametrize(
    ("model", "secrets", "limits"),
    [
        (TipModel(), ["tip_amount", "total_amount", "tripid"], (0, 300)),
        (
            DurationModel(),
            ["dropoff_datetime", "fare_amount", "total_amount"],
            (60, 10_800),
        ),
    ],
    ids=["tip", "duration"],
)
def test_outliers_get_bounded_predictions_without_leakage_columns(
    spark, tmp_path, model, secrets, limits, training_trips
):
    training_rows = [
        {"pickup": seconds_after_noon(i), "tip_amount": i / 20}
        for i in range(training_trips)
    ]
    model.train(facts(spark, *training_rows), f"{tmp_path}/model")
    outliers = [
        {"pickup": None, "pulocationid": "30", "extra": -1e9},
        {"trip_distance": 9e12},
    ]
    predictions = model.predict(
        facts(spark, *outliers).drop(*secrets), f"{tmp_path}/model"
    ).collect()
    assert [limits[0] <= row[-1] <= limits[1] for row in predictions] == [True, True]


def test_forecast_rmse_is_within_tolerance_of_best_baseline(spark, sample_dir):
    pickups = duck(sample_dir).sql(
        "SELECT pickup_locationid, pickup_datetime::DATE - DATE '2019-01-01' AS day"
        f" FROM ({FACT_TRIPS}) WHERE service_type = 'Yellow' AND day BETWEEN 0 AND 423"
    )
    counts = np.zeros((266, 424))
    np.add.at(counts, tuple(np.array(pickups.fetchall()).T), 1)
    history, actual = np.hsplit(counts[counts[:, :396].any(axis=1)], [396])
    rows = sorted(queries.forecast_zone_demand(spark, sample_dir).collect())
    assert [row.actual_trips for row in rows] == actual.ravel().tolist()

    def compute_rmse(predicted):
        return math.sqrt(((predicted - actual) ** 2).mean())

    baseline_rmse = min(
        compute_rmse(history.mean(axis=1, keepdims=True)),
        compute_rmse(np.tile(history[:, -7:], 4)),
    )
    assert (
        compute_rmse(np.reshape([row.forecast_trips for row in rows], actual.shape))
        <= 1.15 * baseline_rmse
    )


def test_high_volume_zone_forecast_uses_only_its_own_history(spark):
    history_start = date(2021, 1, 4)
    forecast_start = date(2021, 3, 1)
    days = [history_start + timedelta(days=i) for i in range(56)]
    history = [(1, day, 9000 if day.weekday() == 4 else 1000) for day in days]
    history += [(2, day, 5000 if day.month == 1 else 500) for day in days] + [
        (3, history_start, 1)
    ]
    schema = {"pickup_locationid": "bigint", "pickup_date": "date", "trips": "bigint"}

    def run_forecast(rows):
        return forecast.forecast_demand(
            create_local_dataframe(spark, rows, schema),
            history_start,
            forecast_start,
            7,
        )

    forecast_df = run_forecast(history)
    assert collect_row_counts(
        run_forecast([*history, (1, forecast_start, 10**6), (4, forecast_start, 5)])
    ) == collect_row_counts(forecast_df)
    expected = [1000] * 4 + [9000] + [1000] * 2 + [500] * 7 + [0] * 7
    forecasts = [row.forecast_trips for row in sorted(forecast_df.collect())]
    assert forecasts == pytest.approx(expected, rel=0.03, abs=0.1)


def test_zone_clustering_converges(spark, any_data_dir):
    pickups = duck(any_data_dir).sql(
        f"SELECT pickup_locationid, hour(pickup_datetime) AS h FROM ({FACT_TRIPS}) WHERE h NOT NULL"
    )
    counts = np.zeros((266, 24))
    np.add.at(counts, tuple(np.array(pickups.fetchall()).T), 1)
    rows = sorted(queries.cluster_zones(spark, any_data_dir).collect())
    zone_ids, trip_counts, clusters, distances = map(np.array, zip(*rows, strict=True))
    assert zone_ids.tolist() == np.flatnonzero(counts.any(axis=1)).tolist()
    assert trip_counts.tolist() == counts[zone_ids].sum(axis=1).tolist()
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    profiles = counts[zone_ids] / trip_counts[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(zone_ids)), clusters]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, kinds):
    hours = [0] * (31 - kinds) + list(range(1, kinds))
    trips = [
        {"pulocationid": str(z), "pickup": seconds_after_noon(3600 * h + z)}
        for z, h in enumerate(hours, 1)
    ]
    rows = sorted(clustering.cluster_zones(facts(spark, *trips)).collect())
    assert [(row.cluster, row.distance) for row in rows] == [
        (hour, 0) for hour in hours
    ]


def test_anomalies_are_detected_against_route_baselines(spark):
    rng = random.Random(0)
    trips = []

    def add_trip(destination, miles, fare, minutes):
        pickup = seconds_after_noon(10_000 * len(trips))
        timestamps = {"pickup": pickup, "dropoff": pickup + timedelta(minutes=minutes)}
        attributes = {
            "dolocationid": destination,
            "trip_distance": miles,
            "fare_amount": fare,
        }
        trips.append({**timestamps, **attributes})

    for _ in range(100):
        noise = rng.uniform(0.9, 1.1)
        add_trip("2", 2 * noise, 10 * noise, 10 * noise)
        add_trip("4", 20 * noise, 70 * noise, 45 * noise)
    add_trip("2", 2, 70, 10)
    add_trip("2", 2, 10, 1440)
    add_trip("4", 9000, None, 45)
    add_trip("2", 2, -10, 10)
    add_trip("5", 6, 25, 20)

    facts_df = facts(spark, *trips)
    scored_df = anomalies.score_trips(facts_df, anomalies.fit_baselines(facts_df))
    assert collect_row_counts(scored_df, "compared_with") == {
        ("route",): 204,
        ("boroughs",): 1,
    }
    reasons = sorted(
        (row.trip_seconds, row.reason) for row in scored_df.filter("unusual").collect()
    )
    assert [seconds for seconds, _ in reasons] == [600, 2700, 86_400]
    assert reasons[0][1].startswith("high_fare")
    assert [reason for _, reason in reasons[1:]] == ["high_distance", "high_duration"]


def test_anomaly_rate_is_low_and_extreme_outliers_are_flagged(spark, data_dir):
    scored_df = queries.flag_unusual_trips(spark, data_dir)
    trip_count, anomaly_count = scored_df.agg(count("*"), count_if("unusual")).first()
    assert (trip_count,) == duck(data_dir).sql(FACT_TRIPS).count("*").fetchall()[0]
    assert 0 < anomaly_count < 0.05 * trip_count
    outliers_df = scored_df.filter(
        "trip_distance > 1000 OR trip_seconds > 80000 OR trip_seconds <= 0"
    )
    assert collect_row_counts(outliers_df, "unusual").keys() == {(True,)}
