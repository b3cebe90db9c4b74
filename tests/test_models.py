"""Tests for model holdout accuracy, absence of target leakage, and determinism."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.catalog import QUERIES
from curbline.models.anomalies import score_trips
from curbline.models.clusters import place_stands, cluster_zones_by_hourly_profile
from curbline.models.forecast import forecast_week
from curbline.models.prediction import predict_durations, predict_tips
from curbline.models.tariff import fit_monthly_tariffs
from curbline.schemas import AMOUNT, GEO_TRIP_SCHEMA
from curbline.sources.datasets import read_table, read_trips_and_zones
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    make_zones,
    column,
    make_trip,
    stored_hours,
    stored_trips,
    table,
    collect_sorted,
)

SPLIT_DATE = "2017-03-06"
WEEK = date(2017, 3, 13)


def perturb_holdout_outcomes(trips_df):
    """Alter the holdout columns that are only known after a trip ends, and repartition to change the row order."""
    is_holdout = F.col("pickup_dt") >= SPLIT_DATE
    outcome_exprs = {
        "tip_amount": "tip_amount * 0",
        "trip_duration_mins": "181 - trip_duration_mins",
        "total_amount": "1",
    }
    perturbed_columns = {
        name: F.when(is_holdout, F.expr(expr).cast(AMOUNT)).otherwise(F.col(name))
        for name, expr in outcome_exprs.items()
    }
    return trips_df.withColumns(perturbed_columns).repartition(3)


def test_tariff_fit_is_exact_unless_trips_are_too_few_or_collinear(spark):
    def make_month_trips(day_offset: int, features: list[tuple]) -> list[dict]:
        return [
            make_trip(
                at("07:00", day_offset),
                minutes,
                trip_distance=miles,
                fare_amount=3 + 2 * miles + minutes / 4,
            )
            for miles, minutes in features
        ]

    independent = [
        (miles, minutes) for miles in range(1, 6) for minutes in range(10, 16)
    ]
    collinear = [(miles, 2 * miles + 1) for miles in range(1, 41)]
    fits = collect_sorted(
        fit_monthly_tariffs(
            stored_trips(
                spark,
                make_month_trips(0, independent)
                + make_month_trips(31, independent[1:])
                + make_month_trips(62, collinear),
            )
        )
    )
    assert fits[0][1:] == pytest.approx((30, 3, 2, 0.25, 0), abs=1e-6)
    assert [fit[1:] for fit in fits[1:]] == [(29, *[None] * 4), (40, *[None] * 4)]


def test_duration_model_beats_median_baseline_without_leakage(spark, data):
    trips_df, zones_df = read_trips_and_zones(spark, data)
    train_df = trips_df.filter(
        f"pickup_dt < '{SPLIT_DATE}' and trip_duration_mins between 1 and 180"
    )
    median_duration = float(statistics.median(column(train_df, "trip_duration_mins")))
    rows = collect_sorted(QUERIES["duration_model"](spark, data))
    _, actual, predicted = np.array(rows, dtype=float).T
    assert len(rows) > 1000
    assert (
        np.abs(actual - predicted).mean()
        <= 0.45 * np.abs(actual - median_duration).mean()
    )

    rerun_df = predict_durations(
        perturb_holdout_outcomes(trips_df), zones_df, SPLIT_DATE
    )
    assert collect_sorted(rerun_df, "id", "predicted_mins") == [
        (trip_id, minutes) for trip_id, _, minutes in rows
    ]


def test_tip_model_ranks_tipped_trips_higher_without_leakage(spark, data):
    rows = collect_sorted(QUERIES["tip_model"](spark, data))
    _, labels, probabilities = zip(*rows)
    assert brute_force.area_under_roc(labels, probabilities) >= 0.63
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    trips_df, zones_df = read_trips_and_zones(spark, data)
    rerun_df = predict_tips(perturb_holdout_outcomes(trips_df), zones_df, SPLIT_DATE)
    assert collect_sorted(rerun_df, "id", "tip_chance") == [
        (trip_id, probability) for trip_id, _, probability in rows
    ]


def test_rare_zone_affects_predictions_at_high_cardinality(spark):
    typical_trips = [
        make_trip(at("07:00", -9), 10, zone, tip_amount=tip)
        for zone in range(1, 4201)
        for tip in (0, 1)
    ]
    rare_zone, unseen_zone = 9001, 9002
    holdout_trips = [
        make_trip(at("07:00"), 10, zone, tip_amount=0)
        for zone in (rare_zone, unseen_zone)
    ]
    trips_df = stored_trips(
        spark,
        [
            *typical_trips,
            make_trip(at("07:00", -9), 170, rare_zone, tip_amount=1),
            *holdout_trips,
        ],
    )
    for predict in (predict_durations, predict_tips):
        rare_prediction, unseen_prediction = (
            row[-1]
            for row in collect_sorted(
                predict(trips_df, make_zones(spark, ["A"]), SPLIT_DATE)
            )
        )
        assert rare_prediction > 1.01 * unseen_prediction


@pytest.mark.parametrize(
    "split", [SPLIT_DATE, "1900-01-01"], ids=["little history", "no history"]
)
def test_edge_case_trips_get_valid_predictions(spark, awkward_data, split):
    trips_df, zones_df = read_trips_and_zones(spark, awkward_data)
    holdout_df = trips_df.filter(F.col("pickup_dt") >= split)
    durations = column(predict_durations(trips_df, zones_df, split), "predicted_mins")
    assert (
        len(durations)
        == holdout_df.filter("trip_duration_mins between 1 and 180").count()
    )
    assert all(0 < value < math.inf for value in durations)
    probabilities = column(predict_tips(trips_df, zones_df, split), "tip_chance")
    assert len(probabilities) == holdout_df.filter("tip_amount is not null").count()
    assert all(0 <= value <= 1 for value in probabilities)


def test_forecast_beats_mean_baseline(spark, data):
    trip_counts = Counter()
    for row in read_table(spark, data, "stored_hours").collect():
        trip_counts[row.pickup_date, row.pickup_hour] += row.trip_count or 0
    baseline = statistics.mean(
        trip_counts[WEEK - timedelta(days_ago), hour]
        for days_ago in range(1, 29)
        for hour in range(24)
    )
    rows = collect_sorted(QUERIES["demand_forecast"](spark, data))
    forecast_hours = [
        (WEEK + timedelta(days_ahead), hour)
        for days_ahead in range(7)
        for hour in range(24)
    ]
    assert [row[:3] for row in rows] == [
        (*hour, trip_counts[hour]) for hour in forecast_hours
    ]
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(actual - forecast).mean() <= 0.85 * np.abs(actual - baseline).mean()


def test_forecast_has_no_leakage_from_target_week(spark, awkward_data):
    hourly_df = read_table(spark, awkward_data, "stored_hours")
    history_df = hourly_df.filter(F.col("pickup_date") < WEEK)
    full_data_forecast, history_only_forecast = (
        collect_sorted(forecast_week(df, WEEK).drop("actual_trips"))
        for df in (hourly_df, history_df)
    )
    assert full_data_forecast == history_only_forecast
    assert all(0 <= trip_count < math.inf for *_, trip_count in full_data_forecast)


def test_forecast_uses_full_history_and_downweights_outlier_dates(spark):
    def forecast_monday_7am(*weekly_counts: tuple) -> float:
        rows = [
            {"pickup_date": WEEK - timedelta(weeks=weeks_ago), "trip_count": trip_count}
            for weeks_ago, trip_count in weekly_counts
        ]
        return collect_sorted(forecast_week(stored_hours(spark, rows), WEEK))[7][-1]

    recent_weeks = [(weeks_ago, 10 * weeks_ago) for weeks_ago in range(1, 13)]
    assert (
        forecast_monday_7am(*recent_weeks, (13, 900))
        > forecast_monday_7am(*recent_weeks)
        == forecast_monday_7am(*recent_weeks, (370, 900))
    )


def test_outlier_pickup_gets_own_stand_among_thousands_of_grid_cells(spark):
    grid_df = spark.range(12_100).selectExpr(
        "-74 + id % 110 / 1000d", "38 + (id div 110) / 1000d"
    )
    trips_df = grid_df.union(spark.sql("select -20d, 10d")).toDF(
        "pickup_longitude", "pickup_latitude"
    )
    stands = collect_sorted(place_stands(trips_df, stands=5))
    assert stands[-1] == (5, -20, 10, 1, 0)
    assert [stand[3] for stand in stands[:-1]] == pytest.approx(
        [12_100 / 4] * 4, rel=0.2
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_pickup_clusters_converge_with_low_squared_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips_df = read_table(spark, data_dir, "geo_trips")
    stands = collect_sorted(QUERIES["pickup_clusters"](spark, data_dir))
    assert [stand[0] for stand in stands] == list(range(1, 21))
    assert stands == sorted(stands, key=lambda stand: stand[1:3])

    points = brute_force.valid_pickup_points(trips_df.collect())
    distances = brute_force.squared_distances(
        points, np.array([stand[1:3] for stand in stands])
    )
    assignments = distances.argmin(axis=1)
    squared_errors = distances.min(axis=1)
    assert [stand[3] for stand in stands] == np.bincount(assignments).tolist()
    assert [stand[4] for stand in stands] == pytest.approx(
        np.bincount(assignments, squared_errors).tolist()
    )
    assert squared_errors.sum() <= brute_force.sum_squared_errors(points) / 10
    assert (
        sum(
            brute_force.sum_squared_errors(points[assignments == stand])
            for stand in range(20)
        )
        >= 0.98 * squared_errors.sum()
    )
    assert_same_rows(collect_sorted(place_stands(trips_df.repartition(7))), stands)


def test_each_distinct_point_gets_a_stand_when_fewer_than_k(spark):
    points = [(-74.0, 38.1)] * 50 + [(-74.0000001, 38.1), (-73.9, 38.0), (0.0, 0.0)]
    trips_df = table(
        spark,
        GEO_TRIP_SCHEMA,
        [{"pickup_longitude": x, "pickup_latitude": y} for x, y in points],
    )
    stands = collect_sorted(place_stands(trips_df))
    assert stands == [
        (1, -74.0000001, 38.1, 1, 0),
        (2, -74.0, 38.1, 50, 0),
        (3, -73.9, 38.0, 1, 0),
    ]


def test_zones_are_assigned_to_nearest_hourly_profile_centroid(spark, data):
    trips_df, zones_df = read_trips_and_zones(spark, data)
    counts_by_zone = {
        zone: n
        for zone, n in brute_force.hour_counts(
            trips_df.collect(), zones_df.collect()
        ).items()
        if n.sum() >= 24
    }
    rows = collect_sorted(QUERIES["zone_rhythm_clusters"](spark, data))
    assert [row[:3] for row in rows] == [
        (zone, hourly_counts.sum(), hourly_counts.argmax())
        for zone, hourly_counts in counts_by_zone.items()
    ]

    profiles = np.array(
        [
            hourly_counts / hourly_counts.sum()
            for hourly_counts in counts_by_zone.values()
        ]
    )
    cluster_ids, first_indices, assignments = np.unique(
        [row[3] for row in rows], return_index=True, return_inverse=True
    )
    assert (
        cluster_ids.tolist() == [rows[index][0] for index in first_indices]
        and len(cluster_ids) == 4
    )
    centroids = np.array(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.sqrt(brute_force.squared_distances(profiles, centroids))
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    assert (assigned_distances**2).sum() <= 0.75 * brute_force.sum_squared_errors(
        profiles
    )
    assert (
        collect_sorted(
            cluster_zones_by_hourly_profile(trips_df.repartition(5), zones_df)
        )
        == rows
    )


def test_zones_with_identical_profiles_share_a_cluster(spark):
    pickups_by_zone = {
        1: ("07:00", 24),
        2: ("22:00", 24),
        3: ("07:30", 48),
        4: ("12:00", 23),
    }
    trip_rows = [
        make_trip(at(pickup_time), origin=zone)
        for zone, (pickup_time, trip_count) in pickups_by_zone.items()
        for _ in range(trip_count)
    ]
    clusters_df = cluster_zones_by_hourly_profile(
        stored_trips(spark, trip_rows), make_zones(spark, ["A"] * 4)
    )
    assert collect_sorted(clusters_df) == [(1, 24, 7, 1), (2, 24, 22, 2), (3, 48, 7, 1)]


def test_injected_anomalies_are_flagged_with_reason(spark):
    rng = Random(0)

    def make_noisy_trip(
        miles: float = 3, minutes: float = 12, fare: float = 12
    ) -> dict:
        miles, minutes, fare = (
            round(value * rng.uniform(0.9, 1.1), 2) for value in (miles, minutes, fare)
        )
        return make_trip(at("07:00"), minutes, trip_distance=miles, fare_amount=fare)

    anomalies = [
        make_noisy_trip(fare=60),
        make_noisy_trip(minutes=600),
        make_noisy_trip(miles=80),
    ]
    incomplete_trip = make_trip(at("07:00"), origin=None, trip_duration_mins=None)
    trips_df = stored_trips(
        spark, [*anomalies, incomplete_trip, *[make_noisy_trip() for _ in range(300)]]
    )
    scores_df = score_trips(trips_df, make_zones(spark, ["A", "B"]))
    assert scores_df.count() == 304
    assert collect_sorted(scores_df.filter("reason is not null"), "id", "reason") == [
        (1, "fare"),
        (2, "duration"),
        (3, "distance"),
    ]


def test_anomaly_scores_rank_tripled_fares_above_unmodified_trips(spark, data):
    trips_df, zones_df = read_trips_and_zones(spark, data)
    is_overcharged = "pmod(xxhash64(id), 100) = 0"
    fare = F.expr(f"if({is_overcharged}, 3, 1) * fare_amount")
    scores_df = score_trips(
        trips_df.filter("fare_amount is not null").withColumn("fare_amount", fare),
        zones_df,
    )
    assert (
        brute_force.area_under_roc(
            *zip(*scores_df.selectExpr(is_overcharged, "score").collect())
        )
        > 0.95
    )


def test_edge_case_trips_get_finite_anomaly_scores(spark, awkward_data):
    scores = collect_sorted(
        QUERIES["trip_anomaly_scores"](spark, awkward_data), "id", "score"
    )
    assert [(trip_id,) for trip_id, _ in scores] == collect_sorted(
        read_table(spark, awkward_data, "stored_trips"), "id"
    )
    assert all(0 <= score < math.inf for _, score in scores)
