"""Queries that run each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.definitions import defined_by
from curbline.models import anomalies, clusters, forecast, prediction, tariff
from curbline.sources.datasets import read_table, read_trips_and_zones


@defined_by("monthly_tariffs")
def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute from trip data."""
    return tariff.fit_monthly_tariffs(read_table(spark, data_dir, "stored_trips"))


def duration_model(
    spark: SparkSession, data_dir: str, first_test_day: str = "2017-03-06"
) -> DataFrame:
    """Return the actual and predicted duration in minutes of each trip from ``first_test_day`` on."""
    return prediction.predict_durations(
        *read_trips_and_zones(spark, data_dir), first_test_day
    )


def tip_model(
    spark: SparkSession, data_dir: str, first_test_day: str = "2017-03-06"
) -> DataFrame:
    """Return whether each trip from ``first_test_day`` on was tipped, and its predicted tip probability."""
    return prediction.predict_tips(
        *read_trips_and_zones(spark, data_dir), first_test_day
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2017-03-13",
    half_life_weeks: int = 8,
) -> DataFrame:
    """Forecast a week of hourly trip counts from stored history and return them alongside the actuals."""
    return forecast.forecast_week(
        read_table(spark, data_dir, "stored_hours"), first_day, half_life_weeks
    )


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 taxi stand locations by clustering pickup coordinates."""
    return clusters.place_stands(read_table(spark, data_dir, "geo_trips"))


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four groups by hourly pickup profile, such as morning, evening or night peaks."""
    return clusters.cluster_zones_by_hourly_profile(
        *read_trips_and_zones(spark, data_dir)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip to detect meter faults and overcharging that fixed rules miss."""
    return anomalies.score_trips(*read_trips_and_zones(spark, data_dir))
