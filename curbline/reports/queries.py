"""Entry points that run each report on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.definitions import defined_by
from curbline.reports import demand, fares, fleet, routes
from curbline.sources.datasets import read_table, read_trips_and_zones


@defined_by("busiest_hours")
def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's busiest hour, with its trip count, mean fare and revenue."""
    return demand.busiest_hours(read_table(spark, data_dir, "stored_hours"))


@defined_by("totals_by_period")
def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, mean fare per trip and revenue by day, month and year, with a grand total."""
    return demand.totals_by_period(read_table(spark, data_dir, "stored_hours"))


@defined_by("full_days")
def hourly_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the sparse hourly table to 24 hours per date for charting."""
    return demand.dense_series(read_table(spark, data_dir, "stored_hours"))


@defined_by("typical_week")
def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and revenue by weekday and hour."""
    return demand.demand_by_weekday_hour(read_table(spark, data_dir, "stored_hours"))


@defined_by("weekly_trend")
def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue, with rolling seven-day totals and the week-over-week trip ratio."""
    return demand.weekly_trend(read_table(spark, data_dir, "stored_hours"))


@defined_by("unusual_hours")
def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with outlier trip counts, such as those caused by storms, events, outages or duplicate loads."""
    return demand.find_outlier_hours(read_table(spark, data_dir, "stored_hours"))


@defined_by("fares_per_mile")
def fares_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fares and tips by trip distance."""
    return fares.by_distance(read_table(spark, data_dir, "stored_trips"))


@defined_by("tipping")
def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tips by payment type and hour. Cash tips are not recorded, which lowers the overall mean."""
    return fares.tip_stats(read_table(spark, data_dir, "zone_trips"))


@defined_by("fare_quantiles")
def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p90 and p99 fares per hour and day, for cases where the mean is misleading."""
    return fares.fare_quantiles(read_table(spark, data_dir, "stored_trips"))


@defined_by("hours_by_location")
def hourly_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics by pickup location, a dimension the hourly table does not populate."""
    return routes.hourly_stats_by_location(read_table(spark, data_dir, "stored_trips"))


@defined_by("latest_by_location")
def latest_trips_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 trips for each pickup location."""
    return routes.latest_by_location(read_table(spark, data_dir, "stored_trips"))


@defined_by("top_destinations")
def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common destinations for each pickup location, with zone names."""
    return routes.top_destinations(*read_trips_and_zones(spark, data_dir))


@defined_by("weekly_flows")
def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trips and revenue for each pair of pickup and dropoff districts."""
    return routes.weekly_flows(*read_trips_and_zones(spark, data_dir))


@defined_by("typical_and_high")
def route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile of duration and fare for each route."""
    return routes.typical_and_high(read_table(spark, data_dir, "stored_trips"))


@defined_by("congestion")
def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speed by district and hour of day, compared with the district's fastest hour."""
    return routes.congestion(*read_trips_and_zones(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day and over a rolling seven-day window."""
    return routes.route_variety(read_table(spark, data_dir, "stored_trips"))


@defined_by("peak_concurrency")
def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return fleet.peak_concurrency(read_table(spark, data_dir, "stored_trips"))


@defined_by("cab_balance")
def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net cab inflow per zone, showing surpluses and shortages over each day."""
    return fleet.cab_balance(read_table(spark, data_dir, "stored_trips"))


@defined_by("sharing_potential")
def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could have shared a cab: same route, with pickups within five minutes of each other."""
    return fleet.sharing_potential(*read_trips_and_zones(spark, data_dir))


def min_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of cab runs per day, assuming cabs wait up to an hour in their dropoff zone."""
    return fleet.min_cab_runs(*read_trips_and_zones(spark, data_dir))
