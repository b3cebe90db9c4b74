"""Queries that run streaming jobs to completion, reading a data directory's tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.definitions import defined_by
from curbline.scratch import create_scratch_folder
from curbline.sources.datasets import read_table, stream_table
from curbline.streaming.monitors import FeedStretches, QualityMonitor
from curbline.streaming.rollups import DistrictDemand
from curbline.streaming.trips import RecentTrips


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trip_messages")


@defined_by("latest_pickups")
def stream_recent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent trips by pickup time."""
    return (
        RecentTrips(spark, create_scratch_folder(spark, "stream"))
        .catch_up(_messages(spark, data_dir))
        .read()
    )


@defined_by("rejection_rates")
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message rejection rate per ``sent_at`` hour, with an alert when it exceeds 10%."""
    return (
        QualityMonitor(spark, create_scratch_folder(spark, "stream"))
        .catch_up(_messages(spark, data_dir))
        .read()
    )


@defined_by("feed_stretches")
def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic sessions of each log partition, to help detect feed stalls."""
    return (
        FeedStretches(spark, create_scratch_folder(spark, "stream"))
        .catch_up(_messages(spark, data_dir))
        .read()
    )


@defined_by("district_windows")
def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts per district in one-hour windows that slide every 15 minutes."""
    job = DistrictDemand(
        spark,
        create_scratch_folder(spark, "stream"),
        read_table(spark, data_dir, "city_zones"),
    )
    return job.catch_up(stream_table(spark, data_dir, "zone_trips")).read()
