"""Ingestion, loading, serving and maintenance queries over the tables in a data directory.

Jobs that write return results read back from their output and never modify the data directory. Output
goes to ``path`` if given, and otherwise to a scratch folder that is deleted when the application exits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.definitions import defined_by
from curbline.functions.numbers import sum_revenue, sum_revenue_or_zero, sum_or_zero
from curbline.operators import records, serving
from curbline.operators.cleaning import clean_messages, clean_trips
from curbline.operators.headers import discover_columns
from curbline.operators.messages import decode_messages
from curbline.operators.rollups import unrounded_rollup
from curbline.operators.serving import DEFAULT_HOURS, DEFAULT_TRIPS, DateFilter
from curbline.operators.storage import next_id, prepare_for_storage, with_ids
from curbline.plans import maintenance, retention
from curbline.plans.backfill import Backfill
from curbline.plans.ingestion import ingest_and_summarize, ingest_files, publish_table
from curbline.plans.release import release_trips
from curbline.schemas import HOUR_KEY, HOURLY_MEASURE_TYPES, HOURLY_TABLE, TRIPS_TABLE
from curbline.scratch import create_scratch_folder, new_scratch_path
from curbline.sources.datasets import (
    read_table,
    table_path,
    read_trips_and_hours,
    read_trips_and_zones,
    write_table,
)
from curbline.sources.message_log import FileLog, KafkaLog
from curbline.sources.trip_files import TripFiles


@defined_by("header_columns")
def csv_header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip file's column-to-field mapping, for inspection before loading."""
    return discover_columns(
        TripFiles.from_lines(read_table(spark, data_dir, "trip_lines")).headers
    )


@defined_by("line_counts")
def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip file's acceptance status and line counts by outcome."""
    files = TripFiles.from_lines(read_table(spark, data_dir, "trip_lines"))
    return records.count_lines(files.lines, records.resolve_layouts(files.headers))


@defined_by("published_lines")
def ingest_trips(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the trip files to a log, and return the trips read back from it."""
    log = FileLog(spark, path or create_scratch_folder(spark, "log"))
    ingest_files(spark, table_path(spark, data_dir, "trip_lines"), log, "lines")
    return decode_messages(log.read(), keep=())


@defined_by("published_zone_trips")
def broker_publish(
    spark: SparkSession, data_dir: str, servers: str | None = None, topic: str = "trips"
) -> DataFrame:
    """Publish the zone-layout trips to a Kafka topic, and return the trips read back from it.

    If ``servers`` is not set, fall back to a file log without contacting a broker.
    """
    log = (
        KafkaLog(spark, servers, topic)
        if servers
        else FileLog(spark, create_scratch_folder(spark, "topic"))
    )
    publish_table(read_table(spark, data_dir, "zone_trips"), log)
    return decode_messages(log.read(), keep=())


@defined_by("message_fields")
def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log message into a typed raw trip, keeping its offset for traceability."""
    return decode_messages(read_table(spark, data_dir, "trip_messages"))


@defined_by("summary_of_files")
def files_to_daily_summary(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: trip files, message log, stored tables, daily summary."""
    lines_path = table_path(spark, data_dir, "trip_lines")
    return ingest_and_summarize(
        spark, lines_path, path or create_scratch_folder(spark, "store"), "lines"
    )


@defined_by("archive_hours")
def archive_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded hourly measures from the archived trips of both layouts, bypassing the log."""
    geo_trips, zone_trips = (
        records.to_raw_trips(read_table(spark, data_dir, name))
        for name in ("geo_trips", "zone_trips")
    )
    return unrounded_rollup(clean_trips(geo_trips.unionByName(zone_trips)))


@defined_by("newest_hours")
def hourly_stats(
    spark: SparkSession,
    data_dir: str,
    date: DateFilter = None,
    hour: int | None = None,
    limit: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return stored hourly rows, latest date first, optionally filtered by date or hour of day."""
    return serving.hourly_stats(
        read_table(spark, data_dir, "stored_hours"), date, hour, limit
    )


@defined_by("newest_midnight_hours")
def hourly_stats_at_hour(
    spark: SparkSession, data_dir: str, hour: int = 0, limit: int = 1000
) -> DataFrame:
    """Return stored hourly rows for the given hour of day, latest date first."""
    return hourly_stats(spark, data_dir, hour=hour, limit=limit)


@defined_by("newest_days")
def daily_summary(
    spark: SparkSession, data_dir: str, date: DateFilter = None
) -> DataFrame:
    """Return trip count, mean fare and revenue for the latest 30 days with data, or for the given date."""
    return serving.daily_summary(read_table(spark, data_dir, "stored_hours"), date)


@defined_by("summary_of_one_day")
def daily_summary_on_date(
    spark: SparkSession, data_dir: str, date: str = "2016-12-30"
) -> DataFrame:
    """Return trip count, mean fare and revenue for the given date, regardless of its age."""
    return daily_summary(spark, data_dir, date)


@defined_by("newest_trips")
def recent_trips(
    spark: SparkSession,
    data_dir: str,
    date: DateFilter = None,
    limit: int = DEFAULT_TRIPS,
) -> DataFrame:
    """Return the latest stored trips by pickup time, optionally filtered by date."""
    return serving.recent_trips(
        read_table(spark, data_dir, "stored_trips"), date, limit
    )


@defined_by("newest_trips_of_one_date")
def recent_trips_on_date(
    spark: SparkSession, data_dir: str, date: str = "2017-03-10", limit: int = 500
) -> DataFrame:
    """Return the latest stored trips for the given date."""
    return recent_trips(spark, data_dir, date, limit)


@defined_by("hours_in_time_order")
def sort_chronological(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export all hourly statistics in chronological order, and return them with row numbers."""
    hours = read_table(spark, data_dir, "stored_hours").select(
        "id", *HOUR_KEY, *HOURLY_MEASURE_TYPES
    )
    return maintenance.export_chronological(
        hours, path or new_scratch_path(spark, "export")
    ).orderBy("row_no")


@defined_by("merged_hours")
def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log's clean trips by hour and upsert them into a copy of the hourly table."""
    table = maintenance.MergedHours(spark, create_scratch_folder(spark, "hours"))
    table.start(read_table(spark, data_dir, "stored_hours"))
    table.merge(
        "trip_messages", clean_messages(read_table(spark, data_dir, "trip_messages"))
    )
    return table.read()


@defined_by("compacted_hours")
def compact_hours(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compact the hourly table to one row per hour, then write and return it."""
    compacted = maintenance.compact_hours(read_table(spark, data_dir, "stored_hours"))
    return write_table(
        compacted.sortWithinPartitions(*HOUR_KEY),
        path or new_scratch_path(spark, "compacted"),
    )


@defined_by("repaired_hours")
def repair_hours(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Recompute the hours that do not match the stored trips, then write and return the hourly table."""
    trips, hours = read_trips_and_hours(spark, data_dir)
    first_new_id = next_id(hours)
    repaired = maintenance.repair_hours(
        trips, hours, first_new_id
    ).sortWithinPartitions(*HOUR_KEY)
    written = write_table(repaired, path or new_scratch_path(spark, "repaired"))
    return written.selectExpr(
        *HOUR_KEY, *HOURLY_MEASURE_TYPES, f"id >= {first_new_id} as is_rebuilt"
    )


@defined_by("reloaded_trips")
def purge_reloaded_trips(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the trip table without the duplicates created by reruns, and return those duplicates."""
    root = path or create_scratch_folder(spark, "purged")
    trips = read_table(spark, data_dir, "stored_trips")
    duplicates = maintenance.purge_reloaded(
        trips, f"{root}/{TRIPS_TABLE.name}", f"{root}/removed_trips"
    )
    return duplicates.select(
        "id", "pickup_dt", "total_amount", "inserted_at", "kept_id"
    )


@defined_by("coarsened_trips")
def public_trip_release(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export trips with times and locations generalized for k-anonymity (k = 5), suppressing smaller groups."""
    return release_trips(
        *read_trips_and_zones(spark, data_dir),
        path or new_scratch_path(spark, "release"),
    ).trips
