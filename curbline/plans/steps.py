"""Individual ingestion, loading and serving steps, run over the tables in a data directory.

Use these to inspect each step's output when debugging an unexpected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.definitions import defined_by
from curbline.functions import numbers
from curbline.operators import cleaning, headers, records, rollups, serving, storage
from curbline.operators.cleaning import DEFAULT_RULES
from curbline.operators.messages import decode_messages, encode_trips
from curbline.plans import batch
from curbline.plans.ingestion import publish_table
from curbline.schemas import HOURLY_TABLE, MESSAGE_KEY, RAW_TRIP_SCHEMA, TRIPS_TABLE
from curbline.scratch import create_scratch_folder
from curbline.sources.datasets import read_table, table_path
from curbline.sources.message_log import FileLog
from curbline.sources.store import ParquetStore
from curbline.sources.trip_files import TripFiles


def _read_accepted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    files = TripFiles.from_lines(read_table(spark, data_dir, "trip_lines"))
    return records.filter_accepted_files(
        records.extract_cells(files.lines, records.resolve_layouts(files.headers))
    )


@defined_by("recognised_cells")
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine mapped fields as strings for every line of the accepted files, including headers."""
    return _read_accepted_cells(spark, data_dir).select(
        "file_name", "line_no", *RAW_TRIP_SCHEMA.names
    )


@defined_by("line_records")
def normalize_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted files into typed raw trips, skipping headers and empty lines."""
    trips = records.parse_cells(
        records.filter_data_lines(_read_accepted_cells(spark, data_dir))
    )
    return trips.select("file_name", "line_no", *RAW_TRIP_SCHEMA.names)


@defined_by("complete_lines")
def ingest_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that lack a pickup time string or a fare."""
    return records.drop_missing(normalize_record(spark, data_dir))


@defined_by("charged_lines")
def ingest_positive_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishable records: those that are complete and have a positive fare."""
    return records.keep_charged(ingest_drop_missing(spark, data_dir))


@defined_by("harmonized_archive")
def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived trips of both layouts under standard column names, leaving values unchanged."""
    geo_trips, zone_trips = (
        read_table(spark, data_dir, name) for name in ("geo_trips", "zone_trips")
    )
    return (
        headers.standardize_column_names(geo_trips)
        .unionByName(headers.standardize_column_names(zone_trips))
        .select(*RAW_TRIP_SCHEMA.names)
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each zone-layout trip to a JSON string."""
    payloads = encode_trips(
        records.to_raw_trips(read_table(spark, data_dir, "zone_trips"))
    )
    return payloads.selectExpr("string(payload) as payload")


@defined_by("published_coordinate_trips")
def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the coordinate-layout trips to a log, and return the trips read back from it."""
    log = FileLog(spark, create_scratch_folder(spark, "log"))
    publish_table(read_table(spark, data_dir, "geo_trips"), log)
    return decode_messages(log.read(), keep=())


@defined_by("numbered_messages")
def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the earliest to the latest offset, with payload sizes and the ids an initial load assigns."""
    log = FileLog(spark, table_path(spark, data_dir, "trip_messages"))
    messages = batch.numbered_messages(log, batch.offset_ranges(log), first_id=1)
    return messages.selectExpr(
        "id", *MESSAGE_KEY, "sent_at", "bigint(length(payload)) as payload_bytes"
    )


@defined_by("message_count")
def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in the log, raising an error if it is empty."""
    return batch.require_non_empty(
        read_table(spark, data_dir, "trip_messages")
    ).selectExpr("count(*) as messages")


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_times(
        decode_messages(read_table(spark, data_dir, "trip_messages"))
    )


@defined_by("message_times")
def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's pickup and dropoff timestamps; invalid values become null."""
    return _read_parsed_messages(spark, data_dir).select(
        *MESSAGE_KEY, "pickup_dt", "dropoff_dt"
    )


@defined_by("complete_messages")
def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep messages with a fare and valid pickup and dropoff timestamps."""
    complete = _read_parsed_messages(spark, data_dir).filter(
        DEFAULT_RULES.passes("pickup", "dropoff", "fare_present")
    )
    return complete.select(*MESSAGE_KEY, "pickup_dt", "dropoff_dt", "fare_amount")


def _read_trips_passing_rule(
    spark: SparkSession, data_dir: str, rule: str, column: str
) -> DataFrame:
    trips = decode_messages(read_table(spark, data_dir, "trip_messages"))
    return trips.filter(DEFAULT_RULES.passes(rule)).select(*MESSAGE_KEY, column)


@defined_by("messages_with_valid_fare")
def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep messages with a positive fare."""
    return _read_trips_passing_rule(spark, data_dir, "fare", "fare_amount")


@defined_by("messages_with_valid_distance")
def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep messages with a distance above zero and below 200 miles."""
    return _read_trips_passing_rule(spark, data_dir, "distance", "trip_distance")


@defined_by("messages_with_valid_passengers")
def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep messages with one to six passengers."""
    return _read_trips_passing_rule(spark, data_dir, "passengers", "passenger_count")


@defined_by("message_durations")
def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's unrounded trip duration in minutes."""
    return cleaning.with_duration(_read_parsed_messages(spark, data_dir)).select(
        *MESSAGE_KEY, "trip_duration_mins"
    )


@defined_by("message_pickup_dates")
def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's pickup date, as used for aggregation."""
    return cleaning.with_pickup_hour(_read_parsed_messages(spark, data_dir)).select(
        *MESSAGE_KEY, "pickup_date"
    )


@defined_by("message_pickup_hours")
def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's pickup hour of day, as used for aggregation."""
    return cleaning.with_pickup_hour(_read_parsed_messages(spark, data_dir)).select(
        *MESSAGE_KEY, "pickup_hour"
    )


@defined_by("unrounded_trips")
def project_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip table's twelve data columns from the clean trips, before any rounding."""
    return cleaning.filter_valid_trips(_read_parsed_messages(spark, data_dir)).select(
        *TRIPS_TABLE.data.names
    )


@defined_by("typed_trips")
def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the clean trips to the trip table's schema."""
    return storage.conform_types(project_clean_trips(spark, data_dir), TRIPS_TABLE)


@defined_by("typed_trips")
def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips, raising an error if a required column is null."""
    return storage.enforce_not_null(conform_types(spark, data_dir), TRIPS_TABLE)


@defined_by("new_trip_ids")
def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key each clean message would get if the log were appended to the stored trips."""
    log = FileLog(spark, table_path(spark, data_dir, "trip_messages"))
    first_id = storage.next_id(read_table(spark, data_dir, "stored_trips"))
    messages = batch.numbered_messages(log, batch.offset_ranges(log), first_id)
    return cleaning.clean_messages(messages, keep=["id", *MESSAGE_KEY]).select(
        "id", *MESSAGE_KEY
    )


@defined_by("stamped_trips")
def load_timestamp(
    spark: SparkSession, data_dir: str, loaded_at: str = "2017-04-07 04:00:00"
) -> DataFrame:
    """Return the typed trips with ``loaded_at`` as their load timestamp."""
    return storage.with_load_time(conform_types(spark, data_dir), loaded_at)


@defined_by("daily_mean_fares")
def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's mean of the hourly mean fares, both unrounded and rounded to cents."""
    hours = read_table(spark, data_dir, "stored_hours")
    mean_sql = numbers.exact_mean_sql("avg_fare")
    return hours.groupBy("pickup_date").agg(
        F.expr(f"double({mean_sql}) unrounded"),
        numbers.round_money(mean_sql, "avg_fare"),
    )


@defined_by("log_hours")
def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log's clean trips into seven measures per pickup date and hour."""
    return rollups.hourly_rollup(
        cleaning.clean_messages(read_table(spark, data_dir, "trip_messages"))
    )


@defined_by("stored_days")
def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean fare and revenue for every date in the hourly table."""
    return rollups.daily_rollup(read_table(spark, data_dir, "stored_hours"))


@defined_by("all_hours")
def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new store, copy the stored hourly rows into it, and read them back."""
    store = ParquetStore(spark, create_scratch_folder(spark, "store"))
    store.create_tables()
    store.append(HOURLY_TABLE, read_table(spark, data_dir, "stored_hours"))
    return store.read(HOURLY_TABLE)


@defined_by("all_trips")
def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored trips."""
    return read_table(spark, data_dir, "stored_trips")


@defined_by("trips_of_one_date")
def filter_by_date(
    spark: SparkSession, data_dir: str, date: str = "2017-03-10"
) -> DataFrame:
    """Return the stored trips for the given date."""
    return serving.filter_by_date(read_table(spark, data_dir, "stored_trips"), date)


@defined_by("midnight_hours")
def filter_by_hour(spark: SparkSession, data_dir: str, hour: int = 0) -> DataFrame:
    """Return the hourly rows for the given hour of day."""
    return serving.filter_by_hour(read_table(spark, data_dir, "stored_hours"), hour)


@defined_by("longest_page_of_hours")
def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly rows, up to the maximum page size."""
    return serving.get_latest_hours(
        read_table(spark, data_dir, "stored_hours"), serving.MAX_HOURS
    )


@defined_by("newest_dates")
def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates covered by the daily summary."""
    return serving.get_latest_days(
        read_table(spark, data_dir, "stored_hours").select("pickup_date").distinct()
    )


@defined_by("longest_page_of_trips")
def top_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trips, up to the maximum page size."""
    return serving.get_latest_trips(
        read_table(spark, data_dir, "stored_trips"), serving.MAX_TRIPS
    )
