"""Entry points that run each data quality check on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.definitions import defined_by
from curbline.operators.messages import decode_messages, encode_trips
from curbline.quality import files, log, mending, raw
from curbline.scratch import new_scratch_path
from curbline.sources.datasets import (
    read_table,
    read_trips_and_hours,
    read_trips_and_zones,
    write_table,
)
from curbline.sources.message_log import FileLog
from curbline.sources.trip_files import TripFiles


@defined_by("partition_offsets")
def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range, offset gaps and volume of each log partition."""
    return log.audit_offsets(read_table(spark, data_dir, "trip_messages"))


@defined_by("cleaning_funnel")
def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages dropped at each cleaning stage."""
    return log.count_stages(read_table(spark, data_dir, "trip_messages"))


@defined_by("rejected_messages")
def quarantine_messages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write rejected messages to a quarantine table for repair and replay, and return their rejection reasons."""
    rejected = log.find_rejected_messages(read_table(spark, data_dir, "trip_messages"))
    return write_table(rejected, path or new_scratch_path(spark, "quarantine")).drop(
        "payload"
    )


@defined_by("mended_trips")
def mend_messages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Repair messages rejected only for formatting errors, publish them to a separate log, and return its trips."""
    repaired_log = FileLog(spark, path or new_scratch_path(spark, "mended"))
    rejected = log.find_rejected_messages(read_table(spark, data_dir, "trip_messages"))
    repaired_log.publish(encode_trips(mending.repair_rejected_trips(rejected)))
    return decode_messages(repaired_log.read(), keep=())


@defined_by("field_census")
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names that producers send, to detect schema drift such as renamed or added fields."""
    return log.profile_payload_fields(read_table(spark, data_dir, "trip_messages"))


@defined_by("repeated_payloads")
def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads written to the log by retries and restarts."""
    return log.find_duplicate_payloads(read_table(spark, data_dir, "trip_messages"))


@defined_by("lag_by_date")
def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per date, which shows how long daily aggregates must accept late data."""
    return log.lag_by_date(read_table(spark, data_dir, "trip_messages"))


@defined_by("missing_columns")
def defaulted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns missing from accepted files, and whether that silently drops all of a file's trips."""
    return files.find_missing_columns(
        TripFiles.from_lines(read_table(spark, data_dir, "trip_lines")).headers
    )


@defined_by("covered_files")
def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip files that duplicate another file and would cause double counting."""
    return files.find_prefix_duplicates(read_table(spark, data_dir, "trip_lines"))


@defined_by("overflowing_values")
def storage_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that pass cleaning but overflow the trip table's column types."""
    return raw.find_overflowing_values(read_table(spark, data_dir, "zone_trips"))


@defined_by("field_profile")
def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric fields per vendor to show where bad values come from."""
    return raw.profile_fields(read_table(spark, data_dir, "zone_trips"))


@defined_by("matched_refunds")
def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse."""
    return raw.match_refunds(read_table(spark, data_dir, "zone_trips"))


@defined_by("total_gaps")
def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed totals used for revenue against their itemized charges, per vendor."""
    return raw.audit_totals(read_table(spark, data_dir, "zone_trips"))


@defined_by("impossible_trips")
def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips with an implausible duration, speed or distance."""
    return raw.find_impossible_trips(read_table(spark, data_dir, "geo_trips"))
