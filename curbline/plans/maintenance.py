"""Jobs that repair, merge, compact and export the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.operators.cleaning import with_pickup_hour
from curbline.operators.lookup import LookupTable
from curbline.operators.rollups import (
    PARTIAL_AGG_TYPES,
    hourly_rollup,
    finalize_measures,
    merge_partials,
    compute_stored_partials,
    compute_trip_partials,
)
from curbline.operators.storage import prepare_for_storage, with_hour_ids, with_ids
from curbline.quality.stored import disagreeing_hours
from curbline.schemas import (
    HOUR_KEY_TYPES,
    HOUR_KEY,
    HOURLY_MEASURE_TYPES,
    HOURLY_TABLE,
    TEXT,
    TRIPS_TABLE,
    make_struct,
)
from curbline.scratch import materialize, staged
from curbline.session import SHUFFLE_PARTITIONS, setting
from curbline.sources.datasets import write_table
from curbline.sources.store import ParquetStore, by_date
from curbline.sources.versioned import VersionedTable

# Part file numbers are padded to five digits, so file names sort incorrectly beyond this limit.
_MAX_EXPORT_FILES = 100_000


def reload_dates(store: ParquetStore, trips: DataFrame) -> int:
    """Overwrite every date partition present in the clean ``trips``, which must contain complete days.

    Return the first new id. All retained rows have lower ids.
    """
    first_id = store.next_id(TRIPS_TABLE)
    # Stage first to keep the ids stable and catch oversized values before any partition is overwritten.
    with staged(
        prepare_for_storage(with_ids(trips, first_id), TRIPS_TABLE)
    ) as staged_trips:
        store.replace_dates(staged_trips)
    return first_id


def compact_hours(hours: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple loads into one row per hour, weighting means by trip count."""
    audit_aggs = [
        F.count("*").alias("source_rows"),
        F.max("inserted_at").alias("last_inserted_at"),
    ]
    return compute_stored_partials(hours, *audit_aggs).select(
        *HOUR_KEY, *finalize_measures(), "source_rows", "last_inserted_at"
    )


def repair_hours(trips: DataFrame, hours: DataFrame, first_id: int) -> DataFrame:
    """Return the hourly table reconciled with the trips.

    Rows for matching hours are unchanged. Each mismatched hour is recomputed from its trips as a
    single row, with ids starting at ``first_id``, or dropped if it has no trips.
    """
    mismatched_hours = LookupTable.computed(
        disagreeing_hours(trips, hours).select(*HOUR_KEY)
    )
    rebuilt = hourly_rollup(
        mismatched_hours.join(with_pickup_hour(trips), HOUR_KEY, "left_semi")
    )
    return prepare_for_storage(
        with_hour_ids(rebuilt, first_id), HOURLY_TABLE
    ).unionByName(mismatched_hours.join(hours, HOUR_KEY, "left_anti"))


class MergedHours:
    """An hourly table with exactly one row per date and hour, maintained by batch upserts.

    Exact sums and weights are stored alongside the rounded measures, so merging adds no rounding error.
    """

    SCHEMA = make_struct(
        **HOUR_KEY_TYPES, **HOURLY_MEASURE_TYPES, outcome=TEXT, **PARTIAL_AGG_TYPES
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    def start(self, hours: DataFrame) -> bool:
        """Initialize from an append-only hourly table. Return False if already initialized."""
        initial_partials = compute_stored_partials(
            hours, F.lit("kept").alias("outcome")
        )
        return self._table.update(
            "start", lambda current: _merge_hourly_partials(current, initial_partials)
        )

    def merge(self, batch_name: str, trips: DataFrame) -> bool:
        """Upsert the hourly aggregates of the clean ``trips``. Return False if the batch was already merged."""
        batch_partials = compute_trip_partials(trips).withColumn(
            "outcome", F.lit("inserted")
        )
        return self._table.update(
            f"batch-{batch_name}",
            lambda current: _merge_hourly_partials(current, batch_partials),
        )

    def read(self) -> DataFrame:
        """Return the measures with each row's ``outcome`` from the last merge: inserted, updated or kept."""
        return self._table.read().drop(*PARTIAL_AGG_TYPES)


def _merge_hourly_partials(current: DataFrame, partials: DataFrame) -> DataFrame:
    combined = current.selectExpr(
        *HOUR_KEY, *PARTIAL_AGG_TYPES, "'kept' as outcome"
    ).unionByName(partials)
    outcome = F.expr(
        "if(count(*) > 1, 'updated', if(any(outcome = 'kept'), 'kept', 'inserted')) as outcome"
    )
    return merge_partials(combined, outcome).select("*", *finalize_measures())


def find_reloaded_trips(trips: DataFrame) -> DataFrame:
    """Return stored trips that duplicate a trip from an earlier load, with the original's id as ``kept_id``.

    Identical trips within one load may be legitimate, and rows without a load timestamp cannot be
    ordered, so neither is reported. A first pass shuffles only hashes to find the few trips that may
    span multiple loads; only those candidates are compared on all data columns.
    """
    hashed = trips.filter("inserted_at is not null").withColumn(
        "digest", F.xxhash64(*TRIPS_TABLE.data.names)
    )
    multi_load_flags = hashed.groupBy("digest").agg(
        F.expr("min(inserted_at) < max(inserted_at) as in_several_loads")
    )
    candidate_hashes = LookupTable.computed(
        multi_load_flags.filter("in_several_loads").select("digest")
    )
    candidates = materialize(candidate_hashes.join(hashed, ["digest"], "left_semi"))

    # Use a struct as the join key for null-safe equality.
    candidates = candidates.withColumn("trip", F.struct(*TRIPS_TABLE.data.names))
    originals = LookupTable.computed(
        candidates.groupBy("trip").agg(F.expr("min(struct(inserted_at, id)) as first"))
    )
    duplicates = originals.join(candidates, ["trip"]).filter(
        "inserted_at > first.inserted_at"
    )
    return duplicates.selectExpr(*trips.columns, "first.id as kept_id")


def purge_reloaded(
    trips: DataFrame, output_path: str, duplicates_path: str
) -> DataFrame:
    """Write the trips deduplicated across loads, save the duplicates separately, and return the duplicates."""
    duplicates = write_table(find_reloaded_trips(trips), duplicates_path)
    by_date(trips.join(duplicates.select("id"), "id", "left_anti")).parquet(output_path)
    return duplicates


def export_chronological(hours: DataFrame, path: str) -> DataFrame:
    """Write hourly rows so that file name order is chronological, and return them with ``row_no``.

    Each row number is the row's position in its file plus the row count of all preceding files,
    so the single-partition window processes only one count per file.
    """
    spark = hours.sparkSession
    with setting(
        spark,
        SHUFFLE_PARTITIONS,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS)), _MAX_EXPORT_FILES),
    ):
        written = write_table(hours.orderBy(*HOUR_KEY, "id"), path)
    indexed = written.selectExpr(
        "*", "_metadata.file_name as file", "_metadata.row_index as place"
    )
    rows_per_file = indexed.groupBy("file").count()
    file_offsets = rows_per_file.select(
        "file",
        (F.sum("count").over(Window.orderBy("file")) - F.col("count")).alias(
            "rows_before"
        ),
    )
    with_offsets = LookupTable.computed(file_offsets).join(indexed, ["file"])
    return with_offsets.selectExpr("rows_before + place + 1 as row_no", *hours.columns)
