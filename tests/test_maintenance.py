"""Tests for the output and idempotency of the maintenance jobs."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from curbline.operators.cleaning import clean_messages
from curbline.operators.rollups import daily_rollup
from curbline.operators.storage import next_id
from curbline.plans import maintenance
from curbline.schemas import TRIPS_TABLE
from curbline.sources.datasets import read_table
from tests.rows import column, make_messages, payload, stored_hours, collect_sorted


def delivery(spark, *fares, **overrides):
    return clean_messages(
        make_messages(
            spark, *[payload(fare_amount=fare, **overrides) for fare in fares]
        )
    )


def test_merge_weights_by_trip_count_and_is_idempotent(spark, tmp_path):
    hourly_table = maintenance.MergedHours(spark, str(tmp_path))
    hourly_table.start(
        stored_hours(spark, [{"trip_count": 3, "avg_fare": 10}, {"pickup_hour": 6}])
    )
    batch = delivery(spark, 30).unionByName(
        delivery(spark, 5, pickup_datetime="2017-03-10 08:00:00")
    )
    assert hourly_table.merge("monday", batch)
    assert not maintenance.MergedHours(spark, str(tmp_path)).merge("monday", batch)
    assert collect_sorted(
        hourly_table.read(), "pickup_hour", "trip_count", "avg_fare", "outcome"
    ) == [
        (6, None, None, "kept"),
        (7, 4, 15, "updated"),
        (8, 1, 5, "inserted"),
    ]


def test_incremental_merges_do_not_accumulate_rounding_error(spark, tmp_path):
    hourly_table = maintenance.MergedHours(spark, str(tmp_path))
    hourly_table.merge("first", delivery(spark, 0.01, 0.02))
    hourly_table.merge("second", delivery(spark, 0.01))
    assert column(hourly_table.read(), "avg_fare") == [Decimal("0.01")]


def test_compaction_preserves_daily_totals(spark, awkward_data):
    hourly_df = read_table(spark, awkward_data, "stored_hours")
    before, after = (
        daily_rollup(df).drop("avg_fare")
        for df in (hourly_df, maintenance.compact_hours(hourly_df))
    )
    assert collect_sorted(after) == collect_sorted(before)


def test_exported_files_are_chronological_when_sorted_by_name(
    spark, configure, tmp_path, awkward_data
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hourly_df = read_table(spark, awkward_data, "stored_hours")
    numbered_df = maintenance.export_chronological(hourly_df, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    ids = [row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()]
    assert len(files) > 1
    assert ids == [
        row[-1] for row in collect_sorted(hourly_df, "pickup_date", "pickup_hour", "id")
    ]
    assert collect_sorted(numbered_df, "row_no", "id") == list(enumerate(ids, 1))
