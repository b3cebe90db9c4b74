"""Tests for the trip data lifecycle: backfill, rollback, expiration and release."""

from __future__ import annotations

import pytest
from curbline.plans.release import release_trips
from curbline.schemas import (
    GEO_TRIP_SCHEMA,
    HOURLY_TABLE,
    TRIPS_TABLE,
    ZONE_TRIP_SCHEMA,
)
from curbline.sources.datasets import read_table
from tests.rows import (
    DAY,
    at,
    make_zones,
    make_trip,
    stored_trips,
    table,
    collect_sorted,
)


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted(df, "id")]


def test_release_generalizes_only_trips_not_released_at_finer_levels(spark, tmp_path):
    same_route = [
        make_trip(at(f"07:0{minute}"), trip_distance=2.99, fare_amount=-0.5)
        for minute in range(5)
    ]
    same_hour = [
        make_trip(at(f"08:0{minute}"), origin=1 + minute % 2) for minute in range(5)
    ]
    same_day = [make_trip(at(f"1{hour}:00"), origin=None) for hour in range(5)]
    too_few_distinct = [make_trip(at("07:30"), origin=2)] * 6
    trips = stored_trips(spark, [*same_route, *same_hour, *same_day, *too_few_distinct])
    release = release_trips(
        trips, make_zones(spark, ["A", "A"]), str(tmp_path / "release")
    )
    assert (release.released, release.withheld) == (15, 6)
    assert collect_sorted(release.trips) == [
        *[(1, DAY, 7, "A", "A", 1, 2, 2, -1)] * 5,
        *[(2, DAY, 8, "A", "A", None, None, None, None)] * 5,
        *[(3, DAY, None, None, "A", None, None, None, None)] * 5,
    ]
