"""Tests for reports and audits against hand-computed results, covering nulls, ties and thresholds."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from curbline.quality import raw
from curbline.reports import demand, routes
from curbline.schemas import CITY_ZONE_SCHEMA, GEO_TRIP_SCHEMA, ZONE_TRIP_SCHEMA
from tests.rows import (
    DAY,
    at,
    make_trip,
    stored_hours,
    stored_trips,
    table,
    collect_sorted,
)

FRIDAY = 5


def day(day_offset: int) -> date:
    return DAY + timedelta(day_offset)


def make_hourly_rows(spark, *rows: tuple):
    """Build an hourly DataFrame from (days after ``DAY``, hour, trip count[, average fare[, revenue]]) tuples."""
    column_names = "pickup_hour", "trip_count", "avg_fare", "total_revenue"
    return stored_hours(
        spark,
        [
            dict(zip(column_names, values), pickup_date=day(day_offset))
            for day_offset, *values in rows
        ],
    )


def test_peak_hour_breaks_ties_by_earliest_hour_and_uses_weighted_average_fare(spark):
    hourly_df = make_hourly_rows(
        spark,
        (0, 9, 4, 1, 1),
        (0, 7, 1, 10, 5),
        (0, 7, 1, 10.01),
        (0, 7, 2),
        (0, 7, 0, 99),
        (1, 3, None, 8),
    )
    assert collect_sorted(demand.busiest_hours(hourly_df)) == [
        (DAY, 7, 4, Decimal("10.01"), 5, 8),
        (day(1), 3, 0, None, None, 0),
    ]


def test_totals_roll_up_at_every_grain_and_all_null_groups_stay_null(spark):
    hourly_df = make_hourly_rows(
        spark, (0, 7, 1, 10, 12), (0, 7, 1, 10, 12), (1, 7, 2, 20.01, 50), (22, 7, None)
    )
    grand_totals = 4, Decimal("15.01"), 74
    assert collect_sorted(demand.totals_by_period(hourly_df)) == [
        ("all", None, 3, *grand_totals),
        ("day", DAY, 1, 2, 10, 24),
        ("day", day(1), 1, 2, Decimal("20.01"), 50),
        ("day", date(2017, 4, 1), 1, None, None, None),
        ("month", date(2017, 3, 1), 2, *grand_totals),
        ("month", date(2017, 4, 1), 1, None, None, None),
        ("year", date(2017, 1, 1), 3, *grand_totals),
    ]


def test_weekly_trend_uses_calendar_days_and_avoids_division_by_zero(spark):
    hourly_df = make_hourly_rows(
        spark, (0, 7, None), (1, 7, 4, 1, 40), (7, 7, 3, 1, 30), (8, 7, 6), (20, 7, 1)
    )
    assert collect_sorted(demand.weekly_trend(hourly_df)) == [
        (DAY, 0, 0, 0, 0, None, None),
        (day(1), 4, 40, 4, 40, None, None),
        (day(7), 3, 30, 7, 70, 0, None),
        (day(8), 6, 0, 9, 30, 4, 1.5),
        (day(20), 1, 0, 1, 0, None, None),
    ]


def test_hour_is_outlier_only_beyond_five_deviations(spark):
    rows_7am = [
        (7 * week, 7, trip_count)
        for week, trip_count in enumerate([10, 10, 10, 15, 16])
    ]
    rows_8am = [
        (7 * week, 8, trip_count) for week, trip_count in enumerate([20, 22, 24, 26])
    ]
    outliers_df = demand.find_outlier_hours(
        make_hourly_rows(spark, *rows_7am, *rows_8am)
    )
    assert collect_sorted(outliers_df) == [
        (day(28), 7, 16, 10, 0, 6),
        (day(28), 8, 0, 22, 2, -11),
    ]


def test_weekday_hour_average_counts_missing_hours_as_zero(spark):
    hourly_df = make_hourly_rows(
        spark, (0, 7, 3, 1, 30), (0, 7, 2), (7, 8, None), (2, 7, 1)
    )
    expected = [(FRIDAY, 7, 2, 5, 30, 2.5), (FRIDAY, 8, 2, 0, 0, 0), (7, 7, 1, 1, 0, 1)]
    assert collect_sorted(demand.demand_by_weekday_hour(hourly_df)) == expected


def test_top_five_destinations_break_ties_by_lowest_id_and_compute_share_before_limit(
    spark,
):
    trips = [
        make_trip(at("07:00"), target=destination)
        for destination in (7, 6, 5, 4, 3, 2, None)
    ]
    trips += [make_trip(at("07:00"), target=7, total_amount=9)] * 2
    zones_df = table(
        spark,
        CITY_ZONE_SCHEMA,
        [{"location_id": location_id, "zone_name": "Docks"} for location_id in (1, 2)],
    )
    assert collect_sorted(
        routes.top_destinations(stored_trips(spark, trips), zones_df)
    ) == [
        (1, 1, 7, "Docks", None, 3, 3 / 8, 18),
        (1, 2, 2, "Docks", "Docks", 1, 1 / 8, None),
        *[
            (1, destination, destination, "Docks", None, 1, 1 / 8, None)
            for destination in (3, 4, 5)
        ],
    ]


def test_refunds_match_charges_one_to_one_with_null_safe_keys(spark):
    rows = [
        {"fare_amount": fare}
        for fare in (
            5.0,
            5.0,
            5.0,
            -5.0,
            -5.0,
            -7.0,
            8.0,
            0.0,
            -math.inf,
            math.nan,
            None,
        )
    ]
    rows.append({"fare_amount": 7.0, "tpep_pickup_datetime": " "})
    matched_df = raw.match_refunds(table(spark, ZONE_TRIP_SCHEMA, rows))
    assert collect_sorted(matched_df) == [
        (*[None] * 4, 5, 3, 2, 2, 10),
        (*[None] * 4, 7, 0, 1, 0, 0),
    ]


def test_totals_audit_has_half_cent_tolerance_and_treats_invalid_charges_as_zero(spark):
    totals = 10.004, 9.996, 10.5, 8.0, math.nan, None
    rows = [
        {"fare_amount": 10.0, "extra": math.inf, "total_amount": total}
        for total in totals
    ]
    audit_df = raw.audit_totals(
        table(
            spark,
            ZONE_TRIP_SCHEMA,
            [*rows, {"vendorid": 1, "total_amount": 0.0}, {"vendorid": 2}],
        )
    )
    assert collect_sorted(audit_df) == [(None, 4, 1, 1, 0.5, 2), (1, 1, 0, 0, 0, 0)]


def test_trip_is_flagged_impossible_only_beyond_each_threshold(spark):
    def make_raw_trip(dropoff_time: str, miles: float, **coordinates: float) -> dict:
        timestamps = {
            "tpep_pickup_datetime": f"{DAY} 07:00:00",
            "tpep_dropoff_datetime": f"{DAY} {dropoff_time}",
        }
        return (
            timestamps
            | {"trip_distance": miles, "fare_amount": 5.0, "passenger_count": 1.0}
            | coordinates
        )

    # A tenth of a degree of latitude is 6.909 miles.
    northbound = dict(
        pickup_longitude=-74.0,
        pickup_latitude=38.0,
        dropoff_longitude=-74.0,
        dropoff_latitude=38.1,
    )
    valid_trips = [
        make_raw_trip("13:00:00", 1.0),
        make_raw_trip("07:06:00", 10.0),
        make_raw_trip("07:30:00", 6.41, **northbound),
        make_raw_trip("07:00:00", 0.0),
    ]
    invalid_trips = [
        make_raw_trip("07:00:00.9", 1.0),
        make_raw_trip("13:00:01", 1.0),
        make_raw_trip("07:05:59", 10.0),
        make_raw_trip("07:30:00", 6.4, **northbound),
    ]
    flagged_df = raw.find_impossible_trips(
        table(spark, GEO_TRIP_SCHEMA, valid_trips + invalid_trips)
    )
    assert collect_sorted(flagged_df, "duration_secs", "problem", "straight_miles") == [
        (0, "no_duration", None),
        (359, "too_fast", None),
        (1800, "too_short", pytest.approx(6.909, abs=0.001)),
        (21_601, "too_long", None),
    ]
