"""Tests for the three serving queries and their argument validation."""

from __future__ import annotations

from datetime import timedelta

import pytest

from curbline.operators.serving import daily_summary, hourly_stats, recent_trips
from tests.rows import (
    DAY,
    at,
    column,
    make_trip,
    stored_hours,
    stored_trips,
    collect_sorted,
)

NEXT_DAY = DAY + timedelta(1)


@pytest.fixture
def hours(spark):
    return stored_hours(
        spark,
        [
            {"pickup_hour": 7},
            {"pickup_hour": 0},
            {"pickup_date": NEXT_DAY},
            {"pickup_hour": 0},
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "ids"),
    [
        ({}, [3, 2, 4, 1]),
        ({"date": ""}, [3, 2, 4, 1]),
        ({"date": DAY}, [2, 4, 1]),
        ({"hour": 0}, [2, 4]),
        ({"date": "2017-03-10", "hour": 7}, [1]),
        ({"date": "1999-01-01"}, []),
        ({"limit": 2}, [3, 2]),
        ({"limit": 0}, []),
    ],
)
def test_hourly_stats_filters_and_sorts_rows(hours, arguments, ids):
    assert column(hourly_stats(hours, **arguments), "id") == ids


@pytest.mark.parametrize(
    "arguments",
    [
        {"hour": 24},
        {"hour": -1},
        {"hour": "7"},
        {"limit": -1},
        {"limit": 1001},
        {"limit": True},
        {"date": "2017-02-30"},
        {"date": "2017-03-10' or '1'='1"},
    ],
)
def test_hourly_stats_rejects_invalid_arguments(hours, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        hourly_stats(hours, **arguments)


def test_recent_trips_and_daily_summary_reject_invalid_arguments(spark, hours):
    with pytest.raises(ValueError, match="limit"):
        recent_trips(stored_trips(spark, []), limit=501)
    with pytest.raises(ValueError, match="date"):
        daily_summary(hours, "yesterday")


def test_daily_summary_defaults_to_latest_thirty_dates_with_data(spark):
    dates = [DAY - timedelta(3 * i) for i in range(31)]
    hourly_df = stored_hours(spark, [{"pickup_date": date} for date in dates])
    assert column(daily_summary(hourly_df), "pickup_date") == dates[:30]
    assert collect_sorted(daily_summary(hourly_df, dates[30])) == [
        (dates[30], None, None, None)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_recent_trips_tie_breaking_is_independent_of_partitioning(spark, partitions):
    tied_trips = [make_trip(at("07:00"), origin=origin) for origin in (None, 3, 2, 2)]
    trips_df = stored_trips(spark, [*tied_trips, make_trip(at("07:01"))]).repartition(
        partitions
    )
    assert column(recent_trips(trips_df, limit=4), "id") == [5, 3, 4, 2]


def test_date_filter_uses_stored_pickup_date(spark):
    trips_df = stored_trips(
        spark,
        [
            make_trip(at("07:00"), pickup_date=None),
            make_trip(at("07:00", days=1), pickup_date=DAY),
        ],
    )
    assert column(recent_trips(trips_df, DAY), "id") == [2]
