"""Serving queries for applications: hourly statistics, the daily summary and recent trips.

Filters compare a stored column with a typed literal, which enables partition pruning and JDBC predicate
pushdown. Every sort is followed by a limit, so each task keeps only its top N rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.rollups import daily_rollup
from curbline.schemas import TRIPS_TABLE

DEFAULT_HOURS, MAX_HOURS = 100, 1000
DEFAULT_TRIPS, MAX_TRIPS = 50, 500
SUMMARY_DAYS = 30

DateFilter = dt.date | str | None


def _validate_int_range(name: str, value: int, max_value: int) -> int:
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or not 0 <= value <= max_value
    ):
        raise ValueError(
            f"{name} must be a whole number from 0 to {max_value}, got {value!r}"
        )
    return value


def filter_by_date(df: DataFrame, date: DateFilter) -> DataFrame:
    """Filter on the stored ``pickup_date``. ``None`` or an empty string disables the filter."""
    if date is None or date == "":
        return df
    try:
        parsed_date = dt.date.fromisoformat(str(date))
    except ValueError:
        raise ValueError(
            f"date must be a calendar date such as 2017-03-10, got {date!r}"
        ) from None
    return df.filter(f"pickup_date = date'{parsed_date}'")


def filter_by_hour(df: DataFrame, hour: int | None) -> DataFrame:
    """Filter on ``pickup_hour``. Only ``None`` disables the filter; 0 is midnight."""
    return (
        df
        if hour is None
        else df.filter(F.col("pickup_hour") == _validate_int_range("hour", hour, 23))
    )


def get_latest_hours(hours: DataFrame, limit: int = DEFAULT_HOURS) -> DataFrame:
    """Return up to ``limit`` hourly rows, ordered by date descending, then hour ascending."""
    return hours.orderBy(F.desc("pickup_date"), "pickup_hour", "id").limit(
        _validate_int_range("limit", limit, MAX_HOURS)
    )


def get_latest_days(days: DataFrame) -> DataFrame:
    """Return the latest ``SUMMARY_DAYS`` dates that have data, newest first."""
    return days.orderBy(F.desc("pickup_date")).limit(SUMMARY_DAYS)


def get_latest_trips(trips: DataFrame, limit: int = DEFAULT_TRIPS) -> DataFrame:
    """Return the latest trips by pickup time. Other columns break ties, so partitioning does not affect the result."""
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in (*TRIPS_TABLE.data.names, "id")
        if name != "pickup_dt"
    ]
    return trips.orderBy(F.desc("pickup_dt"), *tiebreakers).limit(
        _validate_int_range("limit", limit, MAX_TRIPS)
    )


def hourly_stats(
    hours: DataFrame,
    date: DateFilter = None,
    hour: int | None = None,
    limit: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return stored hourly rows, optionally filtered by date or hour. Invalid arguments raise ``ValueError``."""
    return get_latest_hours(filter_by_hour(filter_by_date(hours, date), hour), limit)


def daily_summary(hours: DataFrame, date: DateFilter = None) -> DataFrame:
    """Return trip count, mean fare and revenue for one date, or for the latest 30 dates that have data."""
    return get_latest_days(daily_rollup(filter_by_date(hours, date)))


def recent_trips(
    trips: DataFrame, date: DateFilter = None, limit: int = DEFAULT_TRIPS
) -> DataFrame:
    """Return the latest stored trips by pickup time, optionally filtered by date."""
    return get_latest_trips(filter_by_date(trips, date), limit)
