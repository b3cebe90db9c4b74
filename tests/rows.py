"""Builders for small test inputs. All trips are synthetic."""

from __future__ import annotations

import io
import json
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from curbline.schemas import (
    CITY_ZONE_SCHEMA,
    FILE_LINE_SCHEMA,
    HOURLY_TABLE,
    MESSAGE_SCHEMA,
    TRIPS_TABLE,
)
from curbline.sources.datasets import create_dataframe

TRIP = {
    "pickup_datetime": "2017-03-10 07:00:00",
    "dropoff_datetime": "2017-03-10 07:12:30",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "pickup_location": -73.98,
    "dropoff_location": 12.0,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "total_amount": 12.8,
}
DAY = date(2017, 3, 10)


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the timestamp at ``time_of_day`` on ``DAY``, offset by ``days``."""
    return datetime.fromisoformat(f"{DAY} {time_of_day}") + timedelta(days)


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Missing columns are null, and decimal columns accept plain numbers."""

    def get_field_value(row: dict, field):
        value = row.get(field.name)
        return (
            Decimal(str(value))
            if isinstance(field.dataType, DecimalType) and value is not None
            else value
        )

    return create_dataframe(
        spark,
        [[get_field_value(row, field) for field in schema] for row in rows],
        schema,
    )


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def payload(**overrides) -> bytes:
    return json.dumps(TRIP | overrides).encode()


def make_messages(spark: SparkSession, *entries: bytes | dict | None) -> DataFrame:
    """Build messages from payloads or message dicts, defaulting to consecutive offsets in one partition."""
    rows = [
        {
            "log_partition": 0,
            "log_offset": offset,
            "sent_at": at("07:15"),
            "payload": payload(),
        }
        | (entry if isinstance(entry, dict) else {"payload": entry})
        for offset, entry in enumerate(entries)
    ]
    return table(spark, MESSAGE_SCHEMA, rows)


def make_trip(
    start: datetime,
    minutes: float = 10,
    origin: int | None = 1,
    target: int | None = 2,
    **overrides,
) -> dict:
    return {
        "pickup_dt": start,
        "dropoff_dt": start + timedelta(minutes=minutes),
        "pickup_location": origin,
        "dropoff_location": target,
        "trip_duration_mins": round(minutes, 2),
        "pickup_date": start.date(),
        "pickup_hour": start.hour,
    } | overrides


def stored_trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(
        spark,
        TRIPS_TABLE.schema,
        [{"id": row_id} | row for row_id, row in enumerate(rows, 1)],
    )


def stored_hours(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"pickup_date": DAY, "pickup_hour": 7}
    return table(
        spark,
        HOURLY_TABLE.schema,
        [{"id": row_id} | defaults | row for row_id, row in enumerate(rows, 1)],
    )


def boundary(*vertices: tuple) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def make_square(west: float, south: float, side: float = 1.0) -> list[dict]:
    return boundary(
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    )


def make_zones(spark: SparkSession, districts: list[str | None]) -> DataFrame:
    """Build adjacent square zones, one per entry in ``districts``, with IDs starting at 1."""
    rows = [
        {
            "location_id": location_id,
            "district": district,
            "boundary": make_square(10 + location_id / 100, 40.0, 0.01),
        }
        for location_id, district in enumerate(districts, 1)
    ]
    return table(spark, CITY_ZONE_SCHEMA, rows)


def make_file_lines(spark: SparkSession, **files: list[str]) -> DataFrame:
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_dataframe(spark, rows, FILE_LINE_SCHEMA)
