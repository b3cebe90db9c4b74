"""Generate a small dataset rich in edge cases: nulls, ties, duplicates, boundary values and one skewed route.

All data is synthetic, including the corrupted payloads and lines. Timestamps use coarse intervals so
that many fall exactly on a boundary, and they cover a DST gap in the test session's time zone.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.sources.datasets import SCHEMAS
from tests.rows import boundary, make_square

FILES_PER_TABLE = 3
START_TIMES = [
    datetime(2017, 3, day, hour)
    for day, hour in ((3, 8), (9, 23), (10, 8), (12, 1), (15, 23), (16, 23))
]
RARE_START_TIMES = [
    datetime(1969, 12, 31, 23),
    datetime(2016, 12, 30),
    datetime(2038, 6, 2),
]
LOAD_TIMES = [
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 3, 20, 4),
    datetime(2017, 3, 21, 4, 0, 0, 1),
]
LOCATIONS = [*range(1, 17), -74, 0, 999]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
INVALID_TIMESTAMPS = [
    None,
    "",
    "nan",
    "03/12/2017 02:30:00 AM",
    "03/10/2017 12:05:00 PM",
    "2017-02-30 10:00:00",
    "0000-00-00",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"{}",
    b"[1, 2]",
    b"7",
    b'{"fare_amount": 5',
    b"\x1f\x8b\xfe\xff",
    b"{} {}",
]

HEADERS = [
    "tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,"
    "fare_amount,tip_amount,total_amount",
    '"a ""note"", quoted",FARE_AMOUNT,"trip_distance",Passenger_Count,lpep_dropoff_datetime,TPEP_PICKUP_TIME',
    "pickup_datetime,dropoff_datetime,fare_amount, tip_amount,pickup_longitude,,note,note",
    "pickup_datetime,fare_amount,pulocationid,pickup_longitude",
    "pickup_datetime,total_amount",
    "fare_amount",
    "",
]


class _RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def blanked(self, row: dict, *required_columns: str) -> dict:
        return {
            name: value if name in required_columns or self.random() > 0.05 else None
            for name, value in row.items()
        }

    def cents(self, min_amount: int, max_amount: int) -> Decimal:
        return Decimal(self.randint(min_amount * 100, max_amount * 100)).scaleb(-2)

    def times(self) -> tuple[datetime, datetime]:
        base_time = self.choice(
            RARE_START_TIMES if self.random() < 0.04 else START_TIMES
        )
        pickup = base_time + timedelta(
            seconds=150 * self.randrange(60), microseconds=self.mostly(0, 1, 750_000)
        )
        duration_secs = self.mostly(
            150 * self.randint(1, 12), 0, -300, 60, 10_800, 21_600, 90_000, 150.5
        )
        return pickup, pickup + timedelta(seconds=duration_secs)

    def time_text(self, dt: datetime) -> str | None:
        variants = [
            dt.isoformat(),
            f"{dt.isoformat()}Z",
            f" {dt} ",
            str(dt)[:16],
            str(dt.date()),
        ]
        return self.mostly(str(dt), *variants, f"{dt}+05:30", *INVALID_TIMESTAMPS)

    def route(self) -> tuple[int, int]:
        return (
            (1, 2)
            if self.random() < 1 / 3
            else (self.choice(LOCATIONS), self.choice(LOCATIONS))
        )

    def readings(self) -> dict:
        return {
            "passenger_count": self.mostly(
                self.randint(1, 6), 0, 7, -1, 1.9, 6.5, 2**40, *INVALID_NUMBERS
            ),
            "trip_distance": self.mostly(
                self.randint(1, 9000) / 1000,
                0.0,
                -0.0,
                200.0,
                199.99,
                0.004,
                *INVALID_NUMBERS,
            ),
            "fare_amount": self.mostly(
                self.randint(5, 40) / 2,
                0.0,
                -7.5,
                0.01,
                1.005,
                0.1234567,
                *INVALID_NUMBERS,
            ),
            "tip_amount": self.mostly(
                self.choice([0.0, 0.0, 1.0, 2.675, 3.33]), -1.005, *INVALID_NUMBERS
            ),
            "total_amount": self.mostly(
                self.randint(300, 4000) / 100, -2.5, 12345.675, *INVALID_NUMBERS
            ),
        }

    def point(self) -> tuple[float | None, float | None]:
        """Return coordinates, usually in one dense cluster, otherwise on zone boundaries, out of bounds or invalid."""
        if self.random() < 0.6:
            return round(-74 + self.randrange(40) / 1000, 3), round(
                38 + self.randrange(40) / 1000, 3
            )
        grid_point = -74 + self.randrange(-2, 20) / 32, 38 + self.randrange(-2, 14) / 32
        return self.mostly(
            grid_point,
            (0.0, 0.0),
            (-74.0, None),
            (math.nan, 38.0),
            (-74.0, 381.0),
            (180.0, -90.0),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20


def _generate_zones(dice: _RandomDataGenerator) -> list[dict]:
    polygons = [
        make_square(-74 + x / 8, 38 + y / 8, 1 / 8) for x in range(3) for y in range(3)
    ]
    polygons += [
        make_square(-73.9375, 37.9375, 1 / 8),
        boundary(
            (-73.625, 38.0),
            (-73.375, 38.0),
            (-73.5625, 38.125),
            (-73.375, 38.25),
            (-73.625, 38.25),
        ),
        boundary((-75.0, 37.0), (-73.0, 39.0)),
        boundary((-75.0, 37.0), (-73.0, math.nan), (-73.0, 39.0)),
        [*make_square(-75.0, 37.0, 3.0), None],
        [],
        None,
    ]
    districts = ["Old Town", "old town", "Côte, Nord", None]
    return [
        {
            "location_id": zone_id,
            "district": dice.choice(districts),
            "zone_name": dice.choice("AB"),
            "boundary": polygon,
        }
        for zone_id, polygon in enumerate(polygons, 1)
    ]


def _generate_stored_trips(dice: _RandomDataGenerator) -> list[dict]:
    def generate_trip() -> dict:
        (pickup, dropoff), (origin, destination) = dice.times(), dice.route()
        row = {
            "pickup_dt": pickup,
            "dropoff_dt": dropoff,
            "pickup_location": origin,
            "dropoff_location": destination,
            "trip_distance": dice.mostly(dice.cents(0, 9), Decimal(0), Decimal("-0.5")),
            "trip_duration_mins": round(
                Decimal((dropoff - pickup) / timedelta(minutes=1)), 2
            ),
            "fare_amount": dice.mostly(
                Decimal(dice.randint(8, 12)), Decimal(0), Decimal(-3), Decimal("250.01")
            ),
            "tip_amount": dice.choice([Decimal(0), dice.cents(-1, 5)]),
            "total_amount": dice.cents(3, 40),
            "passenger_count": dice.randint(1, 6),
            "pickup_date": dice.mostly(pickup.date(), date(2017, 3, 10)),
            "pickup_hour": dice.mostly(pickup.hour, 0),
        }
        return dice.blanked(row, "pickup_dt", "dropoff_dt")

    rows = dice.with_copies([generate_trip() for _ in range(500)])
    ids = dice.sample(range(-50, 5000), len(rows))
    return [
        row | {"id": row_id, "inserted_at": dice.choice([*LOAD_TIMES, None])}
        for row_id, row in zip(ids, rows)
    ]


def _generate_stored_hours(dice: _RandomDataGenerator) -> list[dict]:
    dates = [
        date(2016, 12, 30) + timedelta(days)
        for days in (0, *dice.sample(range(1, 80), 40))
    ]

    def generate_hourly_row(row_id: int) -> dict:
        row = {
            "id": row_id,
            "pickup_date": dice.choice(dates),
            "pickup_hour": dice.mostly(dice.choice([0, 2, 7, 8, 23]), 24, -1),
            "pickup_location": dice.mostly(None, 5),
            "trip_count": dice.mostly(dice.randint(1, 4), 0, -2, 90),
            **{
                name: dice.cents(-1, 20)
                for name in ("avg_fare", "avg_tip", "avg_distance", "avg_duration_mins")
            },
            "total_revenue": dice.cents(-5, 300),
            "avg_passengers": dice.cents(1, 6),
            "inserted_at": dice.choice(LOAD_TIMES),
        }
        return dice.blanked(row, "id", "pickup_date", "pickup_hour")

    return [generate_hourly_row(row_id) for row_id in dice.sample(range(2000), 300)]


def _generate_metered_trips(
    dice: _RandomDataGenerator, generate_location_fields
) -> list[dict]:
    def generate_trip() -> dict:
        pickup, dropoff = dice.times()
        row = {
            "vendorid": dice.randint(1, 2),
            "payment_type": dice.randint(1, 2),
            "tpep_pickup_datetime": dice.time_text(pickup),
            "tpep_dropoff_datetime": dice.time_text(dropoff),
            **{
                name: dice.mostly(0.5, *INVALID_NUMBERS)
                for name in ("extra", "tax_amount", "tolls_amount", "surcharge")
            },
            **dice.readings(),
            **generate_location_fields(),
        }
        row["total_amount"] = dice.mostly(
            row["total_amount"], 999_999.994, 999_999.995, -1e6
        )
        return dice.blanked(row)

    rows = dice.with_copies([generate_trip() for _ in range(500)])
    return rows + [
        row | {"fare_amount": -row["fare_amount"]}
        for row in dice.choices(rows, k=40)
        if row["fare_amount"]
    ]


def _generate_zone_trips(dice: _RandomDataGenerator) -> list[dict]:
    return _generate_metered_trips(
        dice, lambda: dict(zip(("pulocationid", "dolocationid"), dice.route()))
    )


def _generate_geo_trips(dice: _RandomDataGenerator) -> list[dict]:
    columns = (
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )
    return _generate_metered_trips(
        dice, lambda: dict(zip(columns, (*dice.point(), *dice.point())))
    )


def _messages(dice: _RandomDataGenerator) -> list[dict]:
    def generate_message() -> tuple[datetime, bytes | None]:
        pickup, dropoff = dice.times()
        fields = {
            "pickup_datetime": dice.time_text(pickup),
            "dropoff_datetime": dice.time_text(dropoff),
            "pickup_location": dice.choice(
                [7, 7.0, -73.5, -74.5, -73.98, "7", math.nan]
            ),
            "dropoff_location": dice.mostly(12.0, [12], {"id": 12}, True),
            **dice.readings(),
        }
        fields[dice.mostly("fare_amount", "Fare_Amount")] = dice.mostly(
            fields.pop("fare_amount"), "9.5", "NaN"
        )
        sent_at = min(pickup, START_TIMES[-1] + timedelta(hours=3)) + timedelta(
            minutes=dice.choice([-5, 15, 30, 120, 1500])
        )
        return sent_at, dice.mostly(json.dumps(fields).encode(), *MALFORMED_PAYLOADS)

    messages = [generate_message() for _ in range(500)]
    messages += [
        (sent_at + timedelta(hours=dice.choice([0, 23, 24, 46])), payload)
        for sent_at, payload in messages[:40] * 3
    ]
    messages.sort(
        key=lambda message: message[0] + timedelta(minutes=dice.randrange(10))
    )
    offsets = {0: 2**18 - 100, 1: 5_000_000_000, 7: 0}
    rows = []
    for sent_at, payload in messages:
        partition = dice.choice(list(offsets))
        offsets[partition] += dice.mostly(1, 2, 40)
        rows.append(
            {
                "log_partition": partition,
                "log_offset": offsets[partition],
                "sent_at": sent_at,
                "payload": payload,
            }
        )
    return rows


def _generate_file_lines(dice: _RandomDataGenerator) -> list[dict]:
    def generate_line(header: str) -> str:
        pickup, dropoff = dice.times()
        values = {
            "pickup_": dice.time_text(pickup),
            "dropoff_": dice.time_text(dropoff),
            **dice.readings(),
        }

        def generate_field(column: str) -> str:
            if "note" in column:
                return '"Straße, ""Nord"" ☂"'
            if "lo" in column:
                return dice.mostly("7", " 7 ", "1e1", "$7", "1e999", "")
            value = next(
                (value for substring, value in values.items() if substring in column),
                None,
            )
            return "" if value is None else dice.mostly(str(value), f'"{value}"')

        fields = [
            generate_field(column)
            for column in header.lower().replace(", quoted", "").split(",")
        ]
        return dice.mostly(
            ",".join(fields), "", header, ",".join(fields[:2]), ",".join(fields * 2)
        )

    files = {
        f"trips [{index}].csv": [header, *(generate_line(header) for _ in range(80))]
        for index, header in enumerate(HEADERS)
    }
    base_lines = files["trips [0].csv"]
    files |= {
        "Z": base_lines,
        "é": base_lines,
        "cut": base_lines[:30],
        "cut more": base_lines[:2],
        "header": base_lines[:1],
    }
    files |= {
        "fork": [*base_lines[:30], "x"],
        "swapped": [*base_lines[:2], base_lines[3], base_lines[2]],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in zip(
            sorted(dice.sample(range(-9, 10**6), len(lines))), lines
        )
    ]


_BUILDERS = {
    "city_zones": _generate_zones,
    "stored_trips": _generate_stored_trips,
    "stored_hours": _generate_stored_hours,
    "zone_trips": _generate_zone_trips,
    "geo_trips": _generate_geo_trips,
    "trip_messages": _messages,
    "trip_lines": _generate_file_lines,
}


def write_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write a table to the data directory as multiple Parquet part files."""
    (data_dir / f"{table_name}.parquet").mkdir()
    for part in range(FILES_PER_TABLE):
        part_table = pa.Table.from_pylist(
            rows[part::FILES_PER_TABLE], to_arrow_schema(SCHEMAS[table_name])
        )
        pq.write_table(
            part_table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
        )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    dice = _RandomDataGenerator(seed)
    for table_name, build_rows in _BUILDERS.items():
        rows = build_rows(dice)
        dice.shuffle(rows)
        write_rows(data_dir, table_name, rows)
