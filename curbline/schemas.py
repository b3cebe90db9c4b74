"""Schemas for all records and tables. All timestamps are local times without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(8, 2)
HOURLY_REVENUE = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table: its data columns, non-nullable columns and lookup columns."""

    name: str
    data: StructType
    required: tuple[str, ...]
    lookup: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The full schema, including the ``id`` and ``inserted_at`` columns added at load time."""
        return make_struct(
            id=BIGINT, **get_field_types(self.data), inserted_at=TIMESTAMP_NTZ
        )


RAW_TRIP_SCHEMA = make_struct(
    pickup_datetime=TEXT,
    dropoff_datetime=TEXT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    pickup_location=DOUBLE,
    dropoff_location=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
)

MESSAGE_SCHEMA = make_struct(
    log_partition=BIGINT, log_offset=BIGINT, sent_at=TIMESTAMP_NTZ, payload=BinaryType()
)
MESSAGE_KEY = ("log_partition", "log_offset")

FILE_LINE_SCHEMA = make_struct(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

HOUR_KEY_TYPES = {"pickup_date": DATE, "pickup_hour": INT}
HOUR_KEY = tuple(HOUR_KEY_TYPES)
ROUTE_KEY = ("pickup_location", "dropoff_location")

# A cleaned trip, before any rounding.
CLEAN_TRIP_SCHEMA = make_struct(
    pickup_dt=TIMESTAMP_NTZ,
    dropoff_dt=TIMESTAMP_NTZ,
    **{
        name: data_type
        for name, data_type in get_field_types(RAW_TRIP_SCHEMA).items()
        if data_type != TEXT
    },
    duration_secs=BIGINT,
    trip_duration_mins=DOUBLE,
    **HOUR_KEY_TYPES,
)

HOURLY_MEASURE_TYPES = {
    "trip_count": BIGINT,
    "avg_fare": AMOUNT,
    "avg_tip": AMOUNT,
    "avg_distance": AMOUNT,
    "avg_duration_mins": AMOUNT,
    "total_revenue": HOURLY_REVENUE,
    "avg_passengers": DecimalType(4, 2),
}

TRIPS_TABLE = TableSpec(
    name="clean_trips",
    data=make_struct(
        pickup_dt=TIMESTAMP_NTZ,
        dropoff_dt=TIMESTAMP_NTZ,
        pickup_location=BIGINT,
        dropoff_location=BIGINT,
        trip_distance=AMOUNT,
        trip_duration_mins=AMOUNT,
        fare_amount=AMOUNT,
        tip_amount=AMOUNT,
        total_amount=AMOUNT,
        passenger_count=INT,
        pickup_date=DATE,
        pickup_hour=INT,
    ),
    required=("pickup_dt", "dropoff_dt"),
    lookup=("pickup_date",),
)

HOURLY_TABLE = TableSpec(
    name="hourly_aggregates",
    data=make_struct(**HOUR_KEY_TYPES, pickup_location=BIGINT, **HOURLY_MEASURE_TYPES),
    required=HOUR_KEY,
    lookup=HOUR_KEY,
)

_METER_FIELD_TYPES = {
    "vendorid": BIGINT,
    "tpep_pickup_datetime": TEXT,
    "tpep_dropoff_datetime": TEXT,
    "passenger_count": DOUBLE,
    "trip_distance": DOUBLE,
    "ratecodeid": BIGINT,
    "store_and_fwd_flag": TEXT,
}
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "surcharge",
)
_BILLING_FIELD_TYPES = {
    "payment_type": BIGINT,
    **dict.fromkeys(CHARGE_COLUMNS, DOUBLE),
    "total_amount": DOUBLE,
}

ZONE_TRIP_SCHEMA = make_struct(
    **_METER_FIELD_TYPES,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    **_BILLING_FIELD_TYPES,
)

GEO_TRIP_SCHEMA = make_struct(
    **_METER_FIELD_TYPES,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    **_BILLING_FIELD_TYPES,
)

CITY_ZONE_SCHEMA = make_struct(
    location_id=BIGINT,
    district=TEXT,
    zone_name=TEXT,
    boundary=ArrayType(make_struct(lon=DOUBLE, lat=DOUBLE)),
)
