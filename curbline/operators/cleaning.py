"""Clean raw trips: parse timestamps, apply validation rules, and derive duration, date and hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import date_of, parse_timestamp_ntz, seconds_between
from curbline.operators.messages import decode_messages
from curbline.operators.projection import with_columns_once
from curbline.operators.records import to_raw_trips
from curbline.schemas import AMOUNT

# Columns with no upper bound in the rules, and the smallest magnitude that overflows their type after rounding.
UNBOUNDED_AMOUNTS = ("fare_amount", "tip_amount", "total_amount", "trip_duration_mins")
OVERSIZED_THRESHOLD = 10 ** (AMOUNT.precision - AMOUNT.scale) - 0.005
_MAX_LOCATION_ID = float(2**63 - 1)


@dataclass(frozen=True)
class CleaningRules:
    """Validation thresholds for trips. Fare and distance bounds are exclusive; passenger bounds are inclusive.

    A value too large for the trip table fails the load. With ``reject_oversized``, its trip is dropped instead.
    """

    min_fare: float = 0
    min_distance: float = 0
    max_distance: float = 200
    min_passengers: int = 1
    max_passengers: int = 6
    reject_oversized: bool = False

    @property
    def checks(self) -> dict[str, str]:
        """The SQL predicate of each rule, for trips with parsed timestamps. A null fails its rule."""
        checks = {
            "pickup": "pickup_dt is not null",
            "dropoff": "dropoff_dt is not null",
            "fare_present": "fare_amount is not null and not isnan(fare_amount)",
            "fare": f"fare_amount > {self.min_fare}",
            "distance": f"trip_distance > {self.min_distance} and trip_distance < {self.max_distance}",
            "passengers": f"passenger_count between {self.min_passengers} and {self.max_passengers}",
        }
        if self.reject_oversized:
            minutes = "(unix_timestamp(dropoff_dt) - unix_timestamp(pickup_dt)) / 60"
            magnitudes = ", ".join(
                f"abs({value})"
                for value in ("fare_amount", "tip_amount", "total_amount", minutes)
            )
            max_location = "greatest(abs(double(pickup_location)), abs(double(dropoff_location)), 0)"
            checks["size"] = (
                f"greatest({magnitudes}, 0) < {OVERSIZED_THRESHOLD} and {max_location} <= {_MAX_LOCATION_ID}"
            )
        return checks

    def passes(self, *names: str) -> str:
        """Return a SQL predicate requiring all the named rules, or every rule if none is named."""
        return " and ".join(f"({self.checks[name]})" for name in names or self.checks)


DEFAULT_RULES = CleaningRules()

# Cleaning keeps any duration. Speed and travel time analyses use only trips from one minute to three hours.
VALID_DURATION_FILTER = "trip_duration_mins between 1 and 180"


def parse_times(trips: DataFrame) -> DataFrame:
    """Replace the timestamp strings with ``pickup_dt`` and ``dropoff_dt``. Invalid strings become null."""
    parsed = with_columns_once(
        trips,
        pickup_dt=parse_timestamp_ntz("pickup_datetime"),
        dropoff_dt=parse_timestamp_ntz("dropoff_datetime"),
    )
    return parsed.drop("pickup_datetime", "dropoff_datetime")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_secs`` and ``trip_duration_mins``. Zero and negative durations stay."""
    with_seconds = trips.withColumn(
        "duration_secs", seconds_between("pickup_dt", "dropoff_dt")
    )
    return with_seconds.withColumn("trip_duration_mins", F.col("duration_secs") / 60)


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Set ``pickup_date`` and ``pickup_hour`` from ``pickup_dt``."""
    return trips.withColumns(
        {"pickup_date": date_of("pickup_dt"), "pickup_hour": F.hour("pickup_dt")}
    )


def filter_valid_trips(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep trips that pass every rule and add the derived columns. Timestamps must already be parsed."""
    return with_pickup_hour(with_duration(trips.filter(rules.passes())))


def clean_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse and validate raw trips. Duplicates are kept because trips have no unique key."""
    return filter_valid_trips(parse_times(trips), rules)


def clean_messages(
    messages: DataFrame, keep: Sequence[str] = (), rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Decode a batch or stream of messages into clean trips, passing through the columns in ``keep``."""
    return clean_trips(decode_messages(messages, keep), rules)


def clean_archive(
    df: DataFrame, keep: Sequence[str] = (), rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Convert a table in a supported file layout to clean trips, passing through the columns in ``keep``."""
    return clean_trips(to_raw_trips(df, keep), rules)
