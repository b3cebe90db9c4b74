"""Recover trips from messages that were rejected only because of formatting errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from curbline.functions.numbers import parse_number
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from curbline.operators.messages import with_parsed_payload
from curbline.operators.projection import with_columns_once
from curbline.operators.records import normalize_records
from curbline.schemas import RAW_TRIP_SCHEMA, TEXT

_TIMESTAMP_COLUMNS = {"pickup_datetime": "pickup_dt", "dropoff_datetime": "dropoff_dt"}
# US format with the month first and a 12-hour clock, e.g. 02/27/2017 09:42:37 PM.
_US_TIMESTAMP_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (0[1-9]|1[0-2])(:\d\d:\d\d) ([AP])M$"


def repair_rejected_trips(
    rejected: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse rejected messages leniently and return those that pass cleaning as raw trips, ready to republish.

    Accepts field names in any case, quoted numbers, integer passenger counts written as 1.0,
    and US-format timestamps. Missing or invalid values are never imputed.
    """
    entries = with_columns_once(
        with_parsed_payload(rejected.select("payload"), MapType(TEXT, TEXT)),
        names=F.transform(F.map_keys("document"), F.lower),
        texts=F.map_values("document"),
    )
    fields = entries.select(
        *[
            F.get("texts", F.array_position("names", name).cast("int") - 1).alias(name)
            for name in RAW_TRIP_SCHEMA.names
        ]
    )
    candidates = fields.filter(parse_number(F.col("passenger_count")) % 1 == 0)
    trips = normalize_records(
        candidates.withColumns(
            {
                raw_col: _to_iso_timestamp(F.upper(raw_col))
                for raw_col in _TIMESTAMP_COLUMNS
            }
        )
    )
    repaired = clean_trips(trips, rules).withColumns(
        {
            raw_col: F.col(parsed_col).cast(TEXT)
            for raw_col, parsed_col in _TIMESTAMP_COLUMNS.items()
        }
    )
    return repaired.select(*RAW_TRIP_SCHEMA.names)


def _to_iso_timestamp(text: Column) -> Column:
    """Convert US-format timestamp strings to ISO format, leaving other values unchanged.

    Uses string operations because Spark's parser would shift times in the session time zone's DST gap.
    """
    month, day, year, hour, min_sec, am_pm = (
        F.regexp_extract(text, _US_TIMESTAMP_PATTERN, group) for group in range(1, 7)
    )
    hour_of_day = hour.try_cast("int") % 12 + F.when(am_pm == "P", 12).otherwise(0)
    iso = F.format_string("%s-%s-%s %02d%s", year, month, day, hour_of_day, min_sec)
    return F.when(text.rlike(_US_TIMESTAMP_PATTERN), iso).otherwise(text)
