"""Wall-clock time expressions that are independent of the session time zone.

``date_trunc`` and ``timestampdiff`` are deliberately avoided: they convert through the session time
zone and shift timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Matches an ISO date with an optional time. Surrounding whitespace and a UTC offset are allowed but not captured.
_ISO_TIME = (
    r"^\s*+((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+)?+)"
    r"\s*+(?:Z|[+-]\d\d(?::?\d\d)?+)?+\s*+$"
)


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse an ISO-style string as ``timestamp_ntz``. Other formats and invalid dates or times yield null."""
    return F.nullif(F.regexp_extract(text, _ISO_TIME, 1), F.lit("")).try_cast(
        "timestamp_ntz"
    )


def epoch_micros(col_name: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    seconds_sql = f"cast(`{col_name}` - timestamp_ntz'1970-01-01' as decimal(18, 6))"
    return F.expr(f"cast({seconds_sql} * {MICROS_PER_SECOND} as bigint)")


def epoch_seconds(col_name: str) -> Column:
    """Return wall-clock seconds since 1970-01-01, rounded down."""
    # Before 1970, unix_timestamp rounds fractional seconds up instead of down.
    is_rounded_up = f"`{col_name}` < timestamp_ntz'1970-01-01' and extract(second from `{col_name}`) % 1 > 0"
    return F.expr(f"unix_timestamp(`{col_name}`) - if({is_rounded_up}, 1, 0)")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` after truncating both to whole seconds."""
    return epoch_seconds(end_col) - epoch_seconds(start_col)


def date_of(col_name: str) -> Column:
    return F.col(col_name).cast("date")


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1
