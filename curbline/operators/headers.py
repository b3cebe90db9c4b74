"""Map the column names of different file layouts to the nine fields of the raw trip schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.csv_cells import parse_csv_fields

ACCEPTED = "accepted"
AMBIGUOUS = "ambiguous"
# Maps each required field to the rejection status of a file that lacks it.
REQUIRED_FIELDS = {"pickup_datetime": "no_pickup", "fare_amount": "no_fare"}
REJECTION_STATUSES = (*REQUIRED_FIELDS.values(), AMBIGUOUS)


@dataclass(frozen=True)
class ColumnMappingRule:
    """Maps a lowercase column name to ``field`` if it equals one of ``names`` or contains one of ``parts``."""

    field: str
    names: tuple[str, ...] = ()
    parts: tuple[str, ...] = ()

    def matches(self, name: str) -> bool:
        return name in self.names or any(part in name for part in self.parts)

    def condition(self, name: Column) -> Column:
        return reduce(
            or_,
            [name == exact for exact in self.names]
            + [name.contains(part) for part in self.parts],
        )


# The column names of the coordinate layout and the zone layout. The first matching rule wins.
HEADER_RULES = (
    ColumnMappingRule("pickup_datetime", parts=("pickup_datetime", "tpep_pickup")),
    ColumnMappingRule("dropoff_datetime", parts=("dropoff_datetime", "tpep_dropoff")),
    ColumnMappingRule("passenger_count", names=("passenger_count",)),
    ColumnMappingRule("trip_distance", names=("trip_distance",)),
    ColumnMappingRule("pickup_location", names=("pulocationid", "pickup_longitude")),
    ColumnMappingRule("dropoff_location", names=("dolocationid", "dropoff_longitude")),
    ColumnMappingRule("fare_amount", names=("fare_amount",)),
    ColumnMappingRule("tip_amount", names=("tip_amount",)),
    ColumnMappingRule("total_amount", names=("total_amount",)),
)


class LayoutError(ValueError):
    """Raised when the columns cannot be mapped to the raw trip schema."""


def trip_field(
    header_name: Column, rules: Sequence[ColumnMappingRule] = HEADER_RULES
) -> Column:
    """Return the field a column name maps to, or null. Matching ignores case but does not trim whitespace."""
    name = F.lower(header_name)
    return F.coalesce(*[F.when(rule.condition(name), rule.field) for rule in rules])


def discover_columns(
    headers: DataFrame, rules: Sequence[ColumnMappingRule] = HEADER_RULES
) -> DataFrame:
    """Return one row per file and header column, with the field that the column maps to."""
    cells = headers.filter("header != ''").select(
        "file_name", F.posexplode(parse_csv_fields(F.col("header")))
    )
    header_columns = cells.selectExpr(
        "file_name", "pos + 1 as column_no", "col as header_name"
    )
    return header_columns.withColumn(
        "trip_field", trip_field(F.col("header_name"), rules)
    )


def detect_file_layouts(
    headers: DataFrame, rules: Sequence[ColumnMappingRule] = HEADER_RULES
) -> DataFrame:
    """Return one row per file with its status and each field's 1-based position in ``<field>_at`` (0 if absent)."""
    fields = F.transform(
        parse_csv_fields(F.col("header")), lambda cell: trip_field(cell, rules)
    )
    rejection_cases = [
        f"when array_position(fields, '{field}') = 0 then '{status}'"
        for field, status in REQUIRED_FIELDS.items()
    ]
    is_ambiguous = (
        "size(array_compact(fields)) > size(array_distinct(array_compact(fields)))"
    )
    return headers.withColumn("fields", fields).selectExpr(
        "file_name",
        "header != '' as has_header",
        "xxhash64(header) as header_hash",
        f"case {' '.join(rejection_cases)} when {is_ambiguous} then '{AMBIGUOUS}' else '{ACCEPTED}' end as status",
        *[
            f"int(array_position(fields, '{rule.field}')) as {rule.field}_at"
            for rule in HEADER_RULES
        ],
    )


def standardize_column_names(
    df: DataFrame,
    rules: Sequence[ColumnMappingRule] = HEADER_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename recognised columns to their trip field names and drop all others except those in ``keep``."""
    source_columns: dict[str, str] = {}
    for name in df.columns:
        field = next((rule.field for rule in rules if rule.matches(name.lower())), None)
        if field in source_columns:
            raise LayoutError(
                f"{AMBIGUOUS}: both {source_columns[field]!r} and {name!r} would feed {field}"
            )
        if field:
            source_columns[field] = name
    for field, status in REQUIRED_FIELDS.items():
        if field not in source_columns:
            raise LayoutError(f"{status}: none of {df.columns} feeds {field}")
    return df.select(
        *keep,
        *[
            F.col(_quote_identifier(name)).alias(field)
            for field, name in source_columns.items()
        ],
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
