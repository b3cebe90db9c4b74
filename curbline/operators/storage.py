"""Prepare rows for writing to a table: cast types, enforce not-null constraints, and add ids and load timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from curbline.functions.numbers import fit, require_not_null
from curbline.schemas import DOUBLE, TableSpec, get_field_types


def conform_types(
    df: DataFrame, table: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep``, followed by the table's data columns cast to their storage types.

    Decimals round half away from zero and integers round half to even, so a longitude of
    -73.98 is stored as -74. Columns missing from ``df`` are null. Overflow fails the job.
    """
    types = get_field_types(df.schema)

    def conform_field(field: StructField) -> Column:
        if field.name not in types:
            return F.lit(None).cast(field.dataType)
        if types[field.name] == field.dataType:
            return F.col(field.name)
        is_double_to_int = types[field.name] == DOUBLE and isinstance(
            field.dataType, IntegralType
        )
        return fit(
            f"rint({field.name})" if is_double_to_int else field.name,
            field.dataType,
            field.name,
        )

    return df.select(
        *keep, *[conform_field(field).alias(field.name) for field in table.data]
    )


def enforce_not_null(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add checks that fail the job when it reads a null in one of the table's required columns."""
    return df.withColumns(
        {name: require_not_null(F.col(name), name) for name in table.required}
    )


def next_id(stored: DataFrame, min_id: int = 1) -> int:
    """Return an id greater than all stored ids. Parquet statistics let the scan skip files below ``min_id``."""
    return (
        stored.filter(F.col("id") >= min_id).agg(F.max("id") + 1).first()[0] or min_id
    )


def with_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Assign unique, non-consecutive ids starting from ``first_id``, without a shuffle.

    Apply this before any shuffle, so that a retried task assigns the same id to each row.
    """
    return df.withColumn("id", F.monotonically_increasing_id() + first_id)


def with_hour_ids(hours: DataFrame, first_id: int) -> DataFrame:
    """Derive ids from date and hour, offset by ``first_id``, regardless of row order. Expects one row per hour."""
    hours_since_year_one = F.expr(
        "bigint(datediff(pickup_date, date'0001-01-01')) * 24 + pickup_hour"
    )
    return hours.withColumn("id", hours_since_year_one + first_id)


def current_load_time() -> str:
    """Return the current UTC time as a timestamp string without a time zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(" ")


def with_load_time(df: DataFrame, loaded_at: datetime | str | None = None) -> DataFrame:
    """Set ``inserted_at`` on all rows to ``loaded_at``, defaulting to the current time."""
    return df.withColumn(
        "inserted_at",
        F.lit(str(loaded_at or current_load_time())).cast("timestamp_ntz"),
    )


def prepare_for_storage(
    df: DataFrame, table: TableSpec, loaded_at: datetime | str | None = None
) -> DataFrame:
    """Conform rows that already have an ``id`` to the table schema, check required columns and add the load time."""
    return with_load_time(
        enforce_not_null(conform_types(df, table, keep=["id"]), table), loaded_at
    )


def exclude_stored_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``stored``, so an interrupted write can resume without duplicates."""
    return df.join(stored.select("id"), "id", "left_anti")
