"""Parse the rows or lines of a trip file into raw trips: nine typed fields, not yet cleaned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from curbline.functions.csv_cells import split_raw_fields, unquoted
from curbline.functions.numbers import finite_or_null, parse_number
from curbline.operators.headers import (
    ACCEPTED,
    HEADER_RULES,
    ColumnMappingRule,
    detect_file_layouts,
    standardize_column_names,
)
from curbline.operators.lookup import LookupTable
from curbline.operators.projection import with_columns_once
from curbline.schemas import FILE_LINE_SCHEMA, RAW_TRIP_SCHEMA, TEXT, get_field_types

_IS_COMPLETE = "pickup_datetime is not null and fare_amount is not null"
_IS_CHARGED = "fare_amount > 0"


def _default_value_sql(field: StructField) -> str:
    """Return the default for a field whose column is missing from the file. Empty cells become null instead."""
    return "" if field.dataType == TEXT else "0"


def _cast_to_field_type(
    value: Column, source_type: DataType, field: StructField
) -> Column:
    if field.dataType == TEXT:
        return value
    number = (
        parse_number(value)
        if source_type == TEXT
        else finite_or_null(value.cast("double"))
    )
    return number.try_cast(field.dataType)


def normalize_records(df: DataFrame) -> DataFrame:
    """Conform rows with standardized column names to the raw trip schema. Any other columns come first.

    Empty strings and unparseable, non-finite or overflowing numbers become null. Passenger counts are
    truncated toward zero. Timestamp strings are neither trimmed nor validated.
    """
    types = get_field_types(df.schema)

    def normalize_field(field: StructField) -> Column:
        if field.name not in types:
            return F.lit(_default_value_sql(field)).cast(field.dataType)
        if field.dataType == TEXT:
            return F.expr(f"nullif(string({field.name}), '')")
        return _cast_to_field_type(F.col(field.name), types[field.name], field)

    passthrough_cols = [name for name in types if name not in RAW_TRIP_SCHEMA.names]
    return df.select(
        *passthrough_cols,
        *[normalize_field(field).alias(field.name) for field in RAW_TRIP_SCHEMA],
    )


def to_raw_trips(
    df: DataFrame,
    keep: Sequence[str] = (),
    rules: Sequence[ColumnMappingRule] = HEADER_RULES,
) -> DataFrame:
    """Convert a table or stream in a single supported layout to raw trips, with the columns in ``keep`` first."""
    return normalize_records(standardize_column_names(df, rules, keep))


def resolve_layouts(
    headers: DataFrame, rules: Sequence[ColumnMappingRule] = HEADER_RULES
) -> LookupTable:
    """Detect each file's layout once and return a lookup table to join to the lines."""
    return LookupTable.computed(detect_file_layouts(headers, rules))


def extract_cells(lines: DataFrame, layouts: LookupTable) -> DataFrame:
    """Return each line with its file's status and the nine fields as strings, located using that file's header."""

    def extract_cell(field: StructField) -> Column:
        raw = F.expr(f"get(cells, {field.name}_at - 1)")
        is_absent = F.expr(f"{field.name}_at = 0")
        is_empty = raw.isin("", '"', '""')
        return (
            F.when(is_absent, _default_value_sql(field))
            .when(~is_empty, unquoted(raw))
            .alias(field.name)
        )

    split_lines = layouts.join(lines, ["file_name"]).withColumn(
        "cells", split_raw_fields(F.col("line_text"))
    )
    return split_lines.select(
        *FILE_LINE_SCHEMA.names,
        "status",
        "has_header",
        "header_hash",
        *map(extract_cell, RAW_TRIP_SCHEMA),
    )


def filter_data_lines(cells: DataFrame) -> DataFrame:
    """Drop empty lines and header lines, including headers repeated within a file."""
    return cells.filter("line_text != '' and xxhash64(line_text) != header_hash")


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parse the numeric fields from strings to their schema types."""
    numeric_fields = [field for field in RAW_TRIP_SCHEMA if field.dataType != TEXT]
    return cells.withColumns(
        {
            field.name: _cast_to_field_type(F.col(field.name), TEXT, field)
            for field in numeric_fields
        }
    )


def filter_accepted_files(df: DataFrame) -> DataFrame:
    """Keep rows from files with a valid header."""
    return df.filter(F.col("status") == ACCEPTED)


def _with_fare_parsed(trips: DataFrame) -> DataFrame:
    """Evaluate pickup and fare once, so downstream filters do not split and parse each line again."""
    return with_columns_once(
        trips,
        pickup_datetime=F.col("pickup_datetime"),
        fare_amount=F.col("fare_amount"),
    )


def drop_missing(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time or fare. Invalid timestamp strings still pass."""
    return _with_fare_parsed(trips).filter(_IS_COMPLETE).select(*trips.columns)


def keep_charged(trips: DataFrame) -> DataFrame:
    """Drop free trips and refunds."""
    return trips.filter(_IS_CHARGED)


def filter_publishable(trips: DataFrame) -> DataFrame:
    """Keep raw trips with a pickup time and a positive fare. This also drops headers, whose fare is not numeric."""
    return keep_charged(drop_missing(trips)).select(*RAW_TRIP_SCHEMA.names)


def count_lines(lines: DataFrame, layouts: LookupTable) -> DataFrame:
    """Return each file's status and its counts of total, dropped and published data lines."""
    parsed = _with_fare_parsed(parse_cells(extract_cells(lines, layouts)))
    is_accepted = f"status = '{ACCEPTED}'"
    counts = parsed.groupBy("file_name", "status", "has_header").agg(
        F.expr("count_if(line_text != '') - int(has_header) as data_lines"),
        F.expr(f"count_if({is_accepted} and {_IS_COMPLETE}) as complete"),
        F.expr(
            f"count_if({is_accepted} and {_IS_COMPLETE} and {_IS_CHARGED}) as published"
        ),
    )
    return counts.selectExpr(
        "file_name",
        "status",
        "data_lines",
        f"if({is_accepted}, data_lines - complete, 0) as dropped_missing",
        "complete - published as dropped_fare",
        "published",
    )
