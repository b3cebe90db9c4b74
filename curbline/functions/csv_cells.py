"""Column expressions for parsing CSV lines with a variable number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?+[^,]*+|[^,]*+)'


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted field values."""
    return F.transform(split_raw_fields(line), unquoted)


def split_raw_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Lines without quotes use a plain split."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, '^"|"("?)', "$1")
    ).otherwise(cell)
