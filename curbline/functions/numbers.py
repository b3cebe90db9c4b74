"""Numeric expressions that give the same result with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from curbline.schemas import AMOUNT, REVENUE

# Enough precision to represent source values exactly and sum trillions of them without overflow.
EXACT_DECIMAL = DecimalType(38, 18)

# monotonically_increasing_id uses the lower 33 bits for the row index within a partition.
MAX_ROWS_PER_PARTITION = 2**33

# Matches a decimal number with an optional exponent. A plain cast would also accept forms such as 5d and 0x1p3.
_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+$"


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above positive infinity."""
    return F.when((value > -math.inf) & (value < math.inf), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null for invalid or non-finite values."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def fit(sql_expr: str, data_type: DataType, col_name: str) -> Column:
    """Cast ``sql_expr`` to ``data_type``, rounding half away from zero, and fail the job on overflow."""
    return F.expr(_checked_cast_sql(sql_expr, data_type, col_name))


def _checked_cast_sql(sql_expr: str, data_type: DataType, col_name: str) -> str:
    sql_type = data_type.simpleString()
    error_sql = f"raise_error(concat('{col_name} does not fit {sql_type}: ', string({sql_expr})))"
    return f"coalesce(try_cast({sql_expr} as {sql_type}), if({sql_expr} is null, null, {error_sql}))"


def require_not_null(value: Column, col_name: str) -> Column:
    """Fail the job on a null. Parquet accepts NOT NULL columns but does not enforce them."""
    return F.coalesce(value, F.raise_error(f"{col_name} must not be null"))


def exact_sum(col_name: str) -> Column:
    """Sum a floating-point column as exact decimals, avoiding floating-point error.

    Nearly all values are small and have at most three decimal places. These are summed as scaled
    integers, which is several times faster than the decimal arithmetic used for the rest.
    """
    is_fast_path = (
        f"abs({col_name}) < 1e4 and rint({col_name} * 1000) / 1000 = {col_name}"
    )
    fast_sum = f"cast(sum(bigint(rint({col_name} * 1000))) filter (where {is_fast_path}) * 0.001 as {EXACT_DECIMAL.simpleString()})"
    fallback_sum = f"sum({_checked_cast_sql(col_name, EXACT_DECIMAL, col_name)}) filter (where not ({is_fast_path}))"
    return F.expr(f"coalesce({fast_sum} + {fallback_sum}, {fast_sum}, {fallback_sum})")


def round_money(sql_expr: str, col_name: str) -> Column:
    """Round ``sql_expr`` to two decimal places, half away from zero, and alias it as ``col_name``."""
    return fit(sql_expr, AMOUNT, col_name).alias(col_name)


def exact_mean_sql(col_name: str) -> str:
    """Build SQL for the mean of a decimal or integer column, avoiding the premature rounding of ``avg``."""
    return f"try_divide(cast(sum({col_name}) as {EXACT_DECIMAL.simpleString()}), count({col_name}))"


def sum_revenue(col_name: str) -> Column:
    """Sum a monetary column, returning null if all values are null."""
    return F.sum(col_name).cast(REVENUE)


def sum_revenue_or_zero(value: Column | str) -> Column:
    return sum_or_zero(value).cast(REVENUE)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition, always less than ``MAX_ROWS_PER_PARTITION``."""
    return F.monotonically_increasing_id() % MAX_ROWS_PER_PARTITION
