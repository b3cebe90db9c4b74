"""Aggregate trips into the seven hourly measures, and roll those up into the daily summary.

Means are computed from partial aggregates (*partials*): exact sums and weights that can be merged
across batches and are divided and rounded only once, at the end. All aggregations use a map-side
combine, so a peak hour shuffles one row per task like any other hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.numbers import (
    EXACT_DECIMAL,
    exact_mean_sql,
    exact_sum,
    fit,
    sum_revenue,
    round_money,
)
from curbline.schemas import (
    BIGINT,
    DOUBLE,
    HOUR_KEY,
    HOURLY_MEASURE_TYPES,
    get_field_types,
)

# Maps each mean to the trip column it averages.
MEANS = {
    "avg_fare": "fare_amount",
    "avg_tip": "tip_amount",
    "avg_distance": "trip_distance",
    "avg_duration_mins": "trip_duration_mins",
    "avg_passengers": "passenger_count",
}
# Durations are summed in seconds, because 1/60 has no exact decimal representation.
_UNIT_FACTORS = {mean: 60 if mean == "avg_duration_mins" else 1 for mean in MEANS}

PARTIAL_AGG_TYPES = {
    "trips": BIGINT,
    "revenue": EXACT_DECIMAL,
    **{f"{mean}_sum": EXACT_DECIMAL for mean in MEANS},
    **{f"{mean}_weight": BIGINT for mean in MEANS},
}


def compute_trip_partials(trips: DataFrame, key: Sequence[str] = HOUR_KEY) -> DataFrame:
    """Compute partial aggregates from clean or stored trips, giving each trip a weight of 1."""
    types = get_field_types(trips.schema)

    def sum_column(name: str) -> Column:
        if name == "trip_duration_mins":
            return F.expr(
                "sum(duration_secs)"
                if "duration_secs" in types
                else f"sum({name}) * 60"
            ).cast(EXACT_DECIMAL)
        return (exact_sum(name) if types[name] == DOUBLE else F.sum(name)).cast(
            EXACT_DECIMAL
        )

    return trips.groupBy(*key).agg(
        F.expr("count(*) as trips"),
        sum_column("total_amount").alias("revenue"),
        *[sum_column(name).alias(f"{mean}_sum") for mean, name in MEANS.items()],
        *[F.expr(f"count({name}) as {mean}_weight") for mean, name in MEANS.items()],
    )


def _stored_weight_sql(mean: str) -> str:
    return f"if({mean} is not null and trip_count > 0, trip_count, null)"


def _weighted_sum_sql(mean: str) -> str:
    return f"cast(sum({mean} * {_stored_weight_sql(mean)}) * {_UNIT_FACTORS[mean]} as {EXACT_DECIMAL.simpleString()})"


def compute_stored_partials(
    hours: DataFrame, *extra_aggs: Column, key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Compute partial aggregates from stored hourly rows, weighted by trip count, plus any ``extra_aggs``."""
    return hours.groupBy(*key).agg(
        F.expr("sum(trip_count) as trips"),
        F.sum("total_revenue").cast(EXACT_DECIMAL).alias("revenue"),
        *[F.expr(f"{_weighted_sum_sql(mean)} as {mean}_sum") for mean in MEANS],
        *[
            F.expr(f"sum({_stored_weight_sql(mean)}) as {mean}_weight")
            for mean in MEANS
        ],
        *extra_aggs,
    )


def weighted_mean_fare() -> Column:
    """Return the ``avg_fare`` aggregate: stored hourly mean fares weighted by trip count, rounded to cents."""
    return round_money(
        f"try_divide({_weighted_sum_sql('avg_fare')}, sum({_stored_weight_sql('avg_fare')}))",
        "avg_fare",
    )


def merge_partials(
    partials: DataFrame, *extra_aggs: Column, key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Sum the partial aggregates by key."""
    return partials.groupBy(*key).agg(
        *[F.expr(f"sum({name}) as {name}") for name in PARTIAL_AGG_TYPES], *extra_aggs
    )


def finalize_measures() -> list[Column]:
    """Derive the seven measures from partial aggregates, rounded to their storage types. Overflow fails the job."""
    measure_exprs = {
        "total_revenue": "revenue",
        **{
            mean: f"try_divide({mean}_sum, {mean}_weight * {factor})"
            for mean, factor in _UNIT_FACTORS.items()
        },
    }
    return [
        (
            fit(measure_exprs[name], data_type, name)
            if name in measure_exprs
            else F.col("trips")
        ).alias(name)
        for name, data_type in HOURLY_MEASURE_TYPES.items()
    ]


def hourly_rollup(trips: DataFrame, key: Sequence[str] = HOUR_KEY) -> DataFrame:
    """Compute exact measures per pickup date and hour, then round them. Hours without trips are omitted."""
    return compute_trip_partials(trips, key).select(*key, *finalize_measures())


def unrounded_rollup(trips: DataFrame) -> DataFrame:
    """Compute the hourly measures in floating point, for analyses that should not be limited by storage types."""
    measure_exprs = {
        "trip_count": "count(*)",
        "total_revenue": "sum(total_amount)",
        **{mean: f"avg({name})" for mean, name in MEANS.items()},
    }
    return trips.groupBy(*HOUR_KEY).agg(
        *[F.expr(f"{measure_exprs[name]} as {name}") for name in HOURLY_MEASURE_TYPES]
    )


def daily_rollup(hours: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and revenue per date. The mean weights all hourly rows equally."""
    return hours.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("total_trips"),
        round_money(exact_mean_sql("avg_fare"), "avg_fare"),
        sum_revenue("total_revenue").alias("daily_revenue"),
    )
