"""Reports on fares and tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.numbers import exact_mean_sql, round_money
from curbline.operators.cleaning import clean_archive, with_pickup_hour
from curbline.operators.ordered import median, percentile, compute_value_ranks
from curbline.schemas import HOUR_KEY
from curbline.scratch import materialize

FARE_PERCENTILES = (50, 90, 99)


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Return ``sum(numerator) / sum(denominator)`` over the rows where both columns are non-null."""
    non_null_filter = (
        f"filter (where {numerator} is not null and {denominator} is not null)"
    )
    return F.expr(
        f"try_divide(double(sum({numerator}) {non_null_filter}), double(sum({denominator}) {non_null_filter}))"
    )


def by_distance(trips: DataFrame) -> DataFrame:
    """Return the mean fare, fare per mile and tip rate for each one-mile distance bucket."""
    return trips.groupBy(F.expr("int(floor(trip_distance)) as whole_miles")).agg(
        F.count("*").alias("trips"),
        round_money(exact_mean_sql("fare_amount"), "avg_fare"),
        _ratio_of_sums("fare_amount", "trip_distance").alias("fare_per_mile"),
        _ratio_of_sums("tip_amount", "fare_amount").alias("tip_rate"),
    )


def tip_stats(zone_trips: DataFrame) -> DataFrame:
    """Return the tipped trip count, mean tip and exact median tip rate of clean trips by payment type and hour."""
    group_key = ["payment_type", "pickup_hour"]
    trips = clean_archive(zone_trips, keep=["payment_type"])
    rates = trips.groupBy(
        *group_key, F.try_divide("tip_amount", "fare_amount").alias("rate")
    ).agg(
        F.expr("count(*) as trips"),
        F.expr("count_if(tip_amount > 0) as tipped"),
        F.expr("sum(tip_amount) as tips"),
    )
    rates = materialize(rates)
    totals = rates.groupBy(*group_key).agg(
        F.expr("sum(trips) as trips"),
        F.expr("sum(tipped) as tipped_trips"),
        F.expr("sum(tips) / sum(trips) filter (where rate is not null) as avg_tip"),
    )
    # atan maps unbounded rates to a few hundred blocks, which are narrowest near zero where most rates fall.
    ranks = compute_value_ranks(
        rates, group_key, "rate", weight="trips", block=F.floor(F.atan("rate") * 100)
    )
    medians = (
        ranks.groupBy(*group_key)
        .agg(median("rate"))
        .toDF("payment", "hour", "median_tip_rate")
    )
    join_condition = F.expr("payment_type <=> payment and pickup_hour = hour")
    return totals.join(medians, join_condition, "left").drop("payment", "hour")


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Return fare percentiles per date and hour, plus a daily rollup row with a null hour.

    Fares are whole cents, so a count per fare is as compact and mergeable as a quantile
    sketch, while being exact and faster to build.
    """
    fare_counts = (
        with_pickup_hour(trips)
        .groupBy(*HOUR_KEY, "fare_amount")
        .agg(F.count("*").alias("trips"))
    )
    with_daily_rollup = fare_counts.withColumn(
        "pickup_hour", F.expr("explode(array(pickup_hour, null))")
    )
    quantiles = [
        percentile("fare_amount", percent).alias(f"p{percent}_fare")
        for percent in FARE_PERCENTILES
    ]
    ranks = compute_value_ranks(
        with_daily_rollup, HOUR_KEY, "fare_amount", weight="trips"
    )
    return ranks.groupBy(*HOUR_KEY).agg(F.sum("copies").alias("trips"), *quantiles)
