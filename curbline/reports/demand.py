"""Demand reports on the hourly table. Each first aggregates rows from all loads to one row per hour or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import iso_weekday
from curbline.functions.numbers import (
    sum_revenue,
    sum_revenue_or_zero,
    round_money,
    sum_or_zero,
)
from curbline.operators.rollups import weighted_mean_fare, compute_stored_partials
from curbline.schemas import HOUR_KEY, REVENUE


def hourly_totals(hourly_stats: DataFrame) -> DataFrame:
    """Sum trips and revenue for each date and hour in the input, treating nulls as zero."""
    return hourly_stats.groupBy(*HOUR_KEY).agg(
        sum_or_zero("trip_count").alias("trips"),
        sum_revenue_or_zero("total_revenue").alias("revenue"),
    )


def busiest_hours(hourly_stats: DataFrame) -> DataFrame:
    """Return each date's hour with the most trips, along with the daily trip total. Ties go to the earliest hour."""
    totals = hourly_stats.groupBy(*HOUR_KEY).agg(
        sum_or_zero("trip_count").alias("trips"),
        weighted_mean_fare(),
        sum_revenue("total_revenue").alias("revenue"),
    )
    day_window = Window.partitionBy("pickup_date")
    rank = F.row_number().over(day_window.orderBy(F.desc("trips"), "pickup_hour"))
    ranked = totals.withColumns(
        {"day_trips": F.sum("trips").over(day_window), "place": rank}
    )
    return ranked.filter("place = 1").drop("place")


def totals_by_period(hourly_stats: DataFrame) -> DataFrame:
    """Roll up trips, mean fare per trip and revenue by day, month and year, with a grand total."""
    daily_partials = compute_stored_partials(hourly_stats, key=["pickup_date"])
    aggregates = [
        F.count("*").alias("active_days"),
        F.sum("trips").alias("total_trips"),
        round_money("try_divide(sum(avg_fare_sum), sum(avg_fare_weight))", "avg_fare"),
        sum_revenue("revenue").alias("revenue"),
    ]
    periods_expr = """
        stack(3, 'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'year', trunc(pickup_date, 'year'))
        as (grain, period_start)
    """
    period_totals = (
        daily_partials.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
    grand_total = daily_partials.agg(*aggregates).selectExpr(
        "'all' as grain", "date(null) as period_start", "*"
    )
    return period_totals.unionByName(grand_total)


def fill_missing_hours(hourly_stats: DataFrame) -> DataFrame:
    """Return all 24 hours for each date in the input. Missing hours are zero-filled and flagged ``is_filled``."""
    hour_spine = (
        hourly_stats.select("pickup_date")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 23)) as pickup_hour")
    )
    return hour_spine.join(
        hourly_totals(hourly_stats), list(HOUR_KEY), "left"
    ).selectExpr(
        *HOUR_KEY,
        "nvl(trips, 0) as trips",
        "nvl(revenue, 0) as revenue",
        "trips is null as is_filled",
    )


def dense_series(hourly_stats: DataFrame) -> DataFrame:
    """Return the zero-filled hourly series with a running trip total that resets at midnight."""
    running_window = Window.partitionBy("pickup_date").orderBy("pickup_hour")
    return fill_missing_hours(hourly_stats).withColumn(
        "trips_so_far", F.sum("trips").over(running_window)
    )


def demand_by_weekday_hour(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by weekday and hour.

    The mean is taken over all input dates on that weekday, so missing hours count as zero.
    """
    by_weekday = hourly_totals(hourly_stats).withColumn(
        "weekday_no", iso_weekday("pickup_date")
    )
    weekday_window = Window.partitionBy("weekday_no")
    with_day_counts = by_weekday.withColumn(
        "day_no", F.dense_rank().over(weekday_window.orderBy("pickup_date"))
    )
    with_day_counts = with_day_counts.withColumn(
        "day_count", F.max("day_no").over(weekday_window).cast("bigint")
    )
    profile = with_day_counts.groupBy("weekday_no", "pickup_hour", "day_count").agg(
        F.sum("trips").alias("trips"), sum_revenue("revenue").alias("revenue")
    )
    return profile.withColumn("avg_trips", F.expr("trips / day_count"))


def weekly_trend(hourly_stats: DataFrame) -> DataFrame:
    """Return daily totals, rolling totals over seven calendar days and the week-over-week trip ratio."""
    daily_totals = hourly_stats.groupBy("pickup_date").agg(
        sum_or_zero("trip_count").alias("trips"),
        sum_revenue_or_zero("total_revenue").alias("revenue"),
    )
    # Explode each row so that it contributes to its own date and the following seven dates.
    exploded = daily_totals.selectExpr("*", "explode(sequence(0, 7)) as age")
    trend = exploded.groupBy(F.expr("date_add(pickup_date, age) as pickup_date")).agg(
        F.expr("max(trips) filter (where age = 0) as total_trips"),
        F.expr("max(revenue) filter (where age = 0) as daily_revenue"),
        F.expr("sum(trips) filter (where age < 7) as trips_7d"),
        F.expr("sum(revenue) filter (where age < 7)").cast(REVENUE).alias("revenue_7d"),
        F.expr("max(trips) filter (where age = 7) as trips_week_before"),
    )
    ratio = F.try_divide("total_trips", "trips_week_before")
    return trend.filter("total_trips is not null").withColumn("week_ratio", ratio)


def find_outlier_hours(hourly_stats: DataFrame, threshold: float = 5) -> DataFrame:
    """Return hours whose trip count is an outlier for that weekday and hour.

    Outliers are more than ``threshold`` median absolute deviations (MAD) from the median. The MAD is floored at 1.
    """
    weekday_hour_window = Window.partitionBy("weekday_no", "pickup_hour")
    scored = (
        fill_missing_hours(hourly_stats)
        .withColumn("weekday_no", iso_weekday("pickup_date"))
        .withColumn("usual_trips", F.median("trips").over(weekday_hour_window))
        .withColumn(
            "spread",
            F.median(F.expr("abs(trips - usual_trips)")).over(weekday_hour_window),
        )
        .selectExpr(
            *HOUR_KEY,
            "trips",
            "usual_trips",
            "spread",
            "(trips - usual_trips) / greatest(spread, 1) as score",
        )
    )
    return scored.filter(F.abs("score") > threshold)
