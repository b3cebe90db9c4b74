"""Reports on trip origins, destinations and speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import date_of
from curbline.functions.numbers import sum_revenue
from curbline.operators.cleaning import VALID_DURATION_FILTER, with_pickup_hour
from curbline.operators.ordered import percentile, compute_value_ranks
from curbline.operators.rollups import hourly_rollup
from curbline.operators.zones import with_zone_details
from curbline.schemas import HOUR_KEY, ROUTE_KEY


def hourly_stats_by_location(trips: DataFrame) -> DataFrame:
    """Compute the seven hourly metrics, in their stored format, for each pickup location."""
    return hourly_rollup(with_pickup_hour(trips), key=(*HOUR_KEY, "pickup_location"))


def latest_by_location(trips: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` trips per pickup location. Spark applies the limit per task before the shuffle."""
    recency_window = Window.partitionBy("pickup_location").orderBy(
        F.desc("pickup_dt"), "id"
    )
    latest = trips.withColumn("row_no", F.row_number().over(recency_window)).filter(
        F.col("row_no") <= limit
    )
    return latest.select(
        "pickup_location",
        "row_no",
        "id",
        "pickup_dt",
        "dropoff_dt",
        "dropoff_location",
        "total_amount",
    )


def top_destinations(trips: DataFrame, zones: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most common destinations for each pickup location, with their share of its trips."""
    routes = trips.dropna(subset=ROUTE_KEY).groupBy(*ROUTE_KEY)
    routes = routes.agg(
        F.count("*").alias("trips"), sum_revenue("total_amount").alias("revenue")
    )
    origin_window = Window.partitionBy("pickup_location")
    ranked = routes.withColumns(
        {
            "row_no": F.row_number().over(
                origin_window.orderBy(F.desc("trips"), "dropoff_location")
            ),
            "trip_share": F.col("trips") / F.sum("trips").over(origin_window),
        }
    ).filter(F.col("row_no") <= limit)
    with_zone_names = with_zone_details(
        ranked,
        zones,
        "zone_name",
        pickup_zone="pickup_location",
        dropoff_zone="dropoff_location",
    )
    return with_zone_names.select(
        "pickup_location",
        "row_no",
        "dropoff_location",
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "trip_share",
        "revenue",
    )


def weekly_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue by district pair and week. Weeks start on Monday."""
    with_districts = with_zone_details(
        trips,
        zones,
        "district",
        pickup_district="pickup_location",
        dropoff_district="dropoff_location",
    )
    week_start = F.trunc(date_of("pickup_dt"), "week").alias("week_start")
    return with_districts.groupBy(
        week_start, "pickup_district", "dropoff_district"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        sum_revenue("total_amount").alias("revenue"),
    )


def typical_and_high(trips: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile of duration and fare for each route."""
    valid_trips = trips.dropna(subset=[*ROUTE_KEY, "fare_amount"]).filter(
        "trip_duration_mins > 0"
    )
    unpivoted = valid_trips.selectExpr(
        *ROUTE_KEY,
        "stack(2, false, trip_duration_mins, true, fare_amount) as (is_fare, value)",
    )
    ranks = compute_value_ranks(unpivoted, [*ROUTE_KEY, "is_fare"], "value")
    percentiles = ranks.groupBy(*ROUTE_KEY, "is_fare").agg(
        F.sum("copies").alias("trips"),
        percentile("value", 50).alias("median"),
        percentile("value", 90).alias("p90"),
    )
    return percentiles.groupBy(*ROUTE_KEY).agg(
        F.expr("max(trips) as trips"),
        F.expr("max(median) filter (where not is_fare) as median_mins"),
        F.expr("max(p90) filter (where not is_fare) as p90_mins"),
        F.expr("max(median) filter (where is_fare) as median_fare"),
        F.expr("max(p90) filter (where is_fare) as p90_fare"),
    )


def congestion(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return average speed by pickup district and hour, with the slowdown relative to the district's fastest hour."""
    valid_trips = trips.filter(f"trip_distance > 0 and {VALID_DURATION_FILTER}")
    speeds = (
        with_zone_details(valid_trips, zones, "district", district="pickup_location")
        .groupBy("district", F.hour("pickup_dt").alias("pickup_hour"))
        .agg(
            F.expr("count(*) as trips"),
            F.expr("60 * double(sum(trip_distance)) / sum(trip_duration_mins) as mph"),
        )
    )
    return speeds.withColumn(
        "slowdown", F.expr("max(mph) over (partition by district) / mph")
    )


def route_variety(trips: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct routes per date and over a rolling seven-day window.

    Builds one HyperLogLog sketch per date and merges them for each window, so trips are scanned once.
    The standard error is about 0.6 percent at the default sketch size.
    """
    daily_sketches = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(date_of("pickup_dt").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), sketch_bits).alias("sketch"),
        )
    )
    rolling_weeks = daily_sketches.selectExpr(
        "*", "explode(sequence(0, 6)) as age"
    ).groupBy(F.expr("date_add(day, age) as pickup_date"))
    return rolling_weeks.agg(
        F.expr("max(trips) filter (where age = 0) as trips"),
        F.max(F.when(F.col("age") == 0, _estimate_cardinality(F.col("sketch")))).alias(
            "routes"
        ),
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("routes_7d"),
    ).filter("trips is not null")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate an HLL sketch's distinct count. The self-union makes the estimate independent of input row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
