"""Data quality checks for raw trip records, as reported by the meters."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import straight_miles
from curbline.functions.numbers import finite_or_null
from curbline.operators.cleaning import (
    OVERSIZED_THRESHOLD,
    UNBOUNDED_AMOUNTS,
    clean_archive,
)
from curbline.schemas import CHARGE_COLUMNS

PROFILED_FIELDS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
HALF_CENT = 0.005

MAX_HOURS = 6
MAX_MPH = 100
MAX_MILES_UNDER_STRAIGHT = 0.5


def find_overflowing_values(zone_trips: DataFrame) -> DataFrame:
    """Return one row per value in a clean trip that would overflow its trip table column and fail the load."""
    trips = clean_archive(zone_trips, keep=["pulocationid"])
    id_columns = [
        "pickup_dt",
        "dropoff_dt",
        F.col("pulocationid").alias("pickup_location"),
    ]
    unpivoted = trips.unpivot(id_columns, UNBOUNDED_AMOUNTS, "column_name", "amount")
    return unpivoted.filter(F.abs("amount") >= OVERSIZED_THRESHOLD)


def profile_fields(raw_trips: DataFrame) -> DataFrame:
    """Return null, non-finite, zero, negative and distinct counts and the value range per vendor and numeric field."""
    unpivoted = raw_trips.unpivot("vendorid", PROFILED_FIELDS, "field_name", "reading")
    value_counts = unpivoted.groupBy("vendorid", "field_name", "reading").agg(
        F.count("*").alias("n")
    )
    return (
        value_counts.withColumn("number", finite_or_null(F.col("reading")))
        .groupBy("vendorid", "field_name")
        .agg(
            F.expr("sum(n) as row_count"),
            F.expr("sum(if(reading is null, n, 0)) as null_count"),
            F.expr(
                "sum(if(reading is not null and number is null, n, 0)) as non_finite"
            ),
            F.expr("sum(if(number = 0, n, 0)) as zeros"),
            F.expr("sum(if(number < 0, n, 0)) as negatives"),
            F.expr("count(number) as distinct_values"),
            F.expr("min(number) as min_value"),
            F.expr("max(number) as max_value"),
        )
    )


def match_refunds(zone_trips: DataFrame) -> DataFrame:
    """Match refunds to the charges they reverse on raw timestamp strings, zones and absolute fare.

    Cleaning drops a refund but keeps its charge, so revenue is overstated by ``refunded_fare``.
    Matches are counted by aggregation rather than joined, so duplicate rows cannot cause join fan-out.
    """
    fares = zone_trips.withColumn("fare", finite_or_null(F.col("fare_amount"))).filter(
        "fare != 0"
    )
    trip_key = [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
    ]
    counts = fares.groupBy(*trip_key, F.abs("fare").alias("fare_amount")).agg(
        F.expr("count_if(fare > 0) as charges"), F.expr("count_if(fare < 0) as refunds")
    )
    matched = counts.filter("refunds > 0").withColumn(
        "matched", F.least("charges", "refunds")
    )
    return matched.withColumn("refunded_fare", F.expr("matched * fare_amount"))


def audit_totals(raw_trips: DataFrame) -> DataFrame:
    """Report how often and by how much the billed total differs from the sum of its charges, per vendor."""
    charge_sum = reduce(
        add,
        [
            F.coalesce(finite_or_null(F.col(name)), F.lit(0.0))
            for name in CHARGE_COLUMNS
        ],
    )
    billed_trips = raw_trips.filter(finite_or_null(F.col("total_amount")).isNotNull())
    differences = billed_trips.select(
        "vendorid", (F.col("total_amount") - charge_sum).alias("gap")
    )
    return differences.groupBy("vendorid").agg(
        F.expr("count(*) as trips"),
        F.expr(f"count_if(gap > {HALF_CENT}) as too_high"),
        F.expr(f"count_if(gap < -{HALF_CENT}) as too_low"),
        F.expr(f"sum(if(gap > {HALF_CENT}, gap, 0)) as excess"),
        F.expr(f"sum(if(gap < -{HALF_CENT}, -gap, 0)) as shortfall"),
    )


def find_impossible_trips(geo_trips: DataFrame) -> DataFrame:
    """Return trips that pass cleaning but have an implausible duration, speed or distance."""
    coordinates = [
        f"{endpoint}_{axis}"
        for endpoint in ("pickup", "dropoff")
        for axis in ("longitude", "latitude")
    ]
    trips = clean_archive(geo_trips, keep=coordinates).withColumn(
        "straight_miles", straight_miles()
    )
    problem_expr = f"""
        case when duration_secs <= 0 then 'no_duration'
             when duration_secs > {MAX_HOURS} * 3600 then 'too_long'
             when trip_distance * 3600 > {MAX_MPH} * duration_secs then 'too_fast'
             when straight_miles - trip_distance > {MAX_MILES_UNDER_STRAIGHT} then 'too_short'
        end as problem
    """
    classified = trips.selectExpr(
        "pickup_dt",
        "dropoff_dt",
        "trip_distance",
        "duration_secs",
        "straight_miles",
        problem_expr,
    )
    return classified.filter("problem is not null")
