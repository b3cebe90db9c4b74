"""Estimate tariffs from trip fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.cleaning import VALID_DURATION_FILTER

MAX_MPH = 100
# Distance and duration are treated as collinear if 1 - r^2 between them does not exceed this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each month's base fare, price per mile and price per minute by least squares, and report the RMSE.

    All months are fitted in one pass from their means and covariances. All four outputs are null
    for months with fewer than ``min_trips`` trips or no unique solution.
    """
    valid_trips = trips.filter(
        f"{VALID_DURATION_FILTER} and trip_distance * 60 <= {MAX_MPH} * trip_duration_mins"
    )
    observations = valid_trips.filter("fare_amount is not null").selectExpr(
        "trunc(date(pickup_dt), 'month') as month_start",
        "double(trip_distance) as miles",
        "double(trip_duration_mins) as mins",
        "double(fare_amount) as fare",
    )
    moments = observations.groupBy("month_start").agg(
        F.expr("count(*) as trips"),
        F.expr("min(miles) < max(miles) and min(mins) < max(mins) as both_vary"),
        *[F.avg(name).alias(name) for name in ("miles", "mins", "fare")],
        *[F.var_pop(name).alias(f"var_{name}") for name in ("miles", "mins", "fare")],
        *[
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in (("miles", "mins"), ("miles", "fare"), ("mins", "fare"))
        ],
    )
    determinant = "var_miles * var_mins - miles_mins * miles_mins"
    solvable = f"trips >= {min_trips} and both_vary and {determinant} > {_COLLINEARITY_TOLERANCE} * var_miles * var_mins"
    coefficients = moments.selectExpr(
        "*", f"if({solvable}, {determinant}, null) as determinant"
    ).selectExpr(
        "*",
        "(miles_fare * var_mins - mins_fare * miles_mins) / determinant as per_mile",
        "(mins_fare * var_miles - miles_fare * miles_mins) / determinant as per_minute",
    )
    return coefficients.selectExpr(
        "month_start",
        "trips",
        "fare - per_mile * miles - per_minute * mins as base_fare",
        "per_mile",
        "per_minute",
        "sqrt(abs(var_fare - per_mile * miles_fare - per_minute * mins_fare)) as rmse",
    )
