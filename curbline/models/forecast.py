"""Forecast hourly demand from its weekly seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import iso_weekday
from curbline.reports.demand import fill_missing_hours, hourly_totals
from curbline.schemas import HOUR_KEY

# Weight of the most recent day. Weights are integers with a minimum of 1.
_FULL_WEIGHT = 10_000


def forecast_week(
    hours: DataFrame, first_day: dt.date | str, half_life_weeks: int = 8
) -> DataFrame:
    """Return actual and forecast trips for the 168 hours from ``first_day``, forecasting from earlier data only.

    Each forecast is the weighted trimean of the same hour and weekday over all days with data. The
    trimean is nearly as stable as the mean, but robust to outliers such as storms and duplicate loads.
    A day's weight halves every ``half_life_weeks``, which discounts past seasons and outlying dates.
    """
    if half_life_weeks <= 0:
        raise ValueError(f"half_life_weeks must be above 0, got {half_life_weeks}")
    start = f"date'{dt.date.fromisoformat(str(first_day))}'"
    history = fill_missing_hours(hours.filter(f"pickup_date < {start}")).withColumn(
        "weekday_no", iso_weekday("pickup_date")
    )
    weight = F.expr(
        f"1 + floor({_FULL_WEIGHT} * pow(0.5, datediff({start}, pickup_date) / {7 * half_life_weeks}))"
    )
    quartiles = history.groupBy("weekday_no", "pickup_hour").agg(
        F.percentile("trips", [0.25, 0.5, 0.75], weight).alias("q")
    )
    horizon = hours.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        f"date_add({start}, int(id div 24)) as pickup_date",
        "int(id % 24) as pickup_hour",
    )
    actuals = hourly_totals(
        hours.filter(f"pickup_date between {start} and date_add({start}, 6)")
    )
    return (
        horizon.withColumn("weekday_no", iso_weekday("pickup_date"))
        .join(actuals, list(HOUR_KEY), "left")
        .join(quartiles, ["weekday_no", "pickup_hour"], "left")
        .withColumn("trimean", F.expr("(q[0] + 2 * q[1] + q[2]) / 4"))
        .selectExpr(
            *HOUR_KEY,
            "nvl(trips, 0) as actual_trips",
            "nvl(trimean, 0) as forecast_trips",
        )
    )
