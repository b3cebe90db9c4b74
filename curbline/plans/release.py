"""Export trips for public release, generalizing times and locations for k-anonymity."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.cleaning import with_pickup_hour
from curbline.operators.lookup import LookupTable
from curbline.operators.zones import with_zone_details
from curbline.schemas import HOUR_KEY, ROUTE_KEY
from curbline.scratch import staged
from curbline.sources.datasets import write_table

logger = logging.getLogger(__name__)

_DISTRICTS = ("pickup_district", "dropoff_district")
# Quasi-identifier columns published at each level of detail, from finest to coarsest.
DETAIL_LEVELS = (
    (*HOUR_KEY, *_DISTRICTS, *ROUTE_KEY),
    (*HOUR_KEY, *_DISTRICTS),
    ("pickup_date", *_DISTRICTS),
)


@dataclass(frozen=True)
class ReleaseResult:
    """The ``trips`` read back from the export, with counts of released and suppressed trips."""

    trips: DataFrame
    released: int
    withheld: int


def release_trips(
    trips: DataFrame, zones: DataFrame, path: str, min_group_size: int = 5
) -> ReleaseResult:
    """Write each trip at the finest level where its group has at least ``min_group_size`` distinct trips, or suppress it.

    Each level considers only trips not released at a finer one. Trips are counted by distinct pickup and dropoff
    timestamps, so duplicates cannot inflate a group. The output is sorted so that row order leaks no information.
    """
    enriched = with_zone_details(
        with_pickup_hour(trips), zones, "district", **dict(zip(_DISTRICTS, ROUTE_KEY))
    )
    floor_exprs = (
        "int(floor(trip_distance)) as whole_miles",
        "int(floor(fare_amount)) as whole_fare",
    )
    remaining = enriched.selectExpr(
        "pickup_dt", "dropoff_dt", *DETAIL_LEVELS[0], *floor_exprs
    )

    with ExitStack() as stack:
        level_dfs = []
        for level, group_columns in enumerate(DETAIL_LEVELS, 1):
            # Use a struct as the join key for null-safe equality.
            keyed = remaining.withColumn("group", F.struct(*group_columns))
            group_sizes = (
                keyed.select("group", "pickup_dt", "dropoff_dt")
                .distinct()
                .groupBy("group")
                .count()
            )
            eligible_groups = LookupTable.computed(
                group_sizes.filter(F.col("count") >= min_group_size).select("group")
            )
            masked_columns = [
                F.when(F.lit(name in group_columns), F.col(name)).alias(name)
                for name in DETAIL_LEVELS[0]
            ]
            eligible_trips = eligible_groups.join(keyed, ["group"], "left_semi")
            level_dfs.append(
                eligible_trips.select(
                    F.lit(level).alias("detail_level"),
                    *masked_columns,
                    "whole_miles",
                    "whole_fare",
                )
            )
            remaining = stack.enter_context(
                staged(
                    eligible_groups.join(keyed, ["group"], "left_anti").drop("group")
                )
            )

        released = reduce(DataFrame.unionByName, level_dfs)
        written = write_table(released.orderBy(*released.columns), path)
        result = ReleaseResult(written, written.count(), remaining.count())
    logger.info("released %d trips and withheld %d", result.released, result.withheld)
    return result
