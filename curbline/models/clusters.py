"""Cluster pickups into taxi stands, and zones by their hourly pickup profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import has_valid_coordinates
from curbline.models.kmeans import assign_clusters, fit
from curbline.operators.zones import filter_mapped_zones
from curbline.schemas import BIGINT, DOUBLE, INT, make_struct
from curbline.scratch import materialize
from curbline.sources.datasets import create_dataframe

STAND = make_struct(
    stand_no=INT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    pickups=BIGINT,
    squared_error=DOUBLE,
)
_SQUARES_PER_DEGREE = 1000


def place_stands(
    geo_trips: DataFrame, stands: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Cluster pickups into stands, numbered west to east, each with its pickup count and squared error.

    Most iterations run on pickups aggregated into small grid cells, which are far fewer than the trips.
    The centres are then refined on the raw pickups, which usually takes a single iteration.
    """
    coord_cols = ("longitude", "latitude")
    pickups = geo_trips.filter(has_valid_coordinates("pickup"))
    points = pickups.selectExpr(
        *[f"pickup_{col} as {col}" for col in coord_cols], "1L as weight"
    )
    grid_cells = points.groupBy(
        *[F.floor(F.col(col) * _SQUARES_PER_DEGREE) for col in coord_cols]
    ).agg(
        *[((F.min(col) + F.max(col)) / 2).alias(col) for col in coord_cols],
        F.count("*").alias("weight"),
    )
    coarse_clusters = fit(
        materialize(grid_cells.select(*coord_cols, "weight")),
        coord_cols,
        stands,
        tolerance,
    )
    clusters = fit(
        points,
        coord_cols,
        stands,
        tolerance,
        start=[cluster.centre for cluster in coarse_clusters],
    )
    rows = [
        (stand_no, *cluster.centre, cluster.weight, cluster.error)
        for stand_no, cluster in enumerate(clusters, 1)
    ]
    return create_dataframe(geo_trips.sparkSession, rows, STAND)


def cluster_zones_by_hourly_profile(
    trips: DataFrame, zones: DataFrame, k: int = 4, min_trips: int = 24
) -> DataFrame:
    """Cluster zones with enough pickups by hourly pickup share, labelling each cluster with its lowest zone ID."""
    counts = trips.groupBy(
        F.col("pickup_location").alias("location_id"), F.hour("pickup_dt").alias("hour")
    ).count()
    share_cols = [f"share_{hour}" for hour in range(24)]
    profiles = (
        counts.join(filter_mapped_zones(zones), "location_id", "left_semi")
        .groupBy("location_id")
        .agg(
            F.expr("sum(count) as trips"),
            F.expr("max_by(hour, count * 24 - hour) as peak_hour"),
            *[
                F.expr(f"sum(if(hour = {hour}, count, 0)) / sum(count) as {col}")
                for hour, col in enumerate(share_cols)
            ],
        )
    )
    profiles = materialize(
        profiles.filter(F.col("trips") >= min_trips).withColumn("weight", F.lit(1))
    )
    centres = [
        cluster.centre for cluster in fit(profiles, share_cols, k, tolerance=1e-12)
    ] or [(0.0,) * len(share_cols)]
    return assign_clusters(profiles, share_cols, centres).selectExpr(
        "location_id",
        "trips",
        "peak_hour",
        "min(location_id) over (partition by cluster) as rhythm_group",
    )
