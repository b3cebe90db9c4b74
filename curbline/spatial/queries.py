"""Spatial queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.definitions import defined_by
from curbline.schemas import ROUTE_KEY
from curbline.sources.datasets import read_table
from curbline.spatial import grid, polygons


@defined_by("located_trips")
def locate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zone ids to coordinate-based trips so they can be compared with zone-based trips."""
    located = polygons.with_zones(
        read_table(spark, data_dir, "geo_trips"),
        read_table(spark, data_dir, "city_zones"),
    )
    time_columns = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    return located.select(
        *time_columns, *ROUTE_KEY, "pickup_district", "dropoff_district"
    )


@defined_by("heat_map")
def pickup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of pickups on a fine grid, with each cell's busiest hour."""
    return grid.heat_map(read_table(spark, data_dir, "geo_trips"))


@defined_by("hotspots")
def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent busy cells into hotspots of arbitrary shape."""
    return grid.hotspots(read_table(spark, data_dir, "geo_trips"))


@defined_by("frequent_corridors")
def approx_frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff cell pairs that account for at least 0.2 percent of all trips."""
    return grid.frequent_corridors(read_table(spark, data_dir, "geo_trips"))
