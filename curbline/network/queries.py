"""Queries that run each network analysis on the tables in a data directory.

Trips are read once and aggregated to one row per route; the iterative algorithms use only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.network.communities import detect_service_areas
from curbline.network.rank import rank_zones
from curbline.network.travel_times import build_route_edges, all_pairs_shortest_paths
from curbline.sources.datasets import read_trips_and_zones


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how often a random walk over the trip graph visits them."""
    return rank_zones(*read_trips_and_zones(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return all_pairs_shortest_paths(
        build_route_edges(*read_trips_and_zones(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    return detect_service_areas(*read_trips_and_zones(spark, data_dir))
