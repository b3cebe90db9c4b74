"""Trip aggregations over a grid of square cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.geo import grid_cell, has_valid_coordinates
from curbline.network.components import connected_components
from curbline.operators.cleaning import clean_archive
from curbline.operators.lookup import filter_by_min_share
from curbline.scratch import materialize

# Cell side lengths, in microdegrees.
FINE_CELL_SIZE = 2_000
COARSE_CELL_SIZE = 10_000

# Multiplier for encoding a cell as a single id that sorts by x, then y.
_COLUMN_HEIGHT = 2**32


def heat_map(geo_trips: DataFrame, cell_size: int = FINE_CELL_SIZE) -> DataFrame:
    """Return each cell's clean pickup count, average fare and busiest hour (the earliest on a tie)."""
    trips = clean_archive(
        geo_trips.filter(has_valid_coordinates("pickup")),
        keep=["pickup_longitude", "pickup_latitude"],
    )
    hourly_totals = trips.groupBy(
        *grid_cell("pickup", cell_size, "cell"), "pickup_hour"
    ).agg(F.expr("count(*) as trips"), F.expr("sum(fare_amount) as fares"))
    return hourly_totals.groupBy("cell_x", "cell_y").agg(
        F.expr("sum(trips) as trips"),
        F.expr("sum(fares) / sum(trips) as avg_fare"),
        F.expr("max_by(pickup_hour, trips * 24 - pickup_hour) as busiest_hour"),
    )


def hotspots(
    geo_trips: DataFrame, cell_size: int = FINE_CELL_SIZE, share_divisor: int = 2000
) -> DataFrame:
    """Return the busy cells, each labelled with its hotspot: a connected component of adjacent busy cells.

    A busy cell has at least two pickups and at least ``1 / share_divisor`` of all pickups. A hotspot is
    identified by its lowest cell, ordered by x, then y.
    """
    cells = geo_trips.filter(has_valid_coordinates("pickup")).groupBy(
        *grid_cell("pickup", cell_size, "cell")
    )
    busy_cells = filter_by_min_share(
        cells.agg(F.count("*").alias("pickups")), "pickups", share_divisor
    ).filter("pickups >= 2")
    busy_cells = materialize(
        busy_cells.selectExpr("*", f"cell_x * {_COLUMN_HEIGHT} + cell_y as node")
    )

    offsets = F.lit([1, _COLUMN_HEIGHT - 1, _COLUMN_HEIGHT, _COLUMN_HEIGHT + 1])
    neighbours = busy_cells.select("node", F.explode(offsets).alias("step")).selectExpr(
        "node", "node + step as other"
    )
    edges = neighbours.join(
        busy_cells.selectExpr("node as other"), "other", "left_semi"
    )
    labelled = busy_cells.join(connected_components(edges), "node", "left")

    hotspot_window = Window.partitionBy(F.coalesce("component", "node"))
    return labelled.select(
        "cell_x",
        "cell_y",
        "pickups",
        F.min("cell_x").over(hotspot_window).alias("hotspot_x"),
        F.min_by("cell_y", "node").over(hotspot_window).alias("hotspot_y"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("pickups").over(hotspot_window).alias("hotspot_pickups"),
    )


def frequent_corridors(
    geo_trips: DataFrame, cell_size: int = COARSE_CELL_SIZE, share_divisor: int = 500
) -> DataFrame:
    """Return the pickup and dropoff cell pairs that account for at least ``1 / share_divisor`` of all trips.

    Counts are exact and take one pass: map-side aggregation reduces the shuffle as much as a sketch would.
    """
    trips = geo_trips.filter(
        has_valid_coordinates("pickup") & has_valid_coordinates("dropoff")
    )
    corridors = trips.groupBy(
        *grid_cell("pickup", cell_size, "from"), *grid_cell("dropoff", cell_size, "to")
    )
    return filter_by_min_share(
        corridors.agg(F.count("*").alias("trips")), "trips", share_divisor
    )
