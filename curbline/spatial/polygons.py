"""Point-in-polygon zone lookup using a grid index and ray casting.

Each grid cell lists its candidate zones, keeping only the edges that an eastward ray from the
cell can intersect. Locating a point then takes one equi-join on its cell and a test against a
few edges, with no fan-out of trip rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import has_valid_coordinates, point
from curbline.operators.lookup import LookupTable
from curbline.scratch import materialize_with_metrics

CELLS_PER_ZONE = 64
_MIN_CELL_SIZE = 1e-7


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build a SQL predicate: the point lies on one of ``edges``, or its eastward ray crosses an odd number of them."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    in_bbox = f"({x} - e.x1) * ({x} - e.x2) <= 0 and ({y} - e.y1) * ({y} - e.y2) <= 0"
    crosses_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) and ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    return f"(size(filter({edges}, e -> {crosses_ray})) % 2 = 1 or exists({edges}, e -> {in_bbox} and {cross_product} = 0))"


def _build_polygons(zones: DataFrame) -> DataFrame:
    """Convert each zone with a valid boundary to edges and a bounding box clipped to valid coordinates."""
    is_finite = "(abs(c.lon) < double('inf') and abs(c.lat) < double('inf')) is true"
    next_vertex = "boundary[(i + 1) % size(boundary)]"
    edge = f"struct(c.lon as x1, c.lat as y1, {next_vertex}.lon as x2, {next_vertex}.lat as y2)"
    polygons = zones.filter(
        f"size(boundary) >= 3 and forall(boundary, c -> {is_finite})"
    ).selectExpr(
        "location_id",
        "district",
        f"transform(boundary, (c, i) -> {edge}) as edges",
        "greatest(array_min(boundary.lon), -180) as west",
        "least(array_max(boundary.lon), 180) as east",
        "greatest(array_min(boundary.lat), -90) as south",
        "least(array_max(boundary.lat), 90) as north",
    )
    return polygons.filter("west <= east and south <= north")


class ZoneIndex:
    """A spatial grid index over a set of zones, built once and reused across lookups."""

    def __init__(self, zones: DataFrame, squares_per_zone: int = CELLS_PER_ZONE):
        polygons = _build_polygons(zones)
        avg_area, avg_span = polygons.selectExpr(
            "nvl(avg((east - west) * (north - south)), 0)",
            "nvl(avg(east - west + north - south), 0)",
        ).first()
        # Size the cells so that the grid grows only with the zone count, however large or thin the zones are.
        self.side = max(
            math.sqrt(avg_area / squares_per_zone),
            avg_span / squares_per_zone,
            _MIN_CELL_SIZE,
        )
        entry_count_sql = "nvl(sum(aggregate(candidates, 0L, (n, zone) -> n + 1 + size(zone.edges))), 0)"
        cells, metrics = materialize_with_metrics(
            self._squares(polygons), entries=F.expr(entry_count_sql)
        )
        self._grid = LookupTable(cells, metrics["entries"])

    def locate(self, trips: DataFrame, prefix: str) -> DataFrame:
        """Add ``<prefix>_location`` and ``<prefix>_district`` from the lowest-id containing zone, boundary included."""
        cell_columns = {
            f"square_{axis}": F.when(
                has_valid_coordinates(prefix), F.floor(degrees / self.side)
            )
            for axis, degrees in zip("xy", point(prefix))
        }
        joined = self._grid.join(
            trips.withColumns(cell_columns), list(cell_columns), "left"
        )
        in_zone = _point_in_polygon_sql(
            "zone.edges", f"{prefix}_longitude", f"{prefix}_latitude"
        )
        located = joined.withColumn(
            "found",
            F.expr(f"get(filter(candidates, zone -> zone.is_whole or {in_zone}), 0)"),
        )
        return located.selectExpr(
            *trips.columns,
            f"found.location_id as {prefix}_location",
            f"found.district as {prefix}_district",
        )

    def _square(self, degrees: str) -> str:
        return f"floor({degrees} / {self.side!r}d)"

    def _squares(self, polygons: DataFrame) -> DataFrame:
        to_cell = self._square
        overlaps_row = f"square_y between {to_cell('least(e.y1, e.y2)')} and {to_cell('greatest(e.y1, e.y2)')}"
        zone_cells = (
            polygons.selectExpr(
                "*",
                f"explode(sequence({to_cell('south')}, {to_cell('north')})) as square_y",
            )
            .withColumn("edges", F.expr(f"filter(edges, e -> {overlaps_row})"))
            .selectExpr(
                "*",
                f"explode(sequence({to_cell('west')}, {to_cell('east')})) as square_x",
            )
            .withColumn(
                "edges",
                F.expr(
                    f"filter(edges, e -> {to_cell('greatest(e.x1, e.x2)')} >= square_x)"
                ),
            )
            .withColumn(
                "is_whole",
                F.expr(
                    f"forall(edges, e -> {to_cell('least(e.x1, e.x2)')} > square_x)"
                ),
            )
        )
        # A cell that intersects no edge is entirely inside or outside the zone, so testing its centroid is enough.
        centroid = [f"((square_{axis} + 0.5d) * {self.side!r}d)" for axis in "xy"]
        candidate = "struct(location_id, district, is_whole, if(is_whole, array(), edges) as edges)"
        return (
            zone_cells.filter(
                f"not is_whole or {_point_in_polygon_sql('edges', *centroid)}"
            )
            .groupBy("square_x", "square_y")
            .agg(F.expr(f"sort_array(collect_list({candidate})) as candidates"))
        )


def with_zones(geo_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone and district. They are null if a point is invalid or outside all zones."""
    index = ZoneIndex(zones)
    return index.locate(index.locate(geo_trips, "pickup"), "dropoff")
