"""Tests for point-in-polygon zone lookup and for merging dense grid cells into hotspots."""

from __future__ import annotations

import math
from fractions import Fraction
from random import Random

import pytest

from curbline.schemas import CITY_ZONE_SCHEMA, GEO_TRIP_SCHEMA
from curbline.spatial.grid import hotspots
from curbline.spatial.polygons import ZoneIndex
from tests.rows import boundary, make_square, table, collect_sorted


def make_pickups(spark, points):
    rows = [
        {"vendorid": index, "pickup_longitude": x, "pickup_latitude": y}
        for index, (x, y) in enumerate(points)
    ]
    return table(spark, GEO_TRIP_SCHEMA, rows)


def locate(spark, polygons: list, points: list, **options) -> list:
    zones_df = table(
        spark,
        CITY_ZONE_SCHEMA,
        [
            {"location_id": zone_id, "boundary": polygon}
            for zone_id, polygon in enumerate(polygons, 1)
        ],
    )
    located_df = ZoneIndex(zones_df, **options).locate(
        make_pickups(spark, points), "pickup"
    )
    return [
        zone for _, zone in collect_sorted(located_df, "vendorid", "pickup_location")
    ]


def contains_point(polygon: list[dict], point: tuple) -> bool:
    """Return whether the point is inside or on the polygon, using the even-odd rule with exact arithmetic."""
    x, y = map(Fraction, point)
    vertices = [
        (Fraction(vertex["lon"]) - x, Fraction(vertex["lat"]) - y) for vertex in polygon
    ]
    inside = False
    for (x1, y1), (x2, y2) in zip(vertices, [*vertices[1:], vertices[0]]):
        if x1 * y2 == x2 * y1 and x1 * x2 <= 0 and y1 * y2 <= 0:
            return True
        if (y1 > 0) != (y2 > 0) and x1 - y1 * (x2 - x1) / (y2 - y1) > 0:
            inside = not inside
    return inside


def test_shared_edge_maps_to_lowest_zone_id_and_concavity_to_null(spark):
    concave_polygon = boundary(
        (2.0, 1.0), (4.0, 1.0), (2.5, 1.5), (4.0, 2.0), (2.0, 2.0)
    )
    zone_by_point = {
        (1.5, 1.5): 1,
        (2.0, 1.5): 1,
        (1.0, 1.0): 1,
        (2.25, 1.5): 2,
        (2.5, 1.5): 2,
        (3.5, 1.5): None,
    }
    assert locate(
        spark, [make_square(1.0, 1.0), concave_polygon], list(zone_by_point)
    ) == list(zone_by_point.values())


def test_invalid_polygons_and_coordinates_never_match(spark):
    valid_polygon = make_square(-5.0, -5.0, 10.0)
    invalid_polygons = [
        None,
        [],
        valid_polygon[:2],
        [*valid_polygon, None],
        [*valid_polygon, {"lon": math.inf, "lat": 1.0}],
        [*valid_polygon, {"lon": 1.0}],
    ]
    points = [(1.0, 1.0), (0.0, 1.0), (1.0, None), (math.nan, 1.0)]
    assert locate(spark, [*invalid_polygons, valid_polygon], points) == [
        7,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("squares_per_zone", [1, 64, 1000])
def test_zone_lookup_is_independent_of_grid_resolution(spark, squares_per_zone):
    rng = Random(squares_per_zone)

    def make_random_point() -> tuple[float, float]:
        return rng.randint(-48, -16) / 16, rng.randint(16, 48) / 16

    polygons = [
        boundary(*[make_random_point() for _ in range(rng.randint(3, 7))])
        for _ in range(6)
    ]
    points = [make_random_point() for _ in range(600)]
    expected = [
        next(
            (
                zone_id
                for zone_id, polygon in enumerate(polygons, 1)
                if contains_point(polygon, point)
            ),
            None,
        )
        for point in points
    ]
    assert (
        locate(spark, polygons, points, squares_per_zone=squares_per_zone) == expected
    )


def test_connected_dense_cells_form_one_hotspot(spark):
    connected_cells = [(x, 50 + abs(x % 6 - 3)) for x in range(10, 50)]
    isolated_cell, sparse_cell = (51, 50), (50, 51)
    cells = [*connected_cells, isolated_cell] * 2 + [sparse_cell]
    hotspot_cells_df = hotspots(
        make_pickups(spark, [((x + 0.5) / 500, (y + 0.5) / 500) for x, y in cells])
    )
    hotspots_df = hotspot_cells_df.select(
        "hotspot_x", "hotspot_y", "hotspot_cells", "hotspot_pickups"
    ).distinct()
    assert collect_sorted(hotspots_df) == [
        (*connected_cells[0], 40, 80),
        (*isolated_cell, 1, 2),
    ]
