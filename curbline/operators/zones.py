"""Join trip locations to the city's zones and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbline.operators.lookup import LookupTable
from curbline.schemas import ROUTE_KEY


def filter_mapped_zones(zones: DataFrame) -> DataFrame:
    """Keep zones that have a boundary, which excludes the catch-all entries."""
    return zones.filter("size(boundary) > 0")


def filter_mapped_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows whose pickup and dropoff locations are both mapped zones."""
    zone_ids = LookupTable(filter_mapped_zones(zones).select("location_id"))
    for endpoint in ROUTE_KEY:
        trips = zone_ids.join(trips, [endpoint], "left_semi", {"location_id": endpoint})
    return trips


def with_zone_details(
    rows: DataFrame, zones: DataFrame, detail_col: str, **location_cols: str
) -> DataFrame:
    """Add the zone's ``detail_col`` as ``name`` for each ``name=location column``. Unmatched locations get null."""
    zone_lookup = LookupTable(zones.select("location_id", detail_col))
    for name, location_col in location_cols.items():
        rows = zone_lookup.join(
            rows,
            [location_col],
            "left",
            {"location_id": location_col, detail_col: name},
        )
    return rows
