"""Tests comparing the sweep-line algorithms with brute-force pairwise implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from curbline.catalog import QUERIES
from curbline.operators import lookup
from curbline.reports.fleet import min_cab_runs, peak_concurrency, sharing_potential
from curbline.reports.routes import route_variety
from curbline.sources.datasets import read_table, read_trips_and_zones
from tests import brute_force
from tests.rows import DAY, at, make_zones, make_trip, stored_trips, collect_sorted


def test_cab_runs_agree_with_maximum_matching(spark, any_data):
    trips, zones = (df.collect() for df in read_trips_and_zones(spark, any_data))
    assert collect_sorted(QUERIES["min_fleet_size"](spark, any_data)) == sorted(
        brute_force.cab_runs(trips, zones)
    )


@pytest.fixture(params=[1, 40, 10**6], ids=["none hot", "some hot", "all hot"])
def any_hot_share(request, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_ONE_IN", request.param)


@pytest.mark.parametrize("wait", [10, 25, 60])
def test_cab_runs_match_brute_force_with_many_tied_timestamps(
    spark, any_hot_share, wait
):
    rng = Random(wait)
    zones = make_zones(spark, ["A", "B"])

    def make_random_trip(day: int) -> dict:
        start = at("19:00", day) + timedelta(minutes=5 * rng.randrange(66))
        return make_trip(
            start, 5 * rng.randrange(8), rng.randint(1, 2), rng.randint(1, 2)
        )

    trips = stored_trips(
        spark,
        [make_random_trip(2 * day) for day in range(40) for _ in range(2 * day + 2)],
    )
    expected = brute_force.cab_runs(
        trips.collect(), zones.collect(), timedelta(minutes=wait)
    )
    assert collect_sorted(min_cab_runs(trips, zones, wait)) == sorted(expected)


def test_max_cab_wait_is_one_hour_inclusive(spark):
    next_pickups = ["07:09:59.999999", "07:10:00", "08:10:00", "08:10:00.000001"]
    rows = [
        make_trip(at(pickup, day), 10, 1, 1)
        for day, next_pickup in enumerate(next_pickups)
        for pickup in ("07:00", next_pickup)
    ]
    runs = min_cab_runs(stored_trips(spark, rows), make_zones(spark, ["A"]))
    assert [row[-1] for row in collect_sorted(runs)] == [2, 1, 1, 2]


def test_peak_concurrency_treats_dropoff_time_as_exclusive(spark):
    zero_duration = make_trip(at("07:05"), 0)
    multi_day = make_trip(at("23:00"), 3 * 24 * 60)
    rows = [
        make_trip(at("07:00")),
        zero_duration,
        make_trip(at("07:10")),
        multi_day,
        make_trip(at("09:00", 2)),
    ]
    assert collect_sorted(peak_concurrency(stored_trips(spark, rows))) == [
        (DAY, 3, 1, at("07:00")),
        (DAY + timedelta(2), 1, 2, at("09:00", 2)),
    ]


def test_sharing_potential_pairs_across_midnight_and_does_not_pair_duplicates(spark):
    duplicates = [make_trip(at("23:58"))] * 2
    within_window = make_trip(at("00:03", 1))
    outside_window = make_trip(at("00:08:00.000001", 1))
    other_zone = [make_trip(at("23:58"), origin=2)] * 2
    trips = stored_trips(
        spark, [*duplicates, within_window, outside_window, *other_zone]
    )
    assert collect_sorted(sharing_potential(trips, make_zones(spark, ["A", "B"]))) == [
        (1, 4, 3, 2),
        (2, 2, 0, 0),
    ]


@pytest.mark.parametrize("wait", [1, 7])
def test_sharing_potential_matches_brute_force(spark, any_hot_share, wait):
    rng = Random(wait)
    starts = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randint(-400, 400) * wait / 4)
        for _ in range(150)
    ]
    rows = [make_trip(start, rng.randint(1, 2)) for start in starts]
    match_counts = [
        sum(
            a != b and abs(a["pickup_dt"] - b["pickup_dt"]) <= timedelta(seconds=wait)
            for b in rows
        )
        for a in rows
    ]
    sharing_df = sharing_potential(
        stored_trips(spark, rows), make_zones(spark, ["A", "B"]), wait
    )
    assert collect_sorted(sharing_df) == [
        (1, len(rows), sum(map(bool, match_counts)), sum(match_counts) / 2)
    ]


def test_route_estimates_ignore_duplicates_and_row_order(spark):
    trips = spark.range(60_000).selectExpr(
        "timestampadd(day, id % 3, timestamp_ntz'2017-03-10') pickup_dt",
        "id pickup_location",
        "1L dropoff_location",
    )
    baseline_df = route_variety(trips.coalesce(1))
    duplicated_df = route_variety(trips.union(trips).repartition(40))
    assert collect_sorted(duplicated_df) == [
        (day, 2 * count, *estimates)
        for day, count, *estimates in collect_sorted(baseline_df)
    ]


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_route_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routes_by_day = defaultdict(list)
    for trip in read_table(spark, data_dir, "stored_trips").collect():
        if None not in (route := (trip.pickup_location, trip.dropoff_location)):
            routes_by_day[trip.pickup_dt.date()].append(route)
    estimates = QUERIES["approx_distinct_routes"](spark, data_dir).collect()
    assert {row.pickup_date: row.trips for row in estimates} == {
        day: len(routes) for day, routes in routes_by_day.items()
    }
    for day, _, routes, routes_7d in estimates:
        weekly_routes = {
            route
            for lag in range(7)
            for route in routes_by_day.get(day - timedelta(lag), [])
        }
        assert (routes, routes_7d) == pytest.approx(
            (len(set(routes_by_day[day])), len(weekly_routes)), rel=0.03
        )
