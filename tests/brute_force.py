"""Brute-force reference implementations of analyses SQL cannot express, and metrics for non-unique results."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np


def zone_ids(zones) -> list[int]:
    return sorted(zone.location_id for zone in zones if zone.boundary)


def filter_mapped_trips(trips, zones) -> list:
    mapped_ids = set(zone_ids(zones))
    return [
        trip
        for trip in trips
        if trip.pickup_location in mapped_ids and trip.dropoff_location in mapped_ids
    ]


def cab_runs(trips, zones, max_wait=timedelta(minutes=60)) -> list[tuple]:
    """Compute each day's minimum path cover: trips minus a maximum trip-to-successor matching (augmenting paths)."""
    trips_by_date = defaultdict(list)
    for trip in filter_mapped_trips(trips, zones):
        if trip.dropoff_dt > trip.pickup_dt:
            trips_by_date[trip.pickup_dt.date()].append(trip)

    def compute_matching_size(day_trips: list) -> int:
        pickups_by_zone = defaultdict(list)
        for trip in day_trips:
            pickups_by_zone[trip.pickup_location].append((trip.id, trip.pickup_dt))
        successors = {
            prev.id: [
                next_id
                for next_id, start in pickups_by_zone[prev.dropoff_location]
                if prev.dropoff_dt <= start <= prev.dropoff_dt + max_wait
            ]
            for prev in day_trips
        }
        predecessor = {}

        def augment(trip_id: int, visited: set) -> bool:
            for next_id in successors[trip_id]:
                if next_id not in visited:
                    visited.add(next_id)
                    if next_id not in predecessor or augment(
                        predecessor[next_id], visited
                    ):
                        predecessor[next_id] = trip_id
                        return True
            return False

        return sum(augment(trip_id, set()) for trip_id in successors)

    return [
        (date, len(day_trips), len(day_trips) - compute_matching_size(day_trips))
        for date, day_trips in trips_by_date.items()
    ]


def trip_matrix(trips, zones) -> np.ndarray:
    zone_index = {zone: i for i, zone in enumerate(zone_ids(zones))}
    counts = np.zeros((len(zone_index), len(zone_index)))
    for trip in filter_mapped_trips(trips, zones):
        counts[zone_index[trip.pickup_location], zone_index[trip.dropoff_location]] += 1
    return counts


def zone_ranks(trips, zones) -> list[tuple]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    counts = trip_matrix(trips, zones)
    n = len(counts)
    out_degrees = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, counts / np.maximum(out_degrees, 1), 1 / n
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    departures, arrivals = (
        counts.sum(axis=axis).astype(int).tolist() for axis in (1, 0)
    )
    return list(zip(zone_ids(zones), departures, arrivals, scores.tolist()))


def travel_times(trips, zones) -> list[tuple]:
    """Compute all-pairs shortest travel times by running Dijkstra's algorithm from every zone."""
    durations = defaultdict(list)
    for trip in filter_mapped_trips(trips, zones):
        if (
            trip.pickup_location != trip.dropoff_location
            and 1 <= (trip.trip_duration_mins or 0) <= 180
        ):
            durations[trip.pickup_location, trip.dropoff_location].append(
                trip.trip_duration_mins
            )
    edges = defaultdict(dict)
    for (src, dst), values in durations.items():
        edges[src][dst] = sorted(values)[math.ceil(len(values) / 2) - 1]

    rows = []
    for src in list(edges):
        shortest, queue = {}, [(0, 0, src)]
        while queue:
            mins, hops, zone = heapq.heappop(queue)
            if zone not in shortest:
                shortest[zone] = mins, hops
                for dst, edge_mins in edges[zone].items():
                    if dst not in shortest:
                        heapq.heappush(queue, (mins + edge_mins, hops + 1, dst))
        rows += [
            (src, dst, *shortest[dst], edges[src].get(dst))
            for dst in shortest
            if dst != src
        ]
    return rows


class Modularity:
    """Computes the weighted modularity of community assignments on the graph of zones connected by trips."""

    def __init__(self, trips, zones):
        counts = trip_matrix(trips, zones)
        np.fill_diagonal(counts, 0)
        adjacency = counts + counts.T
        connected = adjacency.sum(axis=1) > 0
        self.zones = [
            zone
            for zone, is_connected in zip(zone_ids(zones), connected)
            if is_connected
        ]
        self.degrees = adjacency.sum(axis=1)[connected]
        total_degree = self.degrees.sum()
        self._excess = (
            adjacency[np.ix_(connected, connected)]
            - np.outer(self.degrees, self.degrees) / total_degree
        ) / total_degree

    def _members(self, communities: dict) -> np.ndarray:
        labels = list({communities[zone] for zone in self.zones})
        return np.array(
            [[communities[zone] == label for label in labels] for zone in self.zones],
            dtype=float,
        )

    def of(self, communities: dict) -> float:
        membership = self._members(communities)
        return float(np.trace(membership.T @ self._excess @ membership))

    def best_single_move(self, communities: dict) -> float:
        membership = self._members(communities)
        affinities = (self._excess - np.diag(np.diag(self._excess))) @ membership
        return float(
            2 * (affinities.max(axis=1) - (affinities * membership).sum(axis=1)).max()
        )


def valid_pickup_points(trips) -> np.ndarray:
    points = [(trip.pickup_longitude, trip.pickup_latitude) for trip in trips]
    return np.array(
        [(x, y) for x, y in points if x and y and abs(x) <= 180 and abs(y) <= 90]
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def sum_squared_errors(points: np.ndarray) -> float:
    """Return the sum of squared distances from the points to their centroid."""
    return float(((points - points.mean(axis=0)) ** 2).sum())


def hour_counts(trips, zones) -> dict[int, np.ndarray]:
    counts = Counter((trip.pickup_location, trip.pickup_dt.hour) for trip in trips)
    return {
        zone: np.array([counts[zone, hour] for hour in range(24)])
        for zone in zone_ids(zones)
    }


def area_under_roc(labels, scores) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return float(doubled_ranks.sum() / 2 / len(negative_scores) / labels.sum())
