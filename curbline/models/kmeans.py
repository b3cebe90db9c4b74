"""Deterministic weighted k-means, independent of partitioning and row order.

Spark's built-in k-means samples its initial centres per partition, so its results depend on the
table's file layout. This implementation samples by hashing each point instead. Each iteration is
a single aggregation over all points, which updates the centres of several independent runs and
samples new centres where needed. Only per-cluster results are collected to the driver.

Input rows must have a ``weight`` column and the columns listed in ``feature_cols``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.projection import with_columns_once

Point = tuple[float, ...]

ATTEMPTS = 4
# Round means so they do not depend on floating-point summation order across tasks.
_DECIMALS = 9


@dataclass(frozen=True)
class Cluster:
    """Total weight, sum of squared distances and mean of the points assigned to ``centre``.

    ``drawn`` is a point sampled with probability proportional to its share of the error, and ``bid`` is its
    sampling key. Taking the highest keys across clusters gives the same weighted sampling over all their points.
    """

    centre: Point
    weight: int
    error: float
    mean: Point
    bid: float
    drawn: Point

    @property
    def gain(self) -> float:
        """The reduction in error from moving the centre to the mean."""
        return self.weight * math.dist(self.centre, self.mean) ** 2


def fit(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float,
    start: Sequence[Point] = (),
) -> list[Cluster]:
    """Return ``k`` non-empty clusters sorted by centre, or one per distinct point if there are fewer than ``k``.

    Centres are added by k-means++ sampling between Lloyd iterations, which continue until the next would
    reduce the error by a fraction of at most ``tolerance``. If ``start`` provides no initial centres,
    the best of ``ATTEMPTS`` runs is returned.
    """
    active = (
        {0: list(start)}
        if start
        else {attempt: [(0.0,) * len(feature_cols)] for attempt in range(ATTEMPTS)}
    )
    converged: list[list[Cluster]] = []
    for iteration in count():
        stats = _compute_cluster_stats(points, feature_cols, k, active, iteration)
        converged += [
            clusters
            for clusters in stats.values()
            if _has_converged(clusters, k, tolerance)
        ]
        active = {
            attempt: _next_centres(clusters, k)
            for attempt, clusters in stats.items()
            if not _has_converged(clusters, k, tolerance)
        }
        if not active:
            return min(
                converged,
                key=lambda clusters: float(
                    f"{sum(cluster.error for cluster in clusters):.9g}"
                ),
            )


def assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add the nearest centre's index (lowest on ties) as ``cluster`` and the squared distance as ``error``."""
    with_centres = points.selectExpr("*", f"{_centres_to_sql(centres)} as centres")
    return _with_nearest_centre(with_centres, feature_cols, len(centres)).drop(
        "centres"
    )


def _has_converged(clusters: Sequence[Cluster], k: int, tolerance: float) -> bool:
    error = sum(cluster.error for cluster in clusters)
    gain = sum(cluster.gain for cluster in clusters)
    return gain <= tolerance * error and (len(clusters) == k or not error)


def _next_centres(clusters: Sequence[Cluster], k: int) -> list[Point]:
    """Return the cluster means plus up to about a third as many sampled points, capped at ``k`` centres."""
    candidates = sorted(
        (cluster for cluster in clusters if cluster.bid > 0),
        key=lambda cluster: -cluster.bid,
    )
    selected = candidates[: min(k - len(clusters), len(clusters) // 3 + 1)]
    return sorted(
        {
            *(cluster.mean for cluster in clusters),
            *(cluster.drawn for cluster in selected),
        }
    )


def _compute_cluster_stats(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    attempts: dict[int, list[Point]],
    iteration: int,
) -> dict[int, list[Cluster]]:
    """Compute each attempt's non-empty clusters, in centre order, in a single pass over the points."""
    # Pass centres as data, padded to k with duplicates that are never selected, so iterations reuse generated code.
    structs = ", ".join(
        f"struct({attempt} as attempt, {iteration} as pass_no, {_centres_to_sql((centres * k)[:k])} as centres)"
        for attempt, centres in attempts.items()
    )
    assigned = _with_nearest_centre(
        points.selectExpr(*feature_cols, "weight", f"inline(array({structs}))"),
        feature_cols,
        k,
    )

    # Clamp the mean to the points' range so it is exact when they are all equal.
    mean_sql = f"least(greatest(round(sum(weight * {{0}}) / sum(weight), {_DECIMALS}), min({{0}})), max({{0}}))"
    uniform_sql = f"(shiftrightunsigned(xxhash64(attempt, pass_no, {', '.join(feature_cols)}), 12) + 0.5d) / {2**52}"
    rows = (
        assigned.selectExpr("*", f"weight * error / -ln({uniform_sql}) as bid")
        .groupBy("attempt", "cluster")
        .agg(
            F.expr("sum(weight)"),
            F.expr("sum(weight * error)"),
            F.expr(f"array({', '.join(map(mean_sql.format, feature_cols))})"),
            F.expr("max(bid)"),
            F.expr(
                f"array({', '.join(f'max_by({col}, bid)' for col in feature_cols)})"
            ),
        )
        .collect()
    )
    clusters: dict[int, list[Cluster]] = {attempt: [] for attempt in attempts}
    for attempt, index, weight, error, mean, sample_key, sample in sorted(rows):
        clusters[attempt].append(
            Cluster(
                attempts[attempt][index],
                weight,
                error,
                tuple(mean),
                sample_key,
                tuple(sample),
            )
        )
    return clusters


def _centres_to_sql(centres: Sequence[Point]) -> str:
    return (
        f"array({', '.join(f'{value!r}d' for centre in centres for value in centre)})"
    )


def _with_nearest_centre(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster`` and ``error``, given a ``centres`` column with the flattened coordinates of ``k`` centres."""
    distances = ", ".join(
        " + ".join(
            f"pow({col} - get(centres, {i * len(feature_cols) + j}), 2)"
            for j, col in enumerate(feature_cols)
        )
        for i in range(k)
    )
    return with_columns_once(points, errors=F.expr(f"array({distances})")).selectExpr(
        *points.columns,
        "int(array_position(errors, array_min(errors))) - 1 as cluster",
        "array_min(errors) as error",
    )
