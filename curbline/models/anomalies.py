"""Detect anomalous trips by scoring their deviation from similar trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.lookup import LookupTable
from curbline.operators.ordered import percentile, compute_value_ranks
from curbline.operators.zones import with_zone_details

# Metrics are log-scaled and rounded to integer steps of about 1%.
_LOG_SCALE_SQL = (
    "if({0} is null, null, int(rint(100 * ln(greatest(double({0}), 0) + {1}))))"
)
_METRICS = {
    "fare": _LOG_SCALE_SQL.format("fare_amount", 1),
    "mins": _LOG_SCALE_SQL.format("trip_duration_mins", 1),
    "miles": _LOG_SCALE_SQL.format("trip_distance", 0.5),
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 5


@dataclass(frozen=True)
class _PeerComparison:
    """A metric and the SQL expressions that define its peer groups. A trip has no peers if any expression is null."""

    name: str
    reading: str
    peers: tuple[str, ...]

    @property
    def peer_key(self) -> str:
        all_not_null = " and ".join(f"({expr}) is not null" for expr in self.peers)
        return f"if({all_not_null}, xxhash64('{self.name}', {', '.join(self.peers)}), null) as {self.name}_peers"


_ROUTE = ("if(from_zone, pickup_location, null)", "if(to_zone, dropoff_location, null)")
_COMPARISONS = (
    _PeerComparison(
        "metered", "fare", ("year(date(pickup_dt))", "miles div 20", "mins div 20")
    ),
    _PeerComparison("flat", "fare", _ROUTE),
    _PeerComparison("pace", "mins", ("hour(pickup_dt)", "miles div 25")),
    _PeerComparison("detour", "miles", _ROUTE),
    _PeerComparison("reach", "miles", ("mins div 20",)),
)


def score_trips(
    trips: DataFrame, zones: DataFrame, threshold: float = 5, min_peers: int = 10
) -> DataFrame:
    """Compute robust z-scores for each trip's fare, duration and distance, with the largest magnitude as ``score``.

    Baselines are the median and quartiles of the trip's peer group:

    * fare: trips of similar distance and duration, which captures the tariff; a fare that matches
      its route's median, such as a flat airport fare, scores zero;
    * duration: trips of similar distance at the same hour;
    * distance: trips on the same route, falling back to trips of similar duration.

    ``reason`` names the most anomalous metric for trips whose score exceeds ``threshold``. The
    z-score is null if the metric is missing or has fewer than ``min_peers`` peers.
    """
    zone_flags = zones.selectExpr("location_id", "size(boundary) > 0 as is_mapped")
    enriched = with_zone_details(
        trips,
        zone_flags,
        "is_mapped",
        from_zone="pickup_location",
        to_zone="dropoff_location",
    )
    metric_exprs = [f"{expr} as {name}" for name, expr in _METRICS.items()]
    features = enriched.selectExpr("*", *metric_exprs).selectExpr(
        "id", *_METRICS, *[c.peer_key for c in _COMPARISONS]
    )

    pairs = ", ".join(f"{c.name}_peers, {c.reading}" for c in _COMPARISONS)
    samples = features.selectExpr(
        f"stack({len(_COMPARISONS)}, {pairs}) as (peers, value)"
    ).filter("peers is not null")
    robust_std = (percentile("value", 75) - percentile("value", 25)) / _NORMAL_IQR
    baselines = LookupTable.computed(
        compute_value_ranks(samples, ["peers"], "value")
        .filter(F.col("places") >= min_peers)
        .groupBy("peers")
        .agg(
            percentile("value", 50).alias("usual"),
            F.greatest(robust_std, F.lit(_MIN_SPREAD)).alias("spread"),
        )
    )

    for c in _COMPARISONS:
        features = baselines.join(
            features, [f"{c.name}_peers"], "left", {"peers": f"{c.name}_peers"}
        )
        features = features.selectExpr(
            "*", f"({c.reading} - usual) / spread as {c.name}"
        ).drop("usual", "spread")
    scored = features.selectExpr(
        "id",
        "if(flat = 0, 0, coalesce(metered, flat)) as fare_z",
        "pace as duration_z",
        "coalesce(detour, reach) as distance_z",
    ).selectExpr(
        "*", "greatest(abs(fare_z), abs(duration_z), abs(distance_z), 0) as score"
    )
    reason_sql = "case score when abs(distance_z) then 'distance' when abs(duration_z) then 'duration' else 'fare' end"
    return scored.selectExpr(
        "*", f"if(score > {threshold}, {reason_sql}, null) as reason"
    )
