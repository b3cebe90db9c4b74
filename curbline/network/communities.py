"""Group zones into service areas with mostly internal trips, using modularity-based community detection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.zones import filter_mapped_trips
from curbline.schemas import ROUTE_KEY
from curbline.scratch import materialize, materialize_with_metrics
from curbline.session import tune_for_row_count, read_in_session

_WEAK_MODULARITY = 0.05


@dataclass(frozen=True)
class _ModularityResult:
    """The modularity of a community assignment and each zone's best move (zone, degree, community, best, gain)."""

    zones: DataFrame
    modularity: float
    movers: int


def detect_service_areas(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-5
) -> DataFrame:
    """Return the inter-zone trip count and community (its lowest zone ID) for each zone with inter-zone trips.

    Communities are initialised from districts and refined by local moves. Modularity is never below that
    of the districts, and no single move can improve the result by more than ``min_gain``. If modularity
    stays low, as when districts are missing, the search is also run from singleton communities.
    """
    routes = (
        trips.filter("pickup_location != dropoff_location")
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"))
    )
    symmetric_sql = "stack(2, pickup_location, dropoff_location, dropoff_location, pickup_location) as (zone, other)"
    edges, metrics = materialize_with_metrics(
        filter_mapped_trips(routes, zones).selectExpr(symmetric_sql, "trips"),
        rows=F.count("*"),
        ends=F.expr("nvl(sum(trips), 1)"),
    )
    degrees = edges.groupBy("zone").agg(F.sum("trips").alias("degree"))
    districts = degrees.join(zones, F.expr("zone = location_id")).selectExpr(
        "zone", "degree", "min(zone) over (partition by district) as community"
    )

    edges = tune_for_row_count(edges, metrics["rows"])
    best = _optimize_modularity(edges, districts, metrics["ends"], min_gain)
    if best.modularity < _WEAK_MODULARITY:
        candidate = _optimize_modularity(
            edges,
            degrees.withColumn("community", F.col("zone")),
            metrics["ends"],
            min_gain,
        )
        best = candidate if candidate.modularity > best.modularity + min_gain else best
    return read_in_session(trips.sparkSession, best.zones).selectExpr(
        "zone as location_id",
        "degree as trips",
        "min(zone) over (partition by community) as community",
    )


def _optimize_modularity(
    edges: DataFrame, membership: DataFrame, total_degree: int, min_gain: float
) -> _ModularityResult:
    """Move zones between communities until no move improves modularity by more than ``min_gain``.

    Each iteration moves all improving zones to their best community at once. Simultaneous moves can
    conflict, so an iteration that does not improve modularity is retried with the top half of its moves.
    The single best move always succeeds.
    """
    current = _evaluate_modularity(
        edges,
        read_in_session(edges.sparkSession, materialize(membership)),
        total_degree,
        min_gain,
    )
    num_moves = current.movers
    while num_moves:
        candidate = _evaluate_modularity(
            edges,
            _apply_best_moves(current, num_moves, min_gain),
            total_degree,
            min_gain,
        )
        if candidate.modularity > current.modularity + min_gain / 2:
            current, num_moves = candidate, candidate.movers
        else:
            num_moves //= 2
    return current


def _apply_best_moves(
    result: _ModularityResult, num_moves: int, min_gain: float
) -> DataFrame:
    """Return the community membership after moving the ``num_moves`` zones with the highest gain."""
    zones = result.zones
    should_move = F.col("gain") > min_gain
    if num_moves < result.movers:
        best_moves = zones.orderBy(F.desc("gain"), F.desc("zone")).limit(num_moves)
        should_move = (
            F.struct("gain", "zone")
            >= best_moves.agg(F.min(F.struct("gain", "zone"))).scalar()
        )
    community = F.when(should_move, F.col("best")).otherwise(F.col("community"))
    return zones.select("zone", "degree", community.alias("community"))


def _evaluate_modularity(
    edges: DataFrame, membership: DataFrame, total_degree: int, min_gain: float
) -> _ModularityResult:
    """Compute modularity and score each zone against its own community and those of its neighbours."""
    communities = membership.selectExpr(
        "zone as other",
        "community as area",
        "sum(degree) over (partition by community) as volume",
        "degree as own",
    )
    with_self_loops = edges.unionByName(
        membership.selectExpr("zone", "zone as other", "0L as trips")
    )
    weights = with_self_loops.join(communities.hint("shuffle_hash"), "other").groupBy(
        "zone", "area", "volume"
    )
    weights = weights.agg(
        F.expr("sum(trips) as trips"), F.expr("max(if(zone = other, own, 0)) as own")
    )
    # `pull` measures a zone's trips with a community's other zones in excess of what their degrees predict.
    affinities = weights.selectExpr(
        "*", "sum(trips) over (partition by zone) as degree"
    ).selectExpr(
        "*",
        f"(trips - degree / {total_degree} * (volume - own)) / {total_degree} as pull",
    )
    scored = affinities.groupBy("zone", "degree").agg(
        F.expr("max(area) filter (where own > 0) as community"),
        F.expr("max(pull) filter (where own > 0) as pull"),
        F.expr("max(struct(pull, area)).area as best"),
        F.expr("2 * (max(pull) - max(pull) filter (where own > 0)) as gain"),
    )
    scored, metrics = materialize_with_metrics(
        scored,
        modularity=F.expr(f"nvl(sum(pull - pow(degree / {total_degree}, 2)), 0)"),
        movers=F.count_if(F.col("gain") > min_gain),
    )
    return _ModularityResult(scored, metrics["modularity"], metrics["movers"])
