"""PageRank over the zone graph, with edges weighted by trip count.

Uniform teleportation would need an edge between every pair of zones. Instead it goes through one
virtual *teleport node* with an edge to each zone. Each iteration is then one join and one aggregation
over the routes, and dropping the teleport node and renormalizing gives the zones the same scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.zones import filter_mapped_trips, filter_mapped_zones
from curbline.schemas import ROUTE_KEY
from curbline.scratch import materialize, materialize_with_metrics
from curbline.session import tune_for_row_count, read_in_session

# Number of iterations between materializations, which truncate the lineage.
STEPS_PER_PASS = 10
_TELEPORT_NODE = f"{-(2**63)}L"


def rank_zones(
    trips: DataFrame, zones: DataFrame, follow: float = 0.85, tolerance: float = 5e-10
) -> DataFrame:
    """Return the outbound and inbound trip counts and the PageRank score of each mapped zone.

    ``follow`` is the damping factor: the probability of following an outbound trip instead of teleporting.
    Zones without outbound trips always teleport. The L1 error of the scores is at most ``tolerance``. Every
    score is at least (1 - follow) / zones, so for 265 zones the defaults keep the relative error within 1e-6.
    """
    if not 0 < follow < 1:
        raise ValueError(f"follow must lie between 0 and 1, got {follow}")
    route_counts = filter_mapped_trips(
        trips.groupBy(*ROUTE_KEY).agg(F.count("*").alias("trips")), zones
    )
    # Zero-weight self-loops keep zones without any trips in the graph.
    self_loops = filter_mapped_zones(zones).selectExpr(
        *[f"location_id as {endpoint}" for endpoint in ROUTE_KEY], "0L as trips"
    )
    routes = materialize(
        self_loops.unionByName(route_counts).toDF("node", "target", "trips")
    )
    traffic = (
        routes.selectExpr(
            "stack(2, node, trips, 0L, target, 0L, trips) as (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )

    transitions, metrics = materialize_with_metrics(
        _transition_probabilities(routes, traffic), rows=F.count("*")
    )
    ranks, zone_rank_sum = _run_power_iteration(
        tune_for_row_count(transitions, metrics["rows"]), follow, tolerance
    )
    scores = read_in_session(trips.sparkSession, ranks).select(
        "node", (F.col("share") / zone_rank_sum).alias("score")
    )
    return traffic.join(scores, "node").withColumnRenamed("node", "location_id")


def _transition_probabilities(routes: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return each edge's transition probability as ``chance``. Dangling nodes link to the teleport node."""
    teleport_edges = traffic.selectExpr(
        f"stack(3, {_TELEPORT_NODE}, node, 1L, node, {_TELEPORT_NODE}, bigint(trips_out = 0), {_TELEPORT_NODE}, {_TELEPORT_NODE}, 0L)"
    )
    edges = routes.union(teleport_edges)
    return edges.selectExpr(
        "node", "target", "trips / sum(trips) over (partition by node) as chance"
    )


def _run_power_iteration(
    transitions: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Iterate from the teleport node until convergence. Return the ranks and their sum excluding that node."""
    ranks = (
        transitions.select("node")
        .distinct()
        .selectExpr("node", f"double(node = {_TELEPORT_NODE}) as share")
    )
    while True:
        for _ in range(STEPS_PER_PASS):
            ranks = _propagate_ranks(transitions, ranks, damping)
        ranks, metrics = materialize_with_metrics(
            ranks,
            moved=F.expr("nvl(sum(abs(share - share_before)), 0)"),
            in_zones=F.expr(f"nvl(sum(if(node = {_TELEPORT_NODE}, 0, share)), 1)"),
        )
        # Each iteration's L1 change is at most ``damping`` times the previous one, which bounds the remaining error.
        error_bound = metrics["moved"] * damping / (1 - damping)
        if 2 * error_bound <= tolerance * metrics["in_zones"]:
            return ranks, metrics["in_zones"]


def _propagate_ranks(
    transitions: DataFrame, ranks: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration. Iterations in the same pass reuse one shuffle of the transitions."""
    contributions = transitions.join(ranks.hint("shuffle_hash"), "node").groupBy(
        F.expr("target as node")
    )
    return contributions.agg(
        F.expr(
            f"{damping}d * sum(share * chance) + if(target = {_TELEPORT_NODE}, 1 - {damping}d, 0) as share"
        ),
        F.expr("max(if(node = target, share, null)) as share_before"),
    )
