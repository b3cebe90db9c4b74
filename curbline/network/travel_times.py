"""All-pairs shortest travel times between zones, over the graph of observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.cleaning import VALID_DURATION_FILTER
from curbline.operators.ordered import percentile, compute_value_ranks
from curbline.operators.zones import filter_mapped_trips
from curbline.schemas import ROUTE_KEY
from curbline.scratch import materialize_with_metrics

# Path cost = hundredths of a minute * this bound + hop count, so paths sort by time, then by fewest hops.
_HOP_COUNT_BOUND = 2**24


def build_route_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the median duration of each directed route between two different zones."""
    valid_trips = trips.filter(
        f"pickup_location != dropoff_location and {VALID_DURATION_FILTER}"
    )
    ranks_by_route = compute_value_ranks(
        valid_trips, ROUTE_KEY, "trip_duration_mins"
    ).groupBy(*ROUTE_KEY)
    edges = filter_mapped_trips(
        ranks_by_route.agg(percentile("trip_duration_mins", 50).alias("direct_mins")),
        zones,
    )
    return edges.selectExpr(
        "pickup_location as from_location",
        "dropoff_location as to_location",
        "direct_mins",
    )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each connected pair's shortest time, the fewest hops that achieve it, and its direct time, if any.

    The maximum path length doubles with each iteration. A shortest path of n to 2n hops starts with a
    shortest path of exactly n hops, so only those are extended, and the loop ends when there are none.
    """
    paths = edges.selectExpr(
        "*", f"bigint(direct_mins * 100) * {_HOP_COUNT_BOUND} + 1 as cost"
    )
    # The join fans out, so it needs more partitions than its small input would get.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    hop_count = 1
    while True:
        has_hop_count = f"cost % {_HOP_COUNT_BOUND} = {hop_count}"
        paths, metrics = materialize_with_metrics(
            paths, extendable=F.expr(f"count_if({has_hop_count})")
        )
        if not metrics["extendable"]:
            break
        prefixes = paths.filter(has_hop_count).selectExpr(
            "from_location", "to_location as via", "cost as head_cost"
        )
        suffixes = paths.selectExpr(
            "from_location as via", "to_location", "cost as tail_cost"
        )
        extended = (
            prefixes.repartition(num_partitions, "from_location")
            .join(suffixes, "via")
            .filter("from_location != to_location")
        )
        extended = extended.selectExpr(
            "from_location", "to_location", "head_cost + tail_cost as cost"
        )
        paths = (
            paths.unionByName(extended, allowMissingColumns=True)
            .groupBy("from_location", "to_location")
            .agg(F.min("direct_mins").alias("direct_mins"), F.min("cost").alias("cost"))
        )
        hop_count *= 2
    return paths.selectExpr(
        "from_location",
        "to_location",
        f"cast((cost div {_HOP_COUNT_BOUND}) * 0.01 as decimal(12, 2)) as best_mins",
        f"int(cost % {_HOP_COUNT_BOUND}) as link_count",
        "direct_mins",
    )
