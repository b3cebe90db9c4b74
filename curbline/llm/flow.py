"""Per-source quota allocation, and a min-cost flow that fills the quotas from shared document pools."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pool = tuple[Source, ...]


def allocate_capped_shares(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess until no source exceeds its cap."""
    shares = dict.fromkeys(weights, Fraction(0))
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(positive_weights, key=lambda s: caps[s] / positive_weights[s]):
        shares[source] = min(
            Fraction(caps[source]), budget * positive_weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= positive_weights[source]
    return shares


def route(
    sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pool, dict[Source, int]]:
    """Return the number of words each pool supplies to each of its sources, solved as a min-cost max-flow.

    A pool supplies up to its size for each allowed repeat, and each repeat costs more than the previous
    one. All other arcs have zero cost, so any augmenting path from the earliest repeat with remaining
    capacity is a cheapest one. Successive shortest paths therefore fill one repeat at a time, and the
    result is optimal for any convex repetition cost.
    """
    unmet_demand = dict(quotas)
    flow: dict[Source, dict[Pool, int]] = defaultdict(lambda: defaultdict(int))
    saturated: set[Source] = set()
    for _ in range(max_repeats):
        for pool, supply in sizes.items():
            while supply and (
                path := _augmenting_path(pool, unmet_demand, flow, saturated)
            ):
                reverse_arcs = [
                    (source, supplier)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    supply,
                    unmet_demand[path[-1][1]],
                    *(flow[source][supplier] for source, supplier in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for source, supplier in reverse_arcs:
                    flow[source][supplier] -= bottleneck
                unmet_demand[path[-1][1]] -= bottleneck
                supply -= bottleneck
    return {pool: {source: flow[source][pool] for source in pool} for pool in sizes}


def _augmenting_path(
    start: Pool,
    unmet_demand: Mapping[Source, int],
    flow: Mapping[Source, Mapping[Pool, int]],
    saturated: set[Source],
) -> list[tuple[Pool, Source]]:
    """Find the shortest augmenting path from ``start`` to a source with unmet demand, using breadth-first search.

    The path is a list of (pool, source) arcs, each of which frees capacity in the next arc's pool.
    If there is none, the visited sources are added to ``saturated``, as no later path can pass through them.
    """
    parent_pool: dict[Source, Pool] = {}
    parent_source: dict[Pool, Source] = {}
    queue = deque([start])
    while queue:
        pool = queue.popleft()
        for source in pool:
            if source in parent_pool or source in saturated:
                continue
            parent_pool[source] = pool
            if unmet_demand[source]:
                path = [(pool, source)]
                while path[-1][0] != start:
                    prev_source = parent_source[path[-1][0]]
                    path.append((parent_pool[prev_source], prev_source))
                return path[::-1]
            for supplier, num_words in flow[source].items():
                if num_words and supplier != start and supplier not in parent_source:
                    parent_source[supplier] = source
                    queue.append(supplier)
    saturated.update(parent_pool)
    return []
