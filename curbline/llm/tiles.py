"""Exact Jaccard comparison within a tile: a bounded block of candidates paired with itself or another block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from curbline.llm.arrays import sizes_to_segment_ids
from curbline.llm.shingles import ShingleSets

EDGES_SCHEMA = "node long, leader long, first_id long, least_id long, n_links long, reaches_leader boolean"

_MAX_CELLS_PER_CHUNK = 1 << 22


def compare_tile(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Return a single ``EDGES_SCHEMA`` row for each set that matches at least one other set in the tile.

    ``least_id`` is the smallest id reachable within the tile, which preserves all connected components.
    ``n_links`` counts matching documents, excluding pairs that also share an ``earlier`` leader.
    """
    sets = ShingleSets.of(tile["text"].combine_chunks(), width)
    overlaps = _intersection_sizes(sets.owners, sets.members, len(tile))
    adjacency = 100 * overlaps >= percent * (
        sets.sizes[:, None] + sets.sizes - overlaps
    )

    first_ids = tile["first_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    id_order = np.argsort(first_ids)
    roots = np.empty(len(tile), np.int64)
    roots[id_order] = id_order[_label_components(adjacency[np.ix_(id_order, id_order)])]
    np.fill_diagonal(adjacency, False)

    earlier = tile["earlier"].combine_chunks()
    leaders = earlier.flatten().dictionary_encode().indices.to_numpy()
    edges_to_count = adjacency & (
        _intersection_sizes(
            sizes_to_segment_ids(earlier.value_lengths().to_numpy()), leaders, len(tile)
        )
        == 0
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        edges_to_count &= blocks[:, None] != blocks

    results = {
        "least_id": first_ids[roots],
        "n_links": edges_to_count @ tile["copies"].to_numpy(),
        "reaches_leader": np.isin(
            roots, roots[tile["node"].to_numpy() == tile["leader"].to_numpy()]
        ),
    }
    return pa.table(
        {name: tile[name] for name in ("node", "leader", "first_id")} | results
    ).filter(adjacency.any(axis=1))


def _intersection_sizes(
    owners: np.ndarray, members: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``n_sets`` sets. Only off-diagonal entries are meaningful.

    Each posting list with at least two entries becomes a binary indicator column, so that one
    matrix multiplication processes thousands of lists.
    """
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    is_shared = np.bincount(members) > 1
    shared_mask = is_shared[members]
    owners = owners[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[members[shared_mask]]
    n_columns = int(is_shared.sum())
    chunk_size = _MAX_CELLS_PER_CHUNK // n_sets + 1
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[owners[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
