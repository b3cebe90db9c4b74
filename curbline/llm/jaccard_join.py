"""Exact, size-aware Jaccard similarity join on word shingles (Deng, Tao and Li, 2018).

1. Duplicates collapse into one node per normalized text, and each node keeps a prefix of its rarest shingles.
2. A light (small) set is indexed by every two-shingle subset of its prefix, which is far more selective
   than its few common shingles. A heavy (large) set would have too many subsets, so it is indexed by
   each prefix shingle instead. The size threshold between the two minimizes their combined cost.
3. The nodes in each posting list are grouped under its leader: the minimum node that could be the smaller
   of a pair. Near-duplicates share hundreds of lists but few leaders, so little text is shuffled.
4. Each group is compared exactly, in tiles of bounded size. A tile returns one row per node rather
   than per pair, and the tile results are merged with connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.documents import document_id, drop_rows_by_key
from curbline.llm.groups import salted_join, salt, collect_salts
from curbline.llm.shingles import build_shingle_prefixes, compute_text_digests
from curbline.llm.tiles import EDGES_SCHEMA, compare_tile
from curbline.network.components import connected_components
from curbline.scratch import materialize, materialize_with_metrics

# Approximate cost of shuffling one posting list entry, relative to scanning one inside a tile.
_ENTRY_COST = 300


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The other fields only affect performance. Sets smaller than ``boundary`` are light; by default a cost
    model chooses it. A block (half a tile) holds about ``block_sets`` sets or ``block_words`` words.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    block_sets: int = 600
    block_words: int = 400_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be 1 to 100 percent"
            )


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return doc_id, n_shingles, ``component_id`` (the connected component's minimum id) and ``n_links`` for each row.

    ASCII letters are lowercased. All links are found, barring 64-bit shingle hash collisions.
    Counting links compares every pair of distinct texts in a near-duplicate cluster. If ``count_links``
    is false, ``n_links`` is omitted and nodes connected to the cluster's leader skip that comparison.

    Text that is null or has no words gets no links. Text shorter than a shingle counts as one shingle.
    A row with a null id has no links and a null component. Rows with a duplicate id each get a
    result, count as separate links and share a component. Empty input returns no rows. Other
    columns are ignored.
    """
    doc_digests, metrics = materialize_with_metrics(
        compute_text_digests(docs), words=F.sum("n_words")
    )
    doc_digests = doc_digests.select("*", salt("doc_id"))
    prefixes = materialize(
        build_shingle_prefixes(
            docs, metrics["words"] or 0, similarity.width, similarity.percent
        )
    )
    text_groups = doc_digests.groupBy("wording").agg(
        F.min("doc_id").alias("first_id"),
        F.count("doc_id").alias("copies"),
        F.max("n_words").alias("words"),
        collect_salts(),
    )
    nodes = materialize(text_groups.join(prefixes.drop("text"), "wording"))

    candidates = nodes.filter("in_lists > 0 and copies > 0")
    memberships = materialize(_build_leader_memberships(candidates, similarity))
    texts = (
        prefixes.filter("in_lists > 0")
        .select("node", "text")
        .join(candidates["node", "first_id", "copies"], "node")
    )
    links = (
        _find_all_edges(memberships, texts, similarity)
        if count_links
        else _find_spanning_edges(memberships, texts, similarity)
    )

    edges = links.filter("first_id != least_id").selectExpr(
        "first_id as node", "least_id as other"
    )
    components = connected_components(edges).withColumnRenamed("node", "first_id")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = nodes.join(components, "first_id", "left").join(
        degrees, "node", "left"
    )

    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    result = salted_join(doc_digests, node_results, "wording").select(
        "doc_id",
        "n_shingles",
        F.when(is_eligible, F.coalesce("component", "first_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(is_eligible, F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the minimum id in each component and all rows with a null id, preserving all columns."""
    duplicates = jaccard_join(docs, similarity, count_links=False).filter(
        "doc_id != component_id"
    )
    key = F.struct(document_id()).alias("row_key")
    return drop_rows_by_key(docs, key, duplicates.select(key))


def choose_heavy_threshold(candidates: DataFrame) -> int:
    """Return the minimum set size to treat as heavy. Costs are evaluated on a log scale, four steps per doubling."""
    num_subsets = F.size("prefix").cast("double") * (F.size("prefix") - 1) / 2
    saving = _ENTRY_COST * (F.col("in_lists") - num_subsets) + F.col("list_cost")
    size_buckets = candidates.groupBy(F.floor(4 * F.log2("n_shingles"))).agg(
        F.max("n_shingles"), F.sum(saving)
    )
    threshold, total_saving, best_saving = 1, 0.0, 0.0
    for _, max_size, bucket_saving in sorted(size_buckets.collect()):
        total_saving += bucket_saving
        if total_saving > best_saving:
            threshold = max_size + 1
            best_saving = total_saving
    return threshold


def _build_leader_memberships(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a membership row (leader, node, words, may_lead) for each leader a node shares a posting list with."""
    threshold = (
        choose_heavy_threshold(candidates)
        if similarity.boundary is None
        else similarity.boundary
    )
    size = F.col("n_shingles")
    prefix = F.col("prefix")

    def hash_shingle_pairs(shingle: Column, position: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, position),
            lambda preceding: F.xxhash64(preceding, shingle),
        )

    # A light set is also indexed by single shingles if it could match a heavy set or match on just one shingle.
    index_by_shingle = (100 * size >= similarity.percent * threshold) | (
        similarity.percent * size <= 100
    )
    posting_keys = F.concat(
        F.when(
            size < threshold, F.flatten(F.transform(prefix, hash_shingle_pairs))
        ).otherwise(F.array()),
        F.when(index_by_shingle, F.slice(prefix, 1, F.col("in_lists"))).otherwise(
            F.array()
        ),
    )
    postings = candidates.select(
        "node", "words", "may_lead", salt("node"), F.explode(posting_keys).alias("list")
    )
    leader = F.expr("min(node) filter (where may_lead) as leader")
    list_leaders = postings.groupBy("list").agg(
        leader, F.count("*").alias("length"), collect_salts()
    )
    memberships = salted_join(
        postings, list_leaders.filter("length > 1 and leader is not null"), "list"
    )
    return memberships.select("leader", "node", "words", "may_lead").distinct()


def _find_all_edges(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find all edges. Nodes that cannot be leaders have no edges to each other, so they are marked ``settled``."""
    blocked = _assign_blocks(
        seats.withColumn("settled", ~F.col("may_lead")), similarity
    )
    return _compare(_assign_tiles(blocked), texts, similarity)


def _find_spanning_edges(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find enough edges to determine the connected components.

    Each block is first compared with itself and its leader. Nodes connected to the leader are marked
    ``settled``: they already share a component, so any further edges between them are redundant.
    """
    blocked = _assign_blocks(seats.withColumn("settled", F.lit(False)), similarity)
    blocked, metrics = materialize_with_metrics(
        blocked, crowded=F.expr("count_if(blocks > 1)")
    )
    block_ids = F.when(
        F.col("node") == F.col("leader"), _block_range("blocks")
    ).otherwise(F.array("block"))
    local_edges = _compare(
        blocked.withColumn("tiles", F.transform(block_ids, lambda b: _tile_key(b, b))),
        texts,
        similarity,
    )
    if not metrics["crowded"]:
        return local_edges

    reachability = local_edges.groupBy("leader", "node").agg(
        F.bool_or("reaches_leader").alias("settled")
    )
    large_groups = (
        blocked.filter("blocks > 1")
        .drop("settled")
        .join(reachability, ["leader", "node"], "left")
    )
    return local_edges.union(
        _compare(
            _assign_tiles(_assign_blocks(large_groups.fillna(False), similarity)),
            texts,
            similarity,
        )
    )


def _assign_blocks(seats: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each membership row in ``seats`` to a ``block`` within its leader's group.

    Unsettled rows are hashed into the first ``open_blocks`` blocks, and ``settled`` rows into the rest.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.greatest(
            F.col("words") * similarity.block_sets,
            F.lit(similarity.block_words).cast("long"),
        )
        num_blocks = F.ceil(
            F.sum(F.when(condition, weight).otherwise(0))
            / (similarity.block_sets * similarity.block_words)
        )
        return F.least(num_blocks, F.count_if(condition))

    is_settled = F.col("settled")
    member_hash = F.xxhash64("leader", "node")
    salted = seats.select(
        "leader", "node", F.col("words").cast("long"), "settled", salt("node")
    )
    block_counts = salted.groupBy("leader").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        (count_blocks(~is_settled) + count_blocks(is_settled)).alias("blocks"),
        collect_salts(),
    )
    settled_block = F.col("open_blocks") + F.pmod(
        member_hash, F.col("blocks") - F.col("open_blocks")
    )
    block = F.when(is_settled, settled_block).otherwise(
        F.pmod(member_hash, F.col("open_blocks"))
    )
    return salted_join(
        salted, block_counts.filter("open_blocks > 0"), "leader"
    ).withColumn("block", block)


def _assign_tiles(blocked: DataFrame) -> DataFrame:
    """Add a ``tiles`` column pairing each row's block with every block in its group, unless both are settled."""
    other_blocks = F.when(F.col("settled"), _block_range("open_blocks")).otherwise(
        _block_range("blocks")
    )
    return blocked.withColumn(
        "tiles",
        F.transform(other_blocks, lambda other: _tile_key(F.col("block"), other)),
    )


def _block_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _tile_key(block_a: Column, block_b: Column) -> Column:
    return F.struct(
        F.least(block_a, block_b).alias("low_block"),
        F.greatest(block_a, block_b).alias("high_block"),
    )


def _compare(seats: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Shuffle each node's text to its assigned ``tiles`` and compare the texts within each tile."""
    node_memberships = seats.groupBy("node").agg(
        F.collect_list(F.struct("leader", "block", "tiles")).alias("seats")
    )
    earlier_leaders = F.filter(
        "seats.leader", lambda leader: leader < F.col("leader")
    ).alias("earlier")
    return materialize(
        node_memberships.join(texts, "node")
        .select("*", F.inline("seats"))
        .select(
            "node",
            "first_id",
            "copies",
            "text",
            "leader",
            "block",
            earlier_leaders,
            F.inline("tiles"),
        )
        .groupBy("leader", "low_block", "high_block")
        .applyInArrow(
            lambda tile: compare_tile(tile, similarity.width, similarity.percent),
            EDGES_SCHEMA,
        )
    )
