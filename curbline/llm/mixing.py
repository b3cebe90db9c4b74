"""Mix sources to target weights, where a document may belong to several sources.

1. Aggregate documents by membership pattern: the set of sources that they belong to.
2. Solve a min-cost flow that assigns each pattern's words to the source quotas with minimal repetition.
3. Order each pattern's documents by a seeded hash, once per repeat, and allocate a contiguous range
   of that sequence to each source.

Only one row per pattern reaches the solver, and no global sort is needed. Per-block word counts
locate the few documents at range boundaries. Every other document is assigned map-side, by
comparing its hash with the boundary hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from curbline.llm.documents import WORD, document_id, row_struct, text_or_empty
from curbline.llm.flow import allocate_capped_shares, route
from curbline.operators.lookup import LookupTable
from curbline.operators.ordered import with_running_totals
from curbline.scratch import materialize, materialize_with_metrics
from curbline.sources.datasets import create_dataframe

Weights = Mapping[str | None, float]

_BLOCK_BITS = 12
_PLAN_SCHEMA = (
    "pattern array<string>, pattern_size long, "
    "stretches array<struct<source string, source_size long, target double, start long, end long>>"
)


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


@dataclass(frozen=True)
class Mix:
    """Configuration for a corpus mix.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources in
    code-point order, nulls last. Missing weights default to 0. The target word count is ``share`` times
    that of the corpus, and each document is sampled at most ``max_repeats`` times. Exceeding
    ``max_patterns`` membership patterns raises an error, since the flow is solved on the driver.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights] = cycling_weights
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    max_patterns: int = 1_000_000


def allocate_documents(docs: DataFrame, config: Mix = Mix()) -> DataFrame:
    """Return one row per input row and source: doc_id, size, source_size, target, taken, source and copies.

    The input ``source`` is a name or an array of names. Sizes are word counts. ``target`` is the
    source's weighted share, capped at ``max_repeats`` times its size. ``taken`` is ``size`` times the
    ``copies`` allocated to that source. Documents are never split, so a source deviates from its flow
    allocation by less than one document per pattern. If the combined targets of overlapping sources
    exceed the capacity of their documents, all available capacity is allocated.

    A null source or an empty array is treated as a separate null source. Null or empty texts have
    size 0 and are never sampled. Duplicate rows count as separate documents, null ids are preserved,
    and empty input returns no rows. Other columns are ignored. The result is deterministic for the
    same rows and seed.
    """
    doc_sizes = materialize(_with_sampling_keys(docs, document_id(), config.seed))
    return _allocate_copies(doc_sizes, doc_sizes, config).select(
        F.col("carried").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: Mix = Mix()) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, once per copy from :func:`allocate_documents`."""
    doc_sizes = materialize(_with_sampling_keys(docs, document_id(), config.seed))
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    allocated = _allocate_copies(
        _with_sampling_keys(docs, row_struct(docs), config.seed), doc_sizes, config
    )
    return allocated.select("carried", explode_copies).select("carried.*")


def _with_sampling_keys(docs: DataFrame, payload: Column, seed: int) -> DataFrame:
    """Select ``payload`` with each row's pattern, size, seeded sort hash (``draw``) and hash prefix (``block``)."""
    sort_hash = F.xxhash64(F.lit(seed), document_id(), text_or_empty())
    return docs.select(
        payload.alias("carried"),
        _source_pattern(docs).alias("pattern"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        text_or_empty().rlike(WORD).alias("has_words"),
        sort_hash.alias("draw"),
        F.shiftright(sort_hash, 64 - _BLOCK_BITS).alias("block"),
    )


def _allocate_copies(df: DataFrame, doc_sizes: DataFrame, config: Mix) -> DataFrame:
    """Compute ``copies`` per row of ``df`` and source. ``doc_sizes`` holds the same sampling keys, materialized."""
    blocks = doc_sizes.groupBy("pattern", "block").agg(F.sum("size").alias("size"))
    blocks = materialize(
        blocks.withColumn("start", _words_before(["pattern"], "block"))
    )
    plan, range_count = _build_allocation_plan(blocks, config)
    plan, metrics = materialize_with_metrics(
        plan.join(
            _find_boundaries(doc_sizes, blocks, plan, range_count), "pattern", "left"
        ),
        patterns=F.count("*"),
        tied=F.expr("count_if(exists(cuts, cut -> cut.tied))"),
    )
    positioned = _with_midpoints(
        LookupTable(plan, metrics["patterns"]).join(df, ["pattern"]),
        any_tied=metrics["tied"] > 0,
    )

    # A document's midpoint is at offset `middle` in the first repeat and advances by `pattern_size` per repeat.
    def count_midpoints_before(offset_col: str) -> Column:
        return F.expr(
            f"{offset_col} div pattern_size + bigint(middle < {offset_col} % pattern_size)"
        )

    copies = F.when(
        F.col("has_words"),
        count_midpoints_before("end") - count_midpoints_before("start"),
    ).otherwise(0)
    return positioned.select("*", F.inline("stretches")).withColumn("copies", copies)


def _find_boundaries(
    doc_sizes: DataFrame, blocks: DataFrame, plan: DataFrame, range_count: int
) -> DataFrame:
    """Return each pattern's ``cuts``: the hash, start offset and size of each document at a range boundary.

    Rows with the same id and text share a hash. They form a single boundary, flagged as ``tied``.
    """
    range_ends = plan.selectExpr(
        "pattern",
        "transform(stretches.end, place -> try_mod(place, pattern_size)) as ends",
    )
    contains_boundary = (
        "exists(ends, place -> place > 0 and place >= start and place < start + size)"
    )
    boundary_blocks = (
        LookupTable(range_ends, range_count)
        .join(blocks, ["pattern"])
        .filter(contains_boundary)
        .drop("size")
    )
    return (
        LookupTable(boundary_blocks, range_count)
        .join(doc_sizes, ["pattern", "block"])
        .groupBy("pattern", "block", "start", "ends", "draw")
        .agg(F.sum("size").alias("size"), (F.count("*") > 1).alias("tied"))
        .withColumn(
            "start", F.col("start") + _words_before(["pattern", "block"], "draw")
        )
        .filter(contains_boundary)
        .groupBy("pattern")
        .agg(F.collect_list(F.struct("draw", "start", "size", "tied")).alias("cuts"))
    )


def _with_midpoints(df: DataFrame, any_tied: bool) -> DataFrame:
    """Add each document's midpoint offset as ``middle``.

    All offsets between two boundaries get the same allocation, so documents there use the first one.
    """
    df = df.withColumn("own", F.expr("get(filter(cuts, cut -> cut.draw = draw), 0)"))
    prev_boundary_end = "array_max(transform(filter(cuts, cut -> cut.draw < draw), cut -> cut.start + cut.size))"
    positioned = df.withColumn(
        "middle",
        F.expr(f"coalesce(own.start + own.size div 2, {prev_boundary_end}, 0)"),
    )
    if not any_tied:
        return positioned

    # Any fraction of the input may be tied, so compute the running totals partition by partition.
    tied = materialize(df.filter("own.tied").withColumn("task", F.spark_partition_id()))
    running_totals = with_running_totals(
        tied, ["pattern", "draw"], "task", {"reached": "size"}, blocks=["task"]
    )
    tied_midpoints = running_totals.selectExpr(
        *df.columns, "own.start + reached - size + size div 2 as middle"
    )
    return positioned.filter("own.tied is not true").unionByName(tied_midpoints)


def _source_pattern(docs: DataFrame) -> Column:
    if not isinstance(docs.schema["source"].dataType, ArrayType):
        return F.array(F.col("source").cast("string"))
    sources = F.sort_array(F.array_distinct(F.col("source").cast("array<string>")))
    return F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None)))


def _words_before(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _build_allocation_plan(blocks: DataFrame, config: Mix) -> tuple[DataFrame, int]:
    """Return each pattern's per-source word ranges (``stretches``) and the total number of ranges."""
    rows = (
        blocks.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(config.max_patterns + 1)
        .collect()
    )
    if len(rows) > config.max_patterns:
        raise ValueError(
            f"the documents have more than {config.max_patterns} combinations of sources"
        )
    pattern_sizes = {
        tuple(pattern): size
        for pattern, size in sorted(
            rows, key=lambda row: list(map(_nulls_last_key, row[0]))
        )
    }

    source_sizes: Counter = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=_nulls_last_key)
    weights = config.weights(sources) if callable(config.weights) else config.weights
    targets = allocate_capped_shares(
        Fraction(config.share) * sum(pattern_sizes.values()),
        {source: weights.get(source, 0) for source in sources},
        {source: config.max_repeats * size for source, size in source_sizes.items()},
    )

    plan = []
    for pattern, flows in route(
        pattern_sizes,
        {name: round(targets[name]) for name in sources},
        config.max_repeats,
    ).items():
        ranges = [
            (
                source,
                source_sizes[source],
                float(targets[source]),
                end - flows[source],
                end,
            )
            for source, end in zip(flows, accumulate(flows.values()))
        ]
        plan.append((list(pattern), pattern_sizes[pattern], ranges))
    return create_dataframe(
        blocks.sparkSession, plan, StructType.fromDDL(_PLAN_SCHEMA)
    ), sum(map(len, pattern_sizes))


def _nulls_last_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""
