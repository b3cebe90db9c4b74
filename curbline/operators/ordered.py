"""Skew-resistant running totals, neighbour counts and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    totals: Mapping[str, str],
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Add a running total per key, including the current row, for each ``name: column`` in ``totals``.

    ``blocks`` lists bucketing columns, coarsest first, that are non-decreasing in ``order_col``. Windows are
    then partitioned by block, and each block is offset by the recursively computed total of the preceding
    blocks. No window partition holds more than the rows of one block or the subtotals within a coarser one.
    """
    partition_cols = [*key, *blocks]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = df.withColumns(
        {name: F.sum(column).over(running_window) for name, column in totals.items()}
    )
    if not blocks:
        return local_totals

    block_sums = df.groupBy(*partition_cols).agg(
        *[F.sum(column).alias(column) for column in totals.values()]
    )
    block_offsets = with_running_totals(
        block_sums, key, blocks[-1], totals, blocks[:-1]
    ).selectExpr(
        *partition_cols,
        *[f"{name} - {column} as before_{name}" for name, column in totals.items()],
    )
    return _join_by_block(local_totals, block_offsets, partition_cols).selectExpr(
        *df.columns, *[f"{name} + before_{name} as {name}" for name in totals]
    )


def _join_by_block(df: DataFrame, blocks: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to its block using null-safe equality on the ``on`` columns."""
    aliases = {name: f"block_{name}" for name in on}
    join_condition = " and ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    return df.join(blocks.withColumnsRenamed(aliases), F.expr(join_condition)).drop(
        *aliases.values()
    )


def with_neighbour_weights(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    weight: str,
    reach: int,
    span: int,
) -> DataFrame:
    """Add ``neighbours``: the total ``weight`` of the key's other rows within ``reach`` of a row's ``position_col``.

    It is computed as the difference of two running totals, which avoids a self-join. Each key is split
    into buckets of ``span`` positions, with the bucket id in the ``span`` column. Rows within ``reach``
    of a bucket's boundaries are replicated into that bucket.
    """
    bucket_ids = f"sequence(({position_col} - {reach}) div {span}, ({position_col} + {reach}) div {span})"
    bucket_window = Window.partitionBy(*key, "span").orderBy(position_col)
    sum_through_end = F.sum(weight).over(
        bucket_window.rangeBetween(Window.unboundedPreceding, reach)
    )
    sum_before_start = F.sum(weight).over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -reach - 1)
    )
    return (
        df.withColumn("span", F.explode(F.expr(bucket_ids)))
        .withColumn(
            "neighbours",
            sum_through_end - F.coalesce(sum_before_start, F.lit(0)) - F.col(weight),
        )
        .filter(f"span = {position_col} div {span}")
    )


def compute_value_ranks(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    weight: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Return one row per key and distinct non-null ``value_col``, with its ascending rank range within the key.

    ``copies`` is the value's frequency, ``last_place`` its cumulative frequency and ``places`` the key's total.
    Rows are pre-aggregated by value, so windows process only distinct values. For high-cardinality
    values, pass ``block``: a bucketing expression that is non-decreasing in the value.
    ``weight`` optionally names a column of frequency weights.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(frequency.alias("copies"))
    )
    if block is None:
        ranked = with_running_totals(counts, key, value_col, {"last_place": "copies"})
        return ranked.withColumn(
            "places", F.sum("copies").over(Window.partitionBy(*key))
        )

    counts = counts.withColumn("block", block)
    partition_cols = [*key, "block"]
    blocks = compute_value_ranks(counts, key, "block", weight="copies")
    block_offsets = blocks.selectExpr(
        *partition_cols, "last_place - copies as places_before", "places"
    )
    ranked = _join_by_block(
        with_running_totals(
            counts, partition_cols, value_col, {"last_place": "copies"}
        ),
        block_offsets,
        partition_cols,
    )
    return ranked.selectExpr(
        *key, value_col, "copies", "places_before + last_place as last_place", "places"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_value_ranks` output to the nearest-rank percentile, at rank ceil(n * percent / 100)."""
    return F.expr(
        f"min({value_col}) filter (where last_place * 100 >= places * {percent})"
    )


def median(value_col: str) -> Column:
    """Aggregate :func:`compute_value_ranks` output to the median, averaging the middle two values for even counts."""
    return (
        percentile(value_col, 50)
        + F.expr(f"min({value_col}) filter (where last_place * 2 > places)")
    ) / 2
