"""Join lookup tables to large DataFrames whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.scratch import materialize, materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.curbline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# A key is hot if it has at least 1 / HOT_ONE_IN of all rows, or reaches the per-task row limit.
HOT_ONE_IN = 1000
TASK_ROWS = 2_000_000
# On very large tables the threshold rises to 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 1_000_000


def filter_by_min_share(
    counts: DataFrame, count_col: str, denominator: int
) -> DataFrame:
    """Keep rows with at least 1 / ``denominator`` of the ``count_col`` total. At most ``denominator`` rows qualify."""
    return counts.filter(
        F.col(count_col) * denominator >= counts.agg(F.sum(count_col)).scalar()
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys too large for one task, with their row count (``hot_rows``) and tasks needed (``hot_tasks``).

    There are at most ``MAX_HOT_KEYS``, so the result is safe to broadcast.
    """
    counts = rows.groupBy(*key).agg(F.count("*").alias("hot_rows"))
    threshold = f"greatest(least(sum(hot_rows) / {HOT_ONE_IN}, {TASK_ROWS}), sum(hot_rows) / {MAX_HOT_KEYS})"
    skew_ratios = counts.withColumn(
        "share", F.col("hot_rows") / counts.selectExpr(threshold).scalar()
    )
    return materialize(
        skew_ratios.filter("share >= 1").selectExpr(
            *key, "hot_rows", "int(ceil(share)) as hot_tasks"
        )
    )


class LookupTable:
    """A narrow lookup table that is counted once and can then be reused across joins.

    Tables of up to ``spark.curbline.broadcastRows`` rows are broadcast. Larger ones use a shuffle join,
    with the other side's hot keys salted to spread them across tasks.
    """

    def __init__(self, table: DataFrame, row_count: int | None = None):
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
            )
        )
        self.table = table
        self.is_small = (
            table.count() if row_count is None else row_count
        ) <= broadcast_threshold

    @classmethod
    def computed(cls, table: DataFrame) -> LookupTable:
        """Build a lookup from a table that is expensive to compute, materializing and counting it in one pass."""
        materialized, metrics = materialize_with_metrics(table, rows=F.count("*"))
        return cls(materialized, metrics["rows"])

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        rename: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Join ``rows`` (the left side) with the lookup table, after applying ``rename`` to the table's columns."""
        table = self.table.withColumnsRenamed(dict(rename)) if rename else self.table
        if self.is_small:
            return rows.join(F.broadcast(table), list(on), how)
        if rows.isStreaming:
            return rows.join(table, list(on), how)
        return _salted_join(rows, table, list(on), how)


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    hot_keys = F.broadcast(find_hot_keys(rows, on).drop("hot_rows"))
    # Null join keys never match, so they can take any salt. The partition id is stable across task retries.
    has_null_key = " or ".join(f"{name} is null" for name in on)
    salt = F.expr(
        f"if({has_null_key}, spark_partition_id(), spark_partition_id() % nvl(hot_tasks, 1))"
    )
    exploded_salts = F.expr("explode(sequence(0, nvl(hot_tasks, 1) - 1))")
    salted_rows = (
        rows.join(hot_keys, on, "left").withColumn("salt", salt).drop("hot_tasks")
    )
    salted_table = (
        table.join(hot_keys, on, "left")
        .withColumn("salt", exploded_salts)
        .drop("hot_tasks")
    )
    return salted_rows.join(salted_table.hint("merge"), [*on, "salt"], how).drop("salt")
