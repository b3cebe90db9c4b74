"""Salted join of per-group aggregates back to their rows, for skewed data where one key may have a third of all rows.

Each row gets a salt, and each group is replicated only to the salts its rows use. A single-row group
needs one copy, while a hot key is spread over ``NUM_SALTS`` tasks, with no separate pass to detect skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def salt(column: Column | str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALTS)).cast("short").alias("salt")


def collect_salts() -> Column:
    """Return an aggregate expression that collects the distinct salts in a group."""
    return F.collect_set("salt").alias("salts")


def salted_join(rows: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join ``rows``, which have a :func:`salt` column, to ``groups``, which have a :func:`collect_salts` column."""
    replicated_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return rows.join(replicated_groups.hint("merge"), [join_key, "salt"]).drop("salt")
