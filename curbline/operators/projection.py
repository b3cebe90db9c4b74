"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it, so a parse
    followed by five rules would run six times. A generator acts as an optimization barrier, and a
    single-row generator adds negligible overhead.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
