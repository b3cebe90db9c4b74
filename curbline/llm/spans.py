"""Helpers for text spans: arrays of (kind, start, end, is_base, ...) sorted by start, in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def filter_base_spans(spans: Column, kind: str | None = None) -> Column:
    """Return the spans matched by a base rule, optionally restricted to one ``kind``."""
    return F.filter(
        spans, lambda span: span.is_base & (span.kind == kind) if kind else span.is_base
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans are merged and use the first span's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
        )
        redacted = F.concat(acc.text, preceding_text, F.lit("["), span.kind, F.lit("]"))
        return F.struct(
            F.when(span.start >= acc.end, redacted).otherwise(acc.text).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, (acc.end + 1).cast("int"))),
    )
