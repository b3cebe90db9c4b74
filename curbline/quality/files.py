"""Data quality checks for source files: missing columns and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.headers import ACCEPTED, detect_file_layouts
from curbline.operators.lookup import LookupTable
from curbline.operators.ordered import with_running_totals
from curbline.schemas import RAW_TRIP_SCHEMA
from curbline.scratch import materialize

_NEEDED_BY_CLEANING = ("dropoff_datetime", "passenger_count", "trip_distance")

# A fingerprint is three sums of 40-bit hashes. The spare bits leave headroom to sum trillions of lines per file.
_FINGERPRINT_SUMS = {f"print_{suffix}": f"term_{suffix}" for suffix in "abc"}
_SPARE_BITS = 24
_FINGERPRINT = ["place", *_FINGERPRINT_SUMS]


def find_missing_columns(headers: DataFrame) -> DataFrame:
    """Summarize, for each trip field, the accepted files that have no column for it.

    Ingestion silently fills missing fields with defaults. For some fields, cleaning then drops
    every trip in the file; for the others, the zeros bias the statistics downward.
    """
    missing_fields_sql = ", ".join(
        f"if({name}_at = 0, '{name}', null)" for name in RAW_TRIP_SCHEMA.names
    )
    layouts = detect_file_layouts(headers).filter(F.col("status") == ACCEPTED)
    missing_fields = layouts.selectExpr(
        "file_name",
        f"explode(array_compact(array({missing_fields_sql}))) as trip_field",
    )
    return missing_fields.groupBy("trip_field").agg(
        F.col("trip_field").isin(*_NEEDED_BY_CLEANING).alias("loses_every_trip"),
        F.count("*").alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def find_prefix_duplicates(lines: DataFrame, block_bits: int = 16) -> DataFrame:
    """Return the files that are a prefix of another file, each with the longest file that has that prefix.

    Ties are broken by the smallest file name. Single-line files are ignored.

    To avoid pairwise comparison, each line is hashed with its position, so the running sum of the
    hashes fingerprints every prefix. A file is a duplicate if its full fingerprint matches a prefix
    of a higher-ranked file. Lines are processed in blocks to limit skew from very large files.
    """
    line_hashes = lines.selectExpr(
        "file_name",
        "line_no",
        f"shiftright(line_no, {block_bits}) as block",
        "xxhash64(line_text) as digest",
    )
    candidates = materialize(_filter_prefix_candidates(line_hashes)).withColumn(
        "one", F.lit(1)
    )
    numbered = materialize(
        with_running_totals(
            candidates, ["file_name"], "line_no", {"place": "one"}, ["block"]
        )
    )
    hash_terms = numbered.selectExpr(
        "*",
        *[
            f"shiftright(xxhash64('{term}', digest, place), {_SPARE_BITS}) as {term}"
            for term in _FINGERPRINT_SUMS.values()
        ],
    )
    prefix_fingerprints = with_running_totals(
        hash_terms, ["file_name"], "place", _FINGERPRINT_SUMS, ["block"]
    )
    fingerprint_aggs = [
        F.sum(term).alias(total) for total, term in _FINGERPRINT_SUMS.items()
    ]
    file_fingerprints = materialize(
        hash_terms.groupBy("file_name").agg(
            F.max("place").alias("place"), *fingerprint_aggs
        )
    )

    line_counts = file_fingerprints.selectExpr("file_name", "place as line_count")
    prefix_matches = prefix_fingerprints.join(
        file_fingerprints.select(*_FINGERPRINT).distinct(), _FINGERPRINT
    ).join(line_counts, "file_name")
    best_matches = prefix_matches.groupBy(*_FINGERPRINT).agg(
        F.expr("min(struct(-line_count as minus_lines, file_name)) as best")
    )
    duplicates = file_fingerprints.join(best_matches, _FINGERPRINT).filter(
        "best.file_name != file_name"
    )
    return duplicates.selectExpr(
        "file_name",
        "best.file_name as copy_of",
        "place as line_count",
        "place = -best.minus_lines as is_whole",
    )


def _filter_prefix_candidates(line_hashes: DataFrame) -> DataFrame:
    """Keep the lines of files whose second line matches another file's, to avoid shuffling the remaining lines."""
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    second_lines = line_hashes.withColumn("place", row_number).filter("place = 2")
    shared_hashes = second_lines.groupBy("digest").count().filter("count > 1")
    candidate_files = LookupTable.computed(
        second_lines.join(shared_hashes, "digest", "left_semi").select("file_name")
    )
    return candidate_files.join(line_hashes, ["file_name"], "left_semi")
