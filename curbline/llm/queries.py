"""Queries that run each corpus operator on a data directory's full ``documents`` table, hashing long outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.definitions import defined_by
from curbline.llm import bpe, pii, secret_scan
from curbline.llm.documents import read_documents
from curbline.llm.exact_dedup import DigestIndex
from curbline.llm.jaccard_join import jaccard_join
from curbline.llm.line_dedup import drop_boilerplate_lines
from curbline.llm.mixing import allocate_documents
from curbline.llm.quality_classifier import (
    CLEAN,
    grade_documents,
    labels_to_ratings,
    train_grader,
)
from curbline.llm.quality_rules import evaluate_quality
from curbline.llm.spans import filter_base_spans, format_spans
from curbline.llm.token_files import read_token_files, write_token_files
from curbline.llm.vocabulary import Vocabulary, vocabulary_path
from curbline.scratch import new_scratch_path
from curbline.sources.datasets import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of email and IP addresses, card and phone numbers, and other PII in each document."""
    return _build_span_report(
        pii.detect_pii(read_documents(spark, data_dir)), pii.BASE_KINDS
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and distance from its language's reference distributions."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return allocate_documents(read_documents(spark, data_dir))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to binary files, read them back, and return each document's offset, size and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_json(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    write_token_files(read_documents(spark, data_dir), output, vocabulary)
    stored = read_token_files(spark, output, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@defined_by("equal_texts")
def exact_dedup(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Report which row is kept for each document's text. With ``index``, also deduplicate against earlier batches."""
    digest_index = DigestIndex(spark, index) if index else DigestIndex.temporary(spark)
    results = digest_index.add(read_documents(spark, data_dir), batch=data_dir)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_grades(
    spark: SparkSession, data_dir: str, min_grade: int = CLEAN
) -> DataFrame:
    """Train on ``labels`` and predict each document's expected grade and probability of being neither poor nor toxic."""
    docs = read_documents(spark, data_dir)
    ratings = labels_to_ratings(
        spark.read.parquet(table_path(spark, data_dir, "labels"))
    )
    return grade_documents(docs, train_grader(docs, ratings), min_grade)


def secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the spans of passwords, access keys and other random strings in each document."""
    detections = secret_scan.find_secrets(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    return _build_span_report(detections, secret_scan.BASE_KINDS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


@defined_by("texts_without_shared_lines")
def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document, with a digest of the remaining text."""
    cleaned = drop_boilerplate_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the :func:`bpe_round_trip` columns, followed by the token ``ids``."""
    vocabulary = Vocabulary.from_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(docs, vocabulary, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return detections.select(
        "doc_id",
        *[
            F.size(filter_base_spans(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_base_spans(spans)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
