"""Tests for the base and divergence quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curbline.llm import queries
from curbline.llm.quality_rules import (
    BASE_METRICS,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents, generate_prose, read_texts
from tests.rows import collect_sorted

LOW_QUALITY_TEXTS = {
    -1: generate_prose(1).upper(),
    -2: generate_prose(2).replace(" ", "### "),
    -3: " | ".join(word for word in generate_prose(3).split() if len(word) > 5),
    -4: " ".join(str(7919 * number) for number in range(200)),
    -5: " ".join(word for word in generate_prose(5, 400).split() if len(word) > 5),
}


def test_base_metrics_match_brute_force(spark, any_corpus):
    report = queries.quality_rules(spark, any_corpus)
    assert report.dtypes[1:6] == [(name, "bigint") for name in BASE_METRICS]
    rows = collect_by_id(report, *BASE_METRICS, "base_failed", "kept")
    expected = {
        doc_id: brute_force.base_quality(text)
        for doc_id, text in read_texts(any_corpus).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in rows.items()} == expected
    assert not any(base_failed and kept for *_, base_failed, kept in rows.values())


def test_base_rule_thresholds(spark):
    def make_text(n_repeated: int, n_words: int) -> str:
        return " ".join(map(str, [*range(n_words - n_repeated), *range(n_repeated)]))

    texts = {
        1: make_text(0, 19),
        2: make_text(0, 20),
        3: make_text(15, 100),
        4: make_text(15, 99),
        5: make_text(7, 20),
    }
    results = collect_by_id(
        evaluate_quality(make_documents(spark, texts | {6: "a " * 9})),
        "n_repeat_words",
        "kept",
    )
    assert results == {
        1: (0, False),
        2: (0, True),
        3: (30, True),
        4: (30, False),
        5: (0, True),
        6: (9, False),
    }


def test_divergence_rules_reject_low_quality_text_but_not_prose_of_any_length(spark):
    clean_texts = {seed: generate_prose(seed, 20 + 3 * seed) for seed in range(100)}
    # The only document in a language has no reference distribution to compare against.
    docs = make_documents(spark, clean_texts | LOW_QUALITY_TEXTS).union(
        make_documents(spark, {1000: LOW_QUALITY_TEXTS[-1]}, lang="xx")
    )
    results = collect_by_id(
        evaluate_quality(docs), "base_failed", "kept", "char_distance", "word_distance"
    )
    assert {
        doc_id for doc_id, row in results.items() if row[:2] == (False, False)
    } == set(LOW_QUALITY_TEXTS)
    assert results[1000] == (False, True, None, None) and results[0][3] is None
    assert (
        collect_by_id(
            evaluate_quality(docs.repartition(3)),
            "base_failed",
            "kept",
            "char_distance",
            "word_distance",
        )
        == results
    )


def test_filter_decisions_agree_with_labels(spark, data):
    labeled_df = queries.quality_rules(spark, data).join(
        spark.read.parquet(f"{data}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [10, 30]), ([5, 0], [0, 2]), ([1, 0], [1, 1])]
    distances = spark.range(1).select(
        *[jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs]
    )
    assert tuple(distances.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_drop_low_quality_filters_by_text_regardless_of_id(spark):
    rows = [
        (None, generate_prose(1)),
        (None, "short"),
        (1, generate_prose(2)),
        (1, generate_prose(2)),
        (1, None),
    ]
    docs = make_documents(spark, rows).drop("lang").withColumn("row_key", F.lit(7))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == [rows[0], rows[2], rows[3]]
