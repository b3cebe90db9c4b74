"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from curbline.llm import jaccard_join as join
from curbline.llm import queries, shingles
from curbline.llm.jaccard_join import (
    Similarity,
    choose_heavy_threshold,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_words,
    generate_prose,
    read_texts,
)
from tests.rows import collect_sorted


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate clusters of incrementally edited texts in every size class, so similarities straddle any threshold."""
    rng, texts = Random(0), []
    for length in (1, 3, 6, 9, 12, 16, 25, 40, 70, 150):
        cluster = [rng.choices("abcdef", k=length)]
        for _ in range(25):
            variant = list(rng.choice(cluster))
            position = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdef", k=rng.randint(0, 2)
            )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(10_000), len(texts)), texts))


def test_components_and_links_match_brute_force(spark, any_corpus):
    report = queries.near_copies(spark, any_corpus)
    assert report.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert collect_by_id(report) == brute_force.find_near_duplicates(
        read_texts(any_corpus)
    )


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(boundary=1),
        Similarity(boundary=10**6),
        Similarity(boundary=12, block_sets=3),
        Similarity(width=2, percent=50, block_words=300),
    ],
    ids=["all heavy", "all light", "mixed in small tiles", "loose pairs"],
)
def test_result_is_independent_of_heavy_threshold_and_tiling(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "_BUCKET_SHINGLES", 500)
    texts = make_near_duplicate_texts()
    expected = brute_force.find_near_duplicates(
        texts, similarity.width, similarity.percent
    )
    assert (
        collect_by_id(jaccard_join(make_documents(spark, texts), similarity))
        == expected
    )


def test_components_are_complete_without_link_counts(spark):
    texts = make_near_duplicate_texts()
    result = jaccard_join(
        make_documents(spark, texts), Similarity(block_sets=2), count_links=False
    )
    assert collect_by_id(result) == {
        doc_id: row[:2]
        for doc_id, row in brute_force.find_near_duplicates(texts).items()
    }


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each ``_compare`` call."""
    counts, original_compare = [], join._compare

    def compare_spy(assignments, texts, similarity):
        counts.append(assignments.select(F.explode("tiles")).count())
        return original_compare(assignments, texts, similarity)

    monkeypatch.setattr(join, "_compare", compare_spy)
    return counts


def test_templated_pages_are_compared_only_with_template(spark, sent):
    pages = {0: generate_prose(0, 104)} | {
        page: f"{generate_prose(0, 104)} {page} {generate_prose(page, 19)}"
        for page in range(1, 500)
    }
    result = collect_by_id(
        jaccard_join(make_documents(spark, pages), Similarity(block_sets=10))
    )
    assert result == {0: (100, 0, 499)} | dict.fromkeys(range(1, 500), (120, 0, 1))
    assert sum(sent) < 2 * len(pages)


def test_large_near_duplicate_cluster_has_linear_cost(spark, sent):
    cluster = {
        doc_id: replace_words(
            generate_prose(0, 200), doc_id % 200, mark=f"copy{doc_id}"
        )
        for doc_id in range(1000)
    }
    result = jaccard_join(
        make_documents(spark, cluster), Similarity(block_sets=10), count_links=False
    )
    assert collect_sorted(result.select("component_id").distinct()) == [(0,)]
    assert sum(sent) < 5 * len(cluster)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    def make_text(n_shingles: int) -> str:
        return " ".join(map(str, range(n_shingles + 4)))

    rows = [
        (5, make_text(100)),
        (4, make_text(80)),
        (3, make_text(63)),
        (None, make_text(100)),
    ]
    rows += [(7, "a"), (7, "a"), (8, "A")]
    assert collect_sorted(jaccard_join(make_documents(spark, rows))) == [
        (None, 100, None, 0),
        (3, 63, 3, 0),
        (4, 80, 4, 1),
        (5, 100, 4, 1),
        *[(7, 1, 7, 2)] * 2,
        (8, 1, 7, 2),
    ]
    assert collect_sorted(
        drop_near_duplicates(make_documents(spark, rows)), "doc_id"
    ) == [(None,), (3,), (4,), (7,), (7,)]


def test_long_posting_lists_increase_heavy_threshold(spark):
    def compute_threshold(list_length: int) -> int:
        sets = spark.createDataFrame(
            [(5, 2), (100, 21), (10_000, 2001)], "n_shingles long, in_lists int"
        )
        costs = (
            "array_repeat(0L, in_lists + 1) as prefix",
            f"double(in_lists) * {list_length} as list_cost",
        )
        return choose_heavy_threshold(sets.selectExpr("*", *costs))

    assert [compute_threshold(length) for length in (2, 1000, 100_000)] == [1, 6, 101]
