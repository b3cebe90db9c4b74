"""Tests for exact deduplication within a batch and against the index of earlier batches."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline.definitions import get_sql_definition
from curbline.llm import queries
from curbline.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents, read_texts
from tests.rows import column, physical_plan, collect_sorted


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the team's index"), buckets=4)


def test_keeps_max_id_per_duplicate_group(spark, any_corpus):
    report = queries.exact_dedup(spark, any_corpus)
    assert collect_by_id(report) == brute_force.find_exact_duplicates(
        read_texts(any_corpus)
    )
    assert_matches_sql(report, get_sql_definition(queries.exact_dedup), any_corpus)


def test_new_session_deduplicates_against_earlier_batches(spark, tmp_path, index):
    first_batch = make_documents(spark, {1: "a", 2: "a", 3: "b"})
    first_result = collect_by_id(index.add(first_batch, "monday"), "keep_id", "kept")
    assert not spark.catalog.listTables()

    reopened = DigestIndex(
        spark.newSession(), str(tmp_path / "the team's index"), buckets=9
    )
    second_result = reopened.add(
        make_documents(spark, {3: "b", 4: "a", 5: "A", 6: "a "}), "tuesday"
    )
    assert collect_by_id(second_result, "keep_id", "kept") == {
        3: (3, False),
        4: (2, False),
        5: (5, True),
        6: (6, True),
    }
    assert (
        collect_by_id(reopened.add(first_batch, "monday"), "keep_id", "kept")
        == first_result
    )
    assert reopened.buckets == 4 and sorted(column(reopened.entries(), "keep_id")) == [
        2,
        3,
        5,
        6,
    ]


def test_index_is_sorted_within_buckets_and_not_shuffled(spark, tmp_path, index):
    digests = index.add(
        make_documents(spark, {doc_id: str(doc_id) for doc_id in range(200)}), "first"
    ).select("digest")
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)
    new_batch = spark.createDataFrame(digests.toArrow())
    operators = re.findall(
        r"^\(\d+\) (\w+)", physical_plan(index.unseen(new_batch)), re.MULTILINE
    )
    assert operators.count("Exchange") == 1 and "SortMergeJoin" in operators


def test_skewed_text_is_spread_across_partitions(spark, configure, index):
    configure("spark.sql.adaptive.enabled", "false")
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'same', string(id)) as text"
    )
    result = index.add(docs, "crowded")
    assert (
        max(column(result.groupBy(F.spark_partition_id()).count(), "count")) < 6000 / 6
    )
    assert collect_sorted(
        result.filter("group_size > 1 and kept"), "doc_id", "group_size"
    ) == [(5997, 2000)]


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark, index):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, ""),
    ]
    docs = make_documents(spark, rows).withColumn("place", F.lit("own"))
    deduplicated = drop_exact_duplicates(docs, index, "odd")
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
        (3, ""),
    ]
