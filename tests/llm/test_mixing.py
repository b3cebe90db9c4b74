"""Tests for source mixing: targets, flow allocation and seeded document sampling."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from curbline.llm import queries
from curbline.llm.flow import allocate_capped_shares, route
from curbline.llm.mixing import Mix, allocate_documents, mix_documents
from tests.llm import brute_force
from tests.llm.corpus import make_documents, read_texts
from tests.rows import collect_sorted


def make_documents_by_source(spark, *groups: tuple, source_type: str = "string"):
    """Create ``count`` ten-word documents for each (source, count) pair."""
    sources = [source for source, count in groups for _ in range(count)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(
        rows, f"doc_id long, text string, source {source_type}"
    )


def test_each_source_is_within_half_a_document_of_target(spark, any_corpus):
    report = queries.source_mix(spark, any_corpus)
    assert (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
        in report.schema.simpleString()
    )
    rows = report.collect()
    sizes = {
        id_: len(brute_force.words(text))
        for id_, text in read_texts(any_corpus).items()
    }
    assert sorted((row.doc_id, row.size) for row in rows) == list(sizes.items())
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in by_source) == pytest.approx(
        sum(sizes.values())
    )
    for (_, source_size, target), source_rows in by_source.items():
        assert source_size == sum(row.size for row in source_rows) >= target / 3
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        copies = [row.copies for row in source_rows if row.size]
        assert max(copies) <= min(min(copies) + 1, 3)


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    allocations = allocate_documents(
        make_documents_by_source(spark, (None, 40), ("b", 1), ("a", 30), ("Z", 32))
    )
    totals = allocations.groupBy("source").agg(F.max("target"), F.sum("taken"))
    assert collect_sorted(totals) == [
        (None, 250, 250),
        ("Z", 250, 250),
        ("a", 500, 500),
        ("b", 30, 30),
    ]


def test_multi_source_documents_are_allocated_to_minimize_repeats(spark):
    docs = make_documents_by_source(
        spark,
        (["a"], 10),
        (["b", "a", "a"], 20),
        (["b"], 30),
        ([], 5),
        source_type="array<string>",
    )
    allocations = allocate_documents(
        docs, Mix({"a": 1, "b": 1}, share=Fraction(60, 65))
    )
    totals = allocations.groupBy("source").agg(
        F.max("source_size"), F.sum("taken"), F.max("copies")
    )
    assert collect_sorted(totals) == [
        (None, 50, 0, 0),
        ("a", 300, 300, 1),
        ("b", 500, 300, 1),
    ]


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_documents_by_source(spark, ("a", 300), ("b", 100))
    sampled = collect_sorted(mix_documents(docs))
    assert len(sampled) == 400 and sampled == collect_sorted(
        mix_documents(docs.repartition(3))
    )
    assert sampled != collect_sorted(mix_documents(docs, Mix(seed=1)))


def test_null_and_duplicate_rows_are_treated_as_regular_documents(spark):
    docs = make_documents(
        spark, [(None, "a b"), (1, "c"), (1, "c"), (2, None)]
    ).withColumn("copies", F.lit("own"))
    mixed = mix_documents(docs, Mix(share=5))
    assert (
        collect_sorted(mixed, "doc_id", "copies")
        == [(None, "own")] * 3 + [(1, "own")] * 6
    )


@pytest.mark.parametrize("share", [0.4, 1.7])
def test_sampling_matches_full_sort_reference(spark, share):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id",
        "repeat('word ', int(id % 7)) as text",
        "array(array('a'), array('a', 'b'), array('a', 'b', 'c'))[int(id % 3)] as source",
    )
    hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )
    allocations = {
        (row.doc_id, row.source): row
        for row in allocate_documents(docs, Mix(share=share)).collect()
    }
    ids_by_pattern = {
        tuple("abc"[: i + 1]): sorted(range(i, len(hashes), 3), key=hashes.get)
        for i in range(3)
    }
    sizes = {
        pattern: sum(doc_id % 7 for doc_id in doc_ids)
        for pattern, doc_ids in ids_by_pattern.items()
    }
    flows = route(
        sizes,
        {row.source: round(row.target) for row in allocations.values()},
        max_repeats=3,
    )

    expected = Counter()
    for pattern, doc_ids in ids_by_pattern.items():
        ends = list(accumulate(flows[pattern].values()))
        offset = 0
        for doc_id in [doc_id for doc_id in doc_ids if doc_id % 7] * 3:
            source_index = bisect_right(ends, offset + doc_id % 7 // 2)
            expected.update(
                (doc_id, source) for source in pattern[source_index : source_index + 1]
            )
            offset += doc_id % 7
    assert {
        key: row.copies for key, row in allocations.items() if row.copies
    } == expected


def test_no_text_is_shuffled(spark, data, capsys):
    mix_documents(spark.read.parquet(f"{data}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "Window" not in plan
    )


def test_meets_targets_with_many_identical_rows(spark):
    docs = spark.range(0, 900, 1, 6).selectExpr(
        "bigint(null) doc_id", "'a b' text", "if(id % 3 = 0, 'b', 'a') source"
    )
    assert collect_sorted(mix_documents(docs).groupBy("source").count()) == [
        ("a", 300),
        ("b", 600),
    ]
    assert collect_sorted(
        allocate_documents(docs).groupBy("source").agg(F.sum("taken"))
    ) == [("a", 600), ("b", 1200)]


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="combinations of sources"):
        allocate_documents(
            make_documents_by_source(spark, ("a", 1), ("b", 1)), Mix(max_patterns=1)
        )


def test_capped_shares_redistribute_excess_iteratively():
    shares = allocate_capped_shares(
        Fraction(100),
        {"a": 1, "b": 1, "c": 1, "d": 0},
        {"a": 10, "b": 40, "c": 99, "d": 99},
    )
    assert shares == {"a": 10, "b": 40, "c": 50, "d": 0}


@pytest.mark.parametrize("seed", range(40))
def test_route_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    pools = rng.sample([("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 4)
    sizes = {pool: rng.randint(1, 2) for pool in pools}
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def score_flows(flows: dict) -> tuple:
        """Return (allocated words, -repeated words), or an empty tuple if a constraint is violated."""
        inflow = sum((Counter(pool_flows) for pool_flows in flows.values()), Counter())
        outflow = {pool: sum(pool_flows.values()) for pool, pool_flows in flows.items()}
        if any(inflow[source] > quotas[source] for source in inflow) or any(
            outflow[p] > 2 * sizes[p] for p in pools
        ):
            return ()
        return sum(outflow.values()), -sum(
            max(outflow[pool] - sizes[pool], 0) for pool in pools
        )

    def enumerate_allocations(pool: tuple) -> list[dict]:
        candidates = product(range(2 * sizes[pool] + 1), repeat=len(pool))
        return [
            dict(zip(pool, amounts))
            for amounts in candidates
            if sum(amounts) <= 2 * sizes[pool]
        ]

    best_score = max(
        score_flows(dict(zip(pools, choice)))
        for choice in product(*map(enumerate_allocations, pools))
    )
    assert score_flows(route(sizes, quotas, max_repeats=2)) == best_score
