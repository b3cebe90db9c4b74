"""Tests for line deduplication and its minimal perfect hash."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from curbline.definitions import get_sql_definition
from curbline.llm import queries
from curbline.llm.line_dedup import LineDedupConfig, drop_boilerplate_lines
from curbline.llm.perfect_hash import PerfectHash
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents, read_texts
from tests.rows import physical_plan, collect_sorted

LINE = "twenty code points é"

parametrize_line_rules = pytest.mark.parametrize(
    "rules",
    [
        LineDedupConfig(shard_keys=20, resident_shards=100),
        LineDedupConfig(shard_keys=20, resident_shards=0, probes_per_task=50),
    ],
    ids=["shards at the documents", "hashes sent to the shards"],
)


def test_keeps_boilerplate_lines_only_in_max_id_document(spark, any_corpus):
    report = queries.line_dedup(spark, any_corpus)
    expected = brute_force.remove_shared_lines(read_texts(any_corpus))
    assert collect_by_id(report) == {
        doc_id: (*row[:2], brute_force.sha256(row[2]))
        for doc_id, row in expected.items()
    }
    assert_matches_sql(report, get_sql_definition(queries.line_dedup), any_corpus)
    assert "Join" not in physical_plan(report)


@parametrize_line_rules
def test_matches_brute_force_with_many_shards_and_hot_key(spark, rules):
    rng = Random(0)
    texts = {
        n: "\n".join([LINE, *(f"{LINE} {rng.randrange(400)}" for _ in range(5))])
        for n in range(200)
    }
    assert collect_by_id(
        drop_boilerplate_lines(make_documents(spark, texts), rules)
    ) == brute_force.remove_shared_lines(texts)


def test_applies_line_length_and_document_frequency_thresholds(spark):
    short_line, rare_line = LINE[1:], f"{LINE} in two"
    texts = {
        1: f"{short_line}\n\t{LINE.title().replace('É', 'é')}\r\n{rare_line}\n{rare_line}",
        2: f"{LINE}\n{short_line}\n{LINE.upper()}\n{rare_line}\n",
        3: f"{LINE}\n{short_line}\n{LINE}",
        0: LINE,
    }
    assert collect_by_id(drop_boilerplate_lines(make_documents(spark, texts))) == {
        0: (1, 1, ""),
        1: (4, 1, f"{short_line}\n{rare_line}\n{rare_line}"),
        2: (5, 1, f"{short_line}\n{LINE.upper()}\n{rare_line}\n"),
        3: (3, 0, texts[3]),
    }


@parametrize_line_rules
def test_document_frequency_counts_distinct_non_null_ids(spark, rules):
    other_line = f"{LINE}!"
    rows = [(-2, LINE), (-2, LINE), (-1, LINE), (0, LINE), (None, LINE)]
    rows += [(1, other_line), (1, other_line), (2, other_line), (None, other_line)]
    dropped = collect_sorted(
        drop_boilerplate_lines(make_documents(spark, rows), rules),
        "doc_id",
        "n_dropped",
    )
    assert dropped == [
        (None, 0),
        (None, 1),
        (-2, 1),
        (-2, 1),
        (-1, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 100_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count + 1000, 2), np.uint64)
    perfect_hash = PerfectHash.of(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 8 * perfect_hash.words.nbytes <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct keys"):
        PerfectHash.of(np.ones((2, 2), np.uint64))
