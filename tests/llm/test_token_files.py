"""Tests for binary token files and the Elias-Fano encoding of their document offsets."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import queries
from curbline.llm.elias_fano import EliasFano
from curbline.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.brute_force import library_tokenizer
from tests.llm.corpus import collect_by_id, make_documents, generate_prose, read_texts
from tests.rows import collect_sorted


def ended_ids(text: str | None) -> list[int]:
    return [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def test_documents_round_trip_at_expected_offsets(spark, any_corpus):
    expected, start = {}, 0
    for doc_id, text in read_texts(any_corpus).items():
        ids = ended_ids(text)
        expected[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    report = queries.token_files(spark, any_corpus)
    assert report.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert collect_by_id(report) == expected


def test_shards_are_contiguous_and_support_random_access(
    spark, configure, tmp_path, vocabulary
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = {seed**3: generate_prose(seed, seed) for seed in range(60)}
    path = tmp_path / "a corpus"
    write_token_files(
        make_documents(spark, texts).repartition(5),
        str(path),
        vocabulary,
        shard_tokens=300,
    )
    files = [
        path / "shards" / name
        for _, name in collect_sorted(read_manifest(spark, str(path)), "start", "file")
    ]
    assert len(files) > 8
    shards = [ShardReader(pa.memory_map(str(file))) for file in files]
    stored = [
        shard.document(index).tolist()
        for shard in shards
        for index in range(len(shard))
    ]
    assert stored == list(map(ended_ids, texts.values()))

    # A partial shard left by a failed task is ignored because it is not in the manifest.
    (path / "shards" / "0000000-0000-abandoned.bin").write_bytes(
        files[-1].read_bytes()[:-9]
    )
    assert [
        ids
        for _, ids in collect_sorted(read_token_files(spark, str(path)), "start", "ids")
    ] == stored
    with pytest.raises(ValueError, match="no complete token shard"):
        ShardReader(pa.memory_map(str(path / "shards" / "0000000-0000-abandoned.bin")))
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, texts), str(path), vocabulary)


def test_null_doc_ids_sort_first_and_large_token_ids_use_four_bytes(
    spark, tmp_path, vocabulary
):
    docs = make_documents(spark, [(1, "b"), (1, "a"), (None, None), (1, "a")])
    end_id = 70_000
    write_token_files(docs, str(tmp_path), vocabulary, end_id=end_id)
    (a, _), (b, _) = ended_ids("a"), ended_ids("b")
    stored = collect_sorted(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert stored == [
        (0, None, [end_id]),
        (1, 1, [a, end_id]),
        (3, 1, [a, end_id]),
        (5, 1, [b, end_id]),
    ]


@pytest.mark.parametrize("text", ["'the same'", "concat('page number ', id)"])
def test_null_doc_ids_do_not_cause_partition_skew(
    spark, configure, tmp_path, vocabulary, text
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 800, 1, 8).selectExpr(
        "bigint(null) as doc_id", f"{text} as text"
    )
    write_token_files(docs, str(tmp_path), vocabulary)
    sizes = [
        size
        for (size,) in collect_sorted(
            read_manifest(spark, str(tmp_path)), "n_documents"
        )
    ]
    assert sum(sizes) == 800 and max(sizes) <= 200


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=600).map(sorted)
)
def test_elias_fano_round_trip(numbers):
    encoded = EliasFano.from_bytes(EliasFano.of(numbers).to_bytes())
    assert encoded.select(np.arange(len(numbers))).tolist() == numbers


def test_elias_fano_size_is_near_entropy_bound():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.5
    assert encoded.select(np.arange(0, 100_000, 7)).tolist() == offsets[::7].tolist()
    with pytest.raises(IndexError):
        encoded.select([100_000])
    with pytest.raises(ValueError, match="never decrease"):
        EliasFano.of([2, 1])
