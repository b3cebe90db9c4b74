"""Tests comparing byte-level BPE with whole-text encoding by tiktoken and the tokenizers library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from curbline.llm import bpe, queries
from curbline.llm.vocabulary import Vocabulary, vocabulary_path
from tests.llm.brute_force import library_tokenizer, rank_encoding, sha256
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_texts,
    generate_prose,
    read_texts,
)

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,é7漢😀“\x00",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "A",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


def test_token_ids_match_tiktoken_and_round_trip(spark, any_corpus):
    def expected_row(text: str) -> tuple:
        ids = rank_encoding().encode_ordinary(text)
        return len(ids), sha256(" ".join(map(str, ids))), sha256(text)

    report = queries.bpe_round_trip(spark, any_corpus)
    assert report.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert collect_by_id(report) == {
        doc_id: expected_row(text or "")
        for doc_id, text in read_texts(any_corpus).items()
    }


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=TRICKY_TEXTS)
@example(texts=["ends in space\n\n", "next"])
def test_chunking_preserves_token_ids_and_offsets(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [rank_encoding().encode_ordinary(text) for text in texts]
    starts, ends = (offsets.to_pylist() for offsets in codec.offsets(ids))
    expected = library_tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [list(zip(*spans)) for spans in zip(starts, ends)] == [
        encoding.offsets for encoding in expected
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_full_chunk_cache_does_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 50)
    codec = bpe.Codec(vocabulary)
    for text in [generate_prose(seed % 3, 40) for seed in range(9)]:
        assert codec.encode(pa.array([text])).to_pylist() == [
            rank_encoding().encode_ordinary(text)
        ]


def test_alternate_rank_file_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [text or "" for text in make_edge_case_texts().values()]
    codec = bpe.Codec(Vocabulary.from_ranks(vocabulary_path(name)))
    assert codec.encode(pa.array(texts)).to_pylist() == rank_encoding(
        name
    ).encode_ordinary_batch(texts)


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_json(vocabulary_path("word_bpe_49k.json"))


def test_decode_reassembles_or_replaces_split_characters(spark, vocabulary):
    ids = rank_encoding().encode_ordinary("a😀")
    assert len(ids) == 3
    rows = [
        (1, ids),
        (2, ids[:2]),
        (3, ids[2:]),
        (4, None),
        (5, [-1, None, 10**6, ids[0]]),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), vocabulary
    )
    texts = {doc_id: text for doc_id, (text,) in collect_by_id(decoded, "text").items()}
    assert texts == {1: "a😀", 2: "a�", 3: "�", 4: "", 5: "�" * 3 + "a"}


def test_encodes_rows_with_null_and_duplicate_ids(spark, vocabulary):
    encoded = bpe.encode(
        make_documents(spark, [(None, "a😀"), (1, "b"), (1, "b"), (1, None)]).coalesce(
            1
        ),
        vocabulary,
    )
    assert [(row.doc_id, row.starts, row.ends) for row in encoded.collect()] == [
        (None, [0, 1, 1], [1, 2, 2]),
        (1, [0], [1]),
        (1, [0], [1]),
        (1, [], []),
    ]
