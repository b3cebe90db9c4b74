"""Test data fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.llm.queries import RANKS_FILE
from curbline.llm.vocabulary import Vocabulary, vocabulary_path
from tests.llm.brute_force import Texts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_texts,
)


def _write_folder(data_dir, texts: Texts) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if i % 9 else None,
            "source": ["b", None, "B", ""][i % 4],
        }
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(DOCUMENT_SCHEMA))
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")

    flags = [(1, 0), (0, 0), (1, 1), (None, 0), (1, None)]
    labels = [
        dict(zip(("doc_id", "quality", "toxic"), (doc_id, *flags[doc_id % 5])))
        for doc_id in texts
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with edge-case texts, nulls in non-id columns, and columns that collide with internal names."""
    return _write_folder(tmp_path_factory.mktemp("odd corpus"), make_edge_case_texts())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return _write_folder(tmp_path_factory.mktemp("empty corpus"), {})


@pytest.fixture(params=["data", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(vocabulary_path(RANKS_FILE))
