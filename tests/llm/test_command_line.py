"""End-to-end tests for each corpus CLI command, using synthetic documents."""

from __future__ import annotations

import pytest

from curbline.llm import __main__ as command_line
from curbline.llm.queries import RANKS_FILE, TOKENIZER_FILE
from curbline.llm.vocabulary import vocabulary_path
from tests.llm.corpus import make_documents, replace_words, generate_prose


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("personal-data", 4),
        ("secrets --ranks {ranks}", 4),
        ("quality-rules", 3),
        ("quality-grades --ratings {folder}/in", 4),
        ("exact-dedup --index {folder}/index", 3),
        ("near-dedup --percent 85", 2),
        ("line-dedup", 4),
        ("mix --weight web=1 --share 2", 6),
        ("encode --vocabulary {ranks}", 4),
        ("token-files --vocabulary {tokenizer} --end-id 50256", 1),
    ],
)
def test_command_writes_expected_row_count(spark, tmp_path, monkeypatch, command, rows):
    docs = make_documents(
        spark,
        {
            1: generate_prose(0),
            2: generate_prose(0),
            3: replace_words(generate_prose(0), 50),
            4: None,
        },
    )
    docs.withColumn("grade", docs.doc_id % 2).write.parquet(f"{tmp_path}/in")
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    paths = {
        "folder": tmp_path,
        "ranks": vocabulary_path(RANKS_FILE),
        "tokenizer": vocabulary_path(TOKENIZER_FILE),
    }
    args = f"{command} --input {{folder}}/in --output {{folder}}/out".split()
    command_line.main([arg.format(**paths) for arg in args])
    table = "out/manifest" if command.startswith("token-files") else "out"
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == rows
