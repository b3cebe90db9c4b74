"""Builders for small test corpora. All texts, names, numbers and credentials are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbline.schemas import BIGINT, TEXT, make_struct
from curbline.sources.datasets import create_dataframe
from tests.llm.brute_force import Texts

DOCUMENT_SCHEMA = make_struct(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block copies digest hash hot_tasks ids kept n_tokens n_words node pattern place row row_key salt size spans
    start vocabulary wording words
""".split()

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of about 70% synthetic words and 30% common English words."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(_COMMON_WORDS, [1 / rank for rank in range(1, 21)])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace each word at ``positions`` with ``mark`` followed by its position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_documents(
    spark: SparkSession, texts: Texts | list[tuple], lang: str | None = "en"
) -> DataFrame:
    """Create a DataFrame from a dict of texts by id, or from (id, text) pairs to allow null or duplicate ids."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return create_dataframe(
        spark,
        [(doc_id, text, lang, "web", len(text or "")) for doc_id, text in pairs],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_texts() -> Texts:
    """Return ordinary prose plus null, empty, very long, duplicate and unusual Unicode texts, with extreme ids."""
    footer = "\nAll rights are reserved by the authors."
    edge_cases = [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c ",
            "\n\n",
            "x",
            "X",
            "one two three four",
            "One  two\tthree four",
        ),
        "naïve 😀 text with　wide spaces \x85 \x1c 漢字 İstanbul ſecret=abcdefgh \x00 <|endoftext|>",
        "😀 mail a.b@example.com_c@d.e, 10.0.0.1.5 or 256.1.1.1; 4111 1111 1111 1111 +1 (202) 555-0143 +12",
        f'😀 Api_Key = "abcdefgh" token:short AKIA{"A" * 16} secret={"0f" * 16} {"f" * 31}',
        generate_prose(1, 30_000) + footer,
        replace_words(generate_prose(1, 30_000), 29_990) + footer.upper(),
        "ab " * 3000,
        "7" * 3000 + " " + "z" * 3000,
        *[generate_prose(2) + footer] * 3,
        replace_words(generate_prose(2), 60) + footer + footer,
    ]
    ordinary = {100 + seed: generate_prose(100 + seed) for seed in range(30)}
    return (
        dict(enumerate(edge_cases, -5))
        | ordinary
        | {2**63 - 1: generate_prose(3), -(2**63): generate_prose(3)}
    )


def read_texts(data_dir: str) -> Texts:
    table = pq.read_table(Path(data_dir) / "documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` (default: all non-id columns) into a dict keyed by ``doc_id``, which must be unique."""
    rows = (df.select("doc_id", *columns) if columns else df).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
