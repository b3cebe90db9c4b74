"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.llm import queries
from curbline.llm.expressions import array_cumsum
from curbline.llm.label_model import fit_label_model, fit_logistic, sigmoid
from curbline.llm.pii import detect_pii, label_candidates
from curbline.llm.spans import redact_spans
from tests.llm import brute_force
from tests.llm.brute_force import PERSONAL_DATA
from tests.llm.corpus import collect_by_id, make_documents, generate_prose, read_texts
from tests.rows import physical_plan

ADDITIONAL_PII_CASES = {
    "Please ask Mrs. Quillfeather about it.": ("person", "Mrs. Quillfeather"),
    "It was sent by Sophie Vantongle last week.": ("person", "Sophie Vantongle"),
    "Hello, my name is Zorbo Quenk and I write.": ("person", "Zorbo Quenk"),
    "You can call (202) 555-0143 at night.": ("local_phone", "(202) 555-0143"),
    "The form lists SSN 123-45-6789 twice.": ("national_id", "123-45-6789"),
    "Pay into DE89 3704 0044 0532 0130 00 today.": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "The child was born on 04/07/2011 at home.": ("birth_date", "04/07/2011"),
    "They moved to 12 Wobblegate Street in May.": ("address", "12 Wobblegate Street"),
    "Sie wohnt Quastenweg 7 im Hof.": ("address", "Quastenweg 7"),
    "Write to zorbo [at] example [dot] com soon.": (
        "spelled_email",
        "zorbo [at] example [dot] com",
    ),
}
NON_PII_TEXTS = [
    generate_prose(0),
    "This work is licensed under the GNU General Public License, version 3.",
    "The Green Valley lies near Peter College, and the meeting was on 04/07/2011.",
    "See order number 202 555 0143, part 000-12-3456 and DE00 3704 0044 0532 0130 00.",
    "Card 4111 1111 1111 1112, host 300.1.1.1 and phone +1 202 all fail their checks.",
]
LONG_TEXTS = [
    "a" * 300_000,
    "7" * 300_000,
    "1 " * 100_000,
    "a@b" + ".c" * 100_000,
    "a@b.c " * 5000,
]


def jumble(seed: int) -> str:
    parts = [
        *"a@.+- (_0",
        "25",
        "256",
        "😀",
        "1.1.1",
        "4111111111111111",
        "b@c.d",
        "\n",
    ]
    return "".join(Random(seed).choices(parts, k=60))


@pytest.fixture(scope="module")
def found(spark) -> dict[str, tuple[list, str]]:
    """Map each test text to its detected spans and redacted text."""
    texts = [
        *ADDITIONAL_PII_CASES,
        *NON_PII_TEXTS,
        *LONG_TEXTS,
        *map(jumble, range(300)),
        "😀 a@b.c and +1 202 555 0143@d.e!",
    ]
    docs = make_documents(spark, dict(enumerate(texts)))
    joined = detect_pii(docs).join(docs, "doc_id")
    return {
        row[0]: row[1:]
        for row in joined.select(
            "text", "spans", redact_spans(F.col("text"), F.col("spans"))
        ).collect()
    }


def test_base_counts_and_digests_match_brute_force(spark, any_corpus):
    report = queries.personal_data(spark, any_corpus)
    assert report.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    rows = collect_by_id(report)
    expected = {
        doc_id: brute_force.span_report(text, PERSONAL_DATA)
        for doc_id, text in read_texts(any_corpus).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in rows.items()} == expected
    assert all(
        brute_force.sha256(spans) == digest for *_, digest, spans in rows.values()
    )


def test_adjacent_and_overlapping_spans_match_brute_force(found):
    for text in map(jumble, range(300)):
        assert [
            span[:3] for span in found[text][0] if span.is_base
        ] == brute_force.base_spans(text, PERSONAL_DATA)


@pytest.mark.parametrize("text", ADDITIONAL_PII_CASES)
def test_classifier_detects_pii_missed_by_base_rules(found, text):
    assert [(span.kind, text[span.start : span.end]) for span in found[text][0]] == [
        ADDITIONAL_PII_CASES[text]
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS, ids=range(len(NON_PII_TEXTS)))
def test_text_without_pii_is_unchanged(found, text):
    assert found[text] == ([], text)


def test_handles_very_long_runs_and_thousands_of_matches(found):
    assert [len(found[text][0]) for text in LONG_TEXTS] == [0, 0, 0, 1, 5000]
    assert found[LONG_TEXTS[-1]][0][-1][:3] == ("email", 29_994, 29_999)


def test_redaction_merges_overlapping_spans(found):
    assert found["😀 a@b.c and +1 202 555 0143@d.e!"][1] == "😀 [email] and [phone]!"


def test_detects_pii_in_rows_with_null_and_duplicate_ids(spark):
    rows = detect_pii(
        make_documents(spark, [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (1, None)])
    ).collect()
    assert sorted((row.doc_id or 0, len(row.spans)) for row in rows) == [
        (0, 1),
        (1, 0),
        (1, 1),
        (1, 1),
    ]


def test_candidate_plan_has_no_python_udf_or_shuffle(spark, data):
    plan = physical_plan(
        label_candidates(spark.read.parquet(f"{data}/documents.parquet"))
    )
    assert not re.search(
        r"^\(\d+\) \w*(Python|Arrow|Pandas|Exchange)", plan, re.MULTILINE
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6])
    y_true = np.where(rng.random(50_000) < 0.4, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 3)) < reliabilities, y_true, -y_true) * (
        rng.random((50_000, 3)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    assert model.share == pytest.approx(0.4, abs=0.03)
    assert model.posterior(np.array([[1, -1, -1]])) > 0.5


def test_classifier_overrides_prior_given_enough_labels():
    weights = fit_logistic(
        np.eye(3), np.array([0.1, 0.9, 0.5]), np.array([1e9, 1e9, 0]), np.full(3, 8.0)
    )
    assert sigmoid(weights) == pytest.approx([0.1, 0.9, sigmoid(8.0)], abs=1e-5)


def test_array_cumsum_accumulates_across_blocks(spark):
    sums = spark.range(1, 40).select(
        array_cumsum(F.sequence(F.lit(1).cast("long"), "id"))
    )
    assert [row[0] for row in sums.collect()] == [
        list(accumulate(range(1, last + 1))) for last in range(1, 40)
    ]
