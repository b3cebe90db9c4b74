"""Tests for ordinal regression: parameter recovery and accuracy on held-out ratings."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from curbline.llm import queries
from curbline.llm.documents import read_documents
from curbline.llm.ordinal import SparseRows, fit_ordinal
from curbline.llm.quality_classifier import (
    CLEAN,
    POOR,
    TOXIC,
    grade_documents,
    labels_to_ratings,
    train_grader,
)
from tests.brute_force import area_under_roc
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents, generate_prose, read_texts
from tests.rows import collect_sorted


def ratings(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_ordered_thresholds():
    rng, count = np.random.default_rng(0), 20_000
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 2.0])
    grades = np.array([1, 2, 3, 5])
    features = rng.normal(size=(count, 3))
    labels = grades[
        np.searchsorted(thresholds, features @ weights + rng.logistic(size=count))
    ]
    rows = SparseRows(np.full(count, 3), np.tile([0, 2, 7], count), features.ravel())
    model = fit_ordinal(rows, labels, width=8, penalty=0.01)
    assert model.weights[[0, 2, 7]] == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)
    scores = rows.dot(model.weights)
    assert model.expected_grade(scores).mean() == pytest.approx(labels.mean(), abs=0.02)
    for grade in (0, 2, 4, 6):
        assert model.tail_probability(scores, grade).mean() == pytest.approx(
            (labels >= grade).mean(), abs=0.01
        )


def test_grader_is_accurate_on_held_out_documents(spark, data):
    docs = read_documents(spark, data)
    ratings_df = labels_to_ratings(spark.read.parquet(f"{data}/labels.parquet"))
    model = train_grader(docs, ratings_df.filter("doc_id % 3 > 0"))
    held_out = (
        grade_documents(docs, model)
        .join(ratings_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == (row.grade > 0) for row in held_out]) > 0.95
    assert (
        area_under_roc(
            *zip(*[(row.grade == 2, row.expected_grade) for row in held_out])
        )
        > 0.85
    )


def test_grader_drops_toxic_and_keeps_clean_held_out_documents(spark, data):
    data_dir = Path(data).with_name("sf0.1")
    docs = read_documents(spark, str(data_dir))
    ratings_df = labels_to_ratings(spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = train_grader(docs, ratings_df.filter("doc_id % 3 > 0"))
    held_out = (
        grade_documents(docs, model, CLEAN)
        .join(ratings_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    keep_rates = {
        grade: np.mean([row.kept for row in held_out if row.grade == grade])
        for grade in (POOR, TOXIC, CLEAN)
    }
    assert (
        keep_rates[POOR] < 0.02 and keep_rates[TOXIC] < 0.1 and keep_rates[CLEAN] > 0.99
    )


def test_grader_generalizes_to_unseen_words_by_stem(spark):
    # The toxic words are synthetic, and each one is unique.
    texts = {
        seed: generate_prose(seed, 40)
        + (f" grumbl{seed}y" if seed % 4 == 0 else f" pleas{seed}nt")
        for seed in range(400)
    }
    docs = make_documents(spark, texts)
    model = train_grader(
        docs,
        ratings(spark, [(seed, CLEAN if seed % 4 else TOXIC) for seed in range(300)]),
    )
    assert collect_by_id(grade_documents(docs, model, CLEAN), "kept") == {
        seed: (seed % 4 > 0,) for seed in texts
    }


def test_every_document_is_graded_unless_it_has_no_words(spark, any_corpus):
    rows = collect_by_id(queries.quality_grades(spark, any_corpus))
    texts = read_texts(any_corpus)
    assert rows.keys() == texts.keys()
    for doc_id, (grade, tail_probability, kept) in rows.items():
        if brute_force.words(texts[doc_id]):
            assert (
                0 <= grade <= 2
                and 0 <= tail_probability <= 1
                and kept == (tail_probability >= 0.5)
            )
        else:
            assert (grade, tail_probability, kept) == (None, None, False)


def test_training_sample_is_bounded_and_order_independent(spark):
    docs = make_documents(spark, {seed: generate_prose(seed, 30) for seed in range(50)})
    ratings_df = ratings(spark, [(seed, seed) for seed in range(90)])
    model, repartitioned_model = (
        train_grader(df, ratings_df, max_rated=7) for df in (docs, docs.repartition(3))
    )
    assert len(model.grades) == 7 and np.array_equal(
        model.weights, repartitioned_model.weights
    )


def test_grader_handles_nulls_duplicates_and_empty_ratings(spark):
    docs = make_documents(spark, [(None, "a"), (1, "b"), (1, "b"), (2, None)])
    model = train_grader(
        docs, ratings(spark, [(1, 4), (1, 3), (None, 0), (2, None), (9, 0)])
    )
    assert collect_sorted(grade_documents(docs, model)) == [
        (None, 3, 1, True),
        *[(1, 3, 1, True)] * 2,
        (2, None, None, False),
    ]
    assert train_grader(docs, ratings(spark, [])) is None
    assert collect_sorted(grade_documents(docs, None), "kept") == [
        (False,),
        *[(True,)] * 3,
    ]
