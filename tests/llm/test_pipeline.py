"""End-to-end pipeline test that validates each stage against the previous stage's output."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from curbline.llm.documents import read_documents
from curbline.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import read_texts


def test_each_stage_produces_expected_output(spark, monkeypatch, any_corpus):
    outputs = []

    def materialize_spy(df):
        outputs.append(materialize(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    tokens = corpus_pipeline.run(spark, any_corpus).collect()

    source = read_documents(spark, any_corpus)
    texts = read_texts(any_corpus)
    assert len(outputs) == 5 and all(
        output.dtypes == source.dtypes for output in outputs[:4]
    )
    stage_rows = [output.collect() for output in outputs[:4]]
    assert set(stage_rows[3]) <= set(source.collect())
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in rows) for rows in stage_rows
    )

    passing_ids = [
        doc_id
        for doc_id, text in texts.items()
        if not brute_force.base_quality(text)[-1]
    ]
    assert set(filtered_ids) <= set(passing_ids) and len(filtered_ids) >= 0.85 * len(
        passing_ids
    )
    assert exact_dedup_ids == sorted(
        {
            row[0]
            for row in brute_force.find_exact_duplicates(
                {id_: texts[id_] for id_ in filtered_ids}
            ).values()
        }
    )
    assert near_dedup_ids == sorted(
        {
            row[1]
            for row in brute_force.find_near_duplicates(
                {id_: texts[id_] for id_ in exact_dedup_ids}
            ).values()
        }
    )
    assert set(mixed_ids) <= set(near_dedup_ids) and max(
        Counter(mixed_ids).values(), default=2
    ) in (2, 3)
    encode = brute_force.rank_encoding().encode_ordinary
    assert sorted((row.doc_id, row.ids) for row in tokens) == [
        (doc_id, encode(texts[doc_id])) for doc_id in mixed_ids
    ]
