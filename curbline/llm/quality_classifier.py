"""A quality classifier that predicts graded ratings by ordinal regression on hashed text features.

The model is fitted on a bounded sample of the rated documents, and scores all documents in one pass
without a shuffle. Its size is fixed by the number of hash buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    to_byte_buffer,
    unique_counts,
    hash64,
    build_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    split_words,
)
from curbline.llm.documents import document_id, select_id_and_text
from curbline.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from curbline.llm.workers import map_column
from curbline.scratch import materialize

HASH_BITS = 18
POOR, TOXIC, CLEAN = range(3)

_SENTENCE_PUNCTUATION = ".,;:!?\"'()"
_LONG_WORD_BYTES = 12
_STEM_LENGTHS = (4, 6, 8)


def _byte_shape(byte: int) -> int:
    """Map a byte to its character class: lowercase or non-ASCII, uppercase, or digit. Other bytes are unchanged."""
    char = chr(byte)
    return ord(
        "a"
        if byte >= 0x80 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert label flags to ratings (doc_id, grade): ``POOR`` for bad ``quality``, else ``TOXIC`` or ``CLEAN``.

    The grade is null if a flag needed to determine it is null.
    """
    quality = F.col("quality").cast("int")
    toxic = F.col("toxic").cast("int")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    return labels.select(
        "doc_id",
        F.when(quality == 0, POOR).when(quality == 1, toxicity_grade).alias("grade"),
    )


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_rated: int = 10_000,
    penalty: float = 0.01,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit a model to the ``ratings`` (doc_id, grade) of at most ``max_rated`` documents, sampled by a seeded hash.

    Ratings with a null id or grade, or with no matching document, are ignored. Both inputs are
    deduplicated by id, keeping the lowest grade and the first text in code-point order. Return None
    if there are no usable ratings.
    """
    texts = select_id_and_text(docs)
    sample = materialize(
        ratings.select(document_id(), F.col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rated)
    )
    rated_texts = (
        texts.join(F.broadcast(sample), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )

    def featurize_batch(batch: pa.Array) -> list[pa.Array]:
        features = extract_hashed_features(batch)
        return [
            build_list_array(array, sizes_to_offsets(features.sizes))
            for array in (features.columns, features.values)
        ]

    featurized = map_column(
        rated_texts,
        "text",
        featurize_batch,
        columns="array<int>",
        amounts="array<float>",
    )
    examples = (
        featurized.join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    )
    if not len(examples):
        return None
    columns = examples["columns"].combine_chunks()
    values = examples["amounts"].combine_chunks()
    features = SparseRows(
        columns.value_lengths().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return fit_ordinal(features, examples["grade"].to_numpy(), 1 << HASH_BITS, penalty)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's doc_id, expected_grade, ``tail_probability`` of ``min_grade`` or higher, and ``kept``.

    A document is kept if its tail probability is at least ``min_probability``. Texts that are null or
    have no words get null predictions and are not kept. Without a model, all predictions are null and
    every text with words is kept. There is one output row per input row, including those with null or
    duplicate ids, and empty input returns no rows. Other columns are ignored.
    """

    def grade_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        features = extract_hashed_features(texts)
        is_empty = features.sizes == 0
        if model is None:
            return [
                pa.nulls(len(texts), pa.float64()),
                pa.nulls(len(texts), pa.float64()),
                ~is_empty,
            ]
        scores = features.dot(model.weights)
        expected = model.expected_grade(scores)
        tail_prob = model.tail_probability(scores, min_grade)
        return [
            pa.array(expected, mask=is_empty),
            pa.array(tail_prob, mask=is_empty),
            ~is_empty & (tail_prob >= min_probability),
        ]

    output_types = {
        "expected_grade": "double",
        "tail_probability": "double",
        "kept": "boolean",
    }
    return map_column(select_id_and_text(docs), "text", grade_batch, **output_types)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Hash each word's normalized form, stems and shape into sparse features.

    Words are normalized by trimming punctuation and lowercasing. The shape feature also encodes whether
    a word repeats the previous one. Stems are fixed-length prefixes, which generalize to inflections and
    compounds unseen in training. A bucket's value is the square root of its count per word, which
    normalizes for document length.
    """
    words = split_words(texts)
    n_words = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_ids = sizes_to_segment_ids(n_words)

    normalized = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, _SENTENCE_PUNCTUATION))
    form_hashes = [
        hash64(normalized),
        *(
            hash64(pc.utf8_slice_codeunits(normalized, 0, length)) + length
            for length in _STEM_LENGTHS
        ),
    ]
    data, offsets = to_byte_buffer(encoded.dictionary)
    first, last = offsets[:-1], offsets[1:] - 1
    length_bins = np.minimum(np.diff(offsets), _LONG_WORD_BYTES).astype(np.uint64) // 3
    shapes = (
        _SHAPES[data[first]] << 32
        | _SHAPES[data[(first + last) // 2]] << 24
        | _SHAPES[data[last]] << 16
        | length_bins
    )

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (splitmix64(hashes) >> (64 - HASH_BITS)).astype(np.int64)[word_ids]

    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[1:] = (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    row_offsets = row_ids << HASH_BITS
    flat_indices, counts = unique_counts(
        row_offsets
        | np.stack([*map(to_buckets, form_hashes), to_buckets(shapes) ^ is_repeat])
    )
    entry_rows = flat_indices >> HASH_BITS
    return SparseRows(
        np.bincount(entry_rows, minlength=len(texts)),
        (flat_indices & ((1 << HASH_BITS) - 1)).astype(np.int32),
        np.sqrt(counts / n_words[entry_rows]).astype(np.float32),
    )
