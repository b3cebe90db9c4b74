"""Word shingle sets and their prefixes (the rarest shingles across the corpus) for prefix filtering.

Two sets that overlap enough must share some of their rarest members, so a similarity join needs
the document frequency of every shingle. Shuffling one row per shingle and document would move many
times the corpus size. Instead, texts are partitioned into fixed-size chunks. Each chunk sends one packed
row of its distinct shingles to each hash bucket and receives one packed row of frequencies back.
Even a shingle that appears in most documents is therefore shuffled only once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    to_byte_buffer,
    unique_counts,
    from_byte_buffer,
    hash64,
    hash128,
    build_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    split_words,
)
from curbline.llm.documents import select_id_and_text
from curbline.llm.workers import map_batches, map_column, release_memory, slice_batches

SUBSET_SIZE = 2

_CHUNK_WORDS = 300_000
_BUCKET_SHINGLES = 1_500_000
_MAX_CACHED_TEXTS = 500_000

# Frequencies are log-quantized to one byte, with this many steps per doubling. Only a frequency of 1 maps to 0.
_STEPS_PER_DOUBLING = 6

_PREFIX_SCHEMA = (
    "wording binary, node long, n_shingles long, prefix array<long>, in_lists int, list_cost double, "
    "may_lead boolean, text string"
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: sorted distinct ``hashes`` and one (``owners``, ``members``) pair per element.

    ``owners`` holds text indices and ``members`` holds indices into ``hashes``. Pairs are sorted by owner, then member.
    """

    hashes: np.ndarray
    owners: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the shingle sets. A text shorter than ``width`` words forms one shingle, or none if it has no words."""
        words = split_words(texts)
        n_words = words.value_lengths().to_numpy()
        encoded = words.flatten().dictionary_encode()

        # Zeros between texts pad the short ones and prevent shingles from crossing text boundaries.
        padded = np.zeros(len(encoded) + width * len(texts), np.uint64)
        padded[np.arange(len(encoded)) + width * sizes_to_segment_ids(n_words)] = (
            hash64(encoded.dictionary)[encoded.indices]
        )
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        owners = sizes_to_segment_ids(n_windows)
        starts = (
            np.arange(len(owners))
            + (sizes_to_offsets(n_words + width) - sizes_to_offsets(n_windows))[owners]
        )
        hashes, members = np.unique(
            splitmix64(rolling_hashes[starts]), return_inverse=True
        )
        pairs, _ = unique_counts(owners << 32 | members)
        return cls(
            hashes,
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.bincount(pairs >> 32, minlength=len(texts)),
        )


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_words and ``wording`` (a digest that ignores spacing and ASCII case) for each row."""

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        words = split_words(pc.ascii_lower(texts))
        return [
            pa.array(hash128(pc.binary_join(words, " ")), pa.binary()),
            words.value_lengths(),
        ]

    return map_column(
        select_id_and_text(docs), "text", hash_texts, wording="binary", n_words="int"
    )


def build_shingle_prefixes(
    docs: DataFrame, total_words: int, width: int, percent: int
) -> DataFrame:
    """Return one row per distinct ``wording`` with its ``node`` id, n_shingles and prefix filtering columns.

    Shingles are ordered by frequency across distinct texts, then by hash. If two sets are at least
    ``percent`` similar, their first ``SUBSET_SIZE`` common shingles must fall within a prefix of each.
    ``prefix`` holds the prefix shingles that also occur in another distinct text. Its first ``in_lists``
    entries include the first common shingle, and their frequencies sum to ``list_cost``. A set with no
    such entries cannot match any other, so its normalized ``text`` is null. ``may_lead`` marks sets with
    enough shared shingles to be the smaller of a similar pair, so two sets without it never match.
    """
    chunk_count = max(
        total_words // _CHUNK_WORDS + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_count = total_words // _BUCKET_SHINGLES + 1

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        release_memory()
        sets = ShingleSets.of(_deduplicate_chunk(chunk)["text"], width)
        buckets, sizes = unique_counts(
            ((sets.hashes >> 32) * bucket_count >> 32).astype(np.int64)
        )
        offsets = sizes_to_offsets(sizes)
        # Shingles that collide on bucket and low bits are counted together, which only overestimates their frequency.
        return pa.table(
            {
                "bucket": buckets,
                "chunk": np.full(len(buckets), chunk["chunk"][0].as_py()),
                "low_bits": from_byte_buffer(
                    sets.hashes.astype("<u4").view(np.uint8), 4 * offsets
                ),
                "counts": from_byte_buffer(
                    np.minimum(np.bincount(sets.members), 255).astype(np.uint8), offsets
                ),
            }
        )

    def aggregate_counts(partial_counts: pa.Table) -> pa.Table:
        release_memory()
        low_bits, _ = to_byte_buffer(partial_counts["low_bits"].combine_chunks())
        counts, offsets = to_byte_buffer(partial_counts["counts"].combine_chunks())
        _, shingles = np.unique(low_bits.view("<u4"), return_inverse=True)
        log_freqs = np.ceil(
            _STEPS_PER_DOUBLING * np.log2(np.bincount(shingles, counts))
        ).astype(np.uint8)
        return partial_counts.select(["bucket", "chunk"]).append_column(
            "steps", from_byte_buffer(log_freqs[shingles], offsets)
        )

    def select_prefixes(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        release_memory()
        texts = _deduplicate_chunk(chunk)
        log_freqs, _ = to_byte_buffer(
            frequencies.sort_by("bucket")["steps"].combine_chunks()
        )
        prefixes = _compute_prefixes(
            ShingleSets.of(texts["text"], width), log_freqs, percent
        )
        id_columns = {
            "wording": texts["wording"],
            "node": texts["chunk"].to_numpy() << 32 | np.arange(len(texts)),
        }
        return pa.table(
            id_columns
            | prefixes
            | {"text": pc.if_else(prefixes["in_lists"] > 0, texts["text"], None)}
        )

    texts = map_batches(
        select_id_and_text(docs).select("text"),
        _normalize_and_deduplicate,
        "wording binary, text string",
    )
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("wording"), F.lit(chunk_count))
    ).groupBy("chunk")
    partial_counts = chunks.applyInArrow(
        count_chunk_shingles, "bucket long, chunk long, low_bits binary, counts binary"
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        aggregate_counts, "bucket long, chunk long, steps binary"
    )
    return chunks.cogroup(frequencies.groupBy("chunk")).applyInArrow(
        select_prefixes, _PREFIX_SCHEMA
    )


def _normalize_and_deduplicate(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield normalized texts with their digests, skipping duplicates that this task recently emitted."""
    seen: set[bytes] = set()
    for batch in slice_batches(batches):
        texts = pc.binary_join(split_words(pc.ascii_lower(batch["text"])), " ")
        unseen = {
            digest: row
            for row, digest in enumerate(hash128(texts))
            if digest not in seen
        }
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        seen.update(unseen)
        row_indices = pa.array(unseen.values(), pa.int64())
        yield pa.record_batch(
            {
                "wording": pa.array(unseen.keys(), pa.binary()),
                "text": texts.take(row_indices),
            }
        )


def _deduplicate_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Deduplicate and sort a chunk by ``wording`` so that the result is deterministic across task retries."""
    row_by_digest = {
        digest: row for row, digest in enumerate(chunk["wording"].to_pylist())
    }
    return (
        chunk.take([row_by_digest[digest] for digest in sorted(row_by_digest)])
        .combine_chunks()
        .to_batches()[0]
    )


def _compute_prefixes(
    sets: ShingleSets, log_freqs: np.ndarray, percent: int
) -> dict[str, np.ndarray | pa.Array]:
    n_sets = len(sets.sizes)
    is_shared = log_freqs[sets.members] > 0
    n_shared = np.bincount(sets.owners[is_shared], minlength=n_sets)
    min_overlap = np.maximum(-(-percent * sets.sizes // 100), 1)
    n_indexed = np.maximum(n_shared - min_overlap + 1, 0)
    prefix_sizes = np.where(
        n_indexed > 0, np.minimum(n_indexed + SUBSET_SIZE - 1, n_shared), 0
    )

    is_candidate = is_shared & (n_indexed > 0)[sets.owners]
    owners = sets.owners[is_candidate]
    members = sets.members[is_candidate]
    members = members[np.argsort(owners << 8 | log_freqs[members], kind="stable")]
    rank = (
        np.arange(len(owners))
        - sizes_to_offsets(np.bincount(owners, minlength=n_sets))[owners]
    )
    is_indexed = rank < n_indexed[owners]
    frequencies = 2 ** (log_freqs[members[is_indexed]] / _STEPS_PER_DOUBLING)
    return {
        "n_shingles": sets.sizes,
        "prefix": build_list_array(
            sets.hashes[members[rank < prefix_sizes[owners]]].view(np.int64),
            sizes_to_offsets(prefix_sizes),
        ),
        "in_lists": n_indexed.astype(np.int32),
        "list_cost": np.bincount(owners[is_indexed], frequencies, n_sets).astype(float),
        "may_lead": (100 + percent) * n_shared >= 2 * percent * sets.sizes,
    }
