"""Line-level deduplication across documents, using a sharded minimal perfect hash.

Spark computes the document frequency of each distinct line hash. Each shard of hashes is written to one
file containing a minimal perfect hash and the fingerprint, count and owner arrays it indexes. Documents
then probe these arrays, so line text is never joined or shuffled.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    filter_list_elements,
    hash128,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from curbline.llm.documents import select_id_and_text, row_key
from curbline.llm.perfect_hash import PerfectHash
from curbline.llm.workers import create_shared, map_batches, open_shared, slice_batches
from curbline.scratch import materialize_with_metrics, create_scratch_folder
from curbline.sources.folders import Folder

_ROW_KEY_SCHEMA = "row_key struct<doc_id long, content long>"
_CLEANED_SCHEMA = "doc_id long, n_lines long, n_dropped long, text string"


@dataclass(frozen=True)
class LineDedupConfig:
    """A line of at least ``min_length`` code points is boilerplate if at least ``min_documents`` documents contain it.

    The other fields only affect performance. A shard holds about ``shard_keys`` lines, at 21 bytes each.
    A worker caches up to ``resident_shards`` shards in memory. If the index has more, line hashes are shuffled
    by shard, about ``probes_per_task`` per task, and the line numbers to drop are joined back.
    """

    min_length: int = 20
    min_documents: int = 3
    shard_keys: int = 500_000
    resident_shards: int = 8
    probes_per_task: int = 5_000_000

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("a shared line is in at least 2 documents")


@dataclass(frozen=True)
class LineIndex:
    """Metadata for ``shard_count`` shards: each shard's file and the number of line occurrences its keys cover.

    Lines found in only one document are not indexed: a fingerprint miss already means the line is not shared.
    """

    shard_count: int
    files: dict[int, str]
    occurrences: dict[int, int]
    all_occurrences: int


def drop_boilerplate_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove boilerplate lines and return doc_id, n_lines, n_dropped and the cleaned ``text`` for each row.

    Texts are split on line feeds. Lines are compared after trimming whitespace and lowercasing
    ASCII letters. Every occurrence of a boilerplate line is kept in its owner (the document with
    the largest id that contains it) and removed from all other documents.

    Null or empty text counts as one empty line. Rows with the same id count as one document. A row with
    a null id is not counted as a document and keeps no boilerplate. Each input row produces one output
    row, and empty input returns no rows. Other columns are ignored.
    """
    index = build_line_index(docs, rules)
    texts = select_id_and_text(docs)
    needs_shuffle = index.shard_count > rules.resident_shards
    if needs_shuffle:
        texts = (
            texts.select("*", row_key())
            .join(_find_drops_by_shard(docs, index, rules), "row_key", "left")
            .drop("row_key")
        )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _ShardLookup(index, rules)
        for batch in slice_batches(batches):
            lines = _LineBatch(batch["text"])
            drop_mask = np.zeros(len(lines.rows), bool)
            if needs_shuffle:
                lines_to_drop = batch["drops"]
                drop_mask[
                    lines.starts[pc.list_parent_indices(lines_to_drop).to_numpy()]
                    + lines_to_drop.flatten().to_numpy()
                ] = True
            else:
                positions, keys = lines.keys(rules.min_length)
                drop_mask[positions] = lookup.to_drop(
                    keys, batch["doc_id"].take(lines.rows[positions])
                )
            counts = {
                "n_lines": lines.counts,
                "n_dropped": np.bincount(lines.rows[drop_mask], minlength=len(batch)),
            }
            cleaned_text = pc.binary_join(
                filter_list_elements(lines.lists, ~drop_mask), "\n"
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **counts, "text": cleaned_text}
            )

    return map_batches(texts, clean_batches, _CLEANED_SCHEMA)


def build_line_index(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> LineIndex:
    """Count lines across all documents and write the shards to shared storage. Only shard metadata is collected."""
    counts = (
        _line_hashes(docs, rules.min_length)
        .groupBy("hash", "fingerprint")
        .agg(
            F.count_distinct("row_key.doc_id").alias("documents"),
            F.max("row_key.doc_id").alias("owner"),
            F.count("*").alias("occurrences"),
        )
    )
    is_shared = F.col("documents") > 1
    counts, metrics = materialize_with_metrics(
        counts, keys=F.count_if(is_shared), occurrences=F.sum("occurrences")
    )
    shard_count = metrics["keys"] // rules.shard_keys + 1
    folder = Folder(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "line-index")
    ).uri

    def write_shard(lines: pa.Table) -> pa.Table:
        keys = _stacked_keys(lines)
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        buffer = io.BytesIO()
        path = f"{folder}/{uuid.uuid4().hex}.npz"
        np.savez(
            buffer,
            words=perfect_hash.words,
            level_words=perfect_hash.level_words,
            fingerprints=keys[slot_order, 1],
            counts=np.minimum(
                lines["documents"].to_numpy(), np.iinfo(np.uint32).max
            ).astype(np.uint32)[slot_order],
            owners=lines["owner"].to_numpy()[slot_order],
        )
        with create_shared(path) as file:
            file.write(buffer.getbuffer())
        return pa.table(
            {
                "shard": lines["shard"][:1],
                "file": [path],
                "load": [pc.sum(lines["occurrences"]).as_py()],
            }
        )

    shards = (
        counts.filter(is_shared)
        .withColumn("shard", F.pmod("hash", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, file string, load long")
        .collect()
    )
    files = {row.shard: row.file for row in shards}
    loads = {row.shard: row.load for row in shards}
    return LineIndex(shard_count, files, loads, metrics["occurrences"] or 0)


class _LineBatch:
    """A batch of texts split into lines. ``rows`` maps each line to its row; ``starts`` has each text's line offset."""

    def __init__(self, texts: pa.Array):
        self.lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        self.counts = self.lists.value_lengths().to_numpy().astype(np.int64)
        self.rows, self.starts = sizes_to_segment_ids(self.counts), sizes_to_offsets(
            self.counts
        )

    def keys(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the lines that meet ``min_length``, and a (hash, fingerprint) row for each."""
        trimmed = pc.ascii_trim_whitespace(self.lists.flatten())
        positions = np.flatnonzero(pc.utf8_length(trimmed).to_numpy() >= min_length)
        digests = b"".join(hash128(pc.ascii_lower(trimmed.take(positions))))
        return positions, np.frombuffer(digests, "<u8").reshape(-1, 2)


class _ShardLookup:
    """Looks up keys in the index shards, loading them lazily from shared storage."""

    def __init__(self, index: LineIndex, rules: LineDedupConfig):
        self._index = index
        self._min_documents = rules.min_documents
        self._shard = lru_cache(max(rules.resident_shards, 1))(self._read)

    def to_drop(self, keys: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
        """Return a boolean mask of the boilerplate lines that are owned by another document."""
        drop_mask = np.zeros(len(keys), bool)
        has_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        ids = doc_ids.fill_null(0).to_numpy()
        shards = keys[:, 0].view(np.int64) % self._index.shard_count
        for shard in sorted(self._index.files.keys() & set(np.unique(shards).tolist())):
            perfect_hash, arrays = self._shard(shard)
            positions = np.flatnonzero(shards == shard)
            slots = perfect_hash.slots(keys[positions])
            is_indexed = (slots >= 0) & (
                arrays["fingerprints"][slots] == keys[positions, 1]
            )
            has_other_owner = has_null_id[positions] | (
                arrays["owners"][slots] != ids[positions]
            )
            drop_mask[positions] = (
                is_indexed
                & has_other_owner
                & (arrays["counts"][slots] >= self._min_documents)
            )
        return drop_mask

    def _read(self, shard: int) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        with open_shared(self._index.files[shard]) as file:
            arrays = dict(np.load(io.BytesIO(file.read())))
        return PerfectHash(arrays["words"], arrays["level_words"]), arrays


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document ``row_key``, ``line`` number, hash and fingerprint of each line that meets ``min_length``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = _LineBatch(batch["text"])
            positions, keys = lines.keys(min_length)
            rows = lines.rows[positions]
            signed_keys = keys.view(np.int64)
            location_cols = {
                "row_key": batch["row_key"].take(rows),
                "line": positions - lines.starts[rows],
            }
            yield pa.record_batch(
                location_cols
                | {"hash": signed_keys[:, 0], "fingerprint": signed_keys[:, 1]}
            )

    texts = select_id_and_text(docs).select(row_key(), "text")
    return map_batches(
        texts, hash_lines, f"{_ROW_KEY_SCHEMA}, line long, hash long, fingerprint long"
    )


def _find_drops_by_shard(
    docs: DataFrame, index: LineIndex, rules: LineDedupConfig
) -> DataFrame:
    """Return the line numbers to drop (``drops``) for each ``row_key``, when the index is too large for one worker.

    Each shard's probes are salted by document and line number across a number of tasks proportional
    to its load, so a line that appears in most documents does not cause skew.
    """
    unindexed_per_shard = (
        index.all_occurrences - sum(index.occurrences.values())
    ) // index.shard_count
    loads = np.full(index.shard_count, unindexed_per_shard)
    loads[list(index.occurrences)] += np.array(
        list(index.occurrences.values()), np.int64
    )
    partitions_per_shard = loads // rules.probes_per_task + 1
    partition_offsets = sizes_to_offsets(partitions_per_shard)

    def add_partition_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["hash"].to_numpy() % index.shard_count
            partition_keys = (
                partition_offsets[shards]
                + batch["spread"].to_numpy() % partitions_per_shard[shards]
            )
            yield batch.drop_columns("spread").append_column(
                "lane", pa.array(partition_keys)
            )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _ShardLookup(index, rules)
        for batch in batches:
            drop_mask = lookup.to_drop(
                _stacked_keys(batch), batch["row_key"].field("doc_id")
            )
            yield batch.select(["row_key", "line"]).filter(drop_mask)

    hashes = _line_hashes(docs, rules.min_length).withColumn(
        "spread", F.xxhash64("row_key", "line")
    )
    keyed_hashes = map_batches(
        hashes,
        add_partition_key,
        f"{_ROW_KEY_SCHEMA}, line long, hash long, fingerprint long, lane long",
    )
    partitioned_hashes = keyed_hashes.repartition(
        int(partition_offsets[-1]), "lane"
    ).sortWithinPartitions("lane")
    lines_to_drop = map_batches(
        partitioned_hashes, probe_shards, f"{_ROW_KEY_SCHEMA}, line long"
    )
    return lines_to_drop.groupBy("row_key").agg(F.collect_set("line").alias("drops"))


def _stacked_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)
