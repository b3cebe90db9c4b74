"""Read and write token ids as binary training files with Elias-Fano encoded document boundaries.

A corpus is a directory containing ``shards`` and a Parquet ``manifest``. Concatenated in manifest order, the shards'
token ids form one array of all documents sorted by ``doc_id``. The shard layout is (all little-endian):

    token ids     16 or 32 bits each, starting at offset 0 so that they can be memory-mapped
    boundaries    Elias-Fano: the start offset of each document and the end offset of the last
    document ids  Elias-Fano: the non-null ids, relative to the first one
    footer        bytes per token id, token count, first document id, sizes of the two sections, magic bytes

Boundaries take about 13 bits per thousand-token document, compared with 64 bits for an offset table.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    chunk_ranges,
    from_byte_buffer,
    build_list_array,
    sizes_to_offsets,
)
from curbline.llm.bpe import codec_of
from curbline.llm.documents import select_id_and_text
from curbline.llm.elias_fano import EliasFano
from curbline.llm.vocabulary import Vocabulary
from curbline.llm.workers import create_shared, map_batches, open_shared, slice_batches
from curbline.operators.ordered import with_running_totals
from curbline.scratch import staged
from curbline.sources.folders import Folder

_MAGIC = b"CURBTOK1"
_FOOTER = struct.Struct("<BQqQQ8s")
_SHARD_SCHEMA = "part int, serial int, file string, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = "file string, start long, n_documents long, n_tokens long"

_SORT_PREFIX_LENGTH = 8
_DOCUMENTS_PER_READ = 8192
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize the texts, append ``end_id`` to each, and write them as a new corpus at ``path``.

    Each task writes shards of about ``shard_tokens`` tokens for its own ``doc_id`` range. The manifest is
    written last and lists only shards from successful task attempts. ``path`` must be on a shared file
    system that pyarrow can open.

    A null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text prefix and then by text hash, and are split across tasks as needed.
    Empty input produces a corpus with no shards. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds a corpus")
    (folder / "shards").create()
    shards_uri = (folder / "shards").uri
    id_type = np.dtype("<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4")

    def encode_and_assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens_written = 0
        for batch in slice_batches(batches):
            ids = codec_of(vocabulary).encode(batch["text"])
            terminated_ids = np.insert(
                ids.values.to_numpy().astype(id_type),
                ids.offsets.to_numpy()[1:],
                end_id,
            )
            yield tokens_written // shard_tokens, (
                batch["doc_id"],
                ids.value_lengths().to_numpy() + 1,
                terminated_ids,
            )
            tokens_written += len(terminated_ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, chunks in groupby(
            encode_and_assign_shards(batches), key=lambda item: item[0]
        ):
            name = f"{partition_id:07d}-{shard_index:04d}-{uuid.uuid4().hex}.bin"
            with create_shared(f"{shards_uri}/{name}") as file:
                n_documents, n_tokens = _write_shard(
                    file, (chunk for _, chunk in chunks), id_type
                )
            shard_key = {
                "part": pa.array([partition_id], pa.int32()),
                "serial": pa.array([shard_index], pa.int32()),
            }
            yield pa.record_batch(
                shard_key
                | {"file": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )

    with staged(
        map_batches(
            _range_partition_and_sort(select_id_and_text(docs)),
            write_partition,
            _SHARD_SCHEMA,
        )
    ) as shards:
        with_offsets = with_running_totals(
            shards, [], "serial", {"end": "n_tokens"}, blocks=["part"]
        )
        folder.add_table(
            "manifest",
            with_offsets.selectExpr(
                "file", "end - n_tokens as start", "n_documents", "n_tokens"
            ),
        )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``start`` (the global token offset), n_documents and n_tokens for each shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Folder(spark, path) / "manifest").path
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return doc_id, ``start`` (the global token offset), n_tokens and ``ids`` per document, including the end token.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    shards_uri = (Folder(spark, path) / "shards").uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shared(f"{shards_uri}/{entry['file']}") as file:
                for doc_ids, bounds, ids in ShardReader(file).scan():
                    offsets, ids = bounds - bounds[0], ids.astype("<i4")
                    values = (
                        from_byte_buffer(ids.view(np.uint8), 4 * offsets)
                        if packed
                        else build_list_array(ids, offsets)
                    )
                    token_ranges = {
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                    yield pa.record_batch(
                        {"doc_id": doc_ids, **token_ranges, "ids": values}
                    )

    manifest = read_manifest(spark, path)
    repartitioned = manifest.repartitionByRange(
        max(manifest.count(), 1), F.col("start")
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        repartitioned,
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


class ShardReader:
    """Random-access reader for the documents in an open shard. Only the two Elias-Fano sections are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("the file is no complete token shard")
        id_bytes, n_tokens, self._first_id, boundaries_size, doc_ids_size, _ = (
            _FOOTER.unpack(footer)
        )
        sections = file.read_at(boundaries_size + doc_ids_size, id_bytes * n_tokens)
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = EliasFano.from_bytes(sections[:boundaries_size])
        self._doc_ids = EliasFano.from_bytes(sections[boundaries_size:])

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self._ids(*self.boundaries.select([index, index + 1]).tolist())

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in bounded-size chunks of (document ids, boundaries, token ids)."""
        for first_index in range(0, len(self), _DOCUMENTS_PER_READ):
            indices = np.arange(
                first_index, min(first_index + _DOCUMENTS_PER_READ, len(self)) + 1
            )
            bounds = self.boundaries.select(indices).astype(np.int64)
            for start, end in chunk_ranges(np.diff(bounds), _TOKENS_PER_READ):
                yield self.doc_ids(indices[start:end]), bounds[
                    start : end + 1
                ], self._ids(bounds[start], bounds[end])

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        id_indices = indices - (len(self) - self._doc_ids.count)
        doc_ids = np.zeros(len(indices), np.int64)
        doc_ids[id_indices >= 0] = (
            self._doc_ids.select(id_indices[id_indices >= 0]).view(np.int64)
            + self._first_id
        )
        return pa.array(doc_ids, mask=id_indices < 0)

    def _ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(id_bytes * (end - start), id_bytes * start),
            self._id_type,
        )


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by id. A compact tiebreaker splits skewed ids; identical rows split by input partition."""
    text = F.col("text")
    tiebreaker = F.struct(
        F.left(text, F.lit(_SORT_PREFIX_LENGTH)),
        F.xxhash64(text),
        F.spark_partition_id(),
    )
    partitioned = texts.withColumn("tie", tiebreaker).repartitionByRange(
        "doc_id", "tie"
    )
    return partitioned.sortWithinPartitions("doc_id", "tie").drop("tie")


def _write_shard(
    file: pa.NativeFile,
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    id_type: np.dtype,
) -> tuple[int, int]:
    """Write chunks of (document ids, document sizes, token ids) and return the document and token counts."""
    doc_ids, sizes = [], []
    for chunk_doc_ids, chunk_sizes, ids in chunks:
        file.write(ids)
        doc_ids.append(chunk_doc_ids.drop_null().to_numpy().copy())
        sizes.append(chunk_sizes)
    doc_ids = np.concatenate(doc_ids)
    bounds = sizes_to_offsets(np.concatenate(sizes))
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    sections = [
        EliasFano.of(bounds).to_bytes(),
        EliasFano.of((doc_ids - first_id).view(np.uint64)).to_bytes(),
    ]
    file.write(
        b"".join(sections)
        + _FOOTER.pack(
            id_type.itemsize, bounds[-1], first_id, *map(len, sections), _MAGIC
        )
    )
    return len(bounds) - 1, int(bounds[-1])
