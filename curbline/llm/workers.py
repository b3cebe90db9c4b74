"""Run this package's functions in Python workers over size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

import curbline
from curbline.llm.arrays import chunk_ranges
from curbline.scratch import create_scratch_folder
from curbline.sources.folders import Folder

# Intermediate arrays are roughly 20 times the size of the input text.
SLICE_BYTES = 2 << 20

_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package_dir = Path(curbline.__file__).parent
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Use a unique name: two threads can get here concurrently, and Spark rejects duplicate file names.
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    name = f"curbline-{uuid.uuid4().hex}.zip"
    folder.add_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri)
    _shipped_to.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``SLICE_BYTES`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, end in chunk_ranges(sizes.fill_null(0).to_numpy(), SLICE_BYTES):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(map_and_release_memory, schema)


def map_column(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    **outputs: str,
) -> DataFrame:
    """Apply ``function`` to ``column`` and return ``doc_id`` plus the ``outputs`` columns, given as name=SQL type."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(
                [batch["doc_id"], *function(batch[column])], names=["doc_id", *outputs]
            )

    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in {"doc_id": "long", **outputs}.items()
    )
    return map_batches(rows.select("doc_id", column), transform_batches, schema)


def open_shared(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading from within a task."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def create_shared(uri: str) -> pa.NativeFile:
    """Create a file on shared storage from within a task.

    Use a file name unique to the task attempt and record it in a table that Spark commits.
    This ensures that partial files left by a lost executor are never read.
    """
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_output_stream(path, compression=None)
