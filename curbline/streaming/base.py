"""Base classes for streaming jobs: a root directory for the checkpoint and tables, and query startup.

After a crash, Spark replays the last micro-batch. Every write here is atomic and keyed by batch ID,
so replays are idempotent: the retry skips any writes that the first attempt committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules
from curbline.session import SHUFFLE_PARTITIONS, setting
from curbline.sources.folders import Folder
from curbline.sources.versioned import VersionedTable

# A reader has this many micro-batches to finish with a version before it is deleted.
RETAINED_VERSIONS = 10

DEFAULT_STATE_PARTITIONS = 4


def format_batch_name(batch_id: int) -> str:
    return f"piece-{batch_id:010d}"


class StreamJob(ABC):
    """A streaming job that stores its state and output under ``root``. A new job with the same root resumes it."""

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.rules = rules

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=(self.root / "checkpoint").path)
        )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all pending input and block until the query terminates."""
        self.start(stream).awaitTermination()
        return self

    def _versioned(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(
            self.spark, (self.root / name).path, schema, RETAINED_VERSIONS
        )


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into a table after each micro-batch.

    There is no watermark, so late data is never dropped. The state has one entry per ``KEY``, so it
    grows with the time range rather than the data volume. Parsing and partial aggregation use the
    whole cluster, but the small state needs few partitions, and each one writes a file per batch.
    The partition count, ``state_partitions``, is fixed by the first run on a given root.
    """

    TABLE: str
    SCHEMA: StructType
    KEY: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
        state_partitions: int = DEFAULT_STATE_PARTITIONS,
    ):
        super().__init__(spark, root, rules)
        self.state_partitions = state_partitions
        self._table = self._versioned(self.TABLE, self.SCHEMA)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregation, with the columns of ``SCHEMA``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with setting(self.spark, SHUFFLE_PARTITIONS, self.state_partitions):
            return super().start(stream, every)

    def store(self, updates: DataFrame, batch_id: int) -> None:
        if not self._table.upsert(batch_id, updates, self.KEY):
            # Spark only commits state when the batch is consumed, so evaluate it even if it was already written.
            updates.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self._table.read()


class BatchState:
    """A small value, such as a running total or timestamp, persisted between micro-batches."""

    def __init__(self, folder: Folder, initial: Any):
        self._folder = folder
        self._initial = initial

    def before(self, batch_id: int) -> Any:
        return (
            self._folder.read_json(format_batch_name(batch_id - 1))
            if batch_id
            else self._initial
        )

    def latest(self) -> Any:
        names = self._folder.names()
        return self._folder.read_json(names[-1]) if names else self._initial

    def hand_on(self, batch_id: int, value: Any) -> None:
        if not self._folder.has(format_batch_name(batch_id)):
            self._folder.add_json(format_batch_name(batch_id), value)
            self._folder.retire_own_entries(RETAINED_VERSIONS)
