"""Append-only log of unkeyed JSON messages that connects ingestion to processing.

Both implementations return the columns log_partition, log_offset, sent_at and payload.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbline.functions.numbers import MAX_ROWS_PER_PARTITION, row_index_in_partition
from curbline.schemas import MESSAGE_SCHEMA
from curbline.sources.datasets import stream_parquet
from curbline.sources.folders import Folder, validate_label

# Matches the folder name of a batch published to a file log.
_DELIVERY = re.compile(r"(?P<first_offset>\d{19})-(?P<name>.+)")


class OffsetRange(NamedTuple):
    """An inclusive range of offsets in one log partition."""

    log_partition: int
    first_offset: int
    last_offset: int

    @property
    def length(self) -> int:
        return self.last_offset - self.first_offset + 1


class MessageLog(Protocol):
    """Message log interface. Offset bounds are only an optimization: reads may return messages outside them."""

    def publish(self, payloads: DataFrame, name: str | None = None) -> int:
        """Append each row's ``payload`` as a message and return the count. ``name`` identifies the batch."""

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Batch-read each partition from its offset in ``start_offsets``, defaulting to the earliest."""

    def read_ranges(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        """Batch-read the messages within ``ranges``."""

    def stream(self, piece_size: int | None = None) -> DataFrame:
        """Stream messages starting from the earliest offsets."""


class FileLog:
    """A Parquet-backed log, for use without a broker and for archived topics.

    Each batch is committed atomically, and publishing a named batch is idempotent. Offsets increase
    across batches but are not contiguous, so tasks can assign them without coordination.
    Per-partition offset bounds are pushed down to the Parquet reader, which skips the other batches.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 16):
        self.folder = Folder(spark, path)
        self.partitions = partitions

    def publish(self, payloads: DataFrame, name: str | None = None) -> int:
        name = validate_label(name or uuid.uuid4().hex)
        entries = self.folder.names()
        for batch_match in filter(None, map(_DELIVERY.fullmatch, entries)):
            if batch_match["name"] == name:
                return (
                    (self.folder / batch_match[0]).read_tables(MESSAGE_SCHEMA).count()
                )

        first_offset = self._next_offset(entries)
        task_id = F.spark_partition_id().cast("bigint")
        offset = (
            first_offset
            + F.floor(task_id / self.partitions) * MAX_ROWS_PER_PARTITION
            + row_index_in_partition()
        )
        observed_df, observation = _observe_count(payloads)
        messages = observed_df.select(
            (task_id % self.partitions).alias("log_partition"),
            offset.alias("log_offset"),
            F.localtimestamp().alias("sent_at"),
            "payload",
        )
        self.folder.add_table(f"{first_offset:019d}-{name}", messages)
        return observation.get["messages"]

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        messages = self.folder.read_tables(MESSAGE_SCHEMA)
        if not start_offsets:
            return messages
        known_ids = sorted(start_offsets)
        unseen_filters = [
            f"log_partition < {known_ids[0]}",
            f"log_partition > {known_ids[-1]}",
        ]
        unseen_filters += [
            f"log_partition > {lo} and log_partition < {hi}"
            for lo, hi in pairwise(known_ids)
            if hi > lo + 1
        ]
        offset_filters = [
            f"log_partition = {p} and log_offset >= {start_offsets[p]}"
            for p in known_ids
        ]
        return messages.filter(_build_balanced_or(offset_filters + unseen_filters))

    def read_ranges(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        filter_template = "log_partition = {} and log_offset >= {} and log_offset <= {}"
        return self.read().filter(
            _build_balanced_or([filter_template.format(*r) for r in ranges])
        )

    def stream(self, piece_size: int | None = None) -> DataFrame:
        """Stream up to ``piece_size`` files per trigger. If unset, published batches stay whole and in order."""
        if not self.folder.exists():
            self.folder.create()
        return stream_parquet(
            self.folder.spark, self.folder.path, MESSAGE_SCHEMA, piece_size
        )

    def _next_offset(self, entries: Sequence[str]) -> int:
        """Return the next offset. Scans only the last batch unless the folder contains externally added files."""
        if not entries:
            return 0
        scan_folder, lower_bound = self.folder, -1
        if all(map(_DELIVERY.fullmatch, entries)):
            scan_folder = self.folder / entries[-1]
            lower_bound = int(_DELIVERY.fullmatch(entries[-1])["first_offset"])
        return (
            scan_folder.read_tables(MESSAGE_SCHEMA)
            .agg(F.greatest(F.max("log_offset"), F.lit(lower_bound)))
            .first()[0]
            + 1
        )


class KafkaLog:
    """A Kafka-backed log with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    The connector only accepts explicit starting offsets if they cover every partition. Set ``partitions``
    to the topic's partition count; otherwise the scan for new messages starts at the earliest offsets.
    """

    FORMAT = "kafka"
    # Wait for all in-sync replicas to acknowledge, and retry a failed send up to five times.
    PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5"}
    # Split large partitions across multiple tasks.
    CONSUMER_OPTIONS = {"maxRecordsPerPartition": "1000000"}
    _EARLIEST = -2

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        partitions: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topic = topic
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, payloads: DataFrame, name: str | None = None) -> int:
        observed_df, observation = _observe_count(payloads)
        writer = observed_df.select(F.col("payload").alias("value")).write.format(
            self.FORMAT
        )
        writer.options(**(self.PRODUCER_OPTIONS | self.options), topic=self.topic).mode(
            "append"
        ).save()
        return observation.get["messages"]

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        offset_spec = "earliest"
        if start_offsets and self.partitions:
            offset_spec = self._for_topic(
                dict.fromkeys(range(self.partitions), self._EARLIEST)
                | dict(start_offsets)
            )
        return self._messages(
            self.spark.read,
            subscribe=self.topic,
            startingOffsets=offset_spec,
            endingOffsets="latest",
        )

    def read_ranges(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        return self._messages(
            self.spark.read,
            assign=self._for_topic([r.log_partition for r in ranges]),
            startingOffsets=self._for_topic(
                {r.log_partition: r.first_offset for r in ranges}
            ),
            endingOffsets=self._for_topic(
                {r.log_partition: r.last_offset + 1 for r in ranges}
            ),
        )

    def stream(self, piece_size: int | None = None) -> DataFrame:
        """Stream up to ``piece_size`` messages per trigger."""
        rate_limit = {"maxOffsetsPerTrigger": str(piece_size)} if piece_size else {}
        return self._messages(
            self.spark.readStream,
            subscribe=self.topic,
            startingOffsets="earliest",
            **rate_limit,
        )

    def _for_topic(self, value: list[int] | dict[int, int]) -> str:
        return json.dumps({self.topic: value})

    def _messages(self, reader, **read_options: str) -> DataFrame:
        records = (
            reader.format(self.FORMAT)
            .options(**(self.CONSUMER_OPTIONS | self.options | read_options))
            .load()
        )
        return records.selectExpr(
            "cast(partition as bigint) as log_partition",
            "offset as log_offset",
            "cast(timestamp as timestamp_ntz) as sent_at",
            "value as payload",
        )


def _observe_count(payloads: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return payloads.observe(observation, F.count("*").alias("messages")), observation


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions with ``or`` as a balanced tree, keeping the expression shallow for long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} or {_build_balanced_or(conditions[mid:])})"
