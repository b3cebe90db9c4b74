"""Streaming jobs that publish trip files to the message log as they arrive."""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbline.plans.ingestion import REJECTED_FILE_SCHEMA, publish_files, publish_table
from curbline.scratch import staged
from curbline.sources.message_log import MessageLog
from curbline.sources.trip_files import TripFiles
from curbline.streaming.base import BatchState, StreamJob, format_batch_name

logger = logging.getLogger(__name__)


class FileFeed(StreamJob):
    """Publishes a stream of rows with one declared schema (``stream_trip_files``) to ``log`` in micro-batches.

    Delivery to a file log is exactly-once. Kafka may receive a batch twice after a crash.
    """

    def __init__(self, spark: SparkSession, root: str, log: MessageLog):
        super().__init__(spark, root)
        self.log = log
        self._total = BatchState(self.root / "published", initial=0)

    @property
    def published(self) -> int:
        """The total number of messages published across all runs."""
        return self._total.latest()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The checkpoint's query ID distinguishes this job's batches from those of other writers to the same log.
        query_id = (self.root / "checkpoint").read_json("metadata")["id"]
        total = self._total.before(batch_id) + self._publish(
            batch_df, f"{query_id}-{format_batch_name(batch_id)}"
        )
        self._total.hand_on(batch_id, total)
        logger.info("piece %d is published; %d messages in total", batch_id, total)

    def read(self) -> DataFrame:
        return self.log.read()

    def _publish(self, batch_df: DataFrame, batch_name: str) -> int:
        return publish_table(batch_df, self.log, batch_name)


class MixedFileFeed(FileFeed):
    """Ingests files with mixed schemas (``stream_file_paths``). Each is parsed using its own header, or rejected."""

    def refused(self) -> DataFrame:
        """Return the files rejected so far, with the reason in ``status``."""
        return (self.root / "refused_files").read_tables(REJECTED_FILE_SCHEMA)

    def _publish(self, batch_df: DataFrame, batch_name: str) -> int:
        # The number of paths collected is bounded by the stream's limit on files per trigger.
        paths = [row.path for row in batch_df.collect()]
        with ExitStack() as stack:
            files = TripFiles.from_csv(
                self.spark, paths, lambda headers: stack.enter_context(staged(headers))
            )
            return publish_files(
                files,
                self.log,
                batch_name,
                refused_path=(self.root / "refused_files").path,
            ).published
