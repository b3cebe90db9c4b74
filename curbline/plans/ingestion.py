"""Ingestion job: publish CSV trip files to the message log and build the daily summary."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbline.operators import records
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules
from curbline.operators.headers import (
    ACCEPTED,
    HEADER_RULES,
    REJECTION_STATUSES,
    ColumnMappingRule,
    detect_file_layouts,
)
from curbline.operators.lookup import LookupTable
from curbline.operators.messages import encode_trips
from curbline.operators.serving import daily_summary
from curbline.plans.batch import BatchJob
from curbline.schemas import HOURLY_TABLE, TEXT, make_struct
from curbline.scratch import create_scratch_folder, staged
from curbline.sources.datasets import LOG_FOLDER
from curbline.sources.folders import Folder, validate_label
from curbline.sources.message_log import FileLog, MessageLog
from curbline.sources.store import ParquetStore
from curbline.sources.trip_files import TripFiles, read_trip_files

logger = logging.getLogger(__name__)

REJECTED_FILE_SCHEMA = make_struct(file_name=TEXT, status=TEXT)


@dataclass(frozen=True)
class IngestReport:
    """The number of published messages and the rejected files (file_name, status)."""

    published: int
    refused: DataFrame


def ingest_files(
    spark: SparkSession,
    path: str,
    log: MessageLog,
    file_format: str = "csv",
    name: str | None = None,
    rules: Sequence[ColumnMappingRule] = HEADER_RULES,
    refused_path: str | None = None,
) -> IngestReport:
    """Publish the trip files at ``path``. Publishing to a file log is idempotent per batch ``name``."""
    return publish_files(
        read_trip_files(spark, path, file_format), log, name, rules, refused_path
    )


def publish_files(
    files: TripFiles,
    log: MessageLog,
    name: str | None = None,
    rules: Sequence[ColumnMappingRule] = HEADER_RULES,
    refused_path: str | None = None,
) -> IngestReport:
    """Publish one message per line that has a pickup time string and a positive fare.

    Each file is parsed using its own header. A file is rejected if it lacks a pickup or fare column,
    or if two columns map to the same field. Rejected files are recorded at ``refused_path`` (a scratch
    table by default), and their counts are logged by reason. The data lines are not shuffled.
    """
    spark = files.lines.sparkSession
    name = validate_label(name or uuid.uuid4().hex)
    observation = Observation()
    rejects_folder = Folder(
        spark, refused_path or create_scratch_folder(spark, "refused")
    )
    status_counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in (ACCEPTED, *REJECTION_STATUSES)
    ]
    with staged(
        detect_file_layouts(files.headers, rules).observe(observation, *status_counts)
    ) as layouts:
        if rejection_counts := {
            reason: observation.get[reason]
            for reason in REJECTION_STATUSES
            if observation.get[reason]
        }:
            rejects_folder.add_table(
                name,
                layouts.filter(F.col("status") != ACCEPTED).select(
                    *REJECTED_FILE_SCHEMA.names
                ),
            )
            logger.warning(
                "refused files by reason: %s; they are listed in %s",
                rejection_counts,
                (rejects_folder / name).path,
            )
        cells = records.extract_cells(
            files.lines, LookupTable(layouts, sum(observation.get.values()))
        )
        published_count = log.publish(
            encode_trips(
                records.filter_publishable(
                    records.parse_cells(records.filter_accepted_files(cells))
                )
            ),
            name,
        )
    logger.info("published %d messages", published_count)
    return IngestReport(
        published_count, (rejects_folder / name).read_tables(REJECTED_FILE_SCHEMA)
    )


def publish_table(df: DataFrame, log: MessageLog, name: str | None = None) -> int:
    """Publish trips from a DataFrame in a supported file layout and return the message count."""
    return log.publish(
        encode_trips(records.filter_publishable(records.to_raw_trips(df))), name
    )


def ingest_and_summarize(
    spark: SparkSession,
    path: str,
    root: str,
    file_format: str = "csv",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the files to the log under ``root``, load the tables there, and return the daily summary."""
    log = FileLog(spark, f"{root}/{LOG_FOLDER}")
    store = ParquetStore(spark, root)
    ingest_files(spark, path, log, file_format, refused_path=f"{root}/refused_files")
    BatchJob(spark, log, store, store.ledger_path, rules).run(new_only=True)
    return daily_summary(store.read(HOURLY_TABLE))
