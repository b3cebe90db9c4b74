"""Streaming jobs that output individual trips or messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType

from curbline.functions.clock import MICROS_PER_DAY, date_of, epoch_micros
from curbline.functions.numbers import round_money
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_messages
from curbline.operators.lookup import LookupTable
from curbline.operators.messages import payload_digest, drop_empty_payloads
from curbline.operators.serving import DEFAULT_TRIPS
from curbline.operators.storage import conform_types
from curbline.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    TRIPS_TABLE,
    TIMESTAMP_NTZ,
    make_struct,
    get_field_types,
)
from curbline.scratch import staged
from curbline.sources.message_log import FileLog
from curbline.streaming.base import BatchState, StreamJob, format_batch_name

_MESSAGE_KEY_TYPES = dict.fromkeys(MESSAGE_KEY, BIGINT)


class CleanTrips(StreamJob):
    """Appends each valid message, typed and with its offset, to a table partitioned by pickup date.

    Each micro-batch is rebalanced by date first. A low-volume date then produces one file, while
    adaptive query execution splits a high-volume date across tasks according to its size.
    """

    SCHEMA = make_struct(**_MESSAGE_KEY_TYPES, **get_field_types(TRIPS_TABLE.data))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trips = conform_types(
            clean_messages(stream, MESSAGE_KEY, self.rules),
            TRIPS_TABLE,
            keep=MESSAGE_KEY,
        )
        writer = (
            trips.hint("rebalance", "pickup_date")
            .writeStream.format("parquet")
            .partitionBy("pickup_date")
        )
        return writer.option("path", (self.root / TRIPS_TABLE.name).path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet((self.root / TRIPS_TABLE.name).path)
            .selectExpr(*self.SCHEMA.names)
        )


class RecentTrips(StreamJob):
    """Maintains the ``limit`` most recent trips by pickup time. The output table is its only state."""

    SCHEMA = make_struct(
        **_MESSAGE_KEY_TYPES,
        pickup_dt=TIMESTAMP_NTZ,
        dropoff_dt=TIMESTAMP_NTZ,
        fare_amount=DOUBLE,
        total_amount=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
        limit: int = DEFAULT_TRIPS,
    ):
        super().__init__(spark, root, rules)
        self.limit = limit
        self._table = self._versioned("recent_trips", self.SCHEMA)
        self._order = [F.desc("pickup_dt"), *MESSAGE_KEY]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trips = clean_messages(stream, MESSAGE_KEY, self.rules).select(
            *self.SCHEMA.names
        )
        return trips.writeStream.foreachBatch(self.store)

    def store(self, trips: DataFrame, batch_id: int) -> None:
        self._table.update(
            batch_id,
            lambda existing: existing.unionByName(trips)
            .orderBy(*self._order)
            .limit(self.limit),
        )

    def read(self) -> DataFrame:
        recent_trips = self._table.read().limit(self.limit)
        rounded = recent_trips.withColumns(
            {name: round_money(name, name) for name in ("fare_amount", "total_amount")}
        )
        return rounded.select(
            F.row_number().over(Window.orderBy(*self._order)).alias("row_no"), "*"
        )


class ResendFilter(StreamJob):
    """Copies a stream ordered by ``sent_at`` to a second log, dropping empty payloads and duplicates.

    A message is a duplicate if its payload last occurred less than 24 hours earlier, even if that
    occurrence was itself dropped. Every duplicate therefore extends the deduplication window, which
    ``dropDuplicatesWithinWatermark`` would not do.

    State is append-only: each micro-batch writes one table of its payload digests, then probes the
    tables that overlap the 24-hour lookback. Only digests are compared, not the payloads themselves.
    """

    # Parquet predicate pushdown works on sent_day but not on TIMESTAMP_NTZ. Older tables lack it and are fully scanned.
    SIGHTING = make_struct(
        digest=BinaryType(), sent_at=TIMESTAMP_NTZ, **_MESSAGE_KEY_TYPES, sent_day=INT
    )

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, root, rules)
        self.log = FileLog(spark, (self.root / "log").path)
        self._sightings = self.root / "sightings"
        # Maps each batch from the last 24 hours to its maximum sent_at, in epoch microseconds.
        self._recent = BatchState(self.root / "recent", initial={})

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return drop_empty_payloads(stream).writeStream.foreachBatch(self.store)

    def store(self, messages: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        recent_batches = self._recent.before(batch_id)
        row_count, min_day, max_sent_micros = self._add_sightings(batch_name, messages)
        incoming = self._read_sightings([batch_name])
        history = self._read_sightings([])
        if recent_batches and min_day is not None:
            # A digest record only affects its own day and the next, so scan only where the batch and history overlap.
            max_history_day = max(recent_batches.values()) // MICROS_PER_DAY
            overlap_filter = f"sent_day is null or sent_day between {min_day - 1} and {max_history_day + 1}"
            digests = LookupTable(
                incoming.filter(overlap_filter).select("digest").distinct(), row_count
            )
            history = digests.join(
                self._read_sightings(recent_batches).filter(overlap_filter),
                ["digest"],
                "left_semi",
            )

        observation = Observation()
        with staged(
            _find_duplicate_messages(incoming, history).observe(
                observation, F.count("*").alias("resends")
            )
        ) as duplicates:
            deduplicated = LookupTable(duplicates, observation.get["resends"]).join(
                messages, duplicates.columns, "left_anti"
            )
            self.log.folder.add_table(
                batch_name, deduplicated.select(*MESSAGE_SCHEMA.names)
            )

        batch_end_times = recent_batches | (
            {batch_name: max_sent_micros} if row_count else {}
        )
        cutoff = max(batch_end_times.values(), default=0) - MICROS_PER_DAY
        self._recent.hand_on(
            batch_id,
            {name: end for name, end in batch_end_times.items() if end > cutoff},
        )
        self._sightings.retire_own_entries_before(min([batch_name, *recent_batches]))

    def read(self) -> DataFrame:
        return self.log.read()

    def _add_sightings(
        self, batch_name: str, messages: DataFrame
    ) -> tuple[int, int | None, int | None]:
        """Write the batch's digest records. Return their count, min ``sent_day`` and max ``sent_at`` (epoch micros)."""
        sent_day = F.unix_date(date_of("sent_at")).alias("sent_day")
        digest_records = messages.select(
            payload_digest().alias("digest"), "sent_at", *MESSAGE_KEY, sent_day
        )
        observation = Observation()
        metrics = [F.count("*"), F.min("sent_day"), F.max(epoch_micros("sent_at"))]
        if self._sightings.add_table(
            batch_name, digest_records.observe(observation, *metrics)
        ):
            return tuple(observation.get.values())
        # A replayed batch skips the write, so there are no observed metrics. Compute them from the stored table.
        return (
            self._read_sightings([batch_name])
            .select("sent_at", sent_day)
            .agg(*metrics)
            .first()
        )

    def _read_sightings(self, batch_names: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.SIGHTING).parquet(
            *[(self._sightings / name).path for name in batch_names]
        )


def _find_duplicate_messages(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``sent_at`` and message key of each duplicate in ``incoming``.

    For each payload and calendar day, only the first message can be a non-duplicate, and only if any
    previous occurrence is at least 24 hours older. This can be expressed as an aggregation, so a
    payload resent millions of times is reduced by map-side partial aggregation.
    """
    message_struct = "struct(sent_at, log_partition, log_offset)"
    incoming_by_day = incoming.selectExpr(
        "digest",
        f"stack(2, date(sent_at), {message_struct}, null, date(sent_at) + 1, null, sent_at) as (day, message, before)",
    )
    history_by_day = history.selectExpr(
        "digest",
        "explode(array(date(sent_at), date(sent_at) + 1)) as day",
        "sent_at as before",
    )
    grouped = history_by_day.unionByName(
        incoming_by_day, allowMissingColumns=True
    ).groupBy("digest", "day")
    first_per_day = grouped.agg(
        F.min("message").alias("first"), F.max("before").alias("before")
    )
    non_duplicates = first_per_day.filter(
        "first is not null and (before is null or first.sent_at >= before + interval 24 hours)"
    )
    join_keys = ["sent_at", *MESSAGE_KEY]
    return incoming.select(*join_keys).join(
        non_duplicates.select("first.*"), join_keys, "left_anti"
    )
