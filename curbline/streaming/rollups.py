"""Streaming jobs that maintain hourly, daily and per-district aggregates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbline.functions.clock import hour_start
from curbline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_archive,
    clean_messages,
    filter_valid_trips,
    parse_times,
)
from curbline.operators.messages import decode_messages
from curbline.operators.rollups import (
    PARTIAL_AGG_TYPES,
    hourly_rollup,
    finalize_measures,
    merge_partials,
    compute_trip_partials,
)
from curbline.operators.serving import daily_summary
from curbline.operators.zones import with_zone_details
from curbline.schemas import (
    AMOUNT,
    BIGINT,
    CLEAN_TRIP_SCHEMA,
    DATE,
    HOUR_KEY_TYPES,
    HOUR_KEY,
    HOURLY_MEASURE_TYPES,
    MESSAGE_KEY,
    REVENUE,
    TEXT,
    TIMESTAMP_NTZ,
    make_struct,
    get_field_types,
)
from curbline.scratch import staged
from curbline.sources.versioned import VersionedTable
from curbline.streaming.base import (
    DEFAULT_STATE_PARTITIONS,
    BatchState,
    StreamJob,
    UpsertJob,
    format_batch_name,
)

HOURLY_ROW_SCHEMA = make_struct(**HOUR_KEY_TYPES, **HOURLY_MEASURE_TYPES)


class CurrentHours(UpsertJob):
    """Maintains one row per pickup hour, with exact aggregates over all valid trips received so far."""

    TABLE = "hourly_aggregates"
    SCHEMA = HOURLY_ROW_SCHEMA
    KEY = HOUR_KEY

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return hourly_rollup(clean_messages(stream, rules=self.rules)).select(
            *self.SCHEMA.names
        )


class DailySummary(CurrentHours):
    """Maintains the daily summary for the latest 30 days, derived from the three hourly measures it needs."""

    SCHEMA = make_struct(
        **HOUR_KEY_TYPES,
        **{
            name: HOURLY_MEASURE_TYPES[name]
            for name in ("trip_count", "avg_fare", "total_revenue")
        },
    )
    SUMMARY = make_struct(
        pickup_date=DATE, total_trips=BIGINT, avg_fare=AMOUNT, daily_revenue=REVENUE
    )

    @cached_property
    def _summary(self) -> VersionedTable:
        return self._versioned("daily_summary", self.SUMMARY)

    def store(self, updates: DataFrame, batch_id: int) -> None:
        super().store(updates, batch_id)
        self._summary.update(batch_id, lambda _: daily_summary(self._table.read()))

    def read(self) -> DataFrame:
        return self._summary.read()


class DistrictDemand(UpsertJob):
    """Counts pickups of zone-layout trips per district, in one-hour windows that slide every 15 minutes."""

    TABLE = "district_demand"
    SCHEMA = make_struct(
        window_start=TIMESTAMP_NTZ, district=TEXT, trips=BIGINT, passengers=BIGINT
    )
    KEY = ("window_start", "district")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        state_partitions: int = DEFAULT_STATE_PARTITIONS,
    ):
        super().__init__(spark, root, rules, state_partitions)
        self.zones = zones

    def aggregate(self, stream: DataFrame) -> DataFrame:
        trips = clean_archive(stream, ["pulocationid"], self.rules)
        windows = (
            with_zone_details(trips, self.zones, "district", district="pulocationid")
            .groupBy(F.window("pickup_dt", "60 minutes", "15 minutes"), "district")
            .agg(
                F.count("*").alias("trips"),
                F.sum("passenger_count").alias("passengers"),
            )
        )
        return windows.selectExpr(
            "window.start as window_start", "district", "trips", "passengers"
        )


class ClosedHours(StreamJob):
    """Publishes each pickup hour once, ``grace_hours`` after it ends, and routes late trips to a separate table.

    Progress is tracked by the maximum ``sent_at`` seen. A Spark watermark would not work here: it
    would follow pickup times, so one future-dated meter reading would finalize every hour at once.
    Only open hours are carried over between micro-batches, as exact partial aggregates.
    """

    LATE_TRIP = make_struct(
        **dict.fromkeys(MESSAGE_KEY, BIGINT),
        sent_at=TIMESTAMP_NTZ,
        **get_field_types(CLEAN_TRIP_SCHEMA),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
        grace_hours: int = 2,
    ):
        super().__init__(spark, root, rules)
        self._closes_at = hour_start(
            F.col("pickup_date"), F.col("pickup_hour") + (1 + grace_hours)
        )
        self._clock = BatchState(self.root / "clock", initial="0001-01-01 00:00:00")
        self._partials = self._versioned(
            "partials", make_struct(**HOUR_KEY_TYPES, **PARTIAL_AGG_TYPES)
        )
        self._closed = self.root / "closed_hours"
        self._late = self.root / "late_trips"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_times(
            decode_messages(stream, [*MESSAGE_KEY, "sent_at"])
        ).writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_sent_at = F.lit(self._clock.before(batch_id)).cast(TIMESTAMP_NTZ)
        was_open = self._closes_at > prev_max_sent_at
        # An out-of-order trip is also late if its hour has already been published.
        is_on_time = was_open & (F.col("sent_at") < self._closes_at)
        with staged(batch_df) as parsed:
            max_sent_at = parsed.agg(
                F.greatest(F.max("sent_at"), prev_max_sent_at).cast("string")
            ).first()[0]
            trips = filter_valid_trips(parsed, self.rules)
            self._late.add_table(
                format_batch_name(batch_id),
                trips.filter(~is_on_time).select(*self.LATE_TRIP.names),
            )
            new_partials = compute_trip_partials(trips.filter(is_on_time))
            self._partials.update(
                batch_id,
                lambda partials: merge_partials(
                    partials.filter(was_open).unionByName(new_partials)
                ),
            )
        closed_hours = self._partials.read().filter(
            self._closes_at <= F.lit(max_sent_at).cast(TIMESTAMP_NTZ)
        )
        self._closed.add_table(
            format_batch_name(batch_id),
            closed_hours.select(*HOUR_KEY, *finalize_measures()),
        )
        self._clock.hand_on(batch_id, max_sent_at)

    def read(self) -> DataFrame:
        return self._closed.read_tables(HOURLY_ROW_SCHEMA)

    def late_trips(self) -> DataFrame:
        """Return the late trips. Values are unrounded, so they can still be merged into exact aggregates."""
        return self._late.read_tables(self.LATE_TRIP)
