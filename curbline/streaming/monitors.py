"""Streaming jobs that monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, parse_times
from curbline.operators.messages import decode_messages
from curbline.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP_NTZ, make_struct
from curbline.streaming.base import StreamJob, UpsertJob


class QualityMonitor(UpsertJob):
    """Tracks the cleaning rejection rate per ``sent_at`` hour and flags hours above the alert threshold."""

    TABLE = "quality"
    SCHEMA = make_struct(
        hour_start=TIMESTAMP_NTZ,
        messages=BIGINT,
        rejected=BIGINT,
        rejected_share=DOUBLE,
        alert=BOOLEAN,
    )
    KEY = ("hour_start",)
    ALERT_ABOVE_PERCENT = 10

    def aggregate(self, stream: DataFrame) -> DataFrame:
        hourly_counts = (
            parse_times(decode_messages(stream, ["sent_at"]))
            .groupBy(F.window("sent_at", "1 hour"))
            .agg(
                F.expr("count(*) as messages"),
                F.expr(f"count_if(({self.rules.passes()}) is not true) as rejected"),
            )
        )
        return hourly_counts.selectExpr(
            "window.start as hour_start",
            "messages",
            "rejected",
            "rejected / messages as rejected_share",
            f"rejected * 100 > messages * {self.ALERT_ABOVE_PERCENT} as alert",
        )


class FeedStretches(StreamJob):
    """Sessionizes each log partition's messages; an inactivity gap of ``pause_minutes`` starts a new session.

    ``session_window`` would shuffle all of a partition's messages to one task. Instead, they are
    pre-aggregated into tumbling windows of the gap duration, which cannot contain a full gap. The
    windows are then merged with the stored sessions, so a late message can also bridge two sessions.
    """

    SCHEMA = make_struct(
        log_partition=BIGINT,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        messages=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
        pause_minutes: int = 30,
    ):
        super().__init__(spark, root, rules)
        self.pause = f"{pause_minutes} minutes"
        self._table = self._versioned("stretches", self.SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("log_partition", "sent_at").writeStream.foreachBatch(
            self.store
        )

    def store(self, messages: DataFrame, batch_id: int) -> None:
        windows = messages.groupBy(
            "log_partition", F.window("sent_at", self.pause)
        ).agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("messages"),
        )
        self._table.update(
            batch_id,
            lambda sessions: self._joined(sessions.unionByName(windows.drop("window"))),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _joined(self, intervals: DataFrame) -> DataFrame:
        window_spec = "partition by log_partition order by started_at, ended_at"
        prev_max_end = f"max(ended_at) over ({window_spec} rows between unbounded preceding and 1 preceding)"
        flagged = intervals.selectExpr(
            "*",
            f"started_at >= {prev_max_end} + interval {self.pause} as follows_pause",
        )
        sessionized = flagged.selectExpr(
            "*", f"count_if(follows_pause) over ({window_spec}) as stretch"
        )
        return sessionized.groupBy("log_partition", "stretch").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
        )
