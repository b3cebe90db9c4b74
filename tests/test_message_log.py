"""Tests for the file-based and Kafka message logs."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from curbline.schemas import MESSAGE_SCHEMA, TRIPS_TABLE
from curbline.sources.message_log import FileLog, KafkaLog, OffsetRange
from curbline.streaming.trips import RecentTrips
from tests.rows import column, make_messages, payload, physical_plan, collect_sorted


def test_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    log = FileLog(spark, str(tmp_path), partitions=2)
    assert log.publish(make_messages(spark, *[b"first"] * 20).repartition(5)) == 20
    assert log.publish(make_messages(spark)) == 0
    assert log.publish(make_messages(spark, *[b"second"] * 20).repartition(3)) == 20
    rows = collect_sorted(log.read(), "log_offset", "log_partition", "payload")
    assert len({row[:2] for row in rows}) == 40
    assert [row[2] for row in rows] == [b"first"] * 20 + [b"second"] * 20


def test_publish_resumes_after_last_archived_offset(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    log.folder.add_table("archive", make_messages(spark, {"log_offset": 41}))
    log.publish(make_messages(spark, b"new").coalesce(1))
    assert collect_sorted(log.read(), "log_offset") == [(41,), (42,)]


def test_publishing_named_batch_is_idempotent(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    assert [
        log.publish(make_messages(spark, b"a", b"a"), "monday") for _ in range(2)
    ] == [2, 2]
    assert log.read().count() == 2


def test_read_from_starting_offsets_returns_only_new_messages(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    keys = [(partition, offset) for partition in range(5) for offset in (0, 10, 20)]
    log.folder.add_table(
        "all",
        make_messages(spark, *[dict(log_partition=p, log_offset=o) for p, o in keys]),
    )
    starting_offsets = {1: 10, 2: 20, 4: 20}
    expected_keys = {key for key in keys if key[1] >= starting_offsets.get(key[0], 0)}
    assert collect_sorted(
        log.read(starting_offsets), "log_partition", "log_offset"
    ) == sorted(expected_keys)


def test_offset_bounds_are_pushed_down_per_partition(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    large_offset = 5_000_000_000
    keys = [
        (partition, partition * large_offset + i)
        for partition in range(2)
        for i in range(3)
    ]
    log.folder.add_table(
        "all",
        make_messages(spark, *[dict(log_partition=p, log_offset=o) for p, o in keys]),
    )
    unread_df = log.read({0: 3, 1: large_offset + 3})
    assert unread_df.isEmpty()
    assert (
        f"And(EqualTo(log_partition,1),GreaterThanOrEqual(log_offset,{large_offset + 3}))"
        in physical_plan(unread_df)
    )
    ranges_df = log.read_ranges(
        [OffsetRange(0, 0, 1), OffsetRange(1, large_offset + 2, large_offset + 2)]
    )
    assert collect_sorted(ranges_df, "log_offset") == [(0,), (1,), (large_offset + 2,)]
    assert "LessThanOrEqual(log_offset,1)" in physical_plan(ranges_df)
    assert log.read(dict.fromkeys(range(2000), large_offset + 2)).count() == 1


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Return a KafkaLog with a fake connector that stores one partition in a file and honours the Kafka options."""
    topic_path = str(tmp_path / "topic")
    Path(topic_path).touch()

    def read_records(start: int | None, end: int | None) -> list[tuple]:
        values = Path(topic_path).read_bytes().splitlines()
        return [
            (value, 0, offset, datetime(2017, 3, 10))
            for offset, value in enumerate(values)
        ][start:end]

    class Writer(DataSourceWriter):
        def write(self, rows):
            with open(topic_path, "ab") as topic_file:
                topic_file.writelines(bytes(value) + b"\n" for (value,) in rows)
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options):
            assert options.get("subscribe") == "trips" or json.loads(
                options["assign"]
            ) == {"trips": [0]}
            self.start, self.end = (
                (
                    None
                    if options[name] == unbounded
                    else json.loads(options[name])["trips"]["0"]
                )
                for name, unbounded in (
                    ("startingOffsets", "earliest"),
                    ("endingOffsets", "latest"),
                )
            )

        def read(self, partition):
            yield from read_records(self.start, self.end)

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert (options["subscribe"], options["startingOffsets"]) == (
                "trips",
                "earliest",
            )
            self.piece_size = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            batch = read_records(start["offset"], start["offset"] + self.piece_size)
            return iter(batch), {"offset": start["offset"] + len(batch)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(start["offset"], end["offset"]))

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            option_names = (
                "kafka.bootstrap.servers",
                "topic",
                "kafka.acks",
                "kafka.retries",
            )
            option_values = [self.options[name] for name in option_names]
            assert option_values == [
                "broker.invalid:9092",
                "trips",
                "all",
                "5",
            ] and schema.names == ["value"]
            return Writer()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaLog, "FORMAT", FakeKafkaDataSource.name())
    return KafkaLog(spark, "broker.invalid:9092", "trips", partitions=1)


def test_streaming_job_consumes_topic_in_bounded_micro_batches(spark, tmp_path, topic):
    topic.publish(
        make_messages(
            spark, *[payload(fare_amount=fare) for fare in (1, 0, 2)]
        ).coalesce(1)
    )
    job = RecentTrips(spark, str(tmp_path / "job"))
    query = job.start(topic.stream(piece_size=2), every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.read(), "log_offset", "fare_amount") == [(0, 1), (2, 2)]
