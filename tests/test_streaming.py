"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbline.definitions import definition
from curbline.operators.cleaning import clean_messages
from curbline.operators.lookup import BROADCAST_ROWS_SETTING
from curbline.operators.messages import decode_messages, payload_digest
from curbline.operators.rollups import hourly_rollup
from curbline.operators.serving import daily_summary
from curbline.schemas import MESSAGE_SCHEMA, MESSAGE_KEY
from curbline.sources.datasets import create_dataframe, read_table, stream_table
from curbline.sources.message_log import FileLog
from curbline.sources.trip_files import stream_file_paths, stream_trip_files
from curbline.streaming.base import format_batch_name
from curbline.streaming.ingestion import FileFeed, MixedFileFeed
from curbline.streaming.monitors import FeedStretches, QualityMonitor
from curbline.streaming.rollups import (
    ClosedHours,
    CurrentHours,
    DailySummary,
    DistrictDemand,
)
from curbline.streaming.trips import CleanTrips, RecentTrips, ResendFilter
from tests.comparison import assert_matches_sql
from tests.rows import at, column, make_messages, payload, collect_sorted


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the job's writes but before Spark commits the batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a runner that restarts the job for each batch. The second-to-last batch is processed twice."""

    def run(job_type, batches):
        log = FileLog(spark, str(tmp_path / "log"))
        job_dir = tmp_path / "job"
        for batch_number, batch_df in enumerate(batches, 1):
            log.folder.add_table(str(batch_number), batch_df.coalesce(2))
            if batch_number == len(batches):
                delete_last_commit(job_dir)
            job = job_type(spark, str(job_dir)).catch_up(log.stream())
        return job.catch_up(log.stream())

    return run


@pytest.fixture(scope="module")
def log(spark, awkward_data):
    return read_table(spark, awkward_data, "trip_messages")


@pytest.fixture(scope="module")
def in_order(log):
    return log.orderBy("sent_at", *MESSAGE_KEY).collect()


def split_into_three_batches(spark, rows):
    batch_size = len(rows) // 3
    return [
        create_dataframe(spark, batch, MESSAGE_SCHEMA)
        for batch in (
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        )
    ]


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (CleanTrips, "typed_messages"),
        (CurrentHours, "log_hours"),
        (RecentTrips, "latest_pickups"),
        (QualityMonitor, "rejection_rates"),
        (FeedStretches, "feed_stretches"),
    ],
)
def test_out_of_order_stream_matches_batch_result(
    spark, replay, log, awkward_data, job_type, name
):
    assert_matches_sql(
        replay(job_type, split_into_three_batches(spark, log.collect())).read(),
        definition(name),
        awkward_data,
    )


def test_daily_summary_job_matches_batch_result(spark, replay, log):
    job = replay(DailySummary, split_into_three_batches(spark, log.collect()))
    assert collect_sorted(job.read()) == collect_sorted(
        daily_summary(hourly_rollup(clean_messages(log)))
    )


def test_every_trip_is_finalized_pending_or_late(spark, replay, log, in_order):
    job = replay(ClosedHours, split_into_three_batches(spark, in_order))
    cutoff_expr = (
        "timestampadd(hour, pickup_hour + 3, cast(pickup_date as timestamp_ntz))"
    )
    trips_df = clean_messages(log, [*MESSAGE_KEY, "sent_at"])
    finalized_df = trips_df.filter(
        f"sent_at < {cutoff_expr} and {cutoff_expr} <= timestamp_ntz'{in_order[-1].sent_at}'"
    )
    assert collect_sorted(job.read()) == collect_sorted(hourly_rollup(finalized_df))
    assert collect_sorted(job.late_trips(), *MESSAGE_KEY) == collect_sorted(
        trips_df.filter(f"sent_at >= {cutoff_expr}"), *MESSAGE_KEY
    )


def test_finalized_hour_is_immutable_and_future_pickup_does_not_advance_watermark(
    spark, replay
):
    batches = [
        make_messages(
            spark,
            {"sent_at": at("07:15")},
            {"payload": payload(pickup_datetime="2038-06-02")},
        ),
        make_messages(
            spark, {"sent_at": at("09:59:59.999999")}, {"sent_at": at("10:00")}
        ),
        make_messages(spark, {"sent_at": at("09:00")}),
    ]
    job = replay(ClosedHours, batches)
    assert collect_sorted(job.read(), "pickup_hour", "trip_count") == [(7, 2)]
    assert collect_sorted(job.late_trips(), "sent_at") == [
        (at("09:00"),),
        (at("10:00"),),
    ]


def test_late_trip_is_quarantined_even_if_it_violates_table_constraints(spark, replay):
    late_message = {
        "payload": payload(pickup_datetime="2010-01-01", trip_distance=0.004)
    }
    job = replay(
        ClosedHours, [make_messages(spark, {}), make_messages(spark, late_message)]
    )
    assert column(job.late_trips(), "trip_distance") == [0.004]


def test_deduplicates_messages_across_restarts(spark, replay, in_order):
    last_seen, expected = {}, []
    for message in filter(lambda message: message.payload, in_order):
        previous_sent_at = last_seen.get(message.payload)
        if previous_sent_at is None or message.sent_at - previous_sent_at >= timedelta(
            hours=24
        ):
            expected.append(tuple(message))
        last_seen[message.payload] = message.sent_at
    assert collect_sorted(
        replay(ResendFilter, split_into_three_batches(spark, in_order)).read()
    ) == sorted(expected)


def test_duplicate_extends_dedup_window(spark, replay):
    hour_offsets = [(0, 0), (23,), (46, 70)]
    batches = [
        make_messages(
            spark, *[{"sent_at": at("07:00") + timedelta(hours=n)} for n in batch_hours]
        )
        for batch_hours in hour_offsets
    ]
    deduplicated_df = replay(ResendFilter, batches).read()
    assert collect_sorted(deduplicated_df, "sent_at", "log_offset") == [
        (at("07:00"), 0),
        (at("05:00", days=3), 1),
    ]


def test_batch_writes_only_its_own_digests(spark, tmp_path, replay):
    replay(
        ResendFilter,
        [
            make_messages(spark, *[b"%d" % i for i in range(100)]),
            make_messages(spark, b"7", b"new"),
        ],
    )
    digest_dirs = sorted((tmp_path / "job" / "sightings").glob("piece-*"))
    assert [
        spark.read.parquet(str(digest_dir)).count() for digest_dir in digest_dirs
    ] == [100, 2]


def test_first_batch_reads_its_digests_only_to_find_duplicates(
    spark, tmp_path, work_of
):
    job = ResendFilter(spark, str(tmp_path))
    batch_df = make_messages(spark, *[b"%d" % (i % 90) for i in range(100)])
    assert work_of(lambda: job.store(batch_df, 0)).rows_read <= 2 * 100 + 10
    assert job.read().count() == 90


def test_dedup_reads_only_recent_digests_after_backlog(spark, tmp_path, work_of):
    job = ResendFilter(spark, str(tmp_path))
    backlog_df = make_messages(spark, *[b"%d" % i for i in range(100)])
    job.store(
        backlog_df.union(
            make_messages(spark, {"payload": b"late", "sent_at": at("23:00", days=5)})
        ),
        0,
    )
    batch_df = make_messages(
        spark,
        *[
            {"payload": body, "sent_at": at("22:00", days=6)}
            for body in (b"late", b"7")
        ],
    )
    assert work_of(lambda: job.store(batch_df, 1)).rows_read < 20
    assert column(job.read().filter("day(sent_at) = 16"), "payload") == [b"7"]


def test_dedup_uses_digests_stored_without_date_partition(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path))
    for batch_id, sent_at in enumerate([at("23:00"), at("01:00", days=1)]):
        batch_df = make_messages(spark, {"sent_at": sent_at})
        digests_df = batch_df.select(
            payload_digest().alias("digest"), "sent_at", *MESSAGE_KEY
        )
        (job.root / "sightings").add_table(format_batch_name(batch_id), digests_df)
        job.store(batch_df, batch_id)
    assert column(job.read(), "sent_at") == [at("23:00")]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_dedup_handles_empty_batches_null_keys_and_repeated_offsets(
    spark, configure, tmp_path, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    first_message = {"payload": b"a", "log_offset": 0}
    batches = [
        [],
        [
            first_message,
            first_message,
            b"a",
            {"payload": b"a", "sent_at": None},
            {"payload": b"b", "log_partition": None},
            b"b",
        ],
        [],
        [
            {"payload": body, "log_offset": offset}
            for body, offset in ((b"a", 6), (b"a", 7), (b"c", 7))
        ],
    ]
    job = ResendFilter(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        job.store(make_messages(spark, *batch), batch_id)
    expected = [(0, b"a"), (0, b"a"), (3, b"a"), (4, b"b"), (7, b"a"), (7, b"c")]
    assert collect_sorted(job.read(), "log_offset", "payload") == expected


def test_multi_file_batch_writes_one_file_per_small_date_partition(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))
    log.publish(
        make_messages(
            spark,
            *[payload(pickup_datetime=f"2017-03-0{n % 5 + 1}") for n in range(200)],
        ).repartition(4)
    )
    job = CleanTrips(spark, str(tmp_path / "job")).catch_up(log.stream())
    assert (job.read().count(), len(job.read().inputFiles())) == (200, 5)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    log = FileLog(spark, str(tmp_path / "log"))
    log.publish(make_messages(spark, *[{}] * 2000).repartition(4))
    assert (
        len(
            CleanTrips(spark, str(tmp_path / "job"))
            .catch_up(log.stream())
            .read()
            .inputFiles()
        )
        > 1
    )


def test_state_store_uses_configured_partition_count(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))
    log.publish(make_messages(spark, {}))
    DailySummary(spark, str(tmp_path / "job"), state_partitions=3).catch_up(
        log.stream()
    )
    assert (
        len(list((tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]"))) == 3
    )


def test_late_message_merges_two_sessions(spark, replay):
    send_times_by_batch = ["07:00", "07:50", "08:20"], ["07:25"]
    batches = [
        make_messages(spark, *[{"sent_at": at(time)} for time in times])
        for times in send_times_by_batch
    ]
    assert collect_sorted(replay(FeedStretches, batches).read()) == [
        (0, at("07:00"), at("07:50"), 3),
        (0, at("08:20"), at("08:20"), 1),
    ]


def test_alerts_only_when_rejection_rate_exceeds_ten_percent(spark, replay):
    later_message = {"sent_at": at("08:00")}
    batches = [
        make_messages(spark, None, *[{}] * 9),
        make_messages(spark, later_message | {"payload": None}, *[later_message] * 8),
    ]
    assert collect_sorted(
        replay(QualityMonitor, batches).read(), "messages", "alert"
    ) == [(9, True), (10, False)]


def test_district_demand_matches_sql_with_one_file_per_batch(
    spark, tmp_path, awkward_data
):
    job = DistrictDemand(
        spark, str(tmp_path), read_table(spark, awkward_data, "city_zones")
    )
    job.catch_up(stream_table(spark, awkward_data, "zone_trips", files_per_piece=1))
    assert_matches_sql(job.read(), definition("district_windows"), awkward_data)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that writes files to the landing directory and ingests them with a new job, one per batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(**files: str) -> FileFeed:
        for name, text in files.items():
            (landing_dir / f"{name}.csv").write_text(text)
        stream_df = stream_trip_files(
            spark,
            str(landing_dir),
            ["tpep_pickup_datetime", "fare_amount"],
            files_per_piece=1,
        )
        return FileFeed(
            spark, str(tmp_path / "job"), FileLog(spark, str(tmp_path / "log"))
        ).catch_up(stream_df)

    return run


def test_ingest_publishes_exactly_once_and_preserves_count_across_restarts(
    tmp_path, feed
):
    header = "tpep_pickup_datetime,fare_amount\n"
    assert feed(a=header + "t,1\nt,1\nt,0", b=header + " t ,2\n,9").published == 3
    delete_last_commit(tmp_path / "job")
    job = feed(c=header + "t,3", d=header)
    assert job.published == 4
    assert sorted(column(decode_messages(job.log.read()), "fare_amount")) == [
        1,
        1,
        2,
        3,
    ]


def test_quoted_newline_does_not_split_csv_record(feed):
    job = feed(
        a='tpep_pickup_datetime,fare_amount\r\nt,1\r\n"2017-01-05 10:00:00\n",2\r\nt,3'
    )
    trips = collect_sorted(
        decode_messages(job.log.read()), "fare_amount", "pickup_datetime"
    )
    assert trips == [(1, "t"), (2, "2017-01-05 10:00:00\n"), (3, "t")]


def test_brackets_in_file_name_do_not_cause_duplicate_ingestion(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("a.csv", "b [1].csv"):
        (tmp_path / "landing" / name).write_text("pickup_datetime,fare_amount\nt,1")
    stream_df = stream_trip_files(
        spark, str(tmp_path / "landing"), ["pickup_datetime", "fare_amount"]
    )
    assert (
        FileFeed(spark, str(tmp_path / "job"), FileLog(spark, str(tmp_path / "log")))
        .catch_up(stream_df)
        .published
        == 2
    )


def test_ingest_fails_on_header_mismatch(feed):
    with pytest.raises(StreamingQueryException):
        feed(a="fare_amount,tpep_pickup_datetime\n1,t")


def test_mixed_layout_ingest_parses_each_file_by_its_own_header(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    landing_dir = tmp_path / "landing"
    log = FileLog(spark, str(tmp_path / "log"))
    landing_dir.mkdir()
    file_batches = [
        {
            "a": "pickup_datetime,fare_amount" + "\nt,1" * 100,
            "b": "fare_amount,pickup_datetime\n2,t",
        },
        {
            "c": "fare_amount\n3",
            "d [1] {*}%20": "note,FARE_AMOUNT,pickup_datetime\n9,4,t",
        },
    ]
    for files in file_batches:
        for name, text in files.items():
            (landing_dir / name).write_text(text)
        job = MixedFileFeed(spark, str(tmp_path / "job"), log).catch_up(
            stream_file_paths(spark, str(landing_dir))
        )
        delete_last_commit(tmp_path / "job")
    assert sorted(column(decode_messages(job.read()), "fare_amount")) == [1] * 100 + [
        2,
        4,
    ]
    assert job.published == 102
    assert [(name[-9:], status) for name, status in collect_sorted(job.refused())] == [
        ("landing/c", "no_pickup")
    ]
