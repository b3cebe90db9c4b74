"""Tests for ingesting CSV files into the message log. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import json
import re
from typing import get_type_hints

import pytest

from curbline.catalog import QUERIES
from curbline.definitions import definition, expand_sql
from curbline.operators import records
from curbline.operators.headers import (
    HEADER_RULES,
    ColumnMappingRule,
    LayoutError,
    discover_columns,
    standardize_column_names,
)
from curbline.operators.messages import decode_messages
from curbline.plans.ingestion import ingest_files, publish_files
from curbline.schemas import RAW_TRIP_SCHEMA, TEXT, make_struct
from curbline.scratch import materialize
from curbline.sources.message_log import FileLog
from curbline.sources.trip_files import TripFiles, read_trip_files
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.rows import make_file_lines, physical_plan, table, collect_sorted

PICKUP_TIME = "2017-03-10 07:00:00"


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that writes and ingests files, returning the report and the published trips."""

    def run(files: dict[str, str | bytes], **options):
        (tmp_path / "files").mkdir()
        for name, content in files.items():
            (tmp_path / "files" / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        log = FileLog(spark, str(tmp_path / "log"))
        report = ingest_files(spark, str(tmp_path / "files"), log, **options)
        return report, decode_messages(log.read(), keep=())

    return run


def test_header_matching_ignores_case_but_not_whitespace(spark):
    header = 'LPEP_Pickup_Datetime,tpep_dropoff_time,"PULocationID", tip_amount,"a ""b"", c",,dropoff_longitude'
    columns = discover_columns(
        TripFiles.from_lines(
            make_file_lines(spark, a=[header, "1"], blank=["", header])
        ).headers
    )
    assert collect_sorted(columns, "column_no", "header_name", "trip_field") == [
        (1, "LPEP_Pickup_Datetime", "pickup_datetime"),
        (2, "tpep_dropoff_time", "dropoff_datetime"),
        (3, "PULocationID", "pickup_location"),
        (4, " tip_amount", None),
        (5, 'a "b", c', None),
        (6, "", None),
        (7, "dropoff_longitude", "dropoff_location"),
    ]


def test_columns_are_mapped_by_name_in_any_order(ingest):
    report, trips = ingest(
        {
            "old [1].csv": f"tpep_pickup_datetime,pickup_longitude,fare_amount\n{PICKUP_TIME},-73.98,5\n",
            "new+2.csv": f'FARE_AMOUNT,note,PULocationID,pickup_datetime\r\n7,"x, y",12,{PICKUP_TIME}\r\n',
            "packed.csv.gz": gzip.compress(
                f"\ufefffare_amount,pickup_datetime\n9,{PICKUP_TIME}".encode()
            ),
        }
    )
    assert report.published == 3
    assert collect_sorted(trips, "fare_amount", "pickup_location") == [
        (5, -73.98),
        (7, 12),
        (9, 0),
    ]


def test_missing_column_defaults_to_zero_and_empty_cell_is_null(ingest):
    columns = ",".join(RAW_TRIP_SCHEMA.names).replace("pickup_location", "pulocationid")
    _, trips = ingest(
        {
            "a": f"pickup_datetime,fare_amount\n{PICKUP_TIME},1",
            "b": f"{columns}\n{PICKUP_TIME},,,,,,2",
        }
    )
    assert sorted(map(tuple, trips.collect()), key=lambda trip: trip[6]) == [
        (PICKUP_TIME, "", 0, 0, 0, 0, 1, 0, 0),
        (PICKUP_TIME, None, None, None, None, 0, 2, None, None),
    ]


def test_only_lines_with_nonempty_pickup_and_positive_fare_are_published(ingest):
    header = "pickup_datetime,fare_amount,passenger_count"
    rejected_lines = [
        "",
        header,
        ",5",
        f"{PICKUP_TIME},0",
        f"{PICKUP_TIME},-5",
        f"{PICKUP_TIME},NaN",
        f"{PICKUP_TIME},$5",
        PICKUP_TIME,
    ]
    accepted_lines = [
        "no time,1,1.9",
        f" {PICKUP_TIME} ,2,-1.9,surplus",
        f"{PICKUP_TIME},3,1e10",
        f"{PICKUP_TIME},3,1e10",
    ]
    _, trips = ingest({"a": "\n".join([header, *rejected_lines, *accepted_lines])})
    assert collect_sorted(
        trips, "fare_amount", "pickup_datetime", "passenger_count"
    ) == [
        (1, "no time", 1),
        (2, f" {PICKUP_TIME} ", -1),
        (3, PICKUP_TIME, None),
        (3, PICKUP_TIME, None),
    ]


def test_rejected_files_are_reported_and_not_published(spark, tmp_path, ingest, caplog):
    report, trips = ingest(
        {
            "a": "fare_amount\n5",
            "b": f"pickup_datetime\n{PICKUP_TIME}",
            "c": f"pickup_datetime,fare_amount,pulocationid,pickup_longitude\n{PICKUP_TIME},5,1,-74",
        },
        refused_path=str(tmp_path / "refused"),
    )
    assert (report.published, trips.count()) == (0, 0)
    assert [status for _, status in collect_sorted(report.refused)] == [
        "no_pickup",
        "no_fare",
        "ambiguous",
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "refused" / "*"))
    ) == collect_sorted(report.refused)
    assert (
        collect_sorted(report.refused)[2][0].endswith("files/c")
        and "'ambiguous': 1" in caplog.text
    )


def test_headers_are_found_without_sorting_or_aggregating_lines(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 1)
    for name, line_count in {"long": 3000, "short": 1, "tiny": 0}.items():
        (tmp_path / name).write_text(name + "\n1" * line_count)
    (tmp_path / "empty").touch()

    def check_plan_and_materialize(headers):
        assert not re.search("Sort|Aggregate", physical_plan(headers))
        return materialize(headers)

    files = TripFiles.from_csv(spark, [str(tmp_path)], check_plan_and_materialize)
    assert collect_sorted(files.headers, "header") == [("long",), ("short",), ("tiny",)]


def test_normalize_record_skips_headers_and_empty_lines(spark, tmp_path):
    header = "pickup_datetime,fare_amount"
    make_file_lines(spark, a=[header, "t,1", "", header, ",x"]).write.parquet(
        str(tmp_path / "trip_lines.parquet")
    )
    trips = QUERIES["normalize_record"](spark, str(tmp_path))
    assert collect_sorted(trips, "line_no", "pickup_datetime", "fare_amount") == [
        (2, "t", 1),
        (5, None, None),
    ]


def test_publish_files_type_hints_resolve():
    assert get_type_hints(publish_files)["files"] is TripFiles


def test_header_applies_to_all_file_splits(ingest, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    report, trips = ingest(
        {
            "a": "fare_amount,pickup_datetime\n"
            + "".join(f"{n},{PICKUP_TIME}\n" for n in range(1, 501))
        }
    )
    assert report.published == 500
    assert collect_sorted(trips, "fare_amount") == [(n,) for n in range(1, 501)]


def test_custom_mapping_rules_support_new_layouts(ingest):
    rules = [
        ColumnMappingRule("pickup_datetime", names=("start",)),
        ColumnMappingRule("fare_amount", parts=("preis",)),
    ]
    _, trips = ingest(
        {"a": f"Start,Fahrpreis,tip_amount\n{PICKUP_TIME},5,1"},
        rules=[*rules, *HEADER_RULES],
    )
    assert collect_sorted(trips, "pickup_datetime", "fare_amount", "tip_amount") == [
        (PICKUP_TIME, 5, 1)
    ]


def test_file_ingestion_matches_reference_sql(ingest, any_data):
    files_sql = "select file_name, string_agg(line_text, chr(10) order by line_no) from trip_lines group by all"
    files = connect(any_data).sql(files_sql).fetchall()
    _, trips = ingest({f"{index}.csv": text for index, (_, text) in enumerate(files)})
    assert assert_matches_sql(trips, definition("published_lines"), any_data) > 0


def test_every_line_is_accounted_for(spark):
    header = "pickup_datetime,fare_amount"
    mixed_lines = [header, "", header, ",1", "t,0", "t,1"]
    files = TripFiles.from_lines(
        make_file_lines(
            spark, a=mixed_lines, b=[header], c=["fare_amount", "1"], d=["", "1"]
        )
    )
    assert collect_sorted(
        records.count_lines(files.lines, records.resolve_layouts(files.headers))
    ) == [
        ("a", "accepted", 4, 2, 1, 1),
        ("b", "accepted", 0, 0, 0, 0),
        ("c", "no_pickup", 1, 0, 0, 0),
        ("d", "no_pickup", 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("names", "reason"),
    [
        (["fare_amount"], "no_pickup"),
        (["pickup_datetime", " fare_amount"], "no_fare"),
        (
            ["pickup_datetime", "fare_amount", "PULocationID", "pickup_longitude"],
            "ambiguous",
        ),
    ],
)
def test_invalid_table_layout_raises(spark, names, reason):
    with pytest.raises(LayoutError, match=reason):
        standardize_column_names(
            table(spark, make_struct(**dict.fromkeys(names, TEXT)), [])
        )


def test_unknown_file_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="file_format"):
        read_trip_files(spark, str(tmp_path), "xlsx")


def test_encoded_trips_round_trip_through_standard_json_parser(spark, any_data):
    documents = [
        json.loads(text)
        for (text,) in QUERIES["json_encode"](spark, any_data).collect()
    ]
    assert {tuple(document) for document in documents} == {tuple(RAW_TRIP_SCHEMA.names)}
    trips_sql = """
        with records as ${zone_layout_fields}
        select nullif(columns('datetime'), ''), * exclude (pickup_datetime, dropoff_datetime, source)
        from ${finite_records}
    """
    expected = connect(any_data).sql(expand_sql(trips_sql)).fetchall()
    assert_same_rows([tuple(document.values()) for document in documents], expected)
