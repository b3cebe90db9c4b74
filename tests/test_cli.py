"""End-to-end CLI tests, from trip file ingestion to query results. The input files are synthetic."""

from __future__ import annotations

import json

import pytest

from curbline import catalog, cli
from curbline.sources.datasets import table_path
from tests.rows import column, collect_sorted

HEADER = "pickup_datetime,dropoff_datetime,passenger_count,trip_distance,PULocationID,fare_amount,total_amount"
TRIPS = [
    "2017-03-10 07:00:00,2017-03-10 07:10:00,1,2.5,4,10,12",
    "2017-03-11 00:00:00,2017-03-11 00:20:00,2,5,4,20,24",
]


@pytest.fixture
def curbline(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the JSON records printed to stdout."""
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "march.csv").write_text("\n".join([HEADER, *TRIPS]))
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run(command: str) -> list[dict]:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_pipeline_runs_step_by_step(curbline):
    for _ in range(2):
        assert curbline("ingest --input @/files --log @/log --delivery march") == [
            {"published": 2, "refused_files": 0}
        ]
    assert curbline("load --log @/log --store @/store") == [
        {"load_number": 1, "messages_read": 2, "trips_kept": 2}
    ]
    assert (
        curbline("load --log @/log --store @/store --new-only")[0]["load_number"]
        is None
    )
    assert [row["avg_fare"] for row in curbline("hourly --store @/store --hour 0")] == [
        20
    ]
    assert [row["daily_revenue"] for row in curbline("summary --store @/store")] == [
        24,
        12,
    ]
    curbline("reload-dates --log @/log --store @/store")
    (trip,) = curbline("trips --store @/store --date 2017-03-10")
    assert (trip["pickup_dt"], trip["pickup_location"]) == (
        "2017-03-10 07:00:00.000000",
        4,
    )
    merge_command = (
        "merge-hours --log @/log --store @/store --table @/merged --batch march"
    )
    assert curbline(merge_command) + curbline(merge_command) == [
        {"merged": True},
        {"merged": False},
    ]


def test_expire_and_roll_back_commands(spark, tmp_path, curbline):
    curbline("run --input @/files --root @/store")
    curbline("expire --store @/store --cutoff 2017-03-11 --cold @/cold")
    (live_trip,), (archived_trip,) = curbline("trips --store @/store"), curbline(
        "trips --store @/cold"
    )
    assert (live_trip["fare_amount"], archived_trip["fare_amount"]) == (20, 10)
    curbline(
        "roll-back --store @/store --start 2000-01-01 --end 9999-01-01 --set-aside @/undone"
    )
    assert (
        curbline("summary --store @/store") == []
        and len(curbline("summary --store @/undone")) == 2
    )
    curbline("spent-files --store @/store --output @/spent")
    assert spark.read.parquet(str(tmp_path / "spent")).count() == 3


@pytest.mark.parametrize(
    ("audit", "name", "values"),
    [
        ("columns", "column_no", sorted([*range(1, 8)] * 2)),
        ("counts", "published", [1, 2]),
        ("missing", "trip_field", ["dropoff_location", "tip_amount"]),
        ("copies", "line_count", [2]),
    ],
)
def test_inspect_audits_files_before_ingestion(
    spark, tmp_path, curbline, audit, name, values
):
    (tmp_path / "files" / "broken off.csv").write_text("\n".join([HEADER, TRIPS[0]]))
    curbline(f"inspect {audit} --input @/files --output @/audit")
    assert sorted(column(spark.read.parquet(str(tmp_path / "audit")), name)) == values


def test_queries_run_on_pipeline_output(spark, tmp_path, curbline):
    assert [
        day["total_trips"] for day in curbline("run --input @/files --root @/root")
    ] == [1, 1]
    curbline("query hourly_stats --data @/root --set hour=7 --output @/hours")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "hours")), "avg_fare") == [
        (10,)
    ]
    curbline("query stage_counts --data @/root --output @/stages")
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "stages")), "rows_left")
        == [(2,)] * 6
    )


def test_streaming_commands(spark, tmp_path, curbline, small_data):
    assert curbline("feed --input @/files --log @/log --root @/feed") == [
        {"published": 2}
    ]
    assert curbline(
        f"feed --input @/files --log @/log --root @/strict --columns {HEADER}"
    ) == [{"published": 2}]
    curbline("stream current-hours --log @/log --root @/hours --max-distance 3")
    curbline("current current-hours --root @/hours --output @/short")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "short")), "trip_count", "avg_fare"
    ) == [(2, 10)]
    curbline(
        f"district-demand --input @/files --root @/demand --zones {table_path(spark, small_data, 'city_zones')}"
    )
    curbline("current district-demand --root @/demand --output @/windows")
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 8


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("load --log @/log --store @/store", "log is empty"),
        ("load --log @/log --jdbc-url jdbc:none", "needs --ledger"),
        ("summary --store @/nowhere", "does not exist"),
        ("query peak_hours --data @ --set hour=7", "no parameter 'hour'"),
    ],
)
def test_invalid_usage_exits_with_error_message(curbline, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        curbline(command)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and catalog.get_description(query) in help_text
        for name, query in catalog.QUERIES.items()
    )
