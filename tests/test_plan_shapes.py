"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from curbline.catalog import QUERIES
from curbline.scratch import materialize
from tests.rows import physical_plan

LAZY_REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "curbline.reports.queries"
]


@pytest.fixture
def plan(spark, small_data):
    return lambda name: physical_plan(QUERIES[name](spark, small_data))


def parse_plan_nodes(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["hourly_stats", "hourly_stats_at_hour", "recent_trips", "recent_trips_on_date"],
)
def test_serving_queries_take_top_n_without_shuffle(plan, name):
    nodes = parse_plan_nodes(plan(name))
    assert "TakeOrderedAndProject" in nodes and "Exchange" not in nodes


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    summary_plan = plan("daily_summary_on_date")
    assert "EqualTo(pickup_date,2016-12-30)" in summary_plan
    assert (
        "struct<pickup_date:date,trip_count:bigint,avg_fare:decimal(8,2),total_revenue:decimal(12,2)>"
        in summary_plan
    )


@pytest.mark.parametrize("name", ["hourly_rollup", "conform_types", "stage_counts"])
def test_payload_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_lag_report_parses_each_payload_once(plan, monkeypatch):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("curbline.quality.log.materialize", materialize_spy)
    assert (
        sum(
            plan_text.count("from_json(")
            for plan_text in [plan("arrival_lag"), *materialized_plans]
        )
        == 1
    )


def test_latest_trips_per_location_applies_group_limit_before_shuffle(plan):
    nodes = parse_plan_nodes(plan("latest_trips_per_location"))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize(
    "name", [*LAZY_REPORTS, "locate_trips", "arrival_lag", "ingest_counts"]
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(plan, name):
    assert not [
        node
        for node in parse_plan_nodes(plan(name))
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", node)
    ]
