"""Tests for message decoding, trip cleaning and rollups. The corrupt payloads are synthetic."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from curbline.operators.cleaning import CleaningRules, clean_messages
from curbline.operators.messages import decode_messages
from curbline.operators.rollups import daily_rollup, hourly_rollup
from curbline.operators.storage import conform_types, enforce_not_null
from curbline.quality.log import count_stages, find_rejected_messages
from curbline.quality.mending import repair_rejected_trips
from curbline.schemas import HOURLY_TABLE, TRIPS_TABLE
from tests.rows import (
    DAY,
    TRIP,
    at,
    column,
    make_messages,
    payload,
    stored_hours,
    collect_sorted,
)


def decode_payloads(spark, *payloads) -> list[dict]:
    return [
        row.asDict()
        for row in decode_messages(make_messages(spark, *payloads), keep=()).collect()
    ]


def run_cleaning(spark, *trip_overrides: dict, **options):
    return clean_messages(
        make_messages(spark, *[payload(**overrides) for overrides in trip_overrides]),
        **options,
    )


def test_malformed_payload_decodes_to_all_nulls(spark):
    valid = payload()
    malformed = [
        *(None, b"", b"  ", b"ping", b"7", b"null", b"\xff\xfe" + valid),
        *(
            valid[:-1],
            valid[:60],
            valid + b"}",
            valid + b" x",
            valid + valid,
            b"[" + valid + b"]",
        ),
        *(valid + b',"x":1', valid + b',"end":true}junk', b'1,"body":' + valid),
        *(
            valid + b"]",
            valid + b"," + valid,
            valid + b"," + valid + b"]",
            valid + b",null]",
        ),
        valid.replace(b'"', b"'"),
        valid.replace(b"07:00", b"07\xff00"),
        payload(tip_amount="wrong")[:-1],
    ]
    assert decode_payloads(spark, *malformed) == [dict.fromkeys(TRIP)] * len(malformed)
    assert find_rejected_messages(make_messages(spark, *malformed)).filter(
        "bad_pickup and bad_fare"
    ).count() == len(malformed)


def test_invalid_value_nulls_only_its_own_field(spark):
    amounts = [
        None,
        "9.5",
        "",
        "NaN",
        True,
        [1],
        {"cents": 1},
        math.nan,
        math.inf,
        -math.inf,
    ]
    counts = [1.0, 1.5, "1", 2**31, math.nan]
    cases = [("fare_amount", value) for value in amounts] + [
        ("passenger_count", value) for value in counts
    ]
    results = decode_payloads(
        spark, *[payload(**{name: value}) for name, value in cases]
    )
    assert results == [TRIP | {name: None} for name, _ in cases]


def test_field_names_are_case_sensitive_and_unknown_fields_are_ignored(spark):
    renamed = payload().replace(b"tip_amount", b"Tip_Amount")
    padded = b" \n" + payload(note="x" * 100_000, nested={"fare_amount": 1}) + b"\n"
    assert decode_payloads(spark, renamed, padded) == [
        TRIP | {"tip_amount": None},
        TRIP,
    ]


@pytest.mark.parametrize(
    ("name", "kept", "dropped"),
    [
        ("fare_amount", [0.01, 1e6], [None, math.nan, 0, -5]),
        ("trip_distance", [0.004, 199.99], [None, math.nan, 0, 200]),
        ("passenger_count", [1, 6], [None, 0, 7]),
        ("tip_amount", [None, 0, -1], []),
    ],
)
def test_cleaning_rule_thresholds(spark, name, kept, dropped):
    assert (
        column(run_cleaning(spark, *[{name: value} for value in kept + dropped]), name)
        == kept
    )


def test_pickup_and_dropoff_timestamps_must_be_valid(spark):
    assert run_cleaning(
        spark,
        {"pickup_datetime": "no time"},
        {"dropoff_datetime": "nan"},
        {"dropoff_datetime": ""},
    ).isEmpty()


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(max_passengers=8, reject_oversized=True)
    trips = run_cleaning(
        spark,
        {"passenger_count": 8},
        {"tip_amount": -1e6},
        {"dropoff_datetime": "2038-01-01"},
        rules=rules,
    )
    assert column(trips, "passenger_count") == [8]


def test_trip_is_assigned_to_its_pickup_hour(spark):
    overnight = {
        "pickup_datetime": "2017-03-10 23:55:00",
        "dropoff_datetime": "2017-03-11 00:05:00",
    }
    trips = run_cleaning(
        spark, overnight, {"dropoff_datetime": "2017-03-10 06:55:00"}, {}, {}
    )
    assert collect_sorted(
        trips, "trip_duration_mins", "pickup_date", "pickup_hour"
    ) == [
        (-5, DAY, 7),
        (10, DAY, 23),
        (12.5, DAY, 7),
        (12.5, DAY, 7),
    ]


def test_conform_types_casts_to_table_schema(spark):
    amounts = map(Decimal, ["0.00", "12.50", "10.00", "2.68", "12.80"])
    conformed_df = conform_types(
        run_cleaning(spark, {"trip_distance": 0.004, "tip_amount": 2.675}), TRIPS_TABLE
    )
    assert collect_sorted(conformed_df) == [
        (at("07:00"), at("07:12:30"), -74, 12, *amounts, 1, DAY, 7)
    ]


def test_locations_round_half_to_even(spark):
    trips = run_cleaning(
        spark, *[{"pickup_location": degrees} for degrees in (-73.5, -74.5, 2.5, None)]
    )
    assert column(conform_types(trips, TRIPS_TABLE), "pickup_location") == [
        -74,
        -74,
        2,
        None,
    ]


def test_null_in_required_column_raises(spark, any_ansi_mode):
    with pytest.raises(PySparkException, match="pickup_hour must not be null"):
        enforce_not_null(
            stored_hours(spark, [{"pickup_hour": None}]), HOURLY_TABLE
        ).collect()


def test_means_are_exact_and_rounded_once(spark, any_ansi_mode):
    first = dict(
        fare_amount=0.01,
        tip_amount=-0.01,
        trip_distance=0.004,
        dropoff_datetime="2017-03-10 07:00:01",
    )
    second = dict(
        fare_amount=0.06,
        tip_amount=-0.06,
        trip_distance=0.005,
        dropoff_datetime="2017-03-10 07:00:02",
    )
    hourly_df = hourly_rollup(
        run_cleaning(spark, first, second | {"passenger_count": 2})
    )
    assert collect_sorted(hourly_df) == [
        (DAY, 7, 2, *map(Decimal, ["0.04", "-0.04", "0.00", "0.03", "25.60", "1.50"]))
    ]


def test_aggregates_ignore_nulls_per_column(spark):
    hourly_df = hourly_rollup(
        run_cleaning(
            spark,
            {"tip_amount": None, "total_amount": None},
            {"total_amount": math.nan},
        )
    )
    assert collect_sorted(hourly_df, "trip_count", "avg_tip", "total_revenue") == [
        (2, 2, None)
    ]


def test_aggregate_overflow_raises(spark, any_ansi_mode):
    with pytest.raises(PySparkException, match="total_revenue does not fit"):
        hourly_rollup(
            run_cleaning(spark, {"total_amount": 6e9}, {"total_amount": 6e9})
        ).collect()


def test_daily_avg_fare_is_unweighted_mean_of_hourly_averages(spark):
    trips = run_cleaning(
        spark, {}, {}, {}, {"pickup_datetime": "2017-03-10 08:00:00", "fare_amount": 30}
    )
    assert collect_sorted(daily_rollup(hourly_rollup(trips))) == [
        (DAY, 4, 20, Decimal("51.20"))
    ]


def test_message_is_dropped_at_first_failed_stage_but_flagged_for_all_violations(spark):
    log = make_messages(
        spark, payload(), payload(fare_amount=0, passenger_count=9), None
    )
    assert column(count_stages(log), "rows_dropped") == [0, 1, 0, 1, 0, 0]
    flags = ["bad_pickup", "bad_dropoff", "bad_fare", "bad_distance", "bad_passengers"]
    rejected_df = find_rejected_messages(log)
    assert collect_sorted(rejected_df, "log_offset", *flags) == [
        (1, False, False, True, False, True),
        (2, *[True] * 5),
    ]
    assert column(rejected_df, "payload") == [
        payload(fare_amount=0, passenger_count=9),
        None,
    ]


def test_repair_normalizes_formats_without_imputing_values(spark):
    repairable = [
        payload(pickup_datetime="03/10/2017 07:00:00 AM", tip_amount=math.nan),
        payload(fare_amount="10", passenger_count=1.0, tip_amount=None),
        payload(tip_amount=None).replace(b"fare_amount", b"FARE_AMOUNT"),
    ]
    unrepairable = [
        payload(fare_amount="free"),
        payload(pickup_datetime="13/10/2017 07:00:00 AM"),
        b"{",
        None,
    ]
    unrepairable += [payload(passenger_count=6.9), payload(passenger_count="1.5")]
    repaired_df = repair_rejected_trips(
        make_messages(spark, *repairable, *unrepairable)
    )
    assert [row.asDict() for row in repaired_df.collect()] == [
        TRIP | {"tip_amount": None}
    ] * len(repairable)
