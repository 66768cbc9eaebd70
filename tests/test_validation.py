"""Tests for validation rules, the Silver/Rejected split, and reconciliation against Bronze."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions.wallclock import Month
from meterlake.operators.gold import gold_hourly_demand
from meterlake.operators.quality import (
    quality_profile,
    rule_overlap,
    count_missing_value_only_rows,
)
from meterlake.operators.reconcile import reconcile_daily_totals, reconcile_row_counts
from meterlake.operators.rules import DEFAULT_RULES, FILE_MONTH_RULES, Rule, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.sources.trips import conform_trips
from tests.datasets import MONDAY, frame, make_silver_df, make_trip
from tests.support import rows

VALIDATION_CASES = [
    (make_trip(), "valid"),
    (make_trip(passenger_count=6, route=(1, 263)), "valid"),
    (make_trip(datetime(2025, 1, 1)), "valid"),
    (make_trip(datetime(2025, 1, 31, 23, 59, 59)), "valid"),
    (
        make_trip(
            fare_amount=900_000.0, tip_amount=math.nan, payment_type=None, vendorid=None
        ),
        "valid",
    ),
    (make_trip(**{PICKUP: None}), "missing_timestamp"),
    (make_trip(**{DROPOFF: None}, fare_amount=-1.0), "missing_timestamp"),
    (make_trip(minutes=0), "invalid_time_order"),
    (make_trip(trip_distance=0.0, fare_amount=-1.0), "nonpositive_distance"),
    (make_trip(trip_distance=-0.0), "nonpositive_distance"),
    (make_trip(fare_amount=0.0), "nonpositive_fare"),
    (make_trip(total_amount=-1.0), "nonpositive_total"),
    (make_trip(passenger_count=0), "invalid_passenger_count"),
    (make_trip(passenger_count=7), "invalid_passenger_count"),
    (make_trip(passenger_count=None), "invalid_passenger_count"),
    (make_trip(route=(0, 11)), "invalid_location_id"),
    (make_trip(route=(None, 264)), "invalid_location_id"),
    (make_trip(datetime(2025, 2, 1)), "outside_january_2025"),
    (
        make_trip(datetime(2024, 12, 31, 23, 59, 59), fare_amount=None),
        "outside_january_2025",
    ),
    (make_trip(trip_distance=None), "missing_value"),
    (make_trip(fare_amount=math.nan), "missing_value"),
    (make_trip(total_amount=math.inf), "missing_value"),
    (make_trip(total_amount=-math.inf), "missing_value"),
    (make_trip(route=(10, None)), "missing_value"),
]


def get_outcomes(bronze_df, rules=DEFAULT_RULES) -> list[str]:
    """Return validation outcomes ordered by ``mta_tax``. A row in both outputs appears twice."""
    valid_df = silver_trips(bronze_df, rules, ["mta_tax"]).selectExpr(
        "mta_tax", "'valid'"
    )
    rejected_df = rejected_trips(bronze_df, rules, ["mta_tax"]).select(
        "mta_tax", "rejection_reason"
    )
    return [outcome for _, outcome in sorted(rows(valid_df.union(rejected_df)))]


def make_numbered_df(spark, trips, table="bronze_trips"):
    return frame(
        spark, [{**row, "mta_tax": float(n)} for n, row in enumerate(trips)], table
    )


def test_rejection_reason_is_first_failed_rule(spark):
    trips, expected = zip(*VALIDATION_CASES)
    assert get_outcomes(make_numbered_df(spark, trips)) == list(expected)


MEASURES = st.none() | st.floats() | st.just(5.0)
IDS = st.none() | st.integers(-1, 265)
TIMESTAMPS = st.none() | st.datetimes(datetime(2024, 12, 30), datetime(2025, 2, 2))
TRIP_OVERRIDES = st.fixed_dictionaries(
    {},
    optional={
        PICKUP: TIMESTAMPS,
        DROPOFF: TIMESTAMPS,
        "passenger_count": st.none() | st.integers(-(2**63), 2**63 - 1),
        **dict.fromkeys(("pulocationid", "dolocationid"), IDS),
        **dict.fromkeys(("trip_distance", "fare_amount", "total_amount"), MEASURES),
    },
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(TRIP_OVERRIDES, min_size=40), st.booleans())
def test_every_trip_has_exactly_one_non_null_outcome(
    spark, trip_overrides, allow_missing_passengers
):
    bronze_df = make_numbered_df(
        spark, [make_trip(**overrides) for overrides in trip_overrides]
    )
    outcomes = get_outcomes(
        bronze_df, TripRules(allow_missing_passengers=allow_missing_passengers)
    )
    assert len(outcomes) == len(trip_overrides) and None not in outcomes


def test_silver_adds_derived_columns_and_preserves_duplicates(spark):
    silver_rows = rows(make_silver_df(spark, [make_trip(tolls_amount=math.inf)] * 2))
    assert [row[10:] for row in silver_rows] == [
        (None, 13.5, date(2025, 1, 6), 8, 1, 12.5, 20.0, 2025, 1)
    ] * 2


def test_rules_are_configurable_and_extensible(spark):
    rules = TripRules(
        Month(2024, 2),
        passengers=(1, 8),
        locations=(1, 500),
        extra=(Rule.requiring("extreme_fare", "fare_amount <= 1000"),),
    )
    leap_day = datetime(2024, 2, 29)
    boundary_trip = make_trip(leap_day, passenger_count=8, route=(500, 1))
    bronze_df = make_numbered_df(
        spark, [boundary_trip, make_trip(leap_day, fare_amount=1e4), make_trip()]
    )
    assert get_outcomes(bronze_df, rules) == [
        "valid",
        "extreme_fare",
        "outside_february_2024",
    ]
    profile = quality_profile(bronze_df, rules).first()
    assert (profile.extreme_fare, profile.outside_february_2024) == (1, 1)


def test_validates_trips_against_their_file_month(spark):
    trips = [
        make_trip(file_month=date(2025, 1, 1)),
        make_trip(file_month=date(2024, 11, 1)),
        make_trip(file_month=date(2025, 1, 1), passenger_count=1.5),
        make_trip(file_month=None),
    ]
    assert get_outcomes(
        conform_trips(make_numbered_df(spark, trips, "archive_trips")), FILE_MONTH_RULES
    ) == [
        "valid",
        "outside_november_2024",
        "invalid_passenger_count",
        "outside_file_month",
    ]


def test_missing_values_are_excluded_from_rule_overlap_and_counted_separately(spark):
    trips = [
        make_trip(**{PICKUP: None}),
        make_trip(fare_amount=None),
        make_trip(passenger_count=None),
    ]
    bronze_df = frame(
        spark, [*trips, make_trip(trip_distance=0.0, passenger_count=None)]
    )
    assert rows(rule_overlap(bronze_df)) == [(4, 2, 2, 1)]
    assert rows(count_missing_value_only_rows(bronze_df)) == [(4, 2, 1, 1, 0)]


@pytest.mark.parametrize(("stored", "status"), [(1, "FAIL"), (2, "PASS"), (3, "FAIL")])
def test_reconciliation_detects_missing_or_extra_rows(spark, stored, status):
    bronze_df = frame(spark, [make_trip(), make_trip(), make_trip(minutes=0)])
    result_df = reconcile_row_counts(
        bronze_df,
        make_silver_df(spark, [make_trip()] * stored),
        rejected_trips(bronze_df),
    )
    assert rows(result_df) == [(3, stored, 1, stored + 1, status)]


def test_daily_reconciliation_detects_altered_rows_when_counts_and_sums_match(spark):
    tuesday = datetime(2025, 1, 7)
    wednesday = datetime(2025, 1, 8)
    null_pickup_trip = make_trip(**{PICKUP: None})
    bronze_df = frame(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(route=(1, 2)),
            make_trip(tuesday),
            null_pickup_trip,
            null_pickup_trip,
        ],
    )
    valid_df = make_silver_df(
        spark,
        [
            make_trip(),
            *[make_trip(route=(1, 2))] * 2,
            make_trip(tuesday),
            make_trip(wednesday),
        ],
    )
    rejected_df = rejected_trips(frame(spark, [null_pickup_trip]))
    result_df = reconcile_daily_totals(
        bronze_df, valid_df, rejected_df, gold_hourly_demand(valid_df)
    )
    assert dict(rows(result_df.select("pickup_date", "unmatched_rows"))) == {
        MONDAY.date(): 2,
        tuesday.date(): 0,
        wednesday.date(): 1,
        None: 1,
    }
    monday_row = result_df.filter(F.col("pickup_date") == MONDAY.date()).first()
    assert (monday_row.bronze_rows, monday_row.bronze_amount) == (
        monday_row.silver_rows,
        monday_row.silver_amount,
    )
