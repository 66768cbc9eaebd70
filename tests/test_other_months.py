"""Tests that queries respect the month parameter, including their calendars and holdout weeks."""

from datetime import date, datetime, timedelta
from inspect import signature

import pytest

from meterlake.functions.wallclock import Month
from meterlake.queries.catalog import QUERIES
from tests import datasets
from tests.datasets import make_delivery, make_trip, make_zone
from tests.support import assert_same_rows, rows

# October and January 2025 have the same number of days and start on the same weekday.
OCTOBER = Month(2025, 10)
DATE_OFFSET = OCTOBER.start - date(2025, 1, 1)

# These queries either don't validate trips against the current file's month or use a fixed date.
MONTH_INDEPENDENT_QUERIES = {
    "bronze_landing",
    "bronze_row_counts",
    "column_profile",
    "delivery_landing_check",
    "incremental_delivery_load",
    "period_comparison",
    "schema_drift_report",
    "stream_late_trip_routing",
    "stream_resent_trip_dedup",
    "zone_csv_ingest",
    "zone_lookup_upsert",
}

# These queries use the month for more than loading valid trips.
MONTH_FORWARDING_QUERIES = """
    vendor_daily_quality raw_vs_valid_zone_volume zone_hour_demand_grid zone_demand_spikes
    monthly_zone_trend congestion_fee_by_borough trips_in_progress mixed_layout_ingest
    stratified_trip_sample
""".split()

# Expected totals for jobs and models. The fixture has 91 valid trips (including one per day in the
# last week), one trip with a null passenger count and one late-arriving trip.
EXPECTED_TOTALS = {
    "daily_amount_reconciliation": ("sum(gold_trips)", 91),
    "gold_hourly_upsert": ("sum(trip_count)", 92),
    "rejected_trips_replay": (
        "array(sum(trips_before), sum(recovered_trips))",
        [91, 1],
    ),
    "stream_validate_split": ("count_if(outcome = 'valid')", 1),
    "stream_hourly_demand": ("sum(trip_count)", 91),
    "stream_zone_leaderboard": ("sum(trip_count)", 91),
    "stream_zone_sliding_demand": ("sum(trip_count)", 4 * 91),
    "stream_zone_busy_spells": ("sum(trip_count)", 91),
    "trip_duration_model": ("count(predicted_minutes)", 7),
    "card_tip_classifier": ("count(tip_probability)", 7),
    "zone_demand_forecast": ("count(*)", 7 * 24),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Write the same trips for January and October, and return both dataset directories."""

    def write_dataset(first_pickup: datetime) -> str:
        daily_trips = [
            make_trip(first_pickup + timedelta(day), tip_amount=day % 2 * 2.0)
            for day in range(31)
        ]
        return datasets.write(
            tmp_path_factory.mktemp("month"),
            bronze_trips=[
                *daily_trips,
                *[daily_trips[14]] * 60,
                make_trip(first_pickup, passenger_count=None),
            ],
            bronze_lookup=[make_zone(10), make_zone(11)],
            deliveries=[make_delivery(1, "late", month=first_pickup.date())],
            delivered_trips=[make_trip(first_pickup, delivery_id=1)],
        )

    return write_dataset(datetime(2025, 1, 1, 8)), write_dataset(
        datetime(2025, 10, 1, 8)
    )


def shift_dates(df, offset: timedelta) -> list[tuple]:
    def normalize_value(value):
        if isinstance(value, date):
            return value + offset
        return round(value, 6) if isinstance(value, float) else value

    return [tuple(map(normalize_value, row)) for row in rows(df.drop("pickup_month"))]


def test_month_dependent_queries_accept_month_parameter():
    queries_without_month = {
        name
        for name, query in QUERIES.items()
        if "month" not in signature(query).parameters
    }
    assert queries_without_month == MONTH_INDEPENDENT_QUERIES


@pytest.mark.parametrize("name", MONTH_FORWARDING_QUERIES)
def test_results_match_when_trips_are_shifted_to_another_month(spark, folders, name):
    january_dir, october_dir = folders
    expected = shift_dates(QUERIES[name](spark, january_dir), DATE_OFFSET)
    assert expected
    assert_same_rows(
        shift_dates(QUERIES[name](spark, october_dir, month=OCTOBER), timedelta()),
        expected,
    )


@pytest.mark.parametrize("name", EXPECTED_TOTALS)
def test_jobs_and_models_process_trips_for_requested_month(spark, folders, name):
    agg_expr, expected = EXPECTED_TOTALS[name]
    result_df = QUERIES[name](spark, folders[1], month=OCTOBER)
    assert rows(result_df.selectExpr(agg_expr)) == [(expected,)]
