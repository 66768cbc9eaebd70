"""Tests for report ties, thresholds and boundaries, using data small enough to verify by hand."""

import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from meterlake.functions.exact import money_sum
from meterlake.operators import audits, demand, fleet, gold, payments, zones
from meterlake.operators.order_stats import MEDIAN, order_statistics
from meterlake.operators.zone_history import zone_revenue_as_of
from meterlake.queries import inputs
from tests.datasets import (
    MONDAY,
    frame,
    make_revision,
    make_silver_df,
    make_trip,
    make_zone,
)
from tests.support import assert_same_rows, rows


def minutes_after_start(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


def make_zone_gold_df(spark, revenues):
    """Build the Gold zone table with one trip per revenue value, in zones numbered from 1."""
    ids = range(1, len(revenues) + 1)
    trips = [
        make_trip(route=(n, 1), total_amount=float(total))
        for n, total in zip(ids, revenues)
    ]
    lookup_df = frame(spark, [make_zone(n, f"Zone {n}") for n in ids], "bronze_lookup")
    return gold.gold_zone_performance(
        make_silver_df(spark, trips + [make_trip(route=(99, 1))]), lookup_df
    )


def test_gold_trip_counts_and_revenue_reconcile_with_silver(spark, small_data):
    trips_df = inputs.load_silver(spark, small_data)
    hourly_df = inputs.load_hourly_gold(spark, small_data)
    expected = rows(trips_df.agg(F.count("*"), money_sum("total_amount")))
    for gold_df in (
        hourly_df,
        inputs.load_zone_gold(spark, small_data),
        gold.gold_payment_analysis(trips_df),
    ):
        assert (
            rows(gold_df.agg(F.sum("trip_count"), money_sum("total_revenue")))
            == expected
        )
    from_silver_df = demand.demand_by_hour_from_silver(trips_df)
    assert rows(
        demand.demand_by_hour(hourly_df).select(from_silver_df.columns)
    ) == rows(from_silver_df)


def test_trips_are_counted_once_per_matching_lookup_row(spark):
    trips_df = make_silver_df(spark, [make_trip(route=(n, 1)) for n in (1, 2, 3)])
    lookup_df = frame(
        spark,
        [make_zone(1), make_zone(1), make_zone(2, borough="South")],
        "bronze_lookup",
    )
    rollup_df = zones.borough_rollup(gold.gold_zone_performance(trips_df, lookup_df))
    assert rows(rollup_df) == [("North", 2, 27.0, 13.5), ("South", 1, 13.5, 13.5)]


def test_tied_hours_share_rank_and_earliest_is_peak(spark):
    hourly_df = gold.gold_hourly_demand(
        make_silver_df(
            spark, [make_trip(minutes_after_start(m)) for m in (0, 0, 60, 60, 120)]
        )
    )
    assert rows(demand.hour_demand_rank(hourly_df)) == [
        (8, 2, 1),
        (9, 2, 1),
        (10, 1, 3),
    ]
    assert rows(demand.peak_hours(demand.demand_by_hour(hourly_df))) == [
        (8, 2, 8, 13.5)
    ]


def test_daily_averages_use_report_specific_day_counts(spark):
    trips = [make_trip(datetime(2025, 1, 4))] * 40 + [
        make_trip(datetime(2025, 1, 5))
    ] * 21
    hourly_df = gold.gold_hourly_demand(make_silver_df(spark, trips))
    assert demand.demand_by_hour(hourly_df).first().avg_trips_per_day == 2
    assert rows(demand.weekday_weekend_demand(hourly_df)) == [("Weekend", 0, 31.0)]
    assert_same_rows(
        demand.period_comparison(hourly_df, date(2025, 1, 5), ("old", "new")),
        [("old", 1, 40, 40.0, 13.5), ("new", 1, 21, 21.0, 13.5)],
    )


def test_top_zones_break_ties_by_lowest_id(spark):
    gold_df = make_zone_gold_df(spark, [5, 9, 5])
    assert rows(zones.top_zones_by_revenue(gold_df, k=2).select("zone")) == [
        ("Zone 2",),
        ("Zone 1",),
    ]
    assert rows(zones.top_zones_by_volume(gold_df, k=1).select("zone")) == [("Zone 1",)]


def test_revenue_concentration_includes_all_zones_tied_at_cutoff(spark):
    shares_df = zones.revenue_concentration(
        make_zone_gold_df(spark, [5, 3, 3, 1]), cuts=(1, 2, 4, 5)
    )
    assert_same_rows(shares_df, [(1, 41.7), (2, 91.7), (4, 100.0)])


def test_airport_share_accepts_custom_predicate(spark):
    gold_df = make_zone_gold_df(spark, [30, 10])
    assert rows(zones.airport_share(gold_df)) == [(0, 0.0, 0.0, 0.0)]
    assert rows(zones.airport_share(gold_df, F.col("location_id") == 1)) == [
        (1, 30.0, 50.0, 75.0)
    ]


def test_null_tip_is_excluded_from_mean_but_its_fare_is_counted(spark):
    trips = [
        make_trip(),
        make_trip(tip_amount=None),
        make_trip(payment_type=0, tip_amount=None),
    ]
    analysis_df = gold.gold_payment_analysis(
        make_silver_df(spark, [*trips, make_trip(payment_type=None)])
    )
    assert rows(payments.payment_summary(analysis_df)) == [
        (1, "Credit card", 2, 50.0, 10.0, 2.0, 10.0, 27.0),
        (0, "Undocumented code", 1, 25.0, 10.0, None, None, 13.5),
        (None, "Undocumented code", 1, 25.0, 10.0, 2.0, 20.0, 13.5),
    ]


def test_card_tips_combine_same_name_zones_for_min_trips(spark):
    trips = [make_trip(route=(n, 1)) for n in (1, 2, 3)] + [
        make_trip(route=(3, 1), payment_type=2)
    ]
    lookup_df = frame(
        spark,
        [make_zone(1, "Twin"), make_zone(2, "Twin"), make_zone(3, "Lone")],
        "bronze_lookup",
    )
    tips_df = payments.card_tips_by_zone(
        make_silver_df(spark, trips), lookup_df, min_trips=[2]
    )
    assert rows(tips_df) == [(2, "North", "Twin", 2, 2.0, 20.0)]


def test_order_statistics_match_sorted_list(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(1001)],
        "close together": [1 + rng.random() / 1000 for _ in range(500)],
        "far apart": [-1e300, -1.0, 0.0, 1e-300, 1e300, 1e300],
        "repeated": [7.0] * 90 + [8.0] * 10,
        "single": [3.0],
    }
    quantiles = {"median": MEDIAN, "high": Fraction(9, 10), "top": Fraction(1)}
    table = pa.Table.from_pylist(
        [{"key": k, "x": x} for k, xs in groups.items() for x in xs]
    )
    histogram_df = spark.createDataFrame(table).groupBy("key", "x").count()
    assert_same_rows(
        order_statistics(histogram_df, ["key"], "x", quantiles),
        [
            (
                key,
                len(xs),
                *(sorted(xs)[math.ceil(q * len(xs)) - 1] for q in quantiles.values()),
            )
            for key, xs in groups.items()
        ],
    )


def test_fare_outliers_are_strictly_above_four_times_median(spark):
    trips = [make_trip(fare_amount=fare) for fare in (9.0, 10.05, 10.05, 40.2, 40.21)]
    assert rows(
        audits.fare_outliers(make_silver_df(spark, trips)).select("fare_amount")
    ) == [(40.21,)]


def test_reversal_cancels_at_most_one_charge(spark):
    reversal = make_trip(fare_amount=-10.0, total_amount=-13.5)
    bronze_df = frame(
        spark, [reversal] * 3 + [make_trip(), make_trip(passenger_count=0)]
    )
    assert rows(audits.fare_reversals(bronze_df))[0][5:] == (13.5, 3, 2, 2, 1, 13.5)


def test_back_to_back_trips_do_not_overlap(spark):
    trips = [
        make_trip(minutes_after_start(0), 30),
        make_trip(minutes_after_start(30), 120),
        make_trip(minutes_after_start(70), 5),
    ]
    stats_by_hour = {
        row[0]: row[1:]
        for row in rows(fleet.trips_in_progress(make_silver_df(spark, trips)))
    }
    assert len(stats_by_hour) == 744
    assert [
        stats_by_hour[minutes_after_start(minutes)] for minutes in (0, 60, 120, 180)
    ] == [
        (1, minutes_after_start(0), 1.0),
        (2, minutes_after_start(70), 65 / 60),
        (1, minutes_after_start(120), 0.5),
        (0, minutes_after_start(180), 0.0),
    ]


def test_fleet_requirement_offsets_pickup_with_simultaneous_dropoff(spark):
    trips_df = make_silver_df(
        spark,
        [
            make_trip(minutes_after_start(0), 10, (1, 2)),
            make_trip(minutes_after_start(10), 10, (2, 1)),
        ],
    )
    requirement_df = fleet.zone_fleet_requirement(trips_df).drop(
        "service_date", "pickups", "dropoffs"
    )
    assert_same_rows(requirement_df, [(1, 1, minutes_after_start(0)), (2, 0, None)])


def test_next_pickup_wait_handles_multi_week_gap(spark):
    trips = [
        make_trip(minutes_after_start(0), 10, (1, 2)),
        make_trip(minutes_after_start(10 + 14 * 1440), 10, (2, 3)),
    ]
    assert_same_rows(
        fleet.next_pickup_wait(make_silver_df(spark, trips)),
        [(2, 8, 1, 1, 0, 14 * 86400.0, 14 * 86400), (3, 8, 1, 0, 0, None, None)],
    )


def test_zone_revision_effective_time_is_inclusive(spark):
    revisions = [
        make_revision(9, 10, minutes_after_start(60), "Loses the tie"),
        *[make_revision(12, 10, minutes_after_start(60), "New")] * 2,
        make_revision(3, 10, minutes_after_start(120), retired=True),
    ]
    report_df = zone_revenue_as_of(
        make_silver_df(
            spark,
            [make_trip(minutes_after_start(minutes)) for minutes in (59, 60, 119, 120)],
        ),
        frame(spark, [make_zone(10, "Old")], "bronze_lookup"),
        frame(spark, revisions, "zone_revisions"),
    )
    assert_same_rows(
        report_df,
        [(10, None, "North", "Old", 1, 13.5), (10, 12, "North", "New", 2, 27.0)],
    )
