"""Check sketches, stratified sampling and row numbering against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake.operators.numbering import (
    number_duplicates,
    number_within_groups,
    repeat_rows,
)
from meterlake.operators.sampling import stratified_sample
from meterlake.operators.sketches import (
    build_daily_route_sketches,
    estimate_distinct_routes_between,
)
from meterlake.queries import inputs, summaries
from tests.datasets import make_silver_df, make_trip
from tests.support import assert_same_rows, rows, reference_valid_trips


def test_fare_percentiles_are_observed_values_within_rank_tolerance(spark, any_data):
    groups = (
        reference_valid_trips(any_data)
        .groupby(["origin", "payment_type"], dropna=False)
        .fare_amount
    )
    fares = {
        (zone, None if pd.isna(payment_type) else payment_type): sorted(group)
        for (zone, payment_type), group in groups
    }
    result = rows(summaries.approx_zone_fare_percentiles(spark, any_data))
    assert len(result) == len(fares)
    for zone, payment_type, count, *estimates in result:
        sorted_fares = fares[zone, payment_type]
        tolerance = 0.001 * count + 1
        assert count == len(sorted_fares) and estimates == sorted(estimates)
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_fares, fare) + 1
            max_rank = bisect_right(sorted_fares, fare)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_route_estimates_are_close_to_exact_counts(spark, any_data):
    trips = reference_valid_trips(any_data)
    result = rows(summaries.approx_distinct_routes(spark, any_data))
    assert {day: count for day, count, *_ in result} == Counter(trips.pickup_date)
    for day, _, *estimates in result:
        for start_date, estimate in zip(
            (day, day - timedelta(6), day.replace(day=1)), estimates
        ):
            window_trips = trips[trips.pickup_date.between(start_date, day)]
            exact_count = len(set(zip(window_trips.origin, window_trips.destination)))
            assert estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_daily_sketches_support_arbitrary_date_ranges(spark):
    trips = [
        make_trip(datetime(2025, 1, day), route=(1, 1 + day // 2))
        for day in range(1, 11)
    ]
    sketches_df = build_daily_route_sketches(make_silver_df(spark, trips))
    assert rows(
        estimate_distinct_routes_between(
            sketches_df, date(2025, 1, 2), date(2025, 1, 6)
        )
    ) == [(3,)]


def test_sample_meets_zone_quotas_with_source_rows_and_preserves_date_distribution(
    spark, any_data
):
    trips = reference_valid_trips(any_data)
    sample = rows(summaries.stratified_trip_sample(spark, any_data))
    zone_counts = Counter(trips.origin)
    assert Counter(row[0] for row in sample) == {
        z: math.ceil(n / 100) for z, n in zone_counts.items()
    }
    assert Counter((row[0], row[3], row[4], row[8]) for row in sample) <= Counter(
        zip(trips.origin, trips.pickup, trips.dropoff, trips.total_amount)
    )
    weight_by_date = Counter()
    for zone, zone_trips, weight, pickup, *_ in sample:
        assert (zone_trips, weight) == (
            zone_counts[zone],
            zone_counts[zone] / math.ceil(zone_counts[zone] / 100),
        )
        weight_by_date[pickup.date()] += weight
    for day, count in Counter(trips.pickup_date).items():
        assert abs(weight_by_date[day] - count) / len(trips) <= 2 / math.sqrt(
            len(sample)
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_data):
    trips_df = inputs.load_silver(spark, small_data)
    sample = rows(stratified_sample(trips_df))
    assert_same_rows(stratified_sample(trips_df.repartition(5)), sample)
    assert set(rows(stratified_sample(trips_df, seed=1))) != set(sample)


def test_sample_is_unchanged_when_margin_is_too_narrow(spark, small_data):
    trips_df = inputs.load_silver(spark, small_data)
    assert_same_rows(
        stratified_sample(trips_df, 3, margin=0),
        stratified_sample(trips_df, 3, margin=999),
    )


def test_duplicate_trips_are_sampled_independently(spark):
    trips = [make_trip()] * 2000 + [
        make_trip(fare_amount=11 + n / 100) for n in range(2000)
    ]
    sample_df = stratified_sample(make_silver_df(spark, trips), one_in=10)
    assert 160 < sample_df.where("fare_amount = 10").count() < 240


def test_repeat_rows_distributes_hot_key_across_partitions(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1005L), ('edge', 10L), ('rare', 1L) t(key, n)"
    )
    repeated_df = repeat_rows(counts_df, "n", run_length=10)
    expected = [
        (key, copy_index) for key, n in rows(counts_df) for copy_index in range(n)
    ]
    assert_same_rows(repeated_df, expected)
    assert (
        max(n for _, n in rows(repeated_df.groupBy(F.spark_partition_id()).count()))
        < 300
    )


def test_rows_are_numbered_without_gaps_in_each_grouping(spark):
    items_df = number_duplicates(
        spark.range(3000).selectExpr("id % 2 AS side", "id % 3 AS colour")
    )
    numbered_df = number_within_groups(
        items_df, {"by_side": ["side"], "by_colour": ["colour"]}
    )
    assert_same_rows(
        numbered_df.select("side", "by_side"), [(n % 2, n // 2) for n in range(3000)]
    )
    assert_same_rows(
        numbered_df.select("colour", "by_colour"),
        [(n % 3, n // 3) for n in range(3000)],
    )
