"""Tests for streaming jobs with late-arriving files and mid-batch failures."""

import math
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.functions.literals import sql_schema
from meterlake.operators.gold import gold_hourly_demand
from meterlake.queries.shared_sql import finite_or_null
from meterlake.queries.streams import stream_resent_trip_dedup
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.streaming import dedup, demand, routing
from meterlake.streaming.feed import read_trip_stream
from tests.datasets import (
    COLUMNS,
    MONDAY,
    to_arrow_table,
    make_delivery,
    frame,
    make_silver_df,
    make_trip,
    make_zone,
)
from tests.support import (
    FailingWriteLake,
    assert_same_rows,
    comparable,
    list_data_files,
    run_duckdb,
    measured,
    rows,
)


def later(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


@pytest.fixture
def play(spark, lake, tmp_path):
    """Return a function that lands files one at a time and runs the job after each.

    It returns a snapshot of ``table`` per file. For the last file, the job first fails while
    writing ``table`` and is then restarted.
    """

    def run_query(start_query, target_lake):
        stream_df = read_trip_stream(
            spark, str(tmp_path), sql_schema(COLUMNS["delivered_trips"])
        )
        start_query(stream_df, target_lake).awaitTermination()

    def process_batches(start_query, table, *batches):
        snapshots = []
        for batch_number, trips in enumerate(batches, start=1):
            pq.write_table(
                to_arrow_table(trips, "delivered_trips"),
                tmp_path / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    run_query(start_query, FailingWriteLake(lake, table))
            run_query(start_query, lake)
            snapshots.append(rows(lake.read(table)))
        return snapshots

    return process_batches


def test_validation_writes_each_row_exactly_once(play, lake):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(minutes=0),
        make_trip(total_amount=math.nan),
    ]
    play(routing.start_validation, routing.LIVE_REJECTED, trips, trips)
    assert_same_rows(
        routing.validation_outcomes(lake),
        [
            ("valid", 4, 54.0),
            ("invalid_time_order", 2, 27.0),
            ("missing_value", 2, 0.0),
        ],
    )


def test_hourly_gold_includes_trips_arriving_weeks_late(spark, play):
    first_batch = [make_trip(), make_trip(datetime(2025, 1, 31, 23))]
    late_batch = [make_trip(fare_amount=10.01), make_trip(datetime(2025, 1, 1))]
    before, after = play(
        demand.start_hourly_demand, demand.LIVE_HOURLY, first_batch, late_batch
    )
    assert_same_rows(before, gold_hourly_demand(make_silver_df(spark, first_batch)))
    assert_same_rows(
        after, gold_hourly_demand(make_silver_df(spark, first_batch + late_batch))
    )


def test_zone_reenters_leaderboard_with_cumulative_totals(spark, play):
    lookup_df = frame(
        spark, [make_zone(1, "One"), make_zone(2, "Two")], "bronze_lookup"
    )
    snapshots = play(
        lambda stream_df, lake: demand.start_zone_leaderboard(
            stream_df, lake, lookup_df, k=1
        ),
        demand.LEADERBOARD,
        [make_trip(route=(1, 1)), make_trip(route=(3, 1), total_amount=500.0)],
        [make_trip(route=(2, 1), total_amount=20.0)],
        [make_trip(route=(1, 1))],
    )
    assert [[row[4:] for row in snapshot] for snapshot in snapshots] == [
        [("One", 1, 13.5)],
        [("Two", 1, 20.0)],
        [("One", 2, 27.0)],
    ]


def test_sliding_windows_are_updated_in_place(play):
    new_year = datetime(2025, 1, 1)
    first_batch = [make_trip(new_year), make_trip(later(60)), make_trip(later(600))]
    batches = (first_batch, [make_trip(minutes=0)], [make_trip(later(75))])
    *_, windows = play(demand.start_sliding_demand, demand.SLIDING_DEMAND, *batches)
    counts = {start: trip_count for _, start, _, trip_count, *_ in windows}
    assert len(windows) == 13 and sum(counts.values()) == 16
    assert [counts[later(minutes)] for minutes in (15, 30, 45, 60, 75)] == [
        1,
        2,
        2,
        2,
        1,
    ]
    assert min(counts) == new_year - timedelta(minutes=45)


def test_late_trip_merges_two_busy_periods(play):
    after_session_gap = later(30) + timedelta(microseconds=1)
    first_batch = [
        make_trip(later(0)),
        make_trip(later(20)),
        make_trip(after_session_gap),
    ]
    before, after = play(
        demand.start_busy_spells,
        demand.BUSY_PERIODS,
        first_batch,
        [make_trip(later(10))],
    )
    assert len(before) == 3
    assert_same_rows(
        after,
        [
            (10, later(0), later(20), 3, 40.5),
            (10, after_session_gap, after_session_gap, 1, 13.5),
        ],
    )


def test_deduplication_drops_resent_trips_and_keeps_reversals(play, lake):
    null_keys = {PICKUP: None, "vendorid": None}
    first_batch = [
        make_trip(),
        make_trip(),
        make_trip(**null_keys, fare_amount=math.nan),
    ]
    second_batch = [make_trip(tip_amount=9.0), make_trip(**null_keys, fare_amount=None)]
    second_batch += [make_trip(fare_amount=-10.0), make_trip(datetime(2009, 1, 1))]
    play(
        dedup.start_deduplication,
        dedup.UNIQUE_TRIPS,
        [{**row, "delivery_id": 1} for row in first_batch],
        [{**row, "delivery_id": 2} for row in second_batch],
    )
    assert_same_rows(
        lake.read(dedup.UNIQUE_TRIPS).select(
            "delivery_id", "fare_amount", "tip_amount"
        ),
        [(1, 10.0, 2.0), (1, None, 2.0), (2, -10.0, 2.0), (2, 10.0, 2.0)],
    )


def test_compaction_sorts_by_pickup_and_preserves_deduplication_state(play, lake):
    batches = [
        [make_trip(later(n)) for n in minutes]
        for minutes in ([5, 1], [4, 2], [1, 2, 3])
    ]
    start_query = partial(dedup.start_deduplication, compact_every=2)
    *_, stored_rows = play(start_query, dedup.UNIQUE_TRIPS, *batches)
    pickups_per_file = (
        pq.ParquetFile(file).read()[PICKUP]
        for file in list_data_files(lake, dedup.UNIQUE_TRIPS)
    )
    assert sorted(pickups.to_pylist() for pickups in pickups_per_file) == [
        [*map(later, (1, 2, 4, 5))],
        [later(3)],
    ]
    assert len(stored_rows) == 5


def test_deduplication_scans_only_stored_trips_near_batch_pickup_times(
    spark, lake, tmp_path
):
    history = [
        make_trip(later(n * 7919 % 100_000 / 50), delivery_id=1) for n in range(100_000)
    ]
    for batch_number, trips in enumerate(
        [history, [history[0], make_trip(later(1 / 7))]]
    ):
        pq.write_table(
            to_arrow_table(trips, "delivered_trips"),
            tmp_path / f"{batch_number}.parquet",
        )
        stream_df = read_trip_stream(
            spark, str(tmp_path), sql_schema(COLUMNS["delivered_trips"])
        )
        with measured(spark) as metrics:
            dedup.start_deduplication(stream_df, lake).awaitTermination()
    assert metrics["read"] < len(history) / 3
    assert lake.read(dedup.UNIQUE_TRIPS).count() == len(history) + 1


def test_deduplication_keeps_one_complete_record_per_trip(spark, any_data):
    result_df = stream_resent_trip_dedup(spark, any_data)
    columns = (
        finite_or_null(name) if name == "fare_amount" else name
        for name in result_df.columns
    )
    source_rows = run_duckdb(
        any_data, f"SELECT {', '.join(columns)} FROM delivered_trips"
    ).fetchall()
    source_rows, deduped_rows = set(map(comparable, source_rows)), list(
        map(comparable, rows(result_df))
    )
    assert set(deduped_rows) <= source_rows
    assert sorted(row[:6] for row in deduped_rows) == sorted(
        {row[:6] for row in source_rows}
    )


def test_trip_is_late_only_when_delay_exceeds_two_days(spark, play, lake):
    deliveries_df = frame(spark, [make_delivery(1, "a", landed_day=3)], "deliveries")
    cutoff = datetime(2025, 2, 1)
    dropoffs = [cutoff, datetime(2025, 3, 1), cutoff - timedelta(microseconds=1), None]
    trips = [make_trip(delivery_id=1, **{DROPOFF: ts}) for ts in dropoffs] + [
        make_trip(delivery_id=2)
    ]
    play(
        lambda stream_df, lake: routing.start_lateness_routing(
            stream_df, lake, lambda: deliveries_df
        ),
        routing.LATE_TRIPS,
        trips,
        trips,
    )
    assert rows(lake.read(routing.ON_TIME_TRIPS).groupBy("lane").count()) == [
        ("on_time", 4)
    ]
    assert_same_rows(
        lake.read(routing.LATE_TRIPS).groupBy("lane").count(),
        [("late", 2), ("undated", 4)],
    )


def test_running_stream_reads_deliveries_logged_after_startup(spark, lake, tmp_path):
    deliveries = []
    stream_df = read_trip_stream(
        spark, str(tmp_path), sql_schema(COLUMNS["delivered_trips"])
    )
    read_deliveries = partial(frame, spark, deliveries, "deliveries")
    query = routing.start_lateness_routing(
        stream_df, lake, read_deliveries, every="1 second"
    )
    try:
        deliveries.append(make_delivery(1, "a"))
        pq.write_table(
            to_arrow_table([make_trip(delivery_id=1)], "delivered_trips"),
            tmp_path / "_landing",
        )
        (tmp_path / "_landing").rename(tmp_path / "1.parquet")
        query.processAllAvailable()
        query.processAllAvailable()  # The first call may use a listing that predates the file
    finally:
        query.stop()
    assert rows(lake.read(routing.LATE_TRIPS).select("lane")) == [("late",)]
