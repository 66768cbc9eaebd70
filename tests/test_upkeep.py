"""Table maintenance jobs give the same result when rerun, rebatched or resumed after a failure."""

from datetime import date, datetime, timedelta

import pytest

from meterlake.functions.wallclock import Month
from meterlake.operators.rules import FILE_MONTH_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.plans import backfill, delivery_load, late_merge, zone_merge
from meterlake.plans.compaction import compact
from meterlake.plans.refresh import build_split_outputs, store
from meterlake.plans.replay import replay_rejected
from meterlake.queries.upkeep import incremental_delivery_load
from meterlake.sources.lake import Lake, RowCountError
from meterlake.sources.tables import REJECTED, SILVER
from meterlake.sources.trips import conform_trips
from tests.datasets import (
    MONDAY,
    make_delivery,
    frame,
    make_revision,
    make_silver_df,
    make_trip,
    write,
    make_zone,
)
from tests.support import (
    Stopped,
    FailingWriteLake,
    assert_same_rows,
    list_data_files,
    rows,
)

OCTOBER = Month(2024, 10)
NOVEMBER = Month(2024, 11)


def make_monthly_trips(
    spark, month: Month, valid_count: int, out_of_month_count: int = 0
):
    valid_trip = make_trip(
        datetime(month.year, month.number, 9), file_month=month.start
    )
    out_of_month_trip = make_trip(
        datetime(2024, 11, 1) - timedelta(month == NOVEMBER), file_month=month.start
    )
    return conform_trips(
        frame(
            spark,
            [valid_trip] * valid_count + [out_of_month_trip] * out_of_month_count,
            "archive_trips",
        )
    )


def get_monthly_counts(lake: Lake) -> dict:
    return {row[0].month: row[1:5] for row in rows(backfill.backfill_status(lake))}


def test_interrupted_backfill_resumes_only_remaining_months(spark, lake):
    trips_df = make_monthly_trips(spark, OCTOBER, 2, 1).union(
        make_monthly_trips(spark, NOVEMBER, 3, 2)
    )
    with pytest.raises(Stopped):
        backfill.backfill(
            FailingWriteLake(lake, backfill.SILVER_HISTORY, 1),
            trips_df,
            months_at_once=1,
        )
    assert backfill.backfill(lake, trips_df) == [NOVEMBER]
    assert backfill.backfill(lake, trips_df) == []
    assert get_monthly_counts(lake) == {10: (3, 2, 1, 1), 11: (5, 3, 2, 1)}
    assert_same_rows(
        lake.read(backfill.REJECTED_HISTORY).select("rejection_reason").distinct(),
        [("outside_october_2024",), ("outside_november_2024",)],
    )

    october_files = {
        file
        for file in list_data_files(lake, backfill.SILVER_HISTORY)
        if "=10" in str(file)
    }
    backfill.backfill(lake, make_monthly_trips(spark, NOVEMBER, 0, 1), [NOVEMBER])
    assert get_monthly_counts(lake) == {10: (3, 2, 1, 1), 11: (1, 0, 1, 0)}
    assert october_files and october_files <= list_data_files(
        lake, backfill.SILVER_HISTORY
    )


def test_backfill_does_not_write_gold_when_reconciliation_fails(spark, lake):
    class LossyLake(Lake):
        def replace_partitions(self, table, df, partitions=()):
            return super().replace_partitions(table, df.limit(1), partitions)

    with pytest.raises(RowCountError):
        lossy_lake = LossyLake(spark, lake.root.path, lake.database)
        backfill.backfill(lossy_lake, make_monthly_trips(spark, OCTOBER, 2))
    assert not lake.exists(backfill.HOURLY_HISTORY)


# File "a" is corrected, "b" is withdrawn by an empty upload, and an outdated "c" is logged late.
UPLOADS = [
    make_delivery(1, "a", 1),
    make_delivery(2, "b", 1),
    make_delivery(7, "c", 2),
    make_delivery(4, "a", 3),
    make_delivery(5, "b", 3),
    make_delivery(6, "c", 2),
]
UPLOADED_TRIPS = [
    *[make_trip(delivery_id=1), make_trip(delivery_id=1, minutes=0)] * 2,
    make_trip(datetime(2025, 1, 9), delivery_id=2),
    *[make_trip(delivery_id=7), make_trip(delivery_id=7, minutes=0)] * 2,
    make_trip(delivery_id=4, total_amount=20.0, fare_amount=10.01),
    make_trip(datetime(2025, 1, 20), delivery_id=4),
    make_trip(delivery_id=6),
    make_trip(delivery_id=99),
]


def make_uploads(spark, start: int, end: int):
    deliveries_df = frame(spark, UPLOADS[start:end], "deliveries")
    return deliveries_df, frame(spark, UPLOADED_TRIPS, "delivered_trips")


@pytest.mark.parametrize(
    "table",
    [delivery_load.DELIVERED_SILVER, delivery_load.LOADED_DELIVERIES],
    ids=lambda table: table.name,
)
def test_interrupted_delivery_load_resumes_without_data_loss_or_duplicates(
    spark, lake, table
):
    assert delivery_load.load_deliveries(lake, *make_uploads(spark, 0, 3)) == 3
    with pytest.raises(Stopped):
        delivery_load.load_deliveries(
            FailingWriteLake(lake, table), *make_uploads(spark, 0, 5)
        )
    assert delivery_load.load_deliveries(lake, *make_uploads(spark, 0, 6)) == 3

    files_before = list_data_files(lake, delivery_load.DELIVERED_SILVER)
    assert delivery_load.load_deliveries(lake, *make_uploads(spark, 0, 6)) == 0
    assert list_data_files(lake, delivery_load.DELIVERED_SILVER) == files_before
    assert_same_rows(
        delivery_load.delivery_status(lake),
        [("a", 4, 2, 2, 0, 33.5), ("b", 5, 2, 0, 0, 0.0), ("c", 7, 2, 2, 2, 27.0)],
    )
    assert lake.read(delivery_load.DELIVERED_SILVER).count() == 4


@pytest.mark.parametrize(
    "table",
    [late_merge.MERGED_HOURLY, late_merge.HOURLY_SUMS],
    ids=lambda table: table.name,
)
def test_redelivery_retracts_superseded_trips_from_hourly_gold(spark, lake, table):
    late_merge.initialize_hourly_table(
        lake, make_silver_df(spark, [make_trip(fare_amount=10.01)])
    )
    assert late_merge.merge_late_trips(lake, *make_uploads(spark, 0, 3)).count() == 2
    with pytest.raises(Stopped):
        late_merge.merge_late_trips(
            FailingWriteLake(lake, table), *make_uploads(spark, 3, 6)
        )
    late_merge.merge_late_trips(lake, *make_uploads(spark, 3, 6))

    files_before = list_data_files(lake, late_merge.MERGED_HOURLY)
    assert_same_rows(
        late_merge.merge_late_trips(lake, *make_uploads(spark, 0, 3)),
        [
            (date(2025, 1, 6), 8, 1, 4, 10.01, 2.0, 12.5, 60.5, 3),
            (date(2025, 1, 20), 0, 1, 1, 10.0, 2.0, 12.5, 13.5, 1),
        ],
    )
    assert list_data_files(lake, late_merge.MERGED_HOURLY) == files_before


def test_zone_revision_merge_is_order_independent(spark, lake):
    older_batch = [
        make_revision(9, 1, MONDAY, "Stale"),
        make_revision(8, 3, MONDAY, retired=True),
    ]
    tuesday = MONDAY + timedelta(1)
    newer_batch = [
        make_revision(2, 1, tuesday, retired=True),
        make_revision(1, 3, tuesday, None),
    ]
    for batches in (
        [older_batch, newer_batch],
        [newer_batch, older_batch, older_batch],
    ):
        zone_merge.initialize_zone_table(
            lake, frame(spark, [make_zone(1), make_zone(2)], "bronze_lookup")
        )
        for batch in batches:
            merged_df = zone_merge.merge_zone_revisions(
                lake, frame(spark, batch, "zone_revisions")
            )
        assert_same_rows(
            merged_df,
            [(2, "North", "Plain", "Core", None), (3, "North", None, "Core", 1)],
        )


@pytest.mark.parametrize("stop", ["none", "while appending", "while rewriting"])
def test_replay_matches_full_refresh_under_relaxed_rules(spark, lake, stop):
    relaxed_rules = TripRules(allow_missing_passengers=True)
    recoverable_trip = make_trip(passenger_count=None, tolls_amount=6.94)
    unrecoverable_trips = [
        make_trip(passenger_count=0),
        make_trip(passenger_count=None, route=(0, 1)),
    ]
    bronze_df = frame(
        spark, [make_trip(), *[recoverable_trip] * 3, *unrecoverable_trips]
    )
    store(lake, build_split_outputs(bronze_df))
    if stop == "while appending":
        lake.append(
            SILVER, silver_trips(frame(spark, [recoverable_trip]), relaxed_rules)
        )
    if stop == "while rewriting":
        with pytest.raises(Stopped):
            replay_rejected(FailingWriteLake(lake, REJECTED), bronze_df, relaxed_rules)

    assert tuple(replay_rejected(lake, bronze_df, relaxed_rules)) == (
        6,
        4,
        2,
        6,
        "PASS",
    )
    assert_same_rows(lake.read(SILVER), silver_trips(bronze_df, relaxed_rules))
    assert_same_rows(lake.read(REJECTED), rejected_trips(bronze_df, relaxed_rules))

    files_before = list_data_files(lake, SILVER) | list_data_files(lake, REJECTED)
    replay_rejected(lake, bronze_df, relaxed_rules)
    assert (
        list_data_files(lake, SILVER) | list_data_files(lake, REJECTED) == files_before
    )


def test_replay_does_not_rewrite_files_with_unchanged_validation_results(spark, lake):
    unrecoverable_trips = [make_trip(passenger_count=0)]
    recoverable_trips = [make_trip(passenger_count=None)]
    store(lake, build_split_outputs(frame(spark, unrecoverable_trips)))
    unaffected_files = list_data_files(lake, REJECTED)
    lake.append(REJECTED, rejected_trips(frame(spark, recoverable_trips)))
    bronze_df = frame(spark, unrecoverable_trips + recoverable_trips)
    relaxed_rules = TripRules(allow_missing_passengers=True)
    assert tuple(replay_rejected(lake, bronze_df, relaxed_rules)) == (
        2,
        1,
        1,
        2,
        "PASS",
    )
    assert unaffected_files <= list_data_files(lake, REJECTED)


def test_interrupted_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, lake
):
    october_df = silver_trips(
        make_monthly_trips(spark, OCTOBER, 2), FILE_MONTH_RULES
    ).coalesce(1)
    november_df = silver_trips(
        make_monthly_trips(spark, NOVEMBER, 3), FILE_MONTH_RULES
    ).coalesce(1)
    for batch_df in (october_df, october_df, october_df, november_df):
        lake.append(SILVER, batch_df)
    rows_before = rows(lake.read(SILVER))
    november_files = {
        file
        for file in list_data_files(lake, SILVER)
        if "pickup_month=11" in file.parts
    }

    with pytest.raises(Stopped):
        compact(FailingWriteLake(lake, SILVER))
    assert_same_rows(
        compact(lake).select("pickup_month", "files_after"), [(10, 1), (11, 1)]
    )
    assert_same_rows(lake.read(SILVER), rows_before)
    assert (
        november_files < list_data_files(lake, SILVER)
        and len(list_data_files(lake, SILVER)) == 2
    )


def test_compaction_skips_large_files_and_aborts_on_row_loss(spark, lake):
    class LossyLake(Lake):
        def _writer(self, table, df):
            return super()._writer(table, df.limit(1))

    trips = [
        make_trip(MONDAY + timedelta(seconds=n), fare_amount=1 + n / 7)
        for n in range(3000)
    ]
    lake.append(SILVER, make_silver_df(spark, trips).coalesce(1))
    [large_file] = list_data_files(lake, SILVER)
    for _ in range(3):
        lake.append(SILVER, make_silver_df(spark, [make_trip()]))
    files_before = list_data_files(lake, SILVER)
    target_bytes = large_file.stat().st_size

    with pytest.raises(RowCountError, match="1 of 3"):
        compact(LossyLake(spark, lake.root.path, lake.database), SILVER, target_bytes)
    assert list_data_files(lake, SILVER) == files_before
    assert rows(compact(lake, SILVER, target_bytes)) == [(2025, 1, 4, 2)]
    assert list_data_files(lake, SILVER) & files_before == {large_file}
    assert spark.table(lake.name(SILVER)).count() == 3003


def test_redelivery_rewrites_only_files_containing_superseded_upload(
    spark, lake, tmp_path
):
    delivery_log = [
        make_delivery(1, "a", 1),
        make_delivery(2, "b", 1),
        make_delivery(3, "a", 2),
    ]
    for delivery_id in (1, 2, 3):
        upload_df = frame(
            spark, [make_trip(delivery_id=delivery_id)], "delivered_trips"
        )
        upload_df.write.parquet(str(tmp_path), mode="append")
    delivered_df = spark.read.parquet(str(tmp_path))
    file_snapshots = []
    for deliveries in (delivery_log[:2], delivery_log):
        delivery_load.load_deliveries(
            lake, frame(spark, deliveries, "deliveries"), delivered_df
        )
        file_snapshots.append(list_data_files(lake, delivery_load.DELIVERED_SILVER))
    [unaffected_file] = file_snapshots[0] & file_snapshots[1]
    assert rows(spark.read.parquet(str(unaffected_file)).select("delivery_id")) == [
        (2,)
    ]
    assert_same_rows(
        lake.read(delivery_load.DELIVERED_SILVER).select("delivery_id"), [(2,), (3,)]
    )


def test_loads_delivery_with_far_future_timestamp(spark, tmp_path):
    future_delivery = make_delivery(3, "c") | {
        "landed_at": datetime(2999, 1, 1, microsecond=1)
    }
    data = write(
        tmp_path,
        deliveries=[make_delivery(1, "a"), make_delivery(2, "b"), future_delivery],
    )
    assert incremental_delivery_load(spark, data).count() == 3
