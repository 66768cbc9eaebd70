"""Tests for the full refresh: reconciliation before Gold, reruns, and restarts after a failure."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from meterlake.functions.wallclock import Month
from meterlake.operators.demand import period_labels
from meterlake.operators.rules import TripRules
from meterlake.plans.exports import export_reports
from meterlake.plans.landing import land_bronze
from meterlake.plans.refresh import (
    DERIVED_TABLES,
    full_refresh,
    lake_status,
    table_sizes,
)
from meterlake.plans.reports import REPORTS, report
from meterlake.queries.catalog import QUERIES
from meterlake.queries.lake import layer_sizes
from meterlake.sources.dataset import read_trips, read_zones
from meterlake.sources.lake import Lake, RowCountError
from meterlake.sources.tables import (
    BRONZE_LOOKUP,
    BRONZE_TRIPS,
    GOLD_HOURLY,
    GOLD_PAYMENTS,
    GOLD_ZONES,
    REJECTED,
    SILVER,
)
from meterlake.sources.trips import scan_trips
from tests.datasets import to_arrow_table, frame, make_trip, make_zone
from tests.support import (
    Stopped,
    FailingWriteLake,
    assert_same_rows,
    comparable,
    list_data_files,
    rows,
)

TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(route=(11, 10)),
    make_trip(passenger_count=None),
    make_trip(minutes=-1),
]
GOLD_TABLES = (GOLD_HOURLY, GOLD_ZONES, GOLD_PAYMENTS)


def write_source_files(directory, trips=TRIPS) -> tuple[str, str]:
    pq.write_table(to_arrow_table(trips), directory / "trips.parquet")
    (directory / "zones.csv").write_text(
        'id,borough,zone,area\n10,North,"Sq, Upper",\n11,South,B,\n'
    )
    return str(directory / "trips.parquet"), str(directory / "zones.csv")


def snapshot_derived_tables(lake: Lake) -> dict:
    return {
        table.name: sorted(map(comparable, rows(lake.read(table))))
        for table in DERIVED_TABLES
    }


def get_runs_by_table(lake: Lake) -> dict:
    return dict(rows(lake_status(lake).select("table_name", "written_in_run")))


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_source_files(tmp_path_factory.mktemp("landed"))


@pytest.fixture(scope="module")
def refreshed(spark, inputs):
    lake = Lake.scratch(spark)
    assert tuple(full_refresh(lake, *inputs)) == (5, 3, 2, 5, "PASS")
    return lake


def test_every_layer_is_queryable_by_name(spark, refreshed):
    expected = {
        "bronze_trips": 5,
        "bronze_lookup": 2,
        "quality_profile": 1,
        "silver_trips": 3,
    }
    expected |= {"rejected_trips": 2, "gold_zone_performance": 2}
    for name, count in expected.items():
        assert spark.table(f"{refreshed.database}.{name}").count() == count
    partitions = {file.parts[-3:-1] for file in list_data_files(refreshed, SILVER)}
    assert partitions == {("pickup_year=2025", "pickup_month=1")}


def test_table_sizes_match_data_files(refreshed):
    sizes = {
        name: (file_count, size)
        for name, file_count, size in rows(table_sizes(refreshed))
    }
    for table in DERIVED_TABLES:
        files = list_data_files(refreshed, table)
        assert sizes[table.name] == (
            len(files),
            sum(file.stat().st_size for file in files),
        )


def test_gold_tables_are_much_smaller_than_silver(spark, medium_data):
    sizes = dict(rows(layer_sizes(spark, medium_data).select("table_name", "bytes")))
    assert all(0 < sizes[table.name] < sizes[SILVER.name] / 20 for table in GOLD_TABLES)


def test_rerun_rebuilds_identical_tables(refreshed, inputs):
    before = snapshot_derived_tables(refreshed)
    full_refresh(refreshed, *inputs)
    assert snapshot_derived_tables(refreshed) == before
    assert set(get_runs_by_table(refreshed).values()) == {2}


def test_exports_preserve_report_totals_and_row_order(refreshed, tmp_path):
    for _ in range(2):
        totals_df = export_reports(refreshed, str(tmp_path))
    assert {row[2:] for row in rows(totals_df)} == {(3, 40.5)}
    [file] = (tmp_path / "top_zones_by_volume").glob("*.csv")
    reader = csv.DictReader(file.read_text().splitlines())
    exported_rows = [(row["zone"], row["trip_count"]) for row in reader]
    assert exported_rows == [("Sq, Upper", "2"), ("B", "1")]


@pytest.mark.parametrize(
    "table", [SILVER, REJECTED, GOLD_ZONES], ids=lambda table: table.name
)
def test_restart_rebuilds_only_unfinished_tables(lake, inputs, refreshed, table):
    with pytest.raises(Stopped):
        full_refresh(FailingWriteLake(lake, table), *inputs)
    assert table in GOLD_TABLES or not any(map(lake.exists, GOLD_TABLES))
    with pytest.raises(RuntimeError, match="unfinished"):
        export_reports(lake, f"{lake.root.path}/exports")

    full_refresh(lake, *inputs)
    assert snapshot_derived_tables(lake) == snapshot_derived_tables(refreshed)
    rebuilt = [table] if table in GOLD_TABLES else [table, *GOLD_TABLES]
    assert get_runs_by_table(lake) == {
        t.name: 2 if t in rebuilt else 1 for t in DERIVED_TABLES
    }


def test_restart_discards_progress_when_inputs_or_rules_change(lake, tmp_path):
    for trips in (TRIPS, TRIPS * 2):
        with pytest.raises(Stopped):
            full_refresh(
                FailingWriteLake(lake, REJECTED), *write_source_files(tmp_path, trips)
            )
    assert lake.read(SILVER).count() == 6

    paths = str(tmp_path / "trips.parquet"), str(tmp_path / "zones.csv")
    assert (
        full_refresh(lake, *paths, TripRules(allow_missing_passengers=True)).silver_rows
        == 8
    )


def test_silent_row_loss_fails_before_gold_and_next_run_recovers(lake, inputs):
    class LossyLake(Lake):
        def replace(self, table, df):
            return super().replace(table, df.limit(2) if table == SILVER else df)

    with pytest.raises(RowCountError, match="FAIL"):
        full_refresh(LossyLake(lake.spark, lake.root.path, lake.database), *inputs)
    assert not any(map(lake.exists, GOLD_TABLES))
    assert full_refresh(lake, *inputs).reconciliation_status == "PASS"

    with pytest.raises(RowCountError, match="FAIL"):
        full_refresh(LossyLake(lake.spark, lake.root.path, lake.database), *inputs)
    with pytest.raises(RuntimeError, match="failed"):
        export_reports(lake, f"{lake.root.path}/exports")
    (lake.root / "notes/refresh.json").write_text(
        '{"outcome": "PASS", '
    )  # Deliberately truncated
    with pytest.raises(RuntimeError, match="not on record"):
        report(lake, "borough_rollup")


def land_and_refresh(lake: Lake, trips_df, zones_df, rules=TripRules()) -> None:
    land_bronze(lake, trips_df, zones_df)
    full_refresh(lake, lake.path(BRONZE_TRIPS), lake.path(BRONZE_LOOKUP), rules)


def test_lake_persists_month_and_distinguishes_empty_names_from_null(
    spark, lake, tmp_path
):
    zones_df = frame(spark, [make_zone(10, name="", borough=None)], "bronze_lookup")
    february_df = frame(spark, [make_trip(datetime(2025, 2, 3))] * 2800)
    land_and_refresh(lake, february_df, zones_df, TripRules(Month(2025, 2)))
    assert rows(lake.read(GOLD_ZONES).select("zone", "borough")) == [("", None)]
    export_reports(lake, str(tmp_path))
    [file] = (tmp_path / "demand_by_hour").glob("*.csv")
    assert (
        next(csv.DictReader(file.read_text().splitlines()))["avg_trips_per_day"]
        == "100.0"
    )
    assert period_labels(date(2025, 2, 10))[1] == "After congestion pricing (Feb 10-28)"


def test_lake_reports_match_queries_and_read_only_gold_tables(spark, lake, small_data):
    land_and_refresh(lake, read_trips(spark, small_data), read_zones(spark, small_data))
    for name in REPORTS:
        report_df = report(lake, name)
        assert_same_rows(report_df, QUERIES[name](spark, small_data))
        if name not in ("card_tips_by_zone", "demand_by_hour_from_silver"):
            assert {
                f"{lake.database}/gold/" in file for file in report_df.inputFiles()
            } == {True}


@pytest.mark.parametrize(
    "names, retyped", [("abc", True), ("bac", True), ("abc", False)]
)
def test_mixed_schema_files_load_without_data_loss(
    spark, lake, tmp_path, inputs, names, retyped
):
    old = to_arrow_table(
        [make_trip(passenger_count=2)], "archive_trips" if retyped else "bronze_trips"
    )
    old = old.drop_columns("file_month" if retyped else "cbd_congestion_fee")
    new = to_arrow_table([make_trip(cbd_congestion_fee=0.75)]).rename_columns(
        {"airport_fee": "Airport_fee"}
    )
    for name, table in zip(names, (old, new, new)):
        pq.write_table(table, tmp_path / f"trips {name}.parquet")

    assert tuple(full_refresh(lake, str(tmp_path), inputs[1])) == (3, 3, 0, 3, "PASS")
    for trips_df in (
        scan_trips(spark, str(tmp_path)),
        spark.table(lake.name(BRONZE_TRIPS)),
    ):
        actual_df = trips_df.select("passenger_count", "cbd_congestion_fee")
        assert_same_rows(actual_df, [(2, None), (1, 0.75), (1, 0.75)])
