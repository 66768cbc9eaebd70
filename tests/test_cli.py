"""End-to-end CLI tests, from raw file ingestion to lake maintenance."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from meterlake.cli import main
from tests import datasets
from tests.datasets import (
    MONDAY,
    to_arrow_table,
    make_delivery,
    make_revision,
    make_trip,
)


@pytest.fixture
def data(tmp_path):
    (tmp_path / "zones.csv").write_text("id,borough,zone,area\n10,North,Plain,Core\n")
    return datasets.write(
        tmp_path,
        bronze_trips=[
            make_trip(),
            make_trip(passenger_count=None),
            make_trip(fare_amount=5000.0),
        ],
        deliveries=[make_delivery(1, "a")],
        delivered_trips=[make_trip(delivery_id=1)],
        zone_revisions=[make_revision(1, 11, MONDAY)],
    )


@pytest.fixture
def run(spark, lake):
    """Return a helper that runs a CLI command on the lake and returns a table's row count."""

    def run_and_count(table, *args):
        main([*args, "--lake", lake.root.path, "--database", lake.database])
        return spark.table(f"{lake.database}.{table}").count()

    return run_and_count


def test_refreshes_replays_compacts_and_exports_month(run, data, tmp_path):
    trip_args = (
        "--trips",
        f"{data}/bronze_trips.parquet",
        "--require",
        "dear",
        "fare_amount < 999",
    )
    delivery_args = (
        "--log",
        f"{data}/deliveries.parquet",
        "--trips",
        f"{data}/delivered_trips.parquet",
    )
    zone_args = ("--zones", f"{data}/zones.csv")
    assert run("silver_trips", "refresh", *trip_args, *zone_args) == 1
    assert run("silver_trips", "replay", *trip_args, *zone_args) == 2
    assert run("silver_trips", "compact") == 2
    assert run("gold_hourly_demand_merged", "merge-late", *delivery_args) == 1
    assert run("silver_trips_delivered", "load-deliveries", *delivery_args) == 1
    run("gold_hourly_demand", "export", "--to", f"{tmp_path}/reports")
    assert len(list(tmp_path.glob("reports/*/*.csv"))) == 5
    run("gold_hourly_demand", "report", "peak_hours", "--to", f"{tmp_path}/peak")
    assert pq.read_table(tmp_path / "peak")["busiest_trips"].to_pylist() == [2]
    [borough_csv] = tmp_path.glob("reports/borough_rollup/*.csv")
    assert borough_csv.read_text().splitlines()[1] == '"North","2","27.0","13.5"'


def test_backfills_history_and_merges_zones(run, data, tmp_path):
    file_args = ("--file", "2025-01", f"{data}/bronze_trips.parquet")
    assert run("silver_trips_history", "backfill", *file_args) == 2
    zone_args = (
        "--zones",
        f"{data}/zones.csv",
        "--revisions",
        f"{data}/zone_revisions.parquet",
    )
    assert run("zones", "merge-zones", *zone_args) == 2
    (tmp_path / "zones.csv").write_text("id,borough,zone,area\n")
    assert run("zones", "merge-zones", *zone_args) == 2
    assert run("zones", "merge-zones", *zone_args, "--afresh") == 1


def test_streams_process_available_data_and_terminate(run, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow_table([make_trip(delivery_id=1)], "delivered_trips"),
        tmp_path / "inbox/1.parquet",
    )
    inbox_args = ("--inbox", f"{tmp_path}/inbox")
    zone_args = ("--zones", f"{data}/zones.csv")
    log_args = ("--log", f"{data}/deliveries.parquet")
    assert (
        run("zone_leaderboard", "stream", "leaderboard", *inbox_args, *zone_args) == 1
    )
    assert run("late_trips", "stream", "lateness", *inbox_args, *log_args) == 1


def test_query_prints_or_saves_results(spark, data, tmp_path, capsys):
    main(["query", "peak_hours", "--data", data])
    assert "busiest_hour" in capsys.readouterr().out
    main(["query", "demand_by_hour", "--data", data, "--to", f"{tmp_path}/curve"])
    assert spark.read.parquet(f"{tmp_path}/curve").first().total_trips == 2


def test_query_uses_requested_month(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path, bronze_trips=[make_trip(datetime(2025, 2, 3))] * 280 + [make_trip()]
    )
    main(
        [
            "query",
            "demand_by_hour",
            "--data",
            data_dir,
            "--month",
            "2025-02",
            "--to",
            f"{data_dir}/curve",
        ]
    )
    [demand_row] = spark.read.parquet(f"{data_dir}/curve").collect()
    assert (demand_row.total_trips, demand_row.avg_trips_per_day) == (280, 10)
