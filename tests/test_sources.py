"""Tests for reading and landing trip files and zone CSVs."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.operators.columns import schema_drift
from meterlake.plans.landing import (
    BRONZE_HISTORY,
    MALFORMED_ZONE_LINES,
    PARSED_ZONES,
    ingest_zone_lines,
    land_bronze,
    land_months,
)
from meterlake.queries.lake import bronze_landing, zone_csv_ingest
from meterlake.queries.quality import schema_drift_report
from meterlake.schemas import REQUIRED_COLUMNS, TRIP_COLUMNS
from meterlake.sources.csv_files import export_csv, scan_lookup
from meterlake.sources.dataset import read_table
from meterlake.sources.tables import BRONZE_LOOKUP
from meterlake.sources.trips import conform_trips, scan_trips
from tests.datasets import COLUMNS, EDGE_CASE_NAMES, frame, make_trip, make_zone
from tests.support import assert_same_rows, list_data_files, run_duckdb, rows


def test_scan_trips_unions_files_with_different_schemas(spark, tmp_path):
    passenger_counts = (2.0, 1.5, math.nan, 2.0**63)
    old_df = (
        frame(
            spark,
            [make_trip(passenger_count=count) for count in passenger_counts],
            "archive_trips",
        )
        .withColumn("pulocationid", F.col("pulocationid").cast("int"))
        .withColumnsRenamed({"pulocationid": "PULocationID", "file_month": "odd.name"})
    )
    old_df.write.parquet(f"{tmp_path}/old")
    frame(spark, [make_trip(cbd_congestion_fee=0.75)]).write.parquet(f"{tmp_path}/new")

    trips_df = scan_trips(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert dict(trips_df.dtypes) == {"odd.name": "date", **TRIP_COLUMNS}
    assert_same_rows(
        trips_df.select("passenger_count", "cbd_congestion_fee"),
        [(2, None), (None, None), (None, None), (None, None), (1, 0.75)],
    )


def test_conform_trips_raises_only_for_missing_required_columns(spark):
    trips_df = frame(spark, [make_trip()]).select(*REQUIRED_COLUMNS)
    assert conform_trips(trips_df).count() == 1
    with pytest.raises(ValueError, match="tolls_amount"):
        conform_trips(trips_df.drop("tolls_amount"))


def test_reloading_month_overwrites_only_its_partition(spark, lake):
    def make_month_df(month, trip_count):
        trips = [make_trip(file_month=date(2024, month, 1))] * trip_count
        return conform_trips(frame(spark, trips, "archive_trips"))

    land_months(lake, make_month_df(10, 1).union(make_month_df(11, 3)))
    october_files = {
        path for path in list_data_files(lake, BRONZE_HISTORY) if "2024-10" in str(path)
    }
    history_df = land_months(lake, make_month_df(11, 2))
    assert_same_rows(
        history_df.groupBy(F.month("file_month")).count(), [(10, 1), (11, 2)]
    )
    assert october_files < list_data_files(lake, BRONZE_HISTORY)


def test_land_bronze_round_trips_edge_case_names_and_overwrites_previous_load(
    spark, lake
):
    lookup_df = frame(
        spark,
        [make_zone(n, name) for n, name in enumerate(EDGE_CASE_NAMES)],
        "bronze_lookup",
    )
    land_bronze(lake, frame(spark, [make_trip()]), lookup_df.limit(2))
    land_bronze(
        lake,
        frame(spark, [make_trip()] * 2).withColumn("New_Fee", F.lit(1.0)),
        lookup_df,
    )
    assert_same_rows(spark.table(lake.name(BRONZE_LOOKUP)), lookup_df)
    assert (
        rows(spark.sql(f"SELECT new_fee FROM {lake.database}.bronze_trips"))
        == [(1.0,)] * 2
    )


def test_scan_lookup_handles_alternate_header_and_crlf(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'"LocationID","Borough","zone_name"\r\n1,"N/A","A ""B"", C"\r\n2,,x\r\n'
    )
    zones_df = scan_lookup(spark, str(path))
    assert rows(zones_df) == [(1, "N/A", 'A "B", C', None), (2, None, "x", None)]


def test_export_writes_single_fully_quoted_file_in_report_order(spark, tmp_path):
    report_df = frame(
        spark, [make_zone(1, 'A "B", C'), make_zone(2, " é ")], "bronze_lookup"
    )
    (tmp_path / "unrelated.txt").write_text("stays")
    export_csv(report_df, str(tmp_path), "zones")
    export_csv(
        report_df.select("locationid", "zone").orderBy("zone"), str(tmp_path), "zones"
    )
    [file] = (tmp_path / "zones").glob("*.csv")
    assert (
        file.read_text("utf-8") == '"locationid","zone"\n"2"," é "\n"1","A ""B"", C"\n'
    )
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize(
    ("zones", "body"), [([], ""), ([make_zone(1, None)], '"1",""\n')]
)
def test_export_quotes_nulls_and_always_writes_header(spark, tmp_path, zones, body):
    report_df = frame(spark, zones, "bronze_lookup").select("locationid", "zone")
    assert_same_rows(export_csv(report_df, str(tmp_path), "zones"), report_df)
    [file] = (tmp_path / "zones").glob("*.csv")
    assert file.read_text() == '"locationid","zone"\n' + body


def test_landing_report_lists_every_column(spark, any_data):
    expected = [
        (table, name, position, dtype, *run_duckdb(any_data, count_sql).fetchall()[0])
        for table in ("bronze_trips", "bronze_lookup")
        for position, (name, dtype) in enumerate(COLUMNS[table].items(), start=1)
        for count_sql in [
            f"SELECT count(*), count(nullif({name}::VARCHAR, '')) FROM {table}"
        ]
    ]
    assert_same_rows(bronze_landing(spark, any_data), expected)


def test_schema_drift_report_detects_changes_from_archive(spark, any_data):
    report = {
        row.col_name: row for row in schema_drift_report(spark, any_data).collect()
    }
    assert {name: row.drift for name, row in report.items() if row.drift != "same"} == {
        "cbd_congestion_fee": "added",
        "passenger_count": "retyped",
        "ratecodeid": "retyped",
    }
    assert {name for name, row in report.items() if row.required} == set(
        REQUIRED_COLUMNS
    )
    null_counts = run_duckdb(
        any_data, "SELECT count(*) - count(COLUMNS(*)) FROM bronze_trips"
    ).fetchall()
    assert [tuple(report[name].new_nulls for name in TRIP_COLUMNS)] == null_counts


def test_schema_drift_ignores_case_and_does_not_count_nan_as_null(spark):
    old_df = spark.sql("SELECT double('nan') AS Fare_Amount, string(NULL) AS gone")
    new_df = spark.sql("SELECT double(NULL) AS fare_amount")
    assert_same_rows(
        schema_drift(old_df, new_df),
        [
            ("fare_amount", "double", "double", "same", True, 0, 1),
            ("gone", "string", None, "removed", False, 1, None),
        ],
    )


def reference_parse_line(line: str) -> tuple:
    """Parse a zone CSV line by splitting on unquoted commas and validating each field."""
    fields, in_quotes = [[]], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append([])
        else:
            fields[-1].append(character)
    values = []
    for field in map("".join, fields):
        if '"' not in field:
            values.append(field)
        elif field[0] == field[1:][-1:] == '"' and '"' not in field[1:-1].replace(
            '""', ""
        ):
            values.append(field[1:-1].replace('""', '"'))

    raw_id = values[0] if len(values) == len(fields) == 4 else ""
    if raw_id.isascii() and raw_id.isdigit() and len(raw_id) <= 18:
        return ("ok", int(raw_id), *(value or None for value in values[1:]))
    status = (
        "header" if raw_id.isascii() and raw_id.lower() == "locationid" else "malformed"
    )
    return (status if line else "blank", None, None, None, None)


def test_zone_lines_are_parsed_strictly(spark, any_data):
    lines = rows(read_table(spark, any_data, "lookup_lines"))
    expected = [(line_no, *reference_parse_line(line)) for line_no, line in lines]
    assert_same_rows(zone_csv_ingest(spark, any_data), expected)


def test_valid_zone_lines_are_stored_typed_and_malformed_lines_raw(spark, lake):
    raw_lines = ["locationid,b,z,s", "7,North,,Core", '8,"North', ""]
    records = [
        {"line_no": line_no, "raw_line": line} for line_no, line in enumerate(raw_lines)
    ]
    ingest_zone_lines(lake, frame(spark, records, "lookup_lines"))
    assert rows(lake.read(PARSED_ZONES)) == [(1, 7, "North", None, "Core")]
    assert rows(lake.read(MALFORMED_ZONE_LINES)) == [(2, '8,"North')]
