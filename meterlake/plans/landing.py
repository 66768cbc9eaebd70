"""Ingest raw files into the Bronze layer without filtering."""

from dataclasses import replace
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.literals import sql_name
from meterlake.operators.zone_lines import parse_zone_lines
from meterlake.schemas import TRIP_COLUMNS, ZONE_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.layouts import parquet_layouts
from meterlake.sources.tables import BRONZE_LOOKUP, BRONZE_TRIPS, Table
from meterlake.sources.trips import build_cast_sql, lowercase_column_names

BRONZE_HISTORY = Table(
    "bronze_trips_history",
    "bronze/trips_history",
    {"file_month": "date", **TRIP_COLUMNS},
    partition_by=("file_month",),
)
PARSED_ZONES = Table(
    "parsed_zones", "silver/parsed_zones", {"line_no": "bigint", **ZONE_COLUMNS}
)
MALFORMED_ZONE_LINES = Table(
    "rejected_zone_lines",
    "rejected/zone_lines",
    {"line_no": "bigint", "raw_line": "string"},
)


def _infer_bronze_table(trips: DataFrame) -> Table:
    """Return the Bronze table definition with its schema inferred from ``trips``."""
    return replace(BRONZE_TRIPS, columns=dict(lowercase_column_names(trips).dtypes))


def land_bronze(lake: Lake, trips: DataFrame, lookup: DataFrame) -> None:
    """Write the trips as Parquet and the zones as CSV, and register both tables."""
    run_concurrently(
        lake.spark,
        lambda: lake.replace(_infer_bronze_table(trips), lowercase_column_names(trips)),
        lambda: lake.replace(BRONZE_LOOKUP, lookup),
    )


def register_bronze(lake: Lake, trips_path: str, lookup_path: str) -> None:
    """Register the trip and zone files as external tables, without copying them.

    If the trip files have conflicting column types, each schema is registered as a separate table,
    and Bronze trips becomes a view that casts them to the current schema and unions them.
    """
    lake.register(BRONZE_LOOKUP, lookup_path)
    layouts = parquet_layouts(lake.spark, trips_path)
    tables = [_infer_bronze_table(layout.rows) for layout in layouts]
    if len(layouts) == 1:
        lake.register(tables[0], trips_path)
        return
    target_schema = {
        name: dtype for table in tables for name, dtype in table.columns.items()
    } | TRIP_COLUMNS
    selects = []
    for index, (table, layout) in enumerate(zip(tables, layouts), start=1):
        layout_table = table.variant(f"layout_{index}")
        base_dir = commonprefix(layout.paths).rpartition("/")[0] + "/"
        relative_paths = ",".join(path.removeprefix(base_dir) for path in layout.paths)
        lake.register(layout_table, f"{base_dir}{{{relative_paths}}}")
        columns = (
            f"{build_cast_sql(sql_name(name), layout_table.columns.get(name), dtype)} AS {sql_name(name)}"
            for name, dtype in target_schema.items()
        )
        selects.append(f"SELECT {', '.join(columns)} FROM {lake.name(layout_table)}")
    lake.register_view(BRONZE_TRIPS, " UNION ALL ".join(selects))


def land_months(lake: Lake, trips: DataFrame) -> DataFrame:
    """Write conformed trips, overwriting only the ``file_month`` partitions in the input."""
    return lake.replace_partitions(BRONZE_HISTORY, trips)


def ingest_zone_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write valid zone lines as typed rows and malformed ones as text; return all parsed lines."""
    parsed = parse_zone_lines(lines)
    status = F.col("status")
    run_concurrently(
        lake.spark,
        lambda: lake.replace(PARSED_ZONES, parsed.filter(status == "ok")),
        lambda: lake.replace(
            MALFORMED_ZONE_LINES, parsed.filter(status == "malformed")
        ),
    )
    return parsed
