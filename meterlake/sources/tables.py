"""Definitions of the lake's main tables. Job-specific tables are defined alongside their jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from meterlake.functions.literals import sql_name, sql_schema
from meterlake.schemas import (
    AUDITED_COLUMNS,
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    ZONE_COLUMNS,
    trip_columns,
)
from meterlake.sources.csv_files import EXACT_CSV_OPTIONS


@dataclass(frozen=True)
class Table:
    """A table definition: catalog name, path relative to the lake root, schema and file format."""

    name: str
    folder: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": "snappy"}
    )

    @property
    def schema(self) -> str:
        return sql_schema(self.columns)

    def project(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types."""
        casts = (
            f"CAST({sql_name(name)} AS {dtype})" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts).toDF(*self.columns)

    def variant(
        self, suffix: str, partition_by: tuple[str, ...] = (), **columns: str
    ) -> "Table":
        """Derive a job-specific table with a name suffix and extra columns and partition keys."""
        return replace(
            self,
            name=f"{self.name}_{suffix}",
            folder=f"{self.folder}_{suffix}",
            columns={**self.columns, **columns},
            partition_by=(*self.partition_by, *partition_by),
        )


BRONZE_TRIPS = Table("bronze_trips", "bronze/trips", TRIP_COLUMNS)

BRONZE_LOOKUP = Table(
    "bronze_lookup",
    "bronze/lookup",
    ZONE_COLUMNS,
    format="csv",
    options=EXACT_CSV_OPTIONS,
)

SILVER = Table(
    "silver_trips",
    "silver/trips",
    {
        **trip_columns(*REQUIRED_COLUMNS),
        "passenger_count": "int",
        "pickup_date": "date",
        "pickup_hour": "bigint",
        "pickup_dow": "bigint",
        "trip_minutes": "double",
        "tip_pct_of_fare": "double",
        "pickup_year": "bigint",
        "pickup_month": "bigint",
    },
    partition_by=("pickup_year", "pickup_month"),
)

REJECTED = Table(
    "rejected_trips",
    "rejected/trips",
    {**trip_columns(*AUDITED_COLUMNS), "rejection_reason": "string"},
)

GOLD_HOURLY = Table(
    "gold_hourly_demand",
    "gold/hourly_demand",
    {
        "pickup_date": "date",
        "pickup_hour": "bigint",
        "pickup_dow": "bigint",
        "trip_count": "bigint",
        "avg_fare": "double",
        "avg_distance": "double",
        "avg_trip_minutes": "double",
        "total_revenue": "double",
    },
)

GOLD_ZONES = Table(
    "gold_zone_performance",
    "gold/zone_performance",
    {
        "borough": "string",
        "zone": "string",
        "location_id": "bigint",
        "trip_count": "bigint",
        "total_revenue": "double",
        "avg_fare": "double",
        "avg_tip": "double",
        "avg_distance": "double",
        "revenue_per_trip": "double",
    },
)

GOLD_PAYMENTS = Table(
    "gold_payment_analysis",
    "gold/payment_analysis",
    {
        "payment_type": "bigint",
        "payment_label": "string",
        "trip_count": "bigint",
        "pct_of_trips": "double",
        "avg_fare": "double",
        "avg_tip": "double",
        "tip_pct_of_fare": "double",
        "total_revenue": "double",
    },
)

ROUTE_SKETCHES = Table(
    "daily_route_sketches",
    "gold/daily_route_sketches",
    {"pickup_date": "date", "trip_count": "bigint", "routes": "binary"},
)
