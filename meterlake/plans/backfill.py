"""Backfill the history tables from monthly files, validating each file against its own month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import money_sum
from meterlake.functions.wallclock import Month
from meterlake.operators.gold import gold_hourly_demand
from meterlake.operators.reconcile import reconcile_row_counts
from meterlake.operators.rules import FILE_MONTH_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake, RowCountError
from meterlake.sources.tables import GOLD_HOURLY, REJECTED, SILVER, Table

_BY_FILE_MONTH = ("file_month",)

SILVER_HISTORY = SILVER.variant("history")
REJECTED_HISTORY = REJECTED.variant("history", _BY_FILE_MONTH, file_month="date")
HOURLY_HISTORY = GOLD_HOURLY.variant("history", _BY_FILE_MONTH, file_month="date")
MONTHLY_RECONCILIATION = Table(
    "monthly_reconciliation",
    "audit/monthly_reconciliation",
    {
        "file_month": "date",
        "bronze_rows": "bigint",
        "silver_rows": "bigint",
        "rejected_rows": "bigint",
        "reconciliation_status": "string",
    },
    _BY_FILE_MONTH,
)


def backfill(
    lake: Lake,
    trips: DataFrame,
    months: Sequence[Month] | None = None,
    rules: TripRules = FILE_MONTH_RULES,
    months_at_once: int = 12,
) -> list[Month]:
    """Load conformed trips that have a ``file_month`` column, and return the months loaded.

    Explicit ``months`` are always reloaded. By default, only input months that no previous run has
    completed are loaded. Partitions for other months are never modified. ``months_at_once`` is the
    batch size: a batch shares each scan, and at most one is reprocessed after an interruption.
    """
    if months is None:
        input_months = (
            Month.of(day) for (day,) in trips.select("file_month").distinct().collect()
        )
        months = [month for month in input_months if not lake.read_note(_note(month))]
    months = sorted(set(months))
    for start in range(0, len(months), months_at_once):
        _load_months(lake, trips, months[start : start + months_at_once], rules)
    return months


def _note(month: Month) -> str:
    return f"backfill.{month.start}"


def _add_file_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn(
        "file_month", F.expr("make_date(pickup_year, pickup_month, 1)")
    )


def _load_months(
    lake: Lake, trips: DataFrame, months: Sequence[Month], rules: TripRules
) -> None:
    for month in months:
        lake.write_note(_note(month), {})
    file_month_partitions = [{"file_month": month.start} for month in months]
    pickup_partitions = [
        {"pickup_year": month.year, "pickup_month": month.number} for month in months
    ]

    month_literals = ", ".join(f"DATE '{month.start}'" for month in months)
    bronze = trips.filter(f"file_month IN ({month_literals})")
    invalid_trips = rejected_trips(bronze, rules, keep=_BY_FILE_MONTH)
    silver, rejected = run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(
            SILVER_HISTORY, silver_trips(bronze, rules), pickup_partitions
        ),
        lambda: lake.replace_partitions(
            REJECTED_HISTORY, invalid_trips, file_month_partitions
        ),
    )

    counts = reconcile_row_counts(
        bronze, _add_file_month(silver), rejected, _BY_FILE_MONTH
    )
    reconciliation = lake.replace_partitions(
        MONTHLY_RECONCILIATION, counts, file_month_partitions
    )
    if failed_check := reconciliation.filter("reconciliation_status <> 'PASS'").first():
        raise RowCountError(
            f"Silver plus Rejected differs from Bronze: {failed_check.asDict()}"
        )

    hourly = gold_hourly_demand(silver).withColumn(
        "file_month", F.trunc("pickup_date", "month")
    )
    lake.replace_partitions(HOURLY_HISTORY, hourly, file_month_partitions)
    for month in months:
        lake.write_note(_note(month), {"finished": True})


def backfill_status(lake: Lake) -> DataFrame:
    """Return row counts per layer, revenue and trips per calendar day for each loaded month."""
    revenue = (
        _add_file_month(lake.read_or_empty(SILVER_HISTORY))
        .groupBy("file_month")
        .agg(money_sum("total_amount").alias("total_revenue"))
    )
    hourly_row_counts = (
        lake.read_or_empty(HOURLY_HISTORY)
        .groupBy("file_month")
        .agg(F.count("*").alias("hourly_rows"))
    )
    return (
        lake.read_or_empty(MONTHLY_RECONCILIATION)
        .drop("reconciliation_status")
        .join(hourly_row_counts, "file_month", "left")
        .join(revenue, "file_month", "left")
        .fillna(0)
        .withColumn("trips_per_day", F.expr("silver_rows / day(last_day(file_month))"))
    )
