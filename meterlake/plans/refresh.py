"""The main job: rebuild every layer from the landed trip and zone files.

Bronze -+-> quality profile
        +-> Silver ---+-> reconcile -> hourly, zone and payment Gold
        +-> Rejected -+
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts
from meterlake.functions.wallclock import Month
from meterlake.operators import gold
from meterlake.operators.quality import quality_profile
from meterlake.operators.reconcile import reconcile_row_counts
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.plans.landing import register_bronze
from meterlake.session import run_concurrently
from meterlake.sources.csv_files import scan_lookup
from meterlake.sources.files import files_fingerprint
from meterlake.sources.lake import Lake, RowCountError
from meterlake.sources.tables import (
    GOLD_HOURLY,
    GOLD_PAYMENTS,
    GOLD_ZONES,
    REJECTED,
    SILVER,
    Table,
)
from meterlake.sources.trips import scan_trips

DERIVED_TABLES = (SILVER, REJECTED, GOLD_HOURLY, GOLD_ZONES, GOLD_PAYMENTS)

Outputs = Sequence[tuple[Table, DataFrame]]

_REFRESH_MARKER = "refresh"


def build_split_outputs(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> Outputs:
    """Return the (table, DataFrame) pairs for Silver and Rejected."""
    return [
        (SILVER, silver_trips(bronze, rules)),
        (REJECTED, rejected_trips(bronze, rules)),
    ]


def build_gold_outputs(silver: DataFrame, lookup: DataFrame) -> Outputs:
    """Return the (table, DataFrame) pairs for the three Gold tables."""
    return [
        (GOLD_HOURLY, gold.gold_hourly_demand(silver)),
        (GOLD_ZONES, gold.gold_zone_performance(silver, lookup)),
        (GOLD_PAYMENTS, gold.gold_payment_analysis(silver)),
    ]


def store(lake: Lake, outputs: Outputs) -> list[DataFrame]:
    """Overwrite the tables concurrently and return them as read back from storage."""
    return run_concurrently(
        lake.spark, *(partial(lake.replace, *output) for output in outputs)
    )


def require_reconciled(
    bronze: DataFrame, silver: DataFrame, rejected: DataFrame
) -> Row:
    """Return the row count reconciliation, or raise ``RowCountError`` if it fails."""
    result = reconcile_row_counts(bronze, silver, rejected).first()
    if result.reconciliation_status != "PASS":
        raise RowCountError(
            f"Silver plus Rejected differs from Bronze: {result.asDict()}"
        )
    return result


def full_refresh(
    lake: Lake, trips_path: str, lookup_path: str, rules: TripRules = DEFAULT_RULES
) -> Row:
    """Rebuild the lake from Parquet trips and a zone CSV, and return the reconciliation.

    Gold is built from the stored Silver, and only after the stored Silver and Rejected reconcile
    with Bronze; otherwise ``RowCountError`` is raised and Gold is unchanged. If the last run was
    interrupted and neither the files nor the rules have changed, its completed tables are reused.
    """
    spark = lake.spark
    bronze = scan_trips(spark, trips_path)
    lookup = scan_lookup(spark, lookup_path)
    register_bronze(lake, trips_path, lookup_path)
    run = _RefreshRun(
        lake, inputs=f"{files_fingerprint(spark, trips_path, lookup_path)} {rules}"
    )

    profile = quality_profile(bronze, rules)
    profile_table = Table(
        "quality_profile", "audit/quality_profile", dict(profile.dtypes)
    )
    run.store([*build_split_outputs(bronze, rules), (profile_table, profile)])

    silver = lake.read(SILVER)
    try:
        result = require_reconciled(bronze, silver, lake.read(REJECTED))
    except RowCountError:
        run.close("FAIL")
        raise

    run.store(build_gold_outputs(silver, lookup))
    run.close("PASS", rules.month)
    return result


def get_refreshed_month(lake: Lake) -> Month:
    """Return the month that Gold covers. Raises unless the last refresh is marked as passed.

    After any other outcome, or if the marker is corrupt, Gold may be stale or partially updated.
    """
    marker = lake.read_note(_REFRESH_MARKER)
    if marker.get("outcome") != "PASS":
        state = (
            "failed"
            if marker.get("outcome")
            else "is unfinished" if marker else "is not on record"
        )
        raise RuntimeError(f"the last refresh of this lake {state}; run it again first")
    if not marker["month"]:
        raise RuntimeError("the last refresh of this lake was not for a single month")
    return Month.of(date.fromisoformat(marker["month"]))


class _RefreshRun:
    """A single refresh attempt that records each completed table so that a retry can resume."""

    def __init__(self, lake: Lake, inputs: str):
        last_run = lake.read_note(_REFRESH_MARKER)
        self._lake = lake
        self._lock = Lock()
        self._note = {
            "run": last_run.get("run", 0) + 1,
            "resumable_for": inputs,
            "written": (
                last_run["written"] if last_run.get("resumable_for") == inputs else {}
            ),
        }
        lake.write_note(_REFRESH_MARKER, self._note)

    def store(self, outputs: Outputs) -> None:
        run_concurrently(
            self._lake.spark, *(partial(self._store, *output) for output in outputs)
        )

    def close(self, outcome: str, month: Month | None = None) -> None:
        """Record the run's outcome and mark it as not resumable."""
        final_state = {
            "resumable_for": None,
            "outcome": outcome,
            "month": month and month.start,
        }
        self._lake.write_note(_REFRESH_MARKER, self._note | final_state)

    def _store(self, table: Table, df: DataFrame) -> None:
        if table.name in self._note["written"]:
            self._lake.register(table)
            return
        self._lake.replace(table, df)
        with self._lock:
            self._note["written"][table.name] = self._note["run"]
            self._lake.write_note(_REFRESH_MARKER, self._note)


def lake_status(lake: Lake, tables: Sequence[Table] = DERIVED_TABLES) -> DataFrame:
    """Return each table's row count, trip count and the refresh run that wrote it."""
    run_by_table = lake.read_note(_REFRESH_MARKER).get("written", {})
    summaries = (
        lake.read_or_empty(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_counts("trip_count" if "trip_count" in table.columns else "1").alias(
                "trips"
            ),
            F.lit(run_by_table.get(table.name)).cast("int").alias("written_in_run"),
        )
        for table in tables
    )
    return reduce(DataFrame.union, summaries)


def table_sizes(lake: Lake, tables: Sequence[Table] = DERIVED_TABLES) -> DataFrame:
    """Return the number of files and bytes read by a full scan of each table."""
    sizes = (
        lake.files(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("files"),
            sum_counts("length").alias("bytes"),
        )
        for table in tables
    )
    return reduce(DataFrame.union, sizes)
