"""Merge late-arriving deliveries into hourly Gold without rescanning the month's trips.

Rounded averages cannot be merged, and a resent file must retract its earlier version's trips.
A state table therefore holds exact hourly sums per source: the monthly file and each delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, exact_sum
from meterlake.operators.deliveries import get_latest_deliveries, filter_by_id_range
from meterlake.operators.gold import HOUR_KEYS, hourly_measures, trip_totals
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.operators.split import silver_trips
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import GOLD_HOURLY, Table

# These columns are all null for rows from the monthly file.
_SOURCE_COLUMNS = {
    "delivery_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
}
_SUM_COLUMNS = dict.fromkeys(
    ("fare_sum", "distance_sum", "seconds_sum", "revenue_sum"), "double"
)

MERGED_HOURLY = GOLD_HOURLY.variant("merged", late_trips="bigint")
HOURLY_SUMS = Table(
    "hourly_sums_by_source",
    "gold/hourly_sums_by_source",
    {
        **_SOURCE_COLUMNS,
        "pickup_date": "date",
        "pickup_hour": "bigint",
        "trip_count": "bigint",
        **_SUM_COLUMNS,
    },
)


def initialize_hourly_table(lake: Lake, silver: DataFrame) -> DataFrame:
    """Build the hourly table from the monthly file, discarding any previously merged deliveries."""
    null_source_columns = dict.fromkeys(_SOURCE_COLUMNS, F.lit(None))
    sums = lake.replace(
        HOURLY_SUMS, trip_totals(silver, *HOUR_KEYS).withColumns(null_source_columns)
    )
    return lake.replace(MERGED_HOURLY, _aggregate_hourly_sums(sums))


def merge_late_trips(
    lake: Lake,
    deliveries: DataFrame,
    delivered_trips: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge each file's latest delivery into the hourly table, and return the table.

    Previously merged deliveries are skipped, and only the affected hours are recomputed.
    """
    sums = lake.read_for_update(HOURLY_SUMS)
    hourly = lake.read_for_update(MERGED_HOURLY)
    merged = sums.filter("delivery_id IS NOT NULL").select(*_SOURCE_COLUMNS)
    latest = get_latest_deliveries(merged.union(deliveries.select(*_SOURCE_COLUMNS)))
    new_deliveries = materialize(latest.join(merged, "delivery_id", "anti"), "arrivals")
    if new_deliveries.isEmpty():
        return hourly

    trips = silver_trips(
        filter_by_id_range(delivered_trips, new_deliveries), rules, keep=["delivery_id"]
    )
    totals = trip_totals(trips, "delivery_id", *HOUR_KEYS)
    # A delivery with no valid trips keeps one row with a null hour, which marks it as merged.
    new_sums = materialize(
        HOURLY_SUMS.project(new_deliveries.join(totals, "delivery_id", "left")), "sums"
    )
    updated_sums = sums.join(new_deliveries, "file_name", "anti").unionByName(new_sums)
    affected_hours = (
        sums.join(new_deliveries, "file_name", "semi")
        .unionByName(new_sums)
        .select(*HOUR_KEYS)
        .distinct()
    )

    # Write Gold first: until the sums are written, a retry finds the same deliveries and reruns.
    recomputed = _aggregate_hourly_sums(
        updated_sums.join(affected_hours, list(HOUR_KEYS), "semi")
    )
    unchanged = hourly.join(affected_hours, list(HOUR_KEYS), "anti")
    result = lake.rewrite(MERGED_HOURLY, unchanged.unionByName(recomputed))
    lake.rewrite(HOURLY_SUMS, updated_sums)
    return result


def _aggregate_hourly_sums(sums: DataFrame) -> DataFrame:
    totals = sums.groupBy(*HOUR_KEYS).agg(
        F.sum("trip_count").alias("trip_count"),
        sum_counts("IF(delivery_id IS NULL, 0, trip_count)").alias("late_trips"),
        *(exact_sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    return hourly_measures(totals, "late_trips")
