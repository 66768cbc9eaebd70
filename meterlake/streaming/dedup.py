"""Deduplicate a trip stream that contains resent files and duplicate rows."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.exact import finite_or_null
from meterlake.functions.wallclock import whole_seconds
from meterlake.operators.audits import RIDE_KEYS
from meterlake.plans.compaction import merge_small_files
from meterlake.schemas import PICKUP, trip_columns
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import temporary
from meterlake.sources.tables import Table
from meterlake.streaming.feed import start_job

# The key excludes passenger count, tip and total, which a resend may correct. It includes the fare
# to distinguish reversals.
DEDUP_KEY = (*RIDE_KEYS, "fare_amount")
_DETAIL_COLUMNS = {
    "delivery_id": "bigint",
    **trip_columns("passenger_count", "tip_amount", "total_amount"),
}

# Spark can skip Parquet pages when filtering on an integer, but not on a timestamp_ntz.
METADATA_COLUMNS = ("pickup_second", "pickup_week", "batch_id")

UNIQUE_TRIPS = Table(
    "unique_trips",
    "bronze/unique_trips",
    {
        **trip_columns(*DEDUP_KEY),
        **_DETAIL_COLUMNS,
        **dict.fromkeys(METADATA_COLUMNS, "bigint"),
    },
    partition_by=("pickup_week", "batch_id"),
)

_MAX_DATE_RANGES = 100


def start_deduplication(
    delivered: DataFrame, lake: Lake, every: str | None = None, compact_every: int = 32
) -> StreamingQuery:
    """Append the first occurrence of each trip to ``UNIQUE_TRIPS``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state.
    Each batch is deduplicated against the table instead. Its files are sorted by pickup time, so a
    batch reads only the pages that overlap its pickup range for each date. Each week's small files
    are compacted every ``compact_every`` batches.
    """
    day_sql = f"unix_date(CAST({PICKUP} AS DATE))"
    pickup_week = F.expr(f"coalesce({day_sql} DIV 7, 0)").alias("pickup_week")
    join_condition = F.expr(
        " AND ".join(f"{name} <=> seen_{name}" for name in DEDUP_KEY)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.finish_rewrite(UNIQUE_TRIPS)
        if batch_id % compact_every == 0 and lake.exists(UNIQUE_TRIPS):
            _compact_batches_before(lake, batch_id)
        with temporary(
            batch_df.dropDuplicates(list(DEDUP_KEY)), "arrived_trips"
        ) as incoming:
            bounds = F.min("pickup_second").alias("first"), F.max(
                "pickup_second"
            ).alias("last")
            daily_bounds = (
                incoming.groupBy("pickup_week", F.expr(f"{day_sql} AS day"))
                .agg(*bounds)
                .collect()
            )
            partitions = [
                {"pickup_week": week}
                for week in {row.pickup_week for row in daily_bounds}
            ]
            # Semi-join first so that a small batch can be broadcast against the existing trips.
            duplicates = (
                lake.read_or_empty(UNIQUE_TRIPS, partitions)
                .filter(F.col("batch_id") < batch_id)
                .filter(_build_pickup_date_filter(daily_bounds))
                .selectExpr(*(f"{name} AS seen_{name}" for name in DEDUP_KEY))
                .join(incoming, join_condition, "semi")
            )
            new_trips = incoming.join(duplicates, join_condition, "anti")
            new_trips = _prepare_for_write(
                new_trips.repartitionByRange(PICKUP, *DEDUP_KEY), batch_id
            )
            lake.replace_partitions(UNIQUE_TRIPS, new_trips, [{"batch_id": batch_id}])

    fare = finite_or_null("fare_amount").alias("fare_amount")
    pickup_second = whole_seconds("TIMESTAMP_NTZ '1970-01-01'", PICKUP).alias(
        "pickup_second"
    )
    trips = delivered.select(
        *RIDE_KEYS, fare, *_DETAIL_COLUMNS, pickup_second, pickup_week
    )
    return start_job(trips, write_batch, lake, "deduplication", every)


def _build_pickup_date_filter(daily_bounds: list[Row]) -> str:
    """Build a scan predicate covering each date's pickups, merging ranges if there are too many."""
    sorted_bounds = sorted(
        (row for row in daily_bounds if row.day is not None), key=lambda row: row.day
    )
    step = len(sorted_bounds) // _MAX_DATE_RANGES + 1
    ranges = [
        f"pickup_second BETWEEN {chunk[0].first} AND {chunk[-1].last}"
        for chunk in (
            sorted_bounds[start : start + step]
            for start in range(0, len(sorted_bounds), step)
        )
    ]
    return " OR ".join(
        [
            *ranges,
            (
                "pickup_second IS NULL"
                if len(sorted_bounds) < len(daily_bounds)
                else "FALSE"
            ),
        ]
    )


def _prepare_for_write(trips: DataFrame, batch_id: int) -> DataFrame:
    with_batch_id = trips.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return with_batch_id.sortWithinPartitions(*UNIQUE_TRIPS.partition_by, PICKUP)


def _compact_batches_before(lake: Lake, batch_id: int) -> None:
    """Compact committed batches into the latest committed one, which will never be retried."""
    committed_files = lake.files(UNIQUE_TRIPS).filter(F.col("batch_id") < batch_id)
    merge_small_files(
        lake,
        UNIQUE_TRIPS,
        committed_files,
        ["pickup_week"],
        arrange=lambda trips: _prepare_for_write(trips, batch_id - 1),
    )
