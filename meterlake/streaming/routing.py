"""Streaming jobs that route rows to tables with exactly-once semantics.

Each batch writes to its own ``batch_id`` partition in every table. A batch retried after a restart
overwrites those partitions, which keeps the tables consistent without a transaction.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.exact import finite_or_null, money_sum
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.plans.refresh import Outputs, require_reconciled
from meterlake.schemas import DROPOFF, TRIP_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import temporary
from meterlake.sources.tables import REJECTED, SILVER, Table
from meterlake.streaming.feed import start_job

_BY_BATCH = ("batch_id",)
_ROUTED_TRIP_COLUMNS = {
    "delivery_id": "bigint",
    **TRIP_COLUMNS,
    "landed_at": "timestamp_ntz",
    "lane": "string",
    "batch_id": "bigint",
}

LIVE_SILVER = SILVER.variant("live", _BY_BATCH, batch_id="bigint")
LIVE_REJECTED = REJECTED.variant("live", _BY_BATCH, batch_id="bigint")
ON_TIME_TRIPS = Table(
    "on_time_trips", "bronze/on_time_trips", _ROUTED_TRIP_COLUMNS, _BY_BATCH
)
LATE_TRIPS = Table("late_trips", "bronze/late_trips", _ROUTED_TRIP_COLUMNS, _BY_BATCH)


def _store_batch(lake: Lake, batch_id: int, outputs: Outputs) -> list[DataFrame]:
    """Overwrite the batch's partition in each table and return the partitions as read back."""

    def write_partition(table: Table, df: DataFrame) -> DataFrame:
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id))
        return lake.replace_partitions(table, with_batch_id, [{"batch_id": batch_id}])

    return run_concurrently(
        lake.spark, *(partial(write_partition, *output) for output in outputs)
    )


def start_validation(
    trips: DataFrame,
    lake: Lake,
    rules: TripRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Split incoming trips into Silver and Rejected, failing if a batch doesn't reconcile."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = [
            (LIVE_SILVER, silver_trips(batch_df, rules)),
            (LIVE_REJECTED, rejected_trips(batch_df, rules)),
        ]
        require_reconciled(batch_df, *_store_batch(lake, batch_id, outputs))

    return start_job(trips, write_batch, lake, "validation", every)


def validation_outcomes(lake: Lake) -> DataFrame:
    """Return the stored row count and total amount per outcome: 'valid' or a rejection reason."""
    valid = lake.read_or_empty(LIVE_SILVER).selectExpr(
        "'valid' AS outcome", "total_amount"
    )
    rejected = lake.read_or_empty(LIVE_REJECTED).select(
        "rejection_reason", finite_or_null("total_amount")
    )
    return (
        valid.union(rejected)
        .groupBy("outcome")
        .agg(F.count("*").alias("records"), money_sum("total_amount").alias("amount"))
    )


def start_lateness_routing(
    delivered: DataFrame,
    lake: Lake,
    read_log: Callable[[], DataFrame],
    allowed_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Route trips to ``ON_TIME_TRIPS``, or to ``LATE_TRIPS`` if late or the delay is unknown.

    Lateness is measured from dropoff to the delivery's ``landed_at``. A watermark would measure it
    against the other rows seen so far and drop late data. ``read_log`` returns the current landing
    log at the start of each batch.
    """
    lateness_status = F.expr(
        f"CASE landed_at - {DROPOFF} > INTERVAL {allowed_hours} HOURS "
        "WHEN TRUE THEN 'late' WHEN FALSE THEN 'on_time' ELSE 'undated' END"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The log is unbounded, but one batch's entries are usually small enough to broadcast.
        landing_log = read_log().select("delivery_id", "landed_at")
        batch_log = landing_log.join(
            batch_df.select("delivery_id").distinct(), "delivery_id"
        )
        with temporary(batch_log, "landings") as landing_times:
            routed = batch_df.join(landing_times, "delivery_id", "left").withColumn(
                "lane", lateness_status
            )
            outputs = [
                (ON_TIME_TRIPS, routed.filter("lane = 'on_time'")),
                (LATE_TRIPS, routed.filter("lane <> 'on_time'")),
            ]
            _store_batch(lake, batch_id, outputs)

    return start_job(delivered, write_batch, lake, "lateness_routing", every)


def lateness_by_vendor(lake: Lake) -> DataFrame:
    """Return the stored row count and earliest dropoff per vendor, landing date and ``lane``."""
    return (
        lake.read_or_empty(ON_TIME_TRIPS)
        .union(lake.read_or_empty(LATE_TRIPS))
        .groupBy("vendorid", F.to_date("landed_at").alias("landed_date"), "lane")
        .agg(F.count("*").alias("records"), F.min(DROPOFF).alias("oldest_dropoff"))
    )
