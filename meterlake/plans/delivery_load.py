"""Incrementally load uploaded trip files, replacing the earlier version of any resent file.

Each run has a load ID and writes one partition of Silver, Rejected and the audit table of processed
deliveries. In earlier loads, only the files containing a superseded delivery are rewritten.
"""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, exact_sum, money_sum
from meterlake.operators.deliveries import get_latest_deliveries, filter_by_id_range
from meterlake.operators.rules import FILE_MONTH_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.plans.refresh import require_reconciled
from meterlake.schemas import REQUIRED_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake, Partitions
from meterlake.sources.scratch import cached, temporary
from meterlake.sources.tables import REJECTED, SILVER, Table
from meterlake.sources.trips import with_file_month

_BY_LOAD = ("load_id",)

DELIVERED_SILVER = SILVER.variant(
    "delivered", _BY_LOAD, delivery_id="bigint", load_id="int"
)
DELIVERED_REJECTED = REJECTED.variant(
    "delivered", _BY_LOAD, delivery_id="bigint", load_id="int"
)
LOADED_DELIVERIES = Table(
    "loaded_deliveries",
    "audit/loaded_deliveries",
    {
        "delivery_id": "bigint",
        "file_name": "string",
        "file_month": "date",
        "landed_at": "timestamp_ntz",
        "load_id": "int",
    },
    _BY_LOAD,
)


def load_deliveries(
    lake: Lake,
    deliveries: DataFrame,
    delivered_trips: DataFrame,
    rules: TripRules = FILE_MONTH_RULES,
) -> int:
    """Load the unprocessed deliveries in a landing log and return their count.

    A load is committed only once its completion marker is written. An interrupted load is retried
    with the same load ID, overwriting any partial output.
    """
    audit_log = lake.read_or_empty(LOADED_DELIVERIES)
    load_id = audit_log.agg(F.max("load_id")).first()[0] or 1
    if lake.read_note(_note(load_id)):
        load_id += 1
    loaded = audit_log.filter(F.col("load_id") < load_id)

    unprocessed = with_file_month(deliveries).join(loaded, "delivery_id", "anti")
    new_deliveries = LOADED_DELIVERIES.project(
        unprocessed.withColumn("load_id", F.lit(load_id))
    )
    with temporary(
        _get_delivery_changes(loaded, new_deliveries), "delivery_changes"
    ) as changes:
        counts_by_load = dict(changes.groupBy("load_id").count().collect())
        new_count = counts_by_load.pop(load_id, 0)
        if new_count:
            _apply_delivery_changes(
                lake,
                changes,
                delivered_trips,
                rules,
                load_id,
                outdated=sorted(counts_by_load),
            )
            lake.replace_partitions(
                LOADED_DELIVERIES, changes.filter(F.col("load_id") == load_id)
            )
            lake.write_note(_note(load_id), {"deliveries": new_count})
    return new_count


def _get_delivery_changes(loaded: DataFrame, new_deliveries: DataFrame) -> DataFrame:
    """Return new deliveries and those they supersede; ``stands`` flags each file's latest."""
    existing = get_latest_deliveries(loaded).withColumn("arrived", F.lit(False))
    candidates = existing.union(new_deliveries.withColumn("arrived", F.lit(True)))
    latest = get_latest_deliveries(candidates).selectExpr(
        "delivery_id", "TRUE AS stands"
    )
    return (
        candidates.join(latest, "delivery_id", "left")
        .fillna(False)
        .filter("arrived OR NOT stands")
    )


def _apply_delivery_changes(
    lake: Lake,
    changes: DataFrame,
    delivered_trips: DataFrame,
    rules: TripRules,
    load_id: int,
    outdated: list[int],
) -> None:
    """Write the latest deliveries' rows and delete superseded rows from the ``outdated`` loads."""
    outdated_partitions = [{"load_id": outdated_id} for outdated_id in outdated]

    def update_table(table: Table, new_rows: DataFrame) -> DataFrame:
        if outdated_partitions:
            _remove_uploads(
                lake, table, outdated_partitions, changes.select("delivery_id")
            )
        partition_rows = new_rows.withColumn("load_id", F.lit(load_id))
        return lake.replace_partitions(table, partition_rows, [{"load_id": load_id}])

    latest = changes.filter("stands").select("delivery_id", "file_month")
    joined = filter_by_id_range(delivered_trips, latest).join(latest, "delivery_id")
    if (
        not rules.extra
    ):  # Custom rules may read any column, so only prune when there are none.
        joined = joined.select("delivery_id", "file_month", *REQUIRED_COLUMNS)
    with cached(joined) as bronze:
        written = run_concurrently(
            lake.spark,
            partial(
                update_table,
                DELIVERED_SILVER,
                silver_trips(bronze, rules, ["delivery_id"]),
            ),
            partial(
                update_table,
                DELIVERED_REJECTED,
                rejected_trips(bronze, rules, ["delivery_id"]),
            ),
        )
        require_reconciled(bronze, *written)


def _remove_uploads(
    lake: Lake, table: Table, partitions: Partitions, delivery_ids: DataFrame
) -> None:
    """Delete the given deliveries from the partitions, rewriting only the affected files."""
    affected_files = (
        lake.read_for_update(table, partitions)
        .select(F.input_file_name().alias("file"), "delivery_id")
        .groupBy("file", "delivery_id")
        .count()
        .join(delivery_ids.withColumn("goes", F.lit(True)), "delivery_id", "left")
        .groupBy("file")
        .agg(
            F.bool_or("goes").alias("affected"),
            sum_counts("IF(goes, 0, count)").alias("staying"),
        )
        .filter("affected")
        .collect()
    )
    if affected_files:
        paths = [unquote(row.file) for row in affected_files]
        retained_rows = lake.read_files(table, paths).join(
            delivery_ids, "delivery_id", "anti"
        )
        lake.swap_files(
            table,
            paths,
            [retained_rows],
            expected_rows=sum(row.staying for row in affected_files),
        )


def _note(load_id: int) -> str:
    return f"delivery_load.{load_id}"


def delivery_status(lake: Lake) -> DataFrame:
    """Return each file's latest delivery, upload count and stored totals across all versions."""
    audit_log = lake.read_or_empty(LOADED_DELIVERIES)
    silver_totals = (
        lake.read_or_empty(DELIVERED_SILVER)
        .groupBy("delivery_id")
        .agg(F.count("*").alias("valid"), exact_sum("total_amount").alias("revenue"))
    )
    rejected_counts = (
        lake.read_or_empty(DELIVERED_REJECTED)
        .groupBy("delivery_id")
        .agg(F.count("*").alias("invalid"))
    )
    file_totals = (
        audit_log.join(silver_totals, "delivery_id", "left")
        .join(rejected_counts, "delivery_id", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("uploads"),
            sum_counts("valid").alias("silver_rows"),
            sum_counts("invalid").alias("rejected_rows"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
    return (
        get_latest_deliveries(audit_log)
        .select("file_name", "delivery_id")
        .join(file_totals, "file_name")
    )
