"""Reprocess rejected trips after a rule is relaxed, without rebuilding Silver."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions.exact import money_sum
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.operators.split import rejected_trips, silver_trips
from meterlake.plans.refresh import require_reconciled
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.tables import REJECTED, SILVER


def replay_rejected(
    lake: Lake,
    bronze: DataFrame,
    relaxed_rules: TripRules,
    original_rules: TripRules = DEFAULT_RULES,
) -> Row:
    """Move the trips that pass only the relaxed rules into Silver; return the reconciliation.

    ``relaxed_rules`` must accept every trip that ``original_rules`` accepts. The replay is
    idempotent and safe to retry after an interruption: Silver and Rejected end up matching a full
    refresh under the relaxed rules. Extra rules may use only the columns stored in Rejected. The
    caller is responsible for rebuilding Gold.
    """
    run_concurrently(
        lake.spark,
        lambda: _add_recovered_to_silver(lake, bronze, relaxed_rules, original_rules),
        lambda: _rewrite_rejected_files(lake, relaxed_rules),
    )
    return require_reconciled(bronze, lake.read(SILVER), lake.read(REJECTED))


def _add_recovered_to_silver(
    lake: Lake, bronze: DataFrame, relaxed_rules: TripRules, original_rules: TripRules
) -> None:
    # Read from Bronze, because Rejected doesn't have all of Silver's columns.
    recovered = silver_trips(bronze.filter(~original_rules.is_valid()), relaxed_rules)
    silver = lake.read_for_update(SILVER)
    replayed_count = silver.filter(~original_rules.is_valid()).count()
    if replayed_count == 0:
        lake.append(SILVER, recovered)
    elif replayed_count != recovered.count():
        # An earlier append was interrupted, and trips have no key to identify the rows it wrote.
        lake.rewrite(
            SILVER, silver.filter(original_rules.accepts()).unionByName(recovered)
        )


def _rewrite_rejected_files(lake: Lake, relaxed_rules: TripRules) -> None:
    """Rewrite only Rejected files with changed validation results, in one count-checked write."""
    # Revalidate trips that remain rejected too: the first rule they failed may now pass.
    same_reason = relaxed_rules.rejection_reason().eqNullSafe(F.col("rejection_reason"))
    is_rejected = ~relaxed_rules.is_valid()
    affected_files = (
        lake.read_for_update(REJECTED)
        .withColumn("file", F.input_file_name())
        .groupBy("file")
        .agg(
            F.bool_or(~same_reason).alias("affected"),
            F.count_if(is_rejected).alias("staying"),
        )
        .filter("affected")
        .collect()
    )
    if affected_files:
        paths = [unquote(row.file) for row in affected_files]
        still_rejected = rejected_trips(lake.read_files(REJECTED, paths), relaxed_rules)
        lake.swap_files(
            REJECTED,
            paths,
            [still_rejected],
            expected_rows=sum(row.staying for row in affected_files),
        )


def recovered_demand(
    silver: DataFrame, original_rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize Silver's originally valid trips and those recovered by a replay, by hour of day."""
    return (
        silver.withColumn("recovered", ~original_rules.is_valid())
        .groupBy("pickup_hour")
        .agg(
            F.expr("count_if(NOT recovered) AS trips_before"),
            F.expr("count_if(recovered) AS recovered_trips"),
            F.count("*").alias("trips_after"),
            money_sum("IF(recovered, total_amount, 0)").alias("recovered_revenue"),
            money_sum("IF(recovered, tolls_amount, 0)").alias("recovered_tolls"),
        )
    )
