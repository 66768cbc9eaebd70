"""Lake maintenance queries: backfills, late-arriving data, zone updates and rejected-row replay."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.wallclock import Month
from meterlake.operators import deliveries, zone_history
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.plans import (
    backfill,
    delivery_load,
    landing,
    late_merge,
    refresh,
    replay,
    zone_merge,
)
from meterlake.queries.inputs import load_silver
from meterlake.queries.shared_sql import (
    ALL_MONTHS_CTE,
    HOURLY_MEASURES,
    LATEST_DELIVERIES_CTE,
    TRIPS_CTE,
    round_to_cents,
    decimal,
    build_validation_ctes,
)
from meterlake.sources.dataset import (
    read_all_months,
    read_table,
    read_trips,
    read_zones,
)
from meterlake.sources.lake import Lake
from meterlake.sources.tables import SILVER


def mixed_layout_ingest(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Ingest archived and current trips into one table with a unified schema, and return it."""
    return landing.land_months(
        Lake.scratch(spark), read_all_months(spark, data_dir, month)
    )


MIXED_LAYOUT_INGEST_SQL = """
SELECT DATE '2025-01-01' AS file_month, * FROM bronze_trips
UNION ALL BY NAME
SELECT * REPLACE (
    date_trunc('month', file_month)::DATE AS file_month,
    if(passenger_count = floor(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL)
        AS passenger_count,
    if(ratecodeid = floor(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid)
FROM archive_trips
"""


def monthly_backfill(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Validate, reconcile and aggregate every available month, and return the status of each."""
    lake = Lake.scratch(spark)
    backfill.backfill(lake, read_all_months(spark, data_dir, month))
    return backfill.backfill_status(lake)


MONTHLY_BACKFILL_SQL = f"""
WITH {ALL_MONTHS_CTE}
SELECT file_month, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(DISTINCT date_trunc('hour', pickup)) FILTER (is_valid) AS hourly_rows,
    {round_to_cents("sum(total) FILTER (is_valid)")} AS total_revenue,
    silver_rows / day(last_day(file_month)) AS trips_per_day
FROM trips GROUP BY file_month
"""


def delivery_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's landed row count with the count its sender declared."""
    return deliveries.reconcile_row_counts(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "delivered_trips"),
    )


DELIVERY_LANDING_CHECK_SQL = """
WITH landed AS (SELECT delivery_id, count(*) AS n FROM delivered_trips GROUP BY delivery_id)
SELECT delivery_id, file_name, declared_rows, coalesce(n, 0) AS landed_rows,
    landed_rows - declared_rows AS difference,
    if(file_name IS NULL, 'unlisted',
        coalesce(['short', 'match', 'over'][sign(difference) + 2], 'undeclared')) AS status
FROM deliveries FULL JOIN landed USING (delivery_id)
"""


def incremental_delivery_load(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Load deliveries incrementally in arrival order, and return each file's current status."""
    lake = Lake.scratch(spark)
    delivery_log = read_table(spark, data_dir, "deliveries")
    delivered_trips = read_trips(spark, data_dir, "delivered_trips")
    quantiles = [run / runs for run in range(1, runs + 1)]
    (cutoffs,) = delivery_log.agg(
        F.percentile_approx("landed_at", quantiles).cast("array<string>")
    ).first()
    # The cutoffs are approximate, so the final run uses the full delivery log.
    for cutoff in (cutoffs or [])[:-1]:
        landed_deliveries = delivery_log.filter(
            f"landed_at <= TIMESTAMP_NTZ '{cutoff}'"
        )
        delivery_load.load_deliveries(lake, landed_deliveries, delivered_trips)
    delivery_load.load_deliveries(lake, delivery_log, delivered_trips)
    return delivery_load.delivery_status(lake)


INCREMENTAL_DELIVERY_LOAD_SQL = f"""
WITH {LATEST_DELIVERIES_CTE},
{build_validation_ctes("delivered_trips JOIN standing USING (delivery_id)", "date_trunc('month', file_month)")}
SELECT standing.file_name, delivery_id, standing.uploads, count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    {round_to_cents("sum(total) FILTER (is_valid)")} AS total_revenue
FROM standing LEFT JOIN trips USING (delivery_id) GROUP BY ALL
"""


def gold_hourly_upsert(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Build hourly Gold from the monthly file, upsert late-arriving trips, and return the table."""
    lake = Lake.scratch(spark)
    late_merge.initialize_hourly_table(lake, load_silver(spark, data_dir, month))
    return late_merge.merge_late_trips(
        lake,
        read_table(spark, data_dir, "deliveries"),
        read_trips(spark, data_dir, "delivered_trips"),
        TripRules(month),
    )


_MONTHLY_AND_LATE = """(
    SELECT * FROM bronze_trips UNION ALL BY NAME
    SELECT * FROM delivered_trips SEMI JOIN standing USING (delivery_id))"""

GOLD_HOURLY_UPSERT_SQL = f"""
WITH {LATEST_DELIVERIES_CTE}, {build_validation_ctes(_MONTHLY_AND_LATE)}
SELECT {HOURLY_MEASURES}, count(delivery_id) AS late_trips
FROM valid GROUP BY pickup_date, pickup_hour, pickup_dow
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the zone table, upsert the revisions, and classify the change to each zone."""
    lake = Lake.scratch(spark)
    lookup = read_zones(spark, data_dir)
    zone_merge.initialize_zone_table(lake, lookup)
    merged = zone_merge.merge_zone_revisions(
        lake, read_table(spark, data_dir, "zone_revisions")
    )
    return zone_history.classify_zone_changes(merged, lookup)


ZONE_LOOKUP_UPSERT_SQL = """
WITH winners AS (
    SELECT DISTINCT ON (locationid) * FROM zone_revisions
    ORDER BY locationid, effective_at DESC, revision_id DESC)
SELECT locationid, w.borough, w.zone, w.service_zone, revision_id,
    CASE WHEN l.locationid IS NULL THEN 'inserted'
        WHEN w.borough IS DISTINCT FROM l.borough OR w.zone IS DISTINCT FROM l.zone
            OR w.service_zone IS DISTINCT FROM l.service_zone THEN 'updated'
        ELSE 'unchanged' END AS change
FROM winners AS w LEFT JOIN bronze_lookup AS l USING (locationid) WHERE NOT retired
UNION ALL
SELECT locationid, borough, zone, service_zone, NULL, 'unchanged'
FROM bronze_lookup ANTI JOIN winners USING (locationid)
"""


def zone_revenue_as_of(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Aggregate trips and revenue by the zone name and borough in effect at pickup time."""
    return zone_history.zone_revenue_as_of(
        load_silver(spark, data_dir, month),
        read_zones(spark, data_dir),
        read_table(spark, data_dir, "zone_revisions"),
    )


ZONE_REVENUE_AS_OF_SQL = f"""
WITH {TRIPS_CTE},
versions AS (
    (SELECT DISTINCT ON (locationid, effective_at) * FROM zone_revisions ORDER BY revision_id DESC)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '0001-01-01' AS effective_at, false AS retired FROM bronze_lookup)
SELECT origin AS location_id, revision_id, borough, zone, count(*) AS trip_count,
    {round_to_cents("sum(total)")} AS total_revenue
FROM valid ASOF JOIN versions ON origin = locationid AND pickup >= effective_at
GROUP BY origin, revision_id, borough, zone HAVING NOT bool_or(retired)
"""


def rejected_trips_replay(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Replay trips rejected only for a missing passenger count, and report the recovered demand."""
    lake = Lake.scratch(spark)
    bronze = read_trips(spark, data_dir)
    rules = TripRules(month)
    refresh.store(lake, refresh.build_split_outputs(bronze, rules))
    replay.replay_rejected(
        lake, bronze, replace(rules, allow_missing_passengers=True), rules
    )
    return replay.recovered_demand(lake.read(SILVER), rules)


_PASSENGERS_ASSUMED = """(
    SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count),
        bronze_trips.passenger_count IS NULL AS recovered
    FROM bronze_trips)"""

REJECTED_TRIPS_REPLAY_SQL = f"""
WITH {build_validation_ctes(_PASSENGERS_ASSUMED)}
SELECT pickup_hour, count(*) FILTER (NOT recovered) AS trips_before,
    count(*) FILTER (recovered) AS recovered_trips, count(*) AS trips_after,
    {round_to_cents("sum(total) FILTER (recovered)")} AS recovered_revenue,
    {round_to_cents("sum(tolls) FILTER (recovered)")} AS recovered_tolls
FROM (SELECT *, {decimal("tolls_amount")} AS tolls FROM valid) GROUP BY pickup_hour
"""
