"""Lake build queries: Bronze ingestion, the Silver/Rejected split, Gold and report exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.wallclock import Month
from meterlake.operators import gold, payments, reconcile, split
from meterlake.operators.columns import column_inventory
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.plans import exports, landing, refresh
from meterlake.queries.inputs import load_hourly_gold, load_silver, load_zone_gold
from meterlake.queries.shared_sql import (
    VIOLATIONS_CTE,
    HOURLY_MEASURES,
    TRIPS_CTE,
    ZONES_CTE,
    round_to_cents,
    finite_or_null,
    rounded_quotient,
)
from meterlake.schemas import AUDITED_COLUMNS
from meterlake.sources.dataset import read_table, read_trips, read_zones
from meterlake.sources.lake import Lake
from meterlake.sources.tables import (
    BRONZE_LOOKUP,
    BRONZE_TRIPS,
    GOLD_HOURLY,
    GOLD_PAYMENTS,
    GOLD_ZONES,
    REJECTED,
    SILVER,
)


def trip_lake_full_refresh(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Ingest the source files, rebuild every layer, and return row and trip counts per table."""
    lake = Lake.scratch(spark)
    landing.land_bronze(
        lake, read_table(spark, data_dir, "bronze_trips"), read_zones(spark, data_dir)
    )
    bronze_paths = lake.path(BRONZE_TRIPS), lake.path(BRONZE_LOOKUP)
    result = refresh.full_refresh(lake, *bronze_paths, TripRules(month))
    return (
        refresh.lake_status(lake, (BRONZE_TRIPS, *refresh.DERIVED_TABLES))
        .drop("written_in_run")
        .withColumn("reconciliation_status", F.lit(result.reconciliation_status))
    )


TRIP_LAKE_FULL_REFRESH_SQL = f"""
WITH {ZONES_CTE},
stored(table_name, row_count, trips) AS (
    SELECT 'bronze_trips', count(*), count(*) FROM trips
    UNION ALL SELECT 'silver_trips', count(*), count(*) FROM valid
    UNION ALL SELECT 'rejected_trips', count(*), count(*) FROM trips WHERE NOT is_valid
    UNION ALL SELECT 'gold_hourly_demand', count(DISTINCT date_trunc('hour', pickup)), count(*)
        FROM valid
    UNION ALL SELECT 'gold_zone_performance', count(DISTINCT origin), count(*) FROM named
    UNION ALL SELECT 'gold_payment_analysis', count(DISTINCT [payment_type]), count(*) FROM valid)
SELECT *, 'PASS' AS reconciliation_status FROM stored
"""


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips (Parquet) and zones (CSV) to Bronze and list the registered tables' columns."""
    lake = Lake.scratch(spark)
    landing.land_bronze(
        lake, read_table(spark, data_dir, "bronze_trips"), read_zones(spark, data_dir)
    )
    trip_columns_df, zone_columns_df = (
        column_inventory(spark.table(lake.name(table))).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (BRONZE_TRIPS, BRONZE_LOOKUP)
    )
    return trip_columns_df.union(zone_columns_df)


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips and zones for comparison with the publisher's control totals."""
    return reconcile.count_rows(
        {
            "bronze_trip_count": read_table(spark, data_dir, "bronze_trips"),
            "bronze_lookup_count": read_zones(spark, data_dir),
        }
    )


BRONZE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM bronze_trips) AS bronze_trip_count, count(*) AS bronze_lookup_count
FROM bronze_lookup
"""


def zone_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw zone CSV, write its valid and malformed lines, and return per-line results."""
    lines_df = read_table(spark, data_dir, "lookup_lines").select("line_no", "raw_line")
    return landing.ingest_zone_lines(Lake.scratch(spark), lines_df).drop("raw_line")


def silver_trips(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write valid trips to Silver, partitioned by month, and read them back."""
    return Lake.scratch(spark).replace(SILVER, load_silver(spark, data_dir, month))


SILVER_TRIPS_SQL = f"""
WITH {TRIPS_CTE}
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count::INT AS passenger_count, trip_distance, pulocationid, dolocationid,
    payment_type, fare_amount, {finite_or_null("tip_amount")} AS tip_amount,
    {finite_or_null("tolls_amount")} AS tolls_amount, total_amount, pickup_date, pickup_hour, pickup_dow,
    duration / 60 AS trip_minutes, {rounded_quotient("100 * tip", "fare")} AS tip_pct_of_fare,
    year(pickup) AS pickup_year, month(pickup) AS pickup_month
FROM valid
"""


def rejected_trips(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write invalid trips to Rejected with their first rule violation and read them back."""
    bronze_df = read_trips(spark, data_dir)
    return Lake.scratch(spark).replace(
        REJECTED, split.rejected_trips(bronze_df, TripRules(month))
    )


REJECTED_TRIPS_SQL = f"""
WITH {VIOLATIONS_CTE}
SELECT {", ".join(AUDITED_COLUMNS)}, faults[1] AS rejection_reason FROM faulted WHERE NOT is_valid
"""


def reconciliation(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write Silver and Rejected and check that their row counts sum to the Bronze row count."""
    bronze_df = read_trips(spark, data_dir)
    split_dfs = refresh.store(
        Lake.scratch(spark), refresh.build_split_outputs(bronze_df, TripRules(month))
    )
    return reconcile.reconcile_row_counts(bronze_df, *split_dfs)


RECONCILIATION_SQL = f"""
WITH {TRIPS_CTE}
SELECT count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows, count(*) AS silver_plus_rejected,
    'PASS' AS reconciliation_status
FROM trips
"""


def daily_amount_reconciliation(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write Silver, Rejected and hourly Gold, then reconcile daily counts, amounts and content."""
    lake = Lake.scratch(spark)
    bronze_df = read_trips(spark, data_dir)
    silver_df, rejected_df = refresh.store(
        lake, refresh.build_split_outputs(bronze_df, TripRules(month))
    )
    hourly_df = lake.replace(GOLD_HOURLY, gold.gold_hourly_demand(silver_df))
    return reconcile.reconcile_daily_totals(
        bronze_df, silver_df, rejected_df, hourly_df
    )


DAILY_AMOUNT_RECONCILIATION_SQL = f"""
WITH {TRIPS_CTE}
SELECT pickup_date, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows, count(*) FILTER (is_valid) AS gold_trips,
    {round_to_cents("sum(total)")} AS bronze_amount,
    {round_to_cents("sum(total) FILTER (is_valid)")} AS silver_amount,
    {round_to_cents("sum(total) FILTER (NOT is_valid)")} AS rejected_amount, 0::BIGINT AS unmatched_rows
FROM trips GROUP BY pickup_date
"""


def gold_hourly_demand(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write trip counts, averages and revenue per date and hour, and read them back."""
    return Lake.scratch(spark).replace(
        GOLD_HOURLY, load_hourly_gold(spark, data_dir, month)
    )


GOLD_HOURLY_DEMAND_SQL = f"""
WITH {TRIPS_CTE}
SELECT {HOURLY_MEASURES} FROM valid GROUP BY pickup_date, pickup_hour, pickup_dow
"""


def gold_zone_performance(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write trip counts, revenue and averages per pickup zone, and read them back."""
    return Lake.scratch(spark).replace(
        GOLD_ZONES, load_zone_gold(spark, data_dir, month)
    )


GOLD_ZONE_PERFORMANCE_SQL = f"WITH {ZONES_CTE} SELECT * EXCLUDE (earned) FROM zones"


def gold_payment_analysis(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write fare and tip metrics per payment method and return them by descending trip count."""
    analysis_df = gold.gold_payment_analysis(load_silver(spark, data_dir, month))
    return payments.payment_summary(
        Lake.scratch(spark).replace(GOLD_PAYMENTS, analysis_df)
    )


GOLD_PAYMENT_ANALYSIS_SQL = f"""
WITH {TRIPS_CTE},
documented(payment_type, meaning) AS (VALUES
    (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
    (6, 'Voided trip'))
SELECT payment_type, coalesce(meaning, 'Undocumented code') AS payment_label,
    count(*) AS trip_count,
    {rounded_quotient("100 * count(*)", "SELECT count(*) FROM valid")} AS pct_of_trips,
    {rounded_quotient("sum(fare)", "count(*)")} AS avg_fare,
    {rounded_quotient("sum(tip)", "count(tip)")} AS avg_tip,
    {rounded_quotient("100 * sum(tip)", "sum(fare)")} AS tip_pct_of_fare,
    {round_to_cents("sum(total)")} AS total_revenue
FROM valid LEFT JOIN documented USING (payment_type)
GROUP BY payment_type, meaning ORDER BY trip_count DESC, payment_type
"""


def layer_sizes(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write Silver and Gold and return table sizes in bytes to compare scan costs."""
    lake = Lake.scratch(spark)
    silver_df = lake.replace(SILVER, load_silver(spark, data_dir, month))
    refresh.store(
        lake, refresh.build_gold_outputs(silver_df, read_zones(spark, data_dir))
    )
    return refresh.table_sizes(lake, (SILVER, GOLD_HOURLY, GOLD_ZONES, GOLD_PAYMENTS))


def findings_csv_export(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write Gold, export the five reports as CSV, and compute totals from each exported file."""
    lake = Lake.scratch(spark)
    silver_df = load_silver(spark, data_dir, month)
    refresh.store(
        lake, refresh.build_gold_outputs(silver_df, read_zones(spark, data_dir))
    )
    return exports.export_gold(lake, f"{lake.root.path}/exports", month)


FINDINGS_CSV_EXPORT_SQL = f"""
WITH {ZONES_CTE},
exported(export_name, trips, revenue) AS (
    SELECT 'demand_by_hour', sum(n), sum(earned) FROM (
        SELECT pickup_hour, count(*) AS n, round(sum(total), 2) AS earned
        FROM valid GROUP BY pickup_date, pickup_hour) GROUP BY pickup_hour
    UNION ALL SELECT 'payment_analysis', count(*), round(sum(total), 2)
        FROM valid GROUP BY payment_type
    UNION ALL SELECT 'borough_rollup', sum(trip_count), sum(earned) FROM zones GROUP BY borough
    UNION ALL SELECT 'top_zones_by_volume', trip_count, earned FROM zones
        QUALIFY row_number() OVER (ORDER BY trip_count DESC, location_id) <= 15
    UNION ALL SELECT 'top_zones_by_revenue', trip_count, earned FROM zones
        QUALIFY row_number() OVER (ORDER BY earned DESC, location_id) <= 15),
reports(export_name) AS (VALUES ('demand_by_hour'), ('payment_analysis'), ('borough_rollup'),
    ('top_zones_by_volume'), ('top_zones_by_revenue'))
SELECT export_name, count(exported.trips) AS row_count,
    coalesce(sum(exported.trips), 0)::BIGINT AS trips, {round_to_cents("sum(exported.revenue)")} AS revenue
FROM reports LEFT JOIN exported USING (export_name) GROUP BY export_name
"""
