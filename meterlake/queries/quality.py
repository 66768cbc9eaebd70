"""Data quality reports on raw trips and audits of records that pass validation."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators import audits, columns, quality, split
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.queries.inputs import load_silver
from meterlake.queries.shared_sql import (
    VIOLATIONS_CTE,
    TRIPS_CTE,
    round_to_cents,
    decimal,
    finite_or_null,
    rounded_quotient,
)
from meterlake.schemas import CHARGE_COLUMNS, TRIP_COLUMNS
from meterlake.sources.dataset import read_table, read_trips, read_zones

_NUMERIC = [
    name for name, dtype in TRIP_COLUMNS.items() if dtype in ("bigint", "double")
]
_CONTENT = [
    finite_or_null(name) if dtype == "double" else name
    for name, dtype in TRIP_COLUMNS.items()
]


def quality_profile(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count the raw trips that violate each validation rule."""
    return quality.quality_profile(read_trips(spark, data_dir), TripRules(month))


def _violation_count_sql(rule: str) -> str:
    return f"sum(list_contains(faults, '{rule}')::INT)::BIGINT"


QUALITY_PROFILE_SQL = f"""
WITH {VIOLATIONS_CTE}
SELECT count(*) AS total_records, nullif(count(*), 0) - count(pickup) AS missing_pickup_ts,
    nullif(count(*), 0) - count(dropoff) AS missing_dropoff_ts,
    {_violation_count_sql("invalid_time_order")} AS bad_time_order,
    {_violation_count_sql("nonpositive_distance")} AS nonpositive_distance,
    {_violation_count_sql("nonpositive_fare")} AS nonpositive_fare,
    {_violation_count_sql("nonpositive_total")} AS nonpositive_total,
    {_violation_count_sql("invalid_passenger_count")} AS bad_passenger_count,
    {_violation_count_sql("invalid_location_id")} AS bad_location_id,
    {_violation_count_sql("outside_january_2025")} AS outside_january_2025
FROM faulted
"""


def rule_overlap(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count raw trips whose values violate no rules, at least one rule, or multiple rules."""
    return quality.rule_overlap(read_trips(spark, data_dir), TripRules(month))


RULE_OVERLAP_SQL = f"""
WITH {VIOLATIONS_CTE},
scored AS (
    SELECT len(list_filter(faults, lambda fault: fault NOT LIKE 'missing%')) AS n FROM faulted)
SELECT count(*) AS total_records, sum((n = 0)::INT)::BIGINT AS would_pass,
    sum((n >= 1)::INT)::BIGINT AS would_reject, sum((n >= 2)::INT)::BIGINT AS fails_multiple_rules
FROM scored
"""


def rule_combinations(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count raw trips for each combination of violated rules."""
    return quality.rule_combinations(read_trips(spark, data_dir), TripRules(month))


RULE_COMBINATIONS_SQL = f"""
WITH {VIOLATIONS_CTE}
SELECT if(len(faults) = 0, 'none', array_to_string(faults, '+')) AS broken_rules,
    len(faults)::INT AS rule_count, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER () AS pct_of_bronze
FROM faulted GROUP BY faults
"""


def rejection_breakdown(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count rejected trips by first rejection reason, with their share of all raw trips."""
    bronze_df = read_trips(spark, data_dir)
    return quality.rejection_breakdown(
        split.rejected_trips(bronze_df, TripRules(month)), bronze_df
    )


REJECTION_BREAKDOWN_SQL = f"""
WITH {VIOLATIONS_CTE},
outcomes AS (
    SELECT faults[1] AS rejection_reason, count(*) AS records, sum(count(*)) OVER () AS landed
    FROM faulted GROUP BY faults[1])
SELECT rejection_reason, records, {rounded_quotient("100 * records", "landed", 3)} AS pct_of_bronze
FROM outcomes WHERE rejection_reason IS NOT NULL ORDER BY records DESC, rejection_reason
"""


def unrouted_rows(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count the trips that a valid/invalid split would drop if it were not null-safe."""
    return quality.count_missing_value_only_rows(
        read_trips(spark, data_dir), TripRules(month)
    )


UNROUTED_ROWS_SQL = f"""
WITH {TRIPS_CTE},
undecided AS (
    SELECT * FROM trips
    WHERE date_trunc('month', pickup) = DATE '2025-01-01' AND pickup < dropoff
        AND (miles > 0 AND fare > 0 AND total > 0 AND passenger_count IN (1, 2, 3, 4, 5, 6)
            AND origin BETWEEN 1 AND 263 AND destination BETWEEN 1 AND 263) IS NULL)
SELECT (SELECT count(*) FROM trips) AS total_records, count(*) AS unrouted_rows,
    count(*) - count(passenger_count) AS null_passenger_count,
    count(*) - count(miles + fare + total) AS null_measure,
    count(*) - count(origin + destination) AS null_location
FROM undecided
"""


def vendor_daily_quality(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compare each vendor's daily rejection rate with its other days to detect feed outages."""
    return quality.vendor_daily_quality(read_trips(spark, data_dir), TripRules(month))


VENDOR_DAILY_QUALITY_SQL = f"""
WITH {TRIPS_CTE},
daily AS (
    SELECT vendorid, pickup_date, count(*) AS records, count(*) FILTER (NOT is_valid) AS rejected,
        count(*) - count(passenger_count) AS missing_passengers,
        count(*) FILTER (miles <= 0) AS nonpositive_distances
    FROM trips GROUP BY vendorid, pickup_date)
SELECT *, 100 * rejected / records AS reject_pct,
    (SELECT 100 * sum(other.rejected) / sum(other.records) FROM daily AS other
     WHERE other.vendorid IS NOT DISTINCT FROM daily.vendorid
        AND other.pickup_date IS DISTINCT FROM daily.pickup_date) AS other_days_reject_pct
FROM daily
"""


def raw_vs_valid_zone_volume(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compare each pickup zone's trip count and rank before and after validation."""
    return quality.raw_vs_valid_zone_volume(
        read_trips(spark, data_dir), read_zones(spark, data_dir), TripRules(month)
    )


RAW_VS_VALID_ZONE_VOLUME_SQL = f"""
WITH {TRIPS_CTE}
SELECT origin AS location_id, borough, zone, count(*) AS raw_trips,
    count(*) FILTER (is_valid) AS valid_trips,
    100 * count(*) FILTER (NOT is_valid) / count(*) AS lost_pct,
    rank() OVER (ORDER BY count(*) DESC) AS raw_rank,
    rank() OVER (ORDER BY count(*) FILTER (is_valid) DESC) AS valid_rank
FROM trips LEFT JOIN bronze_lookup ON origin = locationid GROUP BY origin, borough, zone
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max and median for every numeric column, validated or not."""
    return columns.column_profile(read_table(spark, data_dir, "bronze_trips"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS col_name, count(*) - count(x) AS missing_count,
    count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
    count(DISTINCT x) AS distinct_count, min(x)::DOUBLE AS min_value,
    list_sort(list(x), 'ASC', 'NULLS LAST')[(count(x) + 1) // 2]::DOUBLE AS median_value,
    max(x)::DOUBLE AS max_value
FROM (SELECT if(isfinite({name}::DOUBLE), {name}, NULL) AS x FROM bronze_trips)"""
    for name in _NUMERIC
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed and retyped columns between the archive and current schemas."""
    return columns.schema_drift(
        read_table(spark, data_dir, "archive_trips").drop("file_month"),
        read_table(spark, data_dir, "bronze_trips"),
    )


def duplicate_trips_audit(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Report duplicate records and the amount by which they overstate revenue."""
    return audits.duplicate_trips(read_trips(spark, data_dir), TripRules(month))


DUPLICATE_TRIPS_AUDIT_SQL = f"""
WITH {TRIPS_CTE}
SELECT {", ".join(audits.RIDE_KEYS)}, min({finite_or_null("trips.total_amount")}) AS total_amount,
    count(*) AS copies, is_valid AS in_silver,
    if(is_valid, sum(total) - min(total), 0)::DOUBLE AS overstated_revenue
FROM trips GROUP BY is_valid, {", ".join(_CONTENT)} HAVING count(*) > 1
"""


def fare_reversal_matching(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Match reversals to their original charges and report refunded revenue still in Silver."""
    return audits.fare_reversals(read_trips(spark, data_dir), TripRules(month))


FARE_REVERSAL_MATCHING_SQL = f"""
WITH {TRIPS_CTE}
SELECT {", ".join(audits.RIDE_KEYS)}, abs(total_amount) AS amount,
    count(*) FILTER (total < 0) AS reversals, count(*) FILTER (total > 0) AS charges,
    least(reversals, charges) AS matched, count(*) FILTER (is_valid) AS valid_charges,
    amount * least(reversals, valid_charges) AS reversed_silver_revenue
FROM trips WHERE total <> 0 GROUP BY {", ".join(audits.RIDE_KEYS)}, amount HAVING reversals > 0
"""


def net_revenue_by_hour(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute trip counts and revenue per pickup hour, net of duplicates and refunds."""
    return audits.net_revenue_by_hour(read_trips(spark, data_dir), TripRules(month))


NET_REVENUE_BY_HOUR_SQL = f"""
WITH {TRIPS_CTE},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(_CONTENT)}) > 1 AS repeated FROM trips),
settled AS (
    SELECT *, NOT repeated AND row_number() OVER (ride ORDER BY is_valid DESC, repeated)
        <= count(*) FILTER (total < 0 AND NOT repeated) OVER ride AS refunded
    FROM copies WINDOW ride AS (PARTITION BY {", ".join(audits.RIDE_KEYS)}, abs(total)))
SELECT hour(pickup) AS pickup_hour, count(*) AS gross_trips,
    count(*) FILTER (repeated) AS repeated_trips, count(*) FILTER (refunded) AS refunded_trips,
    count(*) FILTER (NOT repeated AND NOT refunded) AS net_trips,
    {round_to_cents("sum(total)")} AS gross_revenue,
    {round_to_cents("sum(total) FILTER (repeated)")} AS repeated_revenue,
    {round_to_cents("sum(total) FILTER (refunded)")} AS refunded_revenue,
    {round_to_cents("sum(total) FILTER (NOT repeated AND NOT refunded)")} AS net_revenue
FROM settled WHERE is_valid GROUP BY ALL ORDER BY ALL
"""


def fare_outliers(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return valid trips whose fare exceeds four times their route's median fare."""
    return audits.fare_outliers(load_silver(spark, data_dir, month))


FARE_OUTLIERS_SQL = f"""
WITH {TRIPS_CTE},
routes AS (
    SELECT origin, destination, count(*) AS route_trips,
        list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
    FROM valid GROUP BY origin, destination)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, payment_type, trip_distance, fare_amount,
    total_amount, route_trips, median_fare, fare_amount / median_fare AS fare_ratio
FROM valid JOIN routes USING (origin, destination) WHERE fare_amount > 4 * median_fare
"""


def charge_sum_audit(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Reconcile valid trips' itemized charges with their totals, by vendor and payment method."""
    return audits.charge_gaps(
        split.filter_valid_trips(read_trips(spark, data_dir), TripRules(month))
    )


CHARGE_SUM_AUDIT_SQL = f"""
WITH {TRIPS_CTE},
gaps AS (
    SELECT *, round(total - list_sum([{", ".join(map(decimal, CHARGE_COLUMNS))}]), 2) AS gap
    FROM valid)
SELECT vendorid, payment_type, count(*) AS trip_count, count(*) FILTER (gap > 0) AS over_trips,
    count(*) FILTER (gap < 0) AS under_trips, sum(gap)::DOUBLE AS net_gap,
    sum(abs(gap))::DOUBLE AS absolute_gap
FROM gaps GROUP BY vendorid, payment_type
"""
