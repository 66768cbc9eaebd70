"""Shared SQL fragments for the DuckDB reference queries.

They use exact decimals and 128-bit integers to verify the library's floating-point arithmetic
independently. Each source table must be registered as a view with the same name.
"""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def decimal(column: str) -> str:
    """Return SQL casting a double to decimal via its string form; non-finite values become null."""
    return f"CAST(CAST({finite_or_null(column)} AS VARCHAR) AS DECIMAL(28, 8))"


def rounded_quotient(numerator: str, denominator: str = "1", scale: int = 2) -> str:
    """Return SQL for a quotient rounded half away from zero using integer arithmetic.

    The denominator must be positive.
    """
    dividend, divisor = (
        f"CAST(({operand}) * 100000000 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    units = (
        f"(2 * abs({dividend}) * {10**scale} + {divisor}) // nullif(2 * {divisor}, 0)"
    )
    return f"(CAST(sign({dividend}) * ({units}) AS DOUBLE) / {10**scale})"


def round_to_cents(amount: str) -> str:
    """Return SQL rounding a decimal amount to the nearest cent as a double; null becomes 0."""
    return f"CAST(round(coalesce({amount}, 0), 2) AS DOUBLE)"


def build_validation_ctes(source: str, month: str = "DATE '2025-01-01'") -> str:
    """Build two CTEs: ``trips`` adds column aliases and ``is_valid``; ``valid`` filters on it."""
    return f"""
trips AS (
    SELECT *, coalesce(
        date_trunc('month', pickup) = {month} AND pickup < dropoff
        AND miles > 0 AND fare > 0 AND total > 0 AND passenger_count IN (1, 2, 3, 4, 5, 6)
        AND origin BETWEEN 1 AND 263 AND destination BETWEEN 1 AND 263, false) AS is_valid
    FROM (
        SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
            pulocationid AS origin, dolocationid AS destination,
            CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
            {decimal("trip_distance")} AS miles, {decimal("fare_amount")} AS fare,
            {decimal("tip_amount")} AS tip, {decimal("total_amount")} AS total
        FROM {source})),
valid AS (
    SELECT *, hour(pickup) AS pickup_hour, isodow(pickup) AS pickup_dow,
        CASE WHEN isodow(pickup) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS duration,
        (epoch_us(dropoff) - epoch_us(pickup)) / 1e6 AS exact_duration
    FROM trips WHERE is_valid)"""


TRIPS_CTE = build_validation_ctes("bronze_trips")

ALL_MONTHS_CTE = build_validation_ctes(
    """(SELECT * REPLACE (CAST(date_trunc('month', file_month) AS DATE) AS file_month)
        FROM archive_trips
        UNION ALL BY NAME SELECT *, DATE '2025-01-01' AS file_month FROM bronze_trips)""",
    month="file_month",
)

# Adds `named` (valid trips joined to their pickup zone) and `zones` (per-zone aggregates).
ZONES_CTE = f"""{TRIPS_CTE},
named AS (SELECT * FROM valid JOIN bronze_lookup ON origin = locationid),
zones AS (
    SELECT borough, zone, origin AS location_id, count(*) AS trip_count,
        round(sum(total), 2) AS earned, {round_to_cents("sum(total)")} AS total_revenue,
        {rounded_quotient("sum(fare)", "count(*)")} AS avg_fare,
        {rounded_quotient("sum(tip)", "count(tip)")} AS avg_tip,
        {rounded_quotient("sum(miles)", "count(*)")} AS avg_distance,
        {rounded_quotient("sum(total)", "count(*)")} AS revenue_per_trip
    FROM named GROUP BY borough, zone, origin)"""

# Adds `faulted`: every trip with its list of rule violations, in order of precedence.
VIOLATIONS_CTE = f"""{TRIPS_CTE},
faulted AS (
    SELECT *, list_filter([
        if(pickup IS NULL OR dropoff IS NULL, 'missing_timestamp', NULL),
        if(pickup >= dropoff, 'invalid_time_order', NULL),
        if(miles <= 0, 'nonpositive_distance', NULL),
        if(fare <= 0, 'nonpositive_fare', NULL),
        if(total <= 0, 'nonpositive_total', NULL),
        if(passenger_count IN (1, 2, 3, 4, 5, 6), NULL, 'invalid_passenger_count'),
        if(least(origin, destination) < 1 OR greatest(origin, destination) > 263,
            'invalid_location_id', NULL),
        if(date_trunc('month', pickup) <> DATE '2025-01-01', 'outside_january_2025', NULL),
        if(miles + fare + total IS NULL OR origin IS NULL OR destination IS NULL,
            'missing_value', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM trips)"""

# Select list for hourly Gold; the query must group `valid` by date, hour and day of week.
HOURLY_MEASURES = f"""pickup_date, pickup_hour, pickup_dow, count(*) AS trip_count,
    {rounded_quotient("sum(fare)", "count(*)")} AS avg_fare,
    {rounded_quotient("sum(miles)", "count(*)")} AS avg_distance,
    {rounded_quotient("sum(duration)", "60 * count(*)")} AS avg_trip_minutes,
    {round_to_cents("sum(total)")} AS total_revenue"""

LATEST_DELIVERIES_CTE = """
standing AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS uploads FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1
)"""
