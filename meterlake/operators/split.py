"""Split raw (Bronze) trips into valid (Silver) and Rejected trips without a shuffle.

The two filters are exact complements, so every raw row goes to exactly one output, even with nulls.
Trips have no primary key and are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import finite_or_null, percent
from meterlake.functions.wallclock import iso_weekday, whole_seconds
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.schemas import AUDITED_COLUMNS, PICKUP, REQUIRED_COLUMNS


def filter_valid_trips(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid rows with all source columns, for reports on charges that Silver omits."""
    return bronze.filter(rules.accepts())


def silver_trips(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid trips enriched with calendar fields, duration and tip percentage.

    ``keep`` lists additional passthrough columns, such as one identifying a row's source delivery.
    """
    return (
        filter_valid_trips(bronze, rules)
        .selectExpr(*keep, *REQUIRED_COLUMNS, f"CAST({PICKUP} AS DATE) AS pickup_date")
        .withColumns(
            {name: finite_or_null(name) for name in ("tip_amount", "tolls_amount")}
        )
        .withColumns(
            {
                "passenger_count": F.col("passenger_count").cast("int"),
                "pickup_hour": F.hour(PICKUP).cast("bigint"),
                "pickup_dow": iso_weekday("pickup_date"),
                "trip_minutes": whole_seconds() / 60,
                "tip_pct_of_fare": percent("tip_amount", "fare_amount", 2),
                "pickup_year": F.year("pickup_date").cast("bigint"),
                "pickup_month": F.month("pickup_date").cast("bigint"),
            }
        )
    )


def rejected_trips(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return invalid trips unchanged, with the first violated rule as ``rejection_reason``."""
    return bronze.filter(~rules.is_valid()).select(
        *keep, *AUDITED_COLUMNS, rules.rejection_reason().alias("rejection_reason")
    )
