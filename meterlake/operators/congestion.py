"""Reports on congestion fee revenue and the fee's effect on traffic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum, finite_or_null, percent
from meterlake.functions.wallclock import exact_seconds, midnight_literal
from meterlake.schemas import PICKUP, ROUTE

PRICING_START = date(2025, 1, 5)
PRICED_SERVICE_ZONE = "Core"


def congestion_fee_by_borough(valid_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate charged trips and fee revenue by date, pickup borough and dropoff borough.

    ``valid_df`` contains valid trips with their source columns, since Silver omits the fee. Zones
    missing from the lookup are grouped under a null borough.
    """
    route_totals_df = (
        valid_df.withColumn(
            "fee", F.greatest(finite_or_null("cbd_congestion_fee"), F.lit(0.0))
        )
        .groupBy(F.to_date(PICKUP).alias("pickup_date"), *ROUTE)
        .agg(
            F.count("*").alias("trips"),
            F.expr("count_if(fee > 0) AS charged"),
            exact_sum("fee").alias("fees"),
            exact_sum("total_amount").alias("revenue"),
        )
    )
    origins_df = lookup.selectExpr(
        "locationid AS pulocationid", "borough AS pickup_borough"
    )
    destinations_df = lookup.selectExpr(
        "locationid AS dolocationid", "borough AS dropoff_borough"
    )
    return (
        route_totals_df.join(origins_df, "pulocationid", "left")
        .join(destinations_df, "dolocationid", "left")
        .groupBy("pickup_date", "pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("charged").alias("charged_trips"),
            exact_sum("fees").alias("fee_total"),
            percent(exact_sum("fees"), exact_sum("revenue")).alias(
                "fee_pct_of_revenue"
            ),
        )
    )


def congestion_pricing_effect(
    silver: DataFrame,
    lookup: DataFrame,
    start_date: date = PRICING_START,
    priced_zone: str = PRICED_SERVICE_ZONE,
) -> DataFrame:
    """Estimate the fee's effect on speed per hour of day using difference-in-differences.

    Mean log speed in the priced area is compared before and after ``start_date``. The change in all
    other zones is subtracted to control for seasonality and weather. An ``effect`` of 0.05 means
    about 5% faster. Pass several months of data so the baseline covers more than a few days.
    """
    log_speed = F.log("trip_distance") - F.log(exact_seconds().cast("double") / 3600)
    zone_totals_df = silver.groupBy(
        "pulocationid",
        "pickup_hour",
        F.expr(f"{PICKUP} >= {midnight_literal(start_date)}").alias("after"),
    ).agg(F.count("*").alias("trips"), F.sum(log_speed).alias("log_speed_sum"))
    zone_flags_df = lookup.select(
        F.col("locationid").alias("pulocationid"),
        F.col("service_zone").eqNullSafe(priced_zone).alias("core"),
    )

    def mean_log_speed(condition: str) -> Column:
        return F.expr(
            f"sum(IF({condition}, log_speed_sum, NULL)) / sum(IF({condition}, trips, NULL))"
        )

    return (
        zone_totals_df.join(zone_flags_df, "pulocationid")
        .groupBy("pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            mean_log_speed("core AND NOT after").alias("core_before"),
            mean_log_speed("core AND after").alias("core_after"),
            mean_log_speed("NOT core AND NOT after").alias("other_before"),
            mean_log_speed("NOT core AND after").alias("other_after"),
        )
        .withColumn(
            "effect",
            F.expr("(core_after - core_before) - (other_after - other_before)"),
        )
    )
