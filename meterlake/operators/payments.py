"""Payment and tipping reports. Meters do not record cash tips, so tip reports use card trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum, money_sum, percent, ratio
from meterlake.functions.labels import CARD
from meterlake.functions.wallclock import day_type
from meterlake.operators.gold import trip_totals, with_zone_names

NO_TIP_BAND = -1


def payment_summary(payments_df: DataFrame) -> DataFrame:
    """Sort the payment Gold table by descending trip count."""
    return payments_df.orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_type"))


def card_tips_by_zone(
    silver: DataFrame,
    lookup: DataFrame,
    min_trips: Sequence[int] = (5000,),
    k: int = 15,
    payment_type: int = CARD,
) -> DataFrame:
    """Return the top k zones by tip percentage, among those meeting a minimum trip count.

    Produces one ranking per threshold in ``min_trips`` from a single scan. Location ids with the
    same borough and zone name are treated as one zone.
    """
    trips_df = silver.filter(F.col("payment_type") == payment_type)
    total_tips = exact_sum("tip_sum")
    zone_tips_df = (
        with_zone_names(trip_totals(trips_df, "pulocationid"), lookup)
        .groupBy("borough", "zone")
        .agg(
            F.sum("trip_count").alias("card_trips"),
            ratio(total_tips, F.sum("tip_count")).alias("avg_tip"),
            percent(total_tips, exact_sum("fare_sum"), 2).alias("tip_pct_of_fare"),
        )
    )
    rank_window = Window.partitionBy("min_trips").orderBy(
        F.desc_nulls_last("tip_pct_of_fare"),
        F.asc_nulls_last("borough"),
        F.asc_nulls_last("zone"),
    )
    thresholds = F.lit(sorted(set(min_trips))).cast("array<bigint>")
    return (
        zone_tips_df.select(F.explode(thresholds).alias("min_trips"), "*")
        .filter("card_trips >= min_trips")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .orderBy(F.desc("min_trips"), "position")
        .drop("position")
    )


def card_tip_distribution(
    silver: DataFrame, lookup: DataFrame, band_width: int = 5, top_band: int = 50
) -> DataFrame:
    """Count card trips per borough and tip percentage band, with shares and cumulative shares.

    The top band is open-ended, and trips without a positive tip fall into ``NO_TIP_BAND``.
    """
    band = F.when(F.col("tip_amount") <= 0, NO_TIP_BAND).otherwise(
        F.floor(F.least("tip_pct_of_fare", F.lit(top_band)) / band_width) * band_width
    )
    zone_counts_df = (
        silver.filter(f"payment_type = {CARD} AND tip_amount IS NOT NULL")
        .groupBy("pulocationid", band.cast("int").alias("band_start"))
        .count()
    )
    borough_window = Window.partitionBy("borough")
    borough_trips = F.sum("trip_count").over(borough_window)
    cumulative_trips = F.sum("trip_count").over(borough_window.orderBy("band_start"))
    return (
        with_zone_names(zone_counts_df, lookup)
        .groupBy("borough", "band_start")
        .agg(F.sum("count").alias("trip_count"))
        .withColumns(
            {
                "pct_of_borough": percent("trip_count", borough_trips),
                "cumulative_pct": percent(cumulative_trips, borough_trips),
            }
        )
    )


def revenue_cube(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a cube of trips, fares and revenue by borough, day type and payment method.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively) that
    distinguishes subtotals from real nulls. The cube expands rows 8x, so trips are pre-aggregated.
    """
    dimensions = ("borough", "day_type", "payment_type")
    totals_df = trip_totals(silver, "pulocationid", "pickup_dow", "payment_type")
    return (
        with_zone_names(totals_df, lookup)
        .select("*", day_type(F.col("pickup_dow")))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("trip_count").alias("trip_count"),
            F.count_distinct("location_id").alias("pickup_zones"),
            (exact_sum("fare_sum") / F.sum("trip_count")).alias("avg_fare"),
            money_sum("revenue_sum").alias("total_revenue"),
        )
        .select(
            "rollup_level",
            *dimensions,
            "trip_count",
            "pickup_zones",
            "avg_fare",
            "total_revenue",
        )
    )
