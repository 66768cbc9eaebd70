"""Revenue and trip volume reports on the zone Gold table, which has one row per pickup zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, exact_sum, money_sum, percent, ratio
from meterlake.functions.labels import is_airport_zone


def _top_zones_by(
    zones: DataFrame, k: int, measure: str, *extra_cols: str
) -> DataFrame:
    top_zones = zones.orderBy(F.desc(measure), "location_id").limit(k)
    return top_zones.select("borough", "zone", measure, *extra_cols)


def top_zones_by_volume(zones: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k zones by trip count, breaking ties by lowest location id."""
    return _top_zones_by(
        zones,
        k,
        "trip_count",
        "total_revenue",
        "avg_fare",
        "avg_tip",
        "revenue_per_trip",
    )


def top_zones_by_revenue(zones: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k zones by revenue, breaking ties by lowest location id."""
    return _top_zones_by(
        zones, k, "total_revenue", "trip_count", "revenue_per_trip", "avg_distance"
    )


def revenue_concentration(
    zones: DataFrame, cuts: Sequence[int] = (5, 10, 20, 50, 100)
) -> DataFrame:
    """Return the cumulative revenue share of the top n zones for each cutoff n in ``cuts``.

    Zones tied at a cutoff are all included. Cutoffs that exceed the number of zones are omitted.
    """
    revenue_window = "ORDER BY total_revenue DESC"
    return (
        zones.select(
            F.expr(f"bigint(row_number() OVER ({revenue_window})) AS zones_included"),
            exact_sum("total_revenue", over=revenue_window).alias("included"),
            exact_sum("total_revenue", over="").alias("overall"),
        )
        .filter(F.col("zones_included").isin(*cuts))
        .select(
            "zones_included",
            percent("included", "overall", 1).alias("pct_of_total_revenue"),
        )
    )


def borough_rollup(zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough, sorted by descending trip count."""
    return (
        zones.groupBy("borough")
        .agg(
            F.sum("trip_count").alias("trips"),
            money_sum("total_revenue").alias("revenue"),
        )
        .withColumn("revenue_per_trip", ratio("revenue", "trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("borough"))
    )


def airport_share(zones: DataFrame, is_airport: Column | None = None) -> DataFrame:
    """Return one row with the airport zones' share of trips and revenue.

    ``is_airport`` is a predicate on the zone table. By default, airports are matched by zone name.
    """
    return (
        zones.withColumn(
            "airport", is_airport_zone() if is_airport is None else is_airport
        )
        .agg(
            sum_counts("IF(airport, trip_count, 0)").alias("airport_trips"),
            money_sum("IF(airport, total_revenue, 0)").alias("airport_revenue"),
            sum_counts("trip_count").alias("trips"),
            money_sum("total_revenue").alias("revenue"),
        )
        .select(
            "airport_trips",
            "airport_revenue",
            percent("airport_trips", "trips", 2).alias("pct_of_trips"),
            percent("airport_revenue", "revenue", 2).alias("pct_of_revenue"),
        )
    )


def zone_rank_gap(zones: DataFrame) -> DataFrame:
    """Rank zones by trip count and revenue. A positive gap indicates fewer, higher-value trips."""

    def rank_by(measure: str) -> Column:
        return F.rank().over(Window.orderBy(F.desc(measure))).cast("bigint")

    return zones.select(
        "location_id",
        "borough",
        "zone",
        "trip_count",
        "total_revenue",
        rank_by("trip_count").alias("volume_rank"),
        rank_by("total_revenue").alias("revenue_rank"),
    ).withColumn("rank_gap", F.expr("volume_rank - revenue_rank"))
