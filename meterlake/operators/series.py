"""Zone demand time series. Trips are pre-aggregated, so windows run over hours and months."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import percent
from meterlake.functions.wallclock import WEEKEND, Month, hour_start, iso_weekday
from meterlake.operators.gold import HOUR_KEYS, trip_totals
from meterlake.operators.rules import DEFAULT_MONTH, DEFAULT_RULES
from meterlake.sources.scratch import materialize


def zone_hour_totals(silver: DataFrame, start_date: date) -> DataFrame:
    """Aggregate ``trip_count`` and ``revenue`` by zone and ``hour`` offset from ``start_date``."""
    return trip_totals(silver, "pulocationid", *HOUR_KEYS).select(
        F.col("pulocationid").alias("location_id"),
        (
            F.datediff("pickup_date", F.lit(start_date)) * 24 + F.col("pickup_hour")
        ).alias("hour"),
        "trip_count",
        F.col("revenue_sum").alias("revenue"),
    )


def zone_hour_demand_grid(
    silver: DataFrame,
    lookup: DataFrame,
    month: Month = DEFAULT_MONTH,
    location_range: tuple[int, int] = DEFAULT_RULES.locations,
) -> DataFrame:
    """Build the month's dense zone-hour grid, with a rolling 24-hour trip count and a 7-day lag."""
    grid = lookup.filter(F.col("locationid").between(*location_range)).selectExpr(
        "locationid AS location_id", f"explode(sequence(0L, {month.hours - 1})) AS hour"
    )
    zone_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        grid.join(
            zone_hour_totals(silver, month.start), ["location_id", "hour"], "left"
        )
        .fillna(0, ["trip_count", "revenue"])
        .select(
            "location_id",
            hour_start(month.start, "hour").alias("hour_start"),
            "trip_count",
            "revenue",
            F.sum("trip_count")
            .over(zone_window.rowsBetween(-23, 0))
            .alias("trips_last_24h"),
            F.lag("trip_count", 7 * 24).over(zone_window).alias("trips_week_before"),
        )
    )


def zone_demand_spikes(
    silver: DataFrame, month: Month = DEFAULT_MONTH, threshold: float = 5
) -> DataFrame:
    """Score each zone-hour against the same hour across the month's weekdays or weekend days.

    The score is the distance from the median in units of median absolute deviation (MAD), which is
    robust to spikes, unlike standard deviation. Hours without trips count as 0 in the baseline.
    """
    weekend_days = sum(day.isoweekday() in WEEKEND for day in month.dates)
    num_days = f"IF(weekend, {weekend_days}, {month.days - weekend_days})"
    return (
        silver.filter(f"pickup_year = {month.year} AND pickup_month = {month.number}")
        .groupBy("pulocationid", *HOUR_KEYS)
        .agg(F.count("*").alias("trip_count"))
        .withColumn("weekend", iso_weekday("pickup_date").isin(*WEEKEND))
        .groupBy(F.col("pulocationid").alias("location_id"), "pickup_hour", "weekend")
        .agg(F.collect_list(F.struct("pickup_date", "trip_count")).alias("days"))
        .withColumn(
            "peers",
            F.expr(
                f"concat(days.trip_count, array_repeat(0L, {num_days} - size(days)))"
            ),
        )
        .withColumn("usual_trips", _array_median("peers"))
        .withColumn(
            "deviations", F.expr("transform(peers, trips -> abs(trips - usual_trips))")
        )
        .withColumn("spread", _array_median("deviations"))
        .select("location_id", "pickup_hour", "usual_trips", "spread", F.inline("days"))
        .selectExpr(
            "location_id",
            *HOUR_KEYS,
            "trip_count",
            "usual_trips",
            "spread",
            "(trip_count - usual_trips) / greatest(spread, 1) AS score",
        )
        .withColumn("is_spike", F.col("score") >= threshold)
    )


def _array_median(array_col: str) -> Column:
    sorted_array = f"sort_array({array_col})"
    size = f"size({array_col})"
    return F.expr(
        f"({sorted_array}[({size} - 1) DIV 2] + {sorted_array}[{size} DIV 2]) / 2"
    )


def monthly_zone_trend(silver: DataFrame) -> DataFrame:
    """Return each zone's monthly trip share and rank, along with its previous month's share.

    ``previous_pct`` is 0 if the zone had no trips that month, and null if no zone had any.
    """
    totals = materialize(
        trip_totals(silver, "pickup_year", "pickup_month", "pulocationid").selectExpr(
            "12 * pickup_year + pickup_month AS month",
            "make_date(pickup_year, pickup_month, 1) AS file_month",
            "pulocationid AS location_id",
            "trip_count",
            "revenue_sum / trip_count AS revenue_per_trip",
        ),
        "zone_months",
    )
    month_window = Window.partitionBy("month")
    prev_month_window = (
        Window.partitionBy("location_id").orderBy("month").rangeBetween(-1, -1)
    )
    monthly_counts = totals.groupBy("month").agg(
        F.sum("trip_count").alias("trips_before")
    )
    return (
        totals.join(
            monthly_counts.withColumn("month", F.expr("month + 1")), "month", "left"
        )
        .withColumns(
            {
                "pct_of_month": percent(
                    "trip_count", F.sum("trip_count").over(month_window)
                ),
                "volume_rank": F.rank()
                .over(month_window.orderBy(F.desc("trip_count")))
                .cast("bigint"),
            }
        )
        .withColumn("earlier_pct", F.max("pct_of_month").over(prev_month_window))
        .selectExpr(
            "file_month",
            "location_id",
            "trip_count",
            "revenue_per_trip",
            "pct_of_month",
            "IF(trips_before > 0, coalesce(earlier_pct, 0), NULL) AS previous_pct",
            "volume_rank",
        )
    )
