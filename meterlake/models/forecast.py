"""Week-ahead forecast of hourly pickups per zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts
from meterlake.functions.wallclock import day_type, hour_start, iso_weekday
from meterlake.operators.series import zone_hour_totals
from meterlake.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
_SLOT_KEYS = ("day_type", "hour_of_day")


def _window_sum(column: str, *partition_cols: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def zone_demand_forecast(
    silver: DataFrame, history_from: date, forecast_from: date, prior_trips: float = 10
) -> DataFrame:
    """Forecast pickups for the 168 hours from ``forecast_from`` for each zone with trip history.

    Each zone's historical rate by day type (weekday or weekend) and hour is shrunk towards the
    citywide profile with weight ``prior_trips``, to avoid overfitting low-volume zones. The rate
    is then scaled by a citywide day-of-week factor. For backtesting, the result also includes the
    actual trip counts and those of the previous week.
    """
    history_hours = 24 * (forecast_from - history_from).days
    in_previous_week = f"hour BETWEEN -{_HOURS_PER_WEEK} AND -1"
    by_hour_of_week = materialize(
        zone_hour_totals(silver, forecast_from)
        .filter(F.col("hour").between(-history_hours, _HOURS_PER_WEEK - 1))
        .groupBy("location_id", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("ahead"))
        .agg(
            sum_counts("IF(hour < 0, trip_count, 0)").alias("trips"),
            sum_counts("IF(hour >= 0, trip_count, 0)").alias("actual_trips"),
            sum_counts(f"IF({in_previous_week}, trip_count, 0)").alias(
                "week_before_trips"
            ),
        ),
        "zone_weeks",
    )

    def city_rate(*partition_cols: str) -> Column:
        return F.try_divide(
            _window_sum("trips", *partition_cols),
            _window_sum("times_seen", *partition_cols),
        )

    city_profile = (
        silver.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .toDF("ahead")
        .join(
            by_hour_of_week.groupBy("ahead").agg(F.sum("trips").alias("trips")),
            "ahead",
            "left",
        )
        .fillna(0)
        .withColumn("hour_start", hour_start(forecast_from, "ahead"))
        .select(
            "*",
            F.expr(f"({history_hours} + ahead) DIV {_HOURS_PER_WEEK} AS times_seen"),
            F.hour("hour_start").alias("hour_of_day"),
            iso_weekday("hour_start").alias("weekday"),
            day_type(iso_weekday("hour_start")),
        )
        .select(
            "ahead",
            "hour_start",
            *_SLOT_KEYS,
            _window_sum("times_seen", *_SLOT_KEYS).alias("slot_hours"),
            F.try_divide(_window_sum("trips", *_SLOT_KEYS), _window_sum("trips")).alias(
                "slot_share"
            ),
            F.try_divide(city_rate("weekday"), city_rate("day_type")).alias(
                "weekday_factor"
            ),
        )
    )

    expected = F.expr("zone_trips * slot_share")
    zone_factor = (_window_sum("trips", "location_id", *_SLOT_KEYS) + prior_trips) / (
        expected + prior_trips
    )
    rate = F.try_divide(expected * zone_factor, "slot_hours") * F.expr(
        "coalesce(weekday_factor, 1)"
    )
    return (
        by_hour_of_week.groupBy("location_id")
        .agg(F.sum("trips").alias("zone_trips"))
        .filter("zone_trips > 0")
        .withColumn("ahead", F.expr(f"explode(sequence(0L, {_HOURS_PER_WEEK - 1}))"))
        .join(by_hour_of_week, ["location_id", "ahead"], "left")
        .fillna(0)
        .join(city_profile, "ahead")
        .select(
            "location_id",
            "hour_start",
            "actual_trips",
            "week_before_trips",
            F.coalesce(rate, F.col("zone_trips") / history_hours).alias(
                "predicted_trips"
            ),
        )
    )
