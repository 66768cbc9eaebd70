"""Model queries over one month of trips. Predictive models use the last week as the test set."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.models import anomalies, clusters, duration, fares, forecast, tips
from meterlake.models.additive import split_by_date
from meterlake.operators.rules import DEFAULT_MONTH
from meterlake.queries.inputs import load_silver
from meterlake.schemas import PICKUP, ROUTE


def fare_regression_by_payment(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Regress fares on distance and duration to compare payment methods on equivalent trips."""
    return fares.fare_elasticities(load_silver(spark, data_dir, month))


def trip_duration_model(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return actual and predicted durations in minutes for trips in the month's last week."""
    silver_df = load_silver(spark, data_dir, month)
    predictions_df = duration.predict_minutes(
        *split_by_date(silver_df, month.last_week)
    )
    return predictions_df.selectExpr(
        PICKUP,
        *ROUTE,
        "trip_distance",
        "trip_minutes AS actual_minutes",
        "predicted_minutes"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return predicted and actual pickups per zone for every hour of the month's last week."""
    silver_df = load_silver(spark, data_dir, month)
    return forecast.zone_demand_forecast(silver_df, month.start, month.last_week)


def cash_tip_estimate(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Estimate unrecorded cash tips per zone from comparable card trips."""
    return tips.cash_tip_estimate(load_silver(spark, data_dir, month), month.last_week)


def card_tip_classifier(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the tip label and predicted probability for card trips in the month's last week."""
    card_trips_df = load_silver(spark, data_dir, month).filter(tips.TIP_RECORDED)
    return tips.predict_tipping(
        *split_by_date(card_trips_df, month.last_week)
    ).selectExpr(
        "vendorid",
        PICKUP,
        *ROUTE,
        "fare_amount",
        "tip_amount > 0 AS tipped",
        "tip_probability"
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Group pickup zones into five clusters by daily demand profile."""
    return clusters.zone_demand_clusters(load_silver(spark, data_dir, month))


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Score each valid trip for anomalies that may indicate a meter fault or fraud."""
    return anomalies.trip_anomaly_scores(load_silver(spark, data_dir, month))
