"""Tip models, trained on card trips because tips are only recorded for card payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum
from meterlake.functions.labels import CARD, CASH
from meterlake.models.additive import (
    HOUR_OF_DAY,
    LOG_DISTANCE,
    LOG_FARE,
    LOGISTIC,
    PICKUP_ZONE,
    VENDOR,
    fit_additive,
    fit_robust_additive,
    split_by_date,
)

TIP_RECORDED = f"payment_type = {CARD} AND tip_amount IS NOT NULL"

_FACTORS = (PICKUP_ZONE, HOUR_OF_DAY, VENDOR)


def predict_tipping(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to the trips, or return no rows if there is no training data."""
    numeric_features = (LOG_DISTANCE, LOG_FARE)
    model = fit_additive(
        training, _FACTORS, numeric_features, LOGISTIC, "int(tip_amount > 0)"
    )
    if model is None:
        return trips.limit(0).withColumn("tip_probability", F.lit(None).cast("double"))
    return trips.withColumn("tip_probability", 1 / (1 + F.exp(-model.score())))


def predict_tips(
    training: DataFrame, trips: DataFrame, large_fare: float = 100
) -> DataFrame:
    """Add ``predicted_tip`` as a fitted fraction of the fare, or 0 if there is no training data.

    Predictions scale roughly linearly with typical fares and logarithmically with fares far above
    ``large_fare``, which are mostly meter errors.
    """
    damped_fare = f"{large_fare} * ln(1 + fare_amount / {large_fare})"
    label = f"try_divide(tip_amount, {damped_fare})"
    model = fit_robust_additive(
        training,
        _FACTORS,
        (LOG_DISTANCE,),
        label,
        "0.2",
        scale=2,
        weight=damped_fare,
        prior_weight=50,
    )
    tip_rate = F.greatest(model.score(), F.lit(0.0)) if model else F.lit(0.0)
    return trips.withColumn("predicted_tip", tip_rate * F.expr(damped_fare))


def cash_tip_estimate(silver: DataFrame, holdout_from: date) -> DataFrame:
    """Estimate cash tips per pickup zone, assuming cash trips are tipped like card trips.

    Card trips on or after ``holdout_from`` form the holdout set. Their actual and predicted tips
    are included in the result to indicate the accuracy of the estimate.
    """
    training, _ = split_by_date(silver.filter(TIP_RECORDED), holdout_from)
    flag_cols = {
        "cash": F.expr(f"payment_type = {CASH}"),
        "held_out": F.expr(TIP_RECORDED) & (F.col("pickup_date") >= holdout_from),
    }
    return (
        predict_tips(training, silver)
        .withColumns(flag_cols)
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(
            F.count_if("cash").alias("cash_trips"),
            exact_sum("IF(cash, predicted_tip, 0)").alias("estimated_cash_tips"),
            F.count_if("held_out").alias("holdout_trips"),
            exact_sum("IF(held_out, tip_amount, 0)").alias("holdout_tips"),
            exact_sum("IF(held_out, predicted_tip, 0)").alias("holdout_predicted"),
        )
    )
