"""Trip duration prediction from features available at pickup."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.models.additive import (
    HOUR_AND_DAY_TYPE,
    LOG_DISTANCE,
    PICKUP_ZONE,
    fit_robust_additive,
)

_FACTORS = (HOUR_AND_DAY_TYPE, PICKUP_ZONE)

# Durations are truncated to whole seconds, so treat a zero duration as half a second.
_LOG_MINUTES = "ln(IF(trip_minutes > 0, trip_minutes, 1 / 120))"
_BASELINE_LOG_MINUTES = f"ln(5) + {LOG_DISTANCE}"


def predict_minutes(training_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Add finite, positive ``predicted_minutes``, or return no rows if the training set is empty.

    Duration is modelled as a power of distance, with multiplicative hour and pickup zone effects.
    """
    model = fit_robust_additive(
        training_trips,
        _FACTORS,
        (LOG_DISTANCE,),
        _LOG_MINUTES,
        _BASELINE_LOG_MINUTES,
        scale=0.5,
    )
    if model is None:
        return trips.limit(0).withColumn(
            "predicted_minutes", F.lit(None).cast("double")
        )
    minutes = F.least(
        F.exp(model.score()) + sys.float_info.min, F.lit(sys.float_info.max)
    )
    return trips.withColumn("predicted_minutes", minutes)
