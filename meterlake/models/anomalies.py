"""Anomaly scoring for trips with an inconsistent distance, duration or fare for their route.

A detour raises distance, duration and fare together and is not an anomaly, whereas a faulty meter
breaks that correlation. Each trip is therefore compared with its route's medians on a log scale,
and scored by the Mahalanobis distance of the three deviations under a robust covariance estimate.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.literals import array_literal
from meterlake.functions.wallclock import exact_seconds
from meterlake.schemas import DROPOFF, PICKUP, ROUTE
from meterlake.sources.scratch import materialize

_SIGNALS = ("distance", "duration", "fare")

_BIN_WIDTH = 0.02
_REFITS = 4
# Squared distance exceeded by 0.1% of normal trips (chi-square, 3 degrees of freedom).
_INLIER_THRESHOLD = 16.27


def trip_anomaly_scores(
    silver: DataFrame, threshold: float = 8, min_route_trips: int = 5
) -> DataFrame:
    """Return each trip with its ``anomaly_score``, in standard deviations, and most likely cause.

    ``distance_z``, ``duration_z`` and ``fare_z`` are z-scores conditional on the route and the
    other two signals, and ``main_signal`` identifies the most extreme. Routes with too few trips
    have unreliable medians, so their trips are pooled and scored against each other instead.
    """
    log_features = silver.withColumns(
        {
            # Every trip has a time overhead and a base fare, roughly equivalent to one mile.
            "distance": F.log1p("trip_distance"),
            "duration": F.log(exact_seconds().cast("double")),
            "fare": F.log("fare_amount"),
        }
    )
    medians = materialize(
        _route_medians(log_features, min_route_trips), "route_medians"
    )
    deviations = log_features.join(medians, list(ROUTE), "left").withColumns(
        {
            "known_route": F.expr("int(usual_fare IS NOT NULL)"),
            **{
                name: F.expr(f"{name} - coalesce(usual_{name}, 0)") for name in _SIGNALS
            },
        }
    )

    max_abs_z = f"greatest({', '.join(f'abs({name}_z)' for name in _SIGNALS)})"
    when_clauses = " ".join(
        f"WHEN {name}_z THEN '{name}_too_high' WHEN -{name}_z THEN '{name}_too_low'"
        for name in _SIGNALS
    )
    return _with_scores(deviations, *_fit_robust_covariance(deviations)).selectExpr(
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE,
        "trip_distance",
        "trip_minutes",
        "fare_amount",
        *(f"{name}_z" for name in _SIGNALS),
        "sqrt(squared_score) AS anomaly_score",
        f"sqrt(squared_score) >= {threshold} AS is_anomaly",
        f"CASE {max_abs_z} {when_clauses} END AS main_signal",
    )


def _binned(column: str) -> Column:
    return F.expr(f"rint({column} / {_BIN_WIDTH}) * {_BIN_WIDTH}").alias(column)


def _route_medians(log_features: DataFrame, min_trips: int) -> DataFrame:
    """Return each signal's binned median as ``usual_<signal>`` for routes with enough trips."""
    signal_window = Window.partitionBy(*ROUTE, "signal")
    return (
        log_features.unpivot(list(ROUTE), list(_SIGNALS), "signal", "value")
        .groupBy(*ROUTE, "signal", _binned("value"))
        .count()
        .withColumn("trips", F.sum("count").over(signal_window))
        .withColumn("reached", F.sum("count").over(signal_window.orderBy("value")))
        .filter(f"trips >= {min_trips} AND 2 * reached >= trips")
        .groupBy(*ROUTE)
        .agg(
            *(
                F.expr(f"min(IF(signal = '{s}', value, NULL)) AS usual_{s}")
                for s in _SIGNALS
            )
        )
    )


def _fit_robust_covariance(deviations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the inlier mean and precision matrix separately for unknown and known routes.

    Trips are binned once. Each iteration excludes the bins that the previous fit marks as outliers.
    """
    bins = materialize(
        deviations.groupBy("known_route", *map(_binned, _SIGNALS)).count(), "bins"
    )
    num_signals = len(_SIGNALS)
    terms = (*_SIGNALS, "1D")
    cross_products = F.array(
        *(F.expr(f"sum(count * {a} * {b})") for a in terms for b in terms)
    )

    means = np.zeros((2, num_signals))
    precisions = np.zeros((2, num_signals, num_signals))
    for _ in range(_REFITS):
        inliers = _with_scores(bins, means, precisions).filter(
            F.col("squared_score") <= _INLIER_THRESHOLD
        )
        for known_route, sums in (
            inliers.groupBy("known_route").agg(cross_products).collect()
        ):
            moments = np.reshape(sums, (num_signals + 1, num_signals + 1)) / sums[-1]
            means[known_route] = moments[:num_signals, num_signals]
            covariance = moments[:num_signals, :num_signals] - np.outer(
                means[known_route], means[known_route]
            )
            precisions[known_route] = np.linalg.inv(
                covariance + _BIN_WIDTH**2 * np.eye(num_signals)
            )
    return means, precisions


def _with_scores(
    deviations: DataFrame, means: np.ndarray, precisions: np.ndarray
) -> DataFrame:
    """Add conditional z-scores and the squared Mahalanobis distance (``squared_score``)."""
    centred = [f"({name} - means[known_route][{i}])" for i, name in enumerate(_SIGNALS)]
    weighted_deviations = {}
    z_scores = {}
    quadratic_terms = []
    for i, name in enumerate(_SIGNALS):
        precision_row = f"precisions[known_route][{i}]"
        terms = (
            f"{precision_row}[{j}] * {deviation}" for j, deviation in enumerate(centred)
        )
        weighted_deviations[f"{name}_pull"] = F.expr(" + ".join(terms))
        z_scores[f"{name}_z"] = F.expr(
            f"coalesce(try_divide({name}_pull, sqrt({precision_row}[{i}])), 0)"
        )
        quadratic_terms.append(f"{name}_pull * {centred[i]}")
    return (
        deviations.withColumn("means", array_literal(means))
        .withColumn("precisions", array_literal(precisions))
        .withColumns(weighted_deviations)
        .withColumns(
            {
                **z_scores,
                "squared_score": F.expr(f"greatest({' + '.join(quadratic_terms)}, 0)"),
            }
        )
    )
