"""Additive linear models over categorical factors and numeric covariates.

Trips with the same factor levels and similar covariates are aggregated into weighted cells. MLlib
is trained on the cells, whose count does not scale with the number of trips. Outliers are
downweighted by a robust loss rather than clipped. The fitted model is a plain column expression,
so scoring needs no feature vectors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.literals import array_literal
from meterlake.functions.wallclock import WEEKEND, midnight_literal
from meterlake.schemas import PICKUP
from meterlake.sources.scratch import temporary

# Categorical factors: SQL expressions that map a Silver row to an integer level.
PICKUP_ZONE = "pulocationid"
HOUR_OF_DAY = "pickup_hour"
HOUR_AND_DAY_TYPE = f"pickup_hour + IF(pickup_dow IN {WEEKEND}, 24, 0)"
VENDOR = f"coalesce(vendorid, {1 - 2**63})"

# Covariates: log-scale SQL expressions. The offsets model the overhead of a zero-length trip.
LOG_DISTANCE = "ln(trip_distance + 0.25)"
LOG_FARE = "ln(fare_amount + 1)"

LEAST_SQUARES = partial(LinearRegression, solver="normal", standardization=False)
LOGISTIC = partial(GeneralizedLinearRegression, family="binomial", tol=0.01)


def split_by_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (picked up before ``cutoff``) and a test set (the rest)."""
    return trips.filter(f"{PICKUP} < {midnight_literal(cutoff)}"), trips.filter(
        f"{PICKUP} >= {midnight_literal(cutoff)}"
    )


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted coefficients: an intercept, an effect per factor level and a slope per covariate."""

    intercept: float
    effects: Mapping[str, Mapping[int, float]]
    slopes: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column. Levels unseen in training contribute zero."""
        prediction = F.lit(self.intercept)
        for covariate, slope in self.slopes.items():
            prediction += slope * F.expr(covariate)
        for factor, effects_by_level in self.effects.items():
            levels, effects = (
                array_literal(np.array(values))
                for values in zip(*effects_by_level.items())
            )
            effect = F.try_element_at(
                F.map_from_arrays(levels, effects), F.expr(factor)
            )
            prediction += F.coalesce(effect, F.lit(0.0))
        return prediction


def fit_additive(
    trips: DataFrame,
    factors: tuple[str, ...],
    covariates: tuple[str, ...],
    estimator: Callable[..., Estimator],
    target: str,
    weight: str = "1",
    prior_weight: float = 2,
) -> AdditiveModel | None:
    """Fit a weighted additive model, or return None if there are no trips.

    ``target`` and the per-trip ``weight`` are SQL expressions. L2 regularization shrinks each
    effect towards 0, equivalent to a pseudo-observation of 0 with weight ``prior_weight``.
    """
    level_cols, index_cols, one_hot_cols = (
        [f"{stage}_{i}" for i in range(len(factors))]
        for stage in ("level", "index", "flags")
    )
    covariate_exprs = {f"measure_{i}": sql for i, sql in enumerate(covariates)}
    aggregated = trips.groupBy(
        *(F.expr(sql).alias(name) for sql, name in zip(factors, level_cols)),
        *(
            F.expr(f"floor(2 * {sql}) AS {name}_band")
            for name, sql in covariate_exprs.items()
        ),
    ).agg(
        F.expr(f"double(sum({weight})) AS weight"),
        *(
            F.expr(f"sum(({sql}) * ({weight})) / sum({weight}) AS {name}")
            for name, sql in {"label": target, **covariate_exprs}.items()
        ),
    )
    with temporary(aggregated, "cells") as cells:
        (total_weight,) = cells.agg(F.sum("weight")).first()
        if not total_weight:
            return None
        stages = [
            StringIndexer(
                inputCols=level_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            # The encoder drops the last category, which the indexer reserves for unseen levels.
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *covariate_exprs], outputCol="features"
            ),
            estimator(weightCol="weight", regParam=prior_weight / total_weight),
        ]
        indexer, *_, model = Pipeline(stages=stages).fit(cells).stages

    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        factor: {int(level): next(coefficients) for level in levels}
        for factor, levels in zip(factors, indexer.labelsArray)
    }
    return AdditiveModel(model.intercept, effects, dict(zip(covariates, coefficients)))


def fit_robust_additive(
    trips: DataFrame,
    factors: tuple[str, ...],
    covariates: tuple[str, ...],
    target: str,
    initial_prediction: str,
    scale: float,
    weight: str = "1",
    prior_weight: float = 2,
    num_iterations: int = 2,
) -> AdditiveModel | None:
    """Fit an additive model with a Cauchy loss using iteratively reweighted least squares (IRLS).

    Each iteration scans the trips with ``fit_additive``. Residuals come from the previous fit,
    starting with the SQL expression ``initial_prediction``. A residual of ``scale`` halves a
    trip's weight.
    """
    prediction = F.expr(initial_prediction)
    model = None
    for _ in range(num_iterations):
        robust_weight = F.expr(weight) / (
            1 + ((F.expr(target) - prediction) / scale) ** 2
        )
        weighted_trips = trips.withColumn("trust", robust_weight).filter("trust > 0")
        model = fit_additive(
            weighted_trips,
            factors,
            covariates,
            LEAST_SQUARES,
            target,
            "trust",
            prior_weight,
        )
        if model is None:
            break
        prediction = model.score()
    return model
