"""Fare elasticities with respect to trip distance and duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import exact_seconds

# A determinant below this fraction of its maximum possible value is treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fare_elasticities(
    silver: DataFrame, group_col: str = "payment_type", min_trips: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log fare on log distance and log minutes for each group.

    A single aggregation computes each group's means and covariances, and the two normal equations
    are solved in closed form. Groups with too few trips or no unique solution get null estimates.
    """
    log_features = silver.select(
        group_col,
        F.log("trip_distance").alias("d"),
        F.log(exact_seconds().cast("double") / 60).alias("m"),
        F.log("fare_amount").alias("f"),
    )
    moments = log_features.groupBy(group_col).agg(
        F.count("*").alias("trip_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in "dmf"),
        *(F.expr(f"min({name}) < max({name}) AS {name}_varies") for name in "dmf"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("dd", "dm", "df", "mm", "mf", "ff")
        ),
    )
    is_solvable = (
        f"trip_count >= {min_trips} AND d_varies AND m_varies "
        f"AND dd * mm - dm * dm > {_COLLINEARITY_TOLERANCE} * dd * mm"
    )
    return (
        moments.withColumn(
            "determinant", F.expr(f"IF({is_solvable}, dd * mm - dm * dm, NULL)")
        )
        .withColumns(
            {
                "distance_elasticity": F.expr("(df * mm - mf * dm) / determinant"),
                "minutes_elasticity": F.expr("(mf * dd - df * dm) / determinant"),
            }
        )
        .selectExpr(
            group_col,
            "trip_count",
            "mean_f - distance_elasticity * mean_d - minutes_elasticity * mean_m AS intercept",
            "distance_elasticity",
            "minutes_elasticity",
            "try_divide(distance_elasticity * df + minutes_elasticity * mf, IF(f_varies, ff, 0)) "
            "AS r_squared",
        )
    )
