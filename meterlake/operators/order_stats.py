"""Exact medians and other order statistics, computed without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def order_statistics(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_width: float = 0.03,
) -> DataFrame:
    """Return the value at ascending rank ``ceil(quantile * n)`` for each group of n values.

    ``histogram_df`` contains the keys, a non-null numeric value and its ``count``. The result
    contains the keys, the group's ``count`` and one column per named quantile.

    Values are first bucketed into log-scale bands with a relative width of about ``band_width``.
    Band counts locate each target rank, so only the distinct values in its band are sorted.
    """
    banded_df = histogram_df.withColumn(
        "band",
        F.expr(f"floor(signum({value_col}) * log1p(abs({value_col})) / {band_width})"),
    )
    band_keys = [*keys, "band"]
    ranks = {
        name: f"(size * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}"
        for name, q in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    target_bands_df = (
        banded_df.groupBy(*band_keys)
        .agg(F.sum("count").alias("inside"))
        .withColumns(
            {
                "size": F.sum("inside").over(group_window),
                "below": F.sum("inside").over(group_window.orderBy("band"))
                - F.col("inside"),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} - below BETWEEN 1 AND inside" for rank in ranks.values()
            )
        )
        .withColumnsRenamed({key: f"wanted_{key}" for key in band_keys})
    )

    band_window = Window.partitionBy(*band_keys).orderBy(value_col)
    return (
        banded_df.join(
            target_bands_df,
            F.expr(" AND ".join(f"{key} <=> wanted_{key}" for key in band_keys)),
        )
        .withColumn("reached", F.col("below") + F.sum("count").over(band_window))
        .groupBy(*keys)
        .agg(
            F.max("size").alias("count"),
            *(
                F.expr(f"min(IF(reached >= {rank}, {value_col}, NULL)) AS {name}")
                for name, rank in ranks.items()
            ),
        )
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``count`` and exact lower ``median`` of a non-null numeric column."""
    return order_statistics(
        df.groupBy(*keys, value_col).count(), keys, value_col, {"median": MEDIAN}
    )
