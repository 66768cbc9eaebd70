"""Deterministic, skew-resistant row numbering for trips, which have no primary key.

Numbers depend only on row content. Unlike ``monotonically_increasing_id`` and ``rand``, they are
stable across repartitioning and retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUN_LENGTH = 100_000
_NUM_PARTITIONS = 1024


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition to a fixed partition count ahead of an explode, however small the input is."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)


def repeat_rows(
    df: DataFrame, count_col: str, run_length: int = _RUN_LENGTH
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a zero-based ``copy`` index.

    Counts must be at least 1. Those above ``run_length`` are split into runs and repartitioned
    before exploding. Other rows are not shuffled.
    """
    small_df = df.filter(f"{count_col} <= {run_length}").withColumn(
        "run_start", F.lit(0).cast("bigint")
    )
    run_starts = F.expr(f"explode(sequence(0L, {count_col} - 1, {run_length}L))")
    large_df = repartition_for_explode(
        df.filter(f"{count_col} > {run_length}").withColumn("run_start", run_starts)
    )
    indices = F.expr(
        f"sequence(run_start, least(run_start + {run_length}, {count_col}) - 1)"
    )
    return (
        small_df.union(large_df)
        .withColumn("copy", F.explode(indices))
        .drop(count_col, "run_start")
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each set of identical rows, making every row unique."""
    # Rename after aggregating so both union branches have the same aggregate and reuse its shuffle.
    return repeat_rows(
        df.groupBy(*df.columns).count().toDF(*df.columns, "copies"), "copies"
    )


def number_within_groups(
    df: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Number distinct rows from 0 within their group, once for each named grouping.

    Each group is salted into buckets by row hash. Buckets are numbered independently and offset by
    the row count of the preceding buckets. Each grouping adds one scan of ``df``.
    """
    salted_df = df.withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_PARTITIONS))
    )
    numbered_df = salted_df
    for name, keys in groupings.items():
        offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("part")) - F.col(
            "count"
        )
        offsets_df = (
            salted_df.groupBy(*keys, "part")
            .count()
            .select(*keys, "part", offset.alias(name))
        )
        bucket_row_num = F.row_number().over(
            Window.partitionBy(*keys, "part").orderBy(*df.columns)
        )
        # Apply the window first so the join can reuse its partitioning and sort order.
        numbered_df = (
            numbered_df.withColumn("in_part", bucket_row_num)
            .join(offsets_df, [*keys, "part"])
            .withColumn(name, F.expr(f"{name} + in_part - 1"))
        )
    return numbered_df.select(*df.columns, *groupings)
