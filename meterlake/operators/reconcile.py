"""Reconcile Bronze with Silver and Rejected to detect lost, duplicated or modified rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, finite_or_null, money_sum
from meterlake.schemas import AUDITED_COLUMNS, PICKUP, TRIP_COLUMNS
from meterlake.sources.scratch import materialize

_LAYERS = ("bronze", "silver", "rejected")

# Row hashes are summed in slices of this many bits to avoid bigint overflow.
_SLICE_BITS = 16
_CHECKSUMS = {f"checksum_{shift}": shift for shift in range(0, 64, _SLICE_BITS)}


def count_rows(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row count column per table, named by its key and grouped by any ``group_cols``."""
    counts = (
        df.groupBy(*group_cols).count().withColumn("counted", F.lit(name))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy(*group_cols)
        .agg(
            *(
                sum_counts(f"IF(counted = '{name}', count, 0)").alias(name)
                for name in tables
            )
        )
    )


def reconcile_row_counts(
    bronze: DataFrame,
    silver: DataFrame,
    rejected: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count each layer independently; report 'PASS' if Silver + Rejected = Bronze, else 'FAIL'."""
    tables = {"bronze_rows": bronze, "silver_rows": silver, "rejected_rows": rejected}
    return count_rows(tables, group_cols).selectExpr(
        "*",
        "silver_rows + rejected_rows AS silver_plus_rejected",
        "IF(silver_rows + rejected_rows = bronze_rows, 'PASS', 'FAIL') AS reconciliation_status",
    )


def reconcile_daily_totals(
    bronze: DataFrame, silver: DataFrame, rejected: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return each layer's row count and amount per pickup date, with a count of unmatched rows.

    ``unmatched_rows`` counts the extra or missing rows in Silver plus Rejected relative to Bronze.
    Each date is first compared by a sum of 64-bit row hashes, which avoids shuffling the trips.
    Only dates whose checksums differ are then compared row by row.
    """
    layers = dict(
        zip(_LAYERS, map(_normalize_audited_columns, (bronze, silver, rejected)))
    )
    layer_metrics = [_aggregate_daily_metrics(name, df) for name, df in layers.items()]
    layer_metrics.append(hourly.selectExpr("pickup_date", "trip_count AS gold_trips"))
    report_cols = [
        *(f"{name}_rows" for name in _LAYERS),
        "gold_trips",
        *(f"{name}_amount" for name in _LAYERS),
    ]
    daily_totals = materialize(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_metrics,
        )
        .groupBy("pickup_date")
        .agg(*(F.sum(name).alias(name) for name in (*report_cols, *_CHECKSUMS)))
        .fillna(0),
        "daily_figures",
    )

    diff_exprs = ["bronze_rows - silver_rows - rejected_rows", *_CHECKSUMS]
    mismatches = daily_totals.filter(" OR ".join(f"{expr} <> 0" for expr in diff_exprs))
    report = daily_totals.select("pickup_date", *report_cols)
    if mismatches.isEmpty():
        return report.withColumn("unmatched_rows", F.lit(0).cast("bigint"))
    unmatched = _count_unmatched_rows(
        layers, mismatches.selectExpr("pickup_date AS suspect_date")
    )
    return (
        report.join(unmatched, F.expr("pickup_date <=> suspect_date"), "left")
        .drop("suspect_date")
        .fillna(0, "unmatched_rows")
    )


def _layer_sign(layer: str) -> int:
    return 1 if layer == "bronze" else -1


def _normalize_audited_columns(rows: DataFrame) -> DataFrame:
    """Normalize the shared columns, since Silver downcasts one and sets non-finite tips to null."""

    def normalize_column(name: str) -> Column:
        dtype = TRIP_COLUMNS[name]
        return (
            finite_or_null(name) if dtype == "double" else F.col(name).cast(dtype)
        ).alias(name)

    return rows.select(
        *map(normalize_column, AUDITED_COLUMNS), F.to_date(PICKUP).alias("pickup_date")
    )


def _aggregate_daily_metrics(layer: str, rows: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so add null flags to detect a value shifting to an adjacent null column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in AUDITED_COLUMNS)
    mask = 2**_SLICE_BITS - 1
    return (
        rows.withColumn("row_hash", F.expr(f"xxhash64({hash_inputs})"))
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias(f"{layer}_rows"),
            money_sum("total_amount").alias(f"{layer}_amount"),
            *(
                F.expr(
                    f"{_layer_sign(layer)} * sum(shiftright(row_hash, {shift}) & {mask}) AS {name}"
                )
                for name, shift in _CHECKSUMS.items()
            ),
        )
    )


def _count_unmatched_rows(
    layers: Mapping[str, DataFrame], suspect_dates: DataFrame
) -> DataFrame:
    signed_dfs = (
        df.withColumn("sign", F.lit(_layer_sign(name))) for name, df in layers.items()
    )
    return (
        reduce(DataFrame.union, signed_dfs)
        .join(suspect_dates, F.expr("pickup_date <=> suspect_date"))
        .groupBy("suspect_date", *AUDITED_COLUMNS)
        .agg(F.abs(F.sum("sign")).alias("surplus"))
        .groupBy("suspect_date")
        .agg(F.sum("surplus").alias("unmatched_rows"))
    )
