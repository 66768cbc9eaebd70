"""Audit revenue errors that pass validation: duplicates, refunds and anomalous amounts.

Records are matched by aggregation rather than self-joins, so heavily duplicated records are
reduced by partial aggregation instead of causing a join explosion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import (
    sum_counts,
    exact_sum,
    finite_or_null,
    money_sum,
    round_half_up,
)
from meterlake.operators.bloom import flag_possible_matches
from meterlake.operators.order_stats import lower_median
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.schemas import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS
from meterlake.session import small_tasks
from meterlake.sources.scratch import materialize

# Columns that identify a ride, regardless of the amount charged.
RIDE_KEYS = ("vendorid", PICKUP, DROPOFF, *ROUTE)


def _count_record_copies(bronze: DataFrame, rules: TripRules) -> DataFrame:
    """Count each distinct record's total ``copies`` and the ``valid_copies`` that reach Silver.

    Nearly every record is distinct, so run downstream actions within ``small_tasks``.
    """
    record_cols = [
        finite_or_null(name).alias(name) if dtype == "double" else name
        for name, dtype in TRIP_COLUMNS.items()
    ]
    return bronze.groupBy(*record_cols).agg(
        F.count("*").alias("copies"), F.count_if(rules.accepts()).alias("valid_copies")
    )


def duplicate_trips(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per duplicated record, with the revenue its duplicates add to Silver."""
    duplicates_df = (
        _count_record_copies(bronze, rules)
        .filter("copies > 1")
        .selectExpr(
            *RIDE_KEYS,
            "total_amount",
            "copies",
            "valid_copies > 0 AS in_silver",
            "IF(valid_copies > 0, (valid_copies - 1) * total_amount, 0) AS overstated_revenue",
        )
    )
    with small_tasks(bronze):
        return materialize(duplicates_df, "repeated_trips")


def _flag_reversal_candidates(df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Flag as ``suspect`` the few rows that may match a reversal on ride keys and amount."""
    match_keys = [*RIDE_KEYS, F.abs("total_amount")]
    return flag_possible_matches(
        df, bronze.filter("total_amount < 0"), match_keys, "suspect"
    )


def fare_reversals(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Match reversals (same ride, negated total) to the charges they cancel.

    Validation rejects the reversal but keeps the charge, so Silver includes refunded revenue,
    reported as ``reversed_silver_revenue``. Each reversal cancels at most one charge. Only
    reversals and their candidate charges are shuffled.
    """
    amount = F.abs(finite_or_null("total_amount"))
    return (
        _flag_reversal_candidates(bronze.filter(amount > 0), bronze)
        .filter("suspect")
        .groupBy(*RIDE_KEYS, amount.alias("amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS reversals"),
            F.expr("count_if(total_amount > 0) AS charges"),
            F.count_if(rules.accepts()).alias("valid_charges"),
        )
        .filter("reversals > 0")
        .selectExpr(
            *RIDE_KEYS,
            "amount",
            "reversals",
            "charges",
            "least(reversals, charges) AS matched",
            "valid_charges",
            "amount * least(reversals, valid_charges) AS reversed_silver_revenue",
        )
    )


def net_revenue_by_hour(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return Silver trips and revenue per hour of day, net of duplicates and refunds.

    The two audits are not additive, since a charge may be both duplicated and reversed. Charges
    and reversals are deduplicated first, then reversals cancel the remaining charges.
    Trips are shuffled once, for deduplication.
    """
    deduped_df = _count_record_copies(
        bronze.filter(rules.accepts() | F.expr("total_amount < 0")), rules
    )
    # Null the keys of records that cannot match a reversal, so they form one group per hour.
    masked_keys = (
        F.expr(f"IF(suspect, {key}, NULL)") for key in (*RIDE_KEYS, "abs(total_amount)")
    )
    valid_amount = "IF(valid_copies > 0, total_amount, NULL)"
    rides_df = (
        _flag_reversal_candidates(deduped_df, bronze)
        .groupBy(F.hour(PICKUP).cast("bigint").alias("pickup_hour"), *masked_keys)
        .agg(
            F.sum("valid_copies").alias("trips"),
            F.expr("count_if(valid_copies > 0) AS charges"),
            F.expr(
                "least(count_if(valid_copies > 0), count_if(total_amount < 0)) AS refunded"
            ),
            exact_sum(f"{valid_amount} * valid_copies").alias("billed"),
            exact_sum(valid_amount).alias("charged"),
            F.expr(f"max({valid_amount}) AS amount"),
        )
    )
    metrics = {
        "gross": ("trips", "billed"),
        "repeated": ("trips - charges", "billed - charged"),
        "refunded": ("refunded", "refunded * amount"),
        "net": ("charges - refunded", "charged - refunded * amount"),
    }
    hourly_df = (
        rides_df.filter("trips > 0")
        .groupBy("pickup_hour")
        .agg(
            *(
                sum_counts(trips).alias(f"{name}_trips")
                for name, (trips, _) in metrics.items()
            ),
            *(
                money_sum(revenue).alias(f"{name}_revenue")
                for name, (_, revenue) in metrics.items()
            ),
        )
    )
    with small_tasks(bronze):
        return materialize(hourly_df, "net_revenue").orderBy("pickup_hour")


def fare_outliers(silver: DataFrame, factor: float = 4) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the exact median fare of their route."""
    medians_df = lower_median(silver, ROUTE, "fare_amount").withColumnsRenamed(
        {"count": "route_trips", "median": "median_fare"}
    )
    return (
        silver.join(materialize(medians_df, "route_fares"), list(ROUTE))
        .filter(F.col("fare_amount") > F.col("median_fare") * factor)
        .selectExpr(
            PICKUP,
            *ROUTE,
            "payment_type",
            "trip_distance",
            "fare_amount",
            "total_amount",
            "route_trips",
            "median_fare",
            "fare_amount / median_fare AS fare_ratio",
        )
    )


def charge_gaps(valid_df: DataFrame) -> DataFrame:
    """Reconcile billed totals against itemized charges, per vendor and payment method.

    ``valid_df`` contains valid trips with their source columns. Missing charges count as 0.
    """
    # Scale to whole units of 1e-8 to avoid floating-point error in the subtraction.
    billed, *charges = (
        F.rint(F.zeroifnull(finite_or_null(name)) * 1e8)
        for name in ("total_amount", *CHARGE_COLUMNS)
    )
    return (
        valid_df.withColumn("difference", (billed - sum(charges)) / 1e8)
        .withColumn("gap", round_half_up(F.col("difference")))
        .groupBy("vendorid", "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(gap > 0) AS over_trips"),
            F.expr("count_if(gap < 0) AS under_trips"),
            money_sum("gap").alias("net_gap"),
            money_sum("abs(gap)").alias("absolute_gap"),
        )
    )
