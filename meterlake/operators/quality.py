"""Data quality reports on raw trips. Each report needs one scan and one small aggregation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import finite_or_null, percent
from meterlake.operators.gold import with_zone_names
from meterlake.operators.rules import (
    DEFAULT_RULES,
    LOCATION_MISSING,
    MEASURE_MISSING,
    MISSING_TIMESTAMP,
    TripRules,
)
from meterlake.schemas import DROPOFF, PICKUP


def _count_if(condition: Column) -> Column:
    """Count matching rows. Returns null on empty input so that an empty file doesn't look clean."""
    return F.sum(condition.cast("int"))


def _count_violations(rules: TripRules) -> Column:
    return F.expr(" + ".join(f"IF({rule.broken}, 1, 0)" for rule in rules.on_values()))


def quality_profile(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return one row of violation counts per rule. A trip may count toward several rules."""
    return bronze.agg(
        F.count("*").alias("total_records"),
        _count_if(F.isnull(PICKUP)).alias("missing_pickup_ts"),
        _count_if(F.isnull(DROPOFF)).alias("missing_dropoff_ts"),
        *(
            _count_if(rule.is_broken()).alias(rule.profile_name or rule.reason)
            for rule in rules.on_values()
        ),
    )


def rule_overlap(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return one row counting the trips that violate zero, at least one, or multiple value rules.

    Missing timestamps, measures and locations are not counted as violations, so ``would_pass`` is
    an upper bound on the Silver row count.
    """
    violation_count = F.col("faults")
    return bronze.select(_count_violations(rules).alias("faults")).agg(
        F.count("*").alias("total_records"),
        _count_if(violation_count == 0).alias("would_pass"),
        _count_if(violation_count > 0).alias("would_reject"),
        _count_if(violation_count > 1).alias("fails_multiple_rules"),
    )


def rule_combinations(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count trips per combination of violated rules, to show what fixing a rule would recover."""
    rules_by_flag = {
        f"broke_{index}": rule for index, rule in enumerate(rules.in_order())
    }
    violated_rules = F.array_compact(
        F.array(
            *(F.when(F.col(flag), rule.reason) for flag, rule in rules_by_flag.items())
        )
    )
    total_records = F.sum("records").over(Window.partitionBy())
    return (
        bronze.groupBy(
            *(rule.is_broken().alias(flag) for flag, rule in rules_by_flag.items())
        )
        .agg(F.count("*").alias("records"))
        .withColumn("broken", violated_rules)
        .select(
            F.expr(
                "IF(size(broken) = 0, 'none', array_join(broken, '+')) AS broken_rules"
            ),
            F.size("broken").alias("rule_count"),
            "records",
            percent("records", total_records).alias("pct_of_bronze"),
        )
        .orderBy(F.desc("records"), "broken_rules")
    )


def rejection_breakdown(rejected: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each rejection reason's trip count and percentage of Bronze, largest first."""
    bronze_count = bronze.agg(F.count("*")).scalar()
    return (
        rejected.groupBy("rejection_reason")
        .agg(F.count("*").alias("records"))
        .withColumn("pct_of_bronze", percent("records", bronze_count, 3))
        .orderBy(F.desc("records"), "rejection_reason")
    )


def count_missing_value_only_rows(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row counting the trips that fail validation only because of a missing value.

    For these trips, both "valid" and "NOT valid" evaluate to null in SQL, so splitting on those two
    filters would silently drop them. This library routes them to Rejected.
    """
    passengers_missing = F.isnull("passenger_count")
    measure_missing = F.expr(MEASURE_MISSING)
    location_missing = F.expr(LOCATION_MISSING)
    no_violations = (
        _count_violations(replace(rules, allow_missing_passengers=True)) == 0
    )
    missing_value_only = F.col("unrouted")
    return bronze.withColumn(
        "unrouted", ~rules.is_valid() & ~MISSING_TIMESTAMP.is_broken() & no_violations
    ).agg(
        F.count("*").alias("total_records"),
        F.count_if(missing_value_only).alias("unrouted_rows"),
        F.count_if(missing_value_only & passengers_missing).alias(
            "null_passenger_count"
        ),
        F.count_if(missing_value_only & measure_missing).alias("null_measure"),
        F.count_if(missing_value_only & location_missing).alias("null_location"),
    )


def vendor_daily_quality(
    bronze: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each meter vendor's daily rejection rate with its rate across all other days.

    An outlier day suggests an outage in the vendor's feed.
    """
    daily_counts = bronze.groupBy(
        "vendorid", F.to_date(PICKUP).alias("pickup_date")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(~rules.is_valid()).alias("rejected"),
        F.count_if(F.isnull("passenger_count")).alias("missing_passengers"),
        F.count_if(finite_or_null("trip_distance") <= 0).alias("nonpositive_distances"),
    )

    def sum_other_days(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("vendorid")) - F.col(col_name)

    return daily_counts.withColumns(
        {
            "reject_pct": percent("rejected", "records"),
            "other_days_reject_pct": percent(
                sum_other_days("rejected"), sum_other_days("records")
            ),
        }
    )


def raw_vs_valid_zone_volume(
    bronze: DataFrame, lookup: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return trip count and rank per pickup id before and after validation, keeping unknown ids."""
    trip_counts = bronze.groupBy("pulocationid").agg(
        F.count("*").alias("raw_trips"),
        F.count_if(rules.accepts()).alias("valid_trips"),
    )
    return with_zone_names(trip_counts, lookup, "left").select(
        "location_id",
        "borough",
        "zone",
        "raw_trips",
        "valid_trips",
        percent(F.expr("raw_trips - valid_trips"), "raw_trips").alias("lost_pct"),
        F.rank()
        .over(Window.orderBy(F.desc("raw_trips")))
        .cast("bigint")
        .alias("raw_rank"),
        F.rank()
        .over(Window.orderBy(F.desc("valid_trips")))
        .cast("bigint")
        .alias("valid_rank"),
    )
