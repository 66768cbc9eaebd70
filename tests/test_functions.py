"""Tests for monetary and time arithmetic, checked against Python fractions and datetimes."""

import math
from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions.exact import (
    exact_sum,
    finite_or_null,
    money_sum,
    percent,
    ratio,
    round_half_up,
)
from meterlake.functions.literals import sql_name, sql_string_literal
from meterlake.functions.wallclock import (
    Month,
    exact_seconds,
    iso_weekday,
    whole_seconds,
)
from meterlake.schemas import DROPOFF, PICKUP
from tests.datasets import frame, make_trip
from tests.support import rows


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (unscaled if value >= 0 else -unscaled) / 10**scale


def make_numeric_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(10**10), 10**10), min_size=1, max_size=8), min_size=30
    )
)
def test_sum_and_mean_are_exact_for_three_decimal_amounts(spark, groups):
    amounts_df = make_numeric_df(
        spark,
        key=[key for key, group in enumerate(groups) for _ in group],
        amount=[mills / 1000 for group in groups for mills in group],
    )
    mean = ratio(exact_sum("amount"), F.count("*"))
    actual_df = amounts_df.groupBy("key").agg(money_sum("amount"), mean)
    totals = [Fraction(sum(group), 1000) for group in groups]
    assert sorted(rows(actual_df)) == [
        (
            key,
            round_half_away_from_zero(total, 2),
            round_half_away_from_zero(total / len(groups[key]), 2),
        )
        for key, total in enumerate(totals)
    ]


def test_percent_rounds_exactly_for_all_tips_under_twenty_dollars(spark):
    tip_fare_df = spark.range(2000 * 4000).selectExpr(
        "id % 2000 AS tip", "1 + id DIV 2000 AS fare"
    )
    expected_pct = F.expr("((20000 * tip + fare) DIV (2 * fare)) / 100")
    actual_pct = percent(F.expr("tip / 100"), F.expr("fare / 100"), 2)
    assert tip_fare_df.filter(actual_pct != expected_pct).isEmpty()


def test_round_half_up_rounds_ties_away_from_zero_and_handles_large_values(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        1.00499999999: 1.0,
        1e15 + 0.5: 1e15 + 0.5,
    }
    cases |= {987654321098.655: 987654321098.66, 1e300: 1e300}
    actual_df = make_numeric_df(spark, x=list(cases)).select(
        "x", round_half_up(F.col("x"))
    )
    assert dict(rows(actual_df)) == cases


def test_round_half_up_does_not_return_negative_zero(spark):
    [(rounded,)] = rows(
        make_numeric_df(spark, x=[-0.001]).select(round_half_up(F.col("x")))
    )
    assert math.copysign(1, rounded) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_does_not_accumulate_floating_point_error(spark, partitions):
    df = spark.range(3_000_000, numPartitions=partitions)
    assert df.agg(exact_sum("0.1D")).first()[0] == 300_000


def test_money_sum_does_not_overflow_on_extreme_amount(spark):
    assert make_numeric_df(spark, x=[1e200, 5.0]).agg(money_sum("x")).first()[
        0
    ] == pytest.approx(1e200)


def test_division_by_zero_and_non_finite_values_return_null(spark):
    non_finite_df = make_numeric_df(spark, x=[math.nan, math.inf, -math.inf, None])
    assert (
        rows(non_finite_df.select(finite_or_null("x"), ratio(F.lit(1), F.lit(0))))
        == [(None, None)] * 4
    )


def test_durations_use_wall_clock_time_across_dst_transitions(spark):
    trips = [
        make_trip(datetime(2025, 3, 9, 2, 30), 60),
        make_trip(datetime(2024, 11, 3, 0, 30), 120),
        make_trip(datetime(2025, 1, 6, 8, 0, 0, 900_000), 0.02),
    ]
    actual_df = frame(spark, trips).select(
        whole_seconds(),
        exact_seconds(PICKUP, DROPOFF).cast("double"),
        iso_weekday(PICKUP),
    )
    assert rows(actual_df) == [(3600, 3600, 7), (7200, 7200, 7), (1, 1.2, 1)]


def test_month_length_end_date_and_ordering():
    assert Month.parse("2024-02").days == 29
    assert Month.of(date(2024, 12, 17)).end == date(2025, 1, 1)
    assert Month(2024, 12) < Month(2025, 1)


def test_quoted_identifiers_and_string_literals_round_trip(spark):
    text = "it's a `back\\slash`"
    result_df = spark.sql(f"SELECT {sql_string_literal(text)} AS {sql_name(text)}")
    assert (result_df.columns, rows(result_df)) == ([text], [(text,)])
