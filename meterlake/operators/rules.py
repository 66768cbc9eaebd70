"""Trip validation rules, shared by all quality profiles, splits and audits."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.literals import sql_string_literal
from meterlake.functions.wallclock import Month, midnight_literal
from meterlake.schemas import DROPOFF, PICKUP, ROUTE

DEFAULT_MONTH = Month(2025, 1)

# Measures that must be positive, keyed by rejection reason.
_POSITIVE_MEASURES = {
    "nonpositive_distance": "trip_distance",
    "nonpositive_fare": "fare_amount",
    "nonpositive_total": "total_amount",
}

# Spark sorts NaN above infinity, so one comparison rules out NaN and both infinities.
MEASURE_MISSING = " OR ".join(
    f"(abs({name}) < double('inf')) IS NOT TRUE" for name in _POSITIVE_MEASURES.values()
)
LOCATION_MISSING = " OR ".join(f"{name} IS NULL" for name in ROUTE)


@dataclass(frozen=True)
class Rule:
    """A validation rule with pass and fail SQL predicates, as a missing value may match neither.

    ``met`` uses simple comparisons where possible to allow Parquet predicate pushdown.
    ``profile_name`` is the rule's column name in the quality profile and defaults to ``reason``.
    ``reason_sql`` computes the stored rejection reason when it varies by row.
    """

    reason: str
    met: str
    broken: str
    profile_name: str | None = None
    reason_sql: str | None = None

    @classmethod
    def requiring(cls, reason: str, condition: str) -> "Rule":
        """Create a rule that rejects a trip with ``reason`` if ``condition`` is false or null."""
        return cls(reason, met=condition, broken=f"({condition}) IS NOT TRUE")

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for trips that violate the rule."""
        return F.expr(f"({self.broken}) IS TRUE")


MISSING_TIMESTAMP = Rule.requiring(
    "missing_timestamp", f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"
)

# Adds no filter: it supplies the rejection reason for trips that neither pass nor fail other rules.
MISSING_VALUE = Rule(
    "missing_value", met="TRUE", broken=f"{MEASURE_MISSING} OR {LOCATION_MISSING}"
)


@dataclass(frozen=True)
class TripRules:
    """A configurable set of trip validation rules.

    ``month`` is the month a pickup must fall in; if None, each trip is validated against its own
    ``file_month``. ``passengers`` and ``locations`` are inclusive ranges. ``extra`` rules, such as
    a cap on fares, apply after the built-in ones. NaN and infinite measures count as missing.
    """

    month: Month | None = DEFAULT_MONTH
    passengers: tuple[int, int] = (1, 6)
    locations: tuple[int, int] = (1, 263)
    allow_missing_passengers: bool = False
    extra: tuple[Rule, ...] = ()

    def on_values(self) -> list[Rule]:
        """Return the rules that validate values, excluding those that only check completeness."""
        return [
            Rule(
                "invalid_time_order",
                met=f"{DROPOFF} > {PICKUP}",
                broken=f"{DROPOFF} <= {PICKUP}",
                profile_name="bad_time_order",
            ),
            *(
                _positive_measure_rule(reason, name)
                for reason, name in _POSITIVE_MEASURES.items()
            ),
            self._passenger_rule(),
            self._location_rule(),
            self._month_rule(),
            *self.extra,
        ]

    def in_order(self) -> list[Rule]:
        """Return all rules in precedence order. The first violation sets the rejection reason."""
        return [MISSING_TIMESTAMP, *self.on_values(), MISSING_VALUE]

    def accepts(self) -> Column:
        """Return the predicate for valid trips. It may be null, so negate ``is_valid`` instead."""
        return F.expr(" AND ".join(f"({rule.met})" for rule in self.in_order()))

    def is_valid(self) -> Column:
        """Return a non-null boolean column that is true for valid trips."""
        return F.coalesce(self.accepts(), F.lit(False))

    def rejection_reason(self) -> Column:
        """Return the reason for the first rule that a trip violates, or null for a valid trip."""
        when_clauses = " ".join(
            f"WHEN {rule.broken} THEN {rule.reason_sql or sql_string_literal(rule.reason)}"
            for rule in self.in_order()
        )
        return F.expr(f"CASE {when_clauses} END")

    def _passenger_rule(self) -> Rule:
        min_passengers, max_passengers = self.passengers
        condition = f"passenger_count >= {min_passengers} AND passenger_count <= {max_passengers}"
        if self.allow_missing_passengers:
            condition = f"passenger_count IS NULL OR ({condition})"
        return Rule(
            "invalid_passenger_count",
            condition,
            f"({condition}) IS NOT TRUE",
            "bad_passenger_count",
        )

    def _location_rule(self) -> Rule:
        min_id, max_id = self.locations
        condition = " AND ".join(
            f"{name} >= {min_id} AND {name} <= {max_id}" for name in ROUTE
        )
        return Rule(
            "invalid_location_id", condition, f"NOT ({condition})", "bad_location_id"
        )

    def _month_rule(self) -> Rule:
        if self.month is None:
            condition = f"trunc(CAST({PICKUP} AS DATE), 'month') <=> file_month"
            reason_expr = (
                "concat('outside_', lower(date_format(file_month, 'MMMM_yyyy')))"
            )
            return Rule(
                "outside_file_month",
                condition,
                broken=f"{PICKUP} IS NOT NULL AND NOT ({condition})",
                reason_sql=f"coalesce({reason_expr}, 'outside_file_month')",
            )
        month = self.month
        condition = f"{PICKUP} >= {midnight_literal(month.start)} AND {PICKUP} < {midnight_literal(month.end)}"
        return Rule(
            f"outside_{month.name.lower()}_{month.year}",
            condition,
            f"NOT ({condition})",
        )


def _positive_measure_rule(reason: str, measure: str) -> Rule:
    return Rule(
        reason,
        met=f"{measure} > 0 AND {measure} < double('inf')",
        broken=f"{measure} <= 0 AND {measure} > double('-inf')",
    )


DEFAULT_RULES = TripRules()
FILE_MONTH_RULES = TripRules(month=None)
