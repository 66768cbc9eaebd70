"""Payment code labels and zone name classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD = 1
CASH = 2

# Labels for the documented meter payment codes, plus a fallback for all other codes.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT_LABEL = "Undocumented code"


def payment_label(
    code_col: str = "payment_type", labels: Mapping[int, str] = PAYMENT_LABELS
) -> Column:
    """Map a payment code to its label, using the fallback label for unmapped or null codes."""
    label_map = F.create_map(
        *(F.lit(item) for entry in labels.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(label_map, code_col), F.lit(OTHER_PAYMENT_LABEL))


def is_airport_zone(zone_col: str = "zone") -> Column:
    """Check if a zone name contains 'Airport'. Case-sensitive, so 'airport Road' is excluded."""
    return F.coalesce(F.contains(zone_col, F.lit("Airport")), F.lit(False))
