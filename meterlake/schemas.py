"""Column names and types of the raw trip and zone files."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# The current trip file schema, in file column order.
TRIP_COLUMNS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Columns required in every trip schema version. Silver retains exactly these source columns.
REQUIRED_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Source columns retained in Rejected, and therefore common to Bronze, Silver and Rejected.
AUDITED_COLUMNS = tuple(name for name in REQUIRED_COLUMNS if name != "tolls_amount")

# The charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}


def trip_columns(*names: str) -> dict[str, str]:
    """Return a mapping of the given trip columns to their data types."""
    return {name: TRIP_COLUMNS[name] for name in names}
