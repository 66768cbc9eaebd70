"""Row factories and datasets for tests. All trips, names and garages here are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.functions.literals import sql_schema
from meterlake.operators.split import silver_trips
from meterlake.schemas import DROPOFF, PICKUP, TRIP_COLUMNS, ZONE_COLUMNS

MONDAY = datetime(2025, 1, 6, 8)

COLUMNS = {
    "bronze_trips": TRIP_COLUMNS,
    "archive_trips": {
        "file_month": "date",
        **{
            name: dtype
            for name, dtype in TRIP_COLUMNS.items()
            if name != "cbd_congestion_fee"
        },
        "passenger_count": "double",
        "ratecodeid": "double",
    },
    "deliveries": {
        "delivery_id": "bigint",
        "file_name": "string",
        "file_month": "date",
        "landed_at": "timestamp_ntz",
        "declared_rows": "bigint",
    },
    "delivered_trips": {"delivery_id": "bigint", **TRIP_COLUMNS},
    "bronze_lookup": ZONE_COLUMNS,
    "lookup_lines": {"line_no": "bigint", "raw_line": "string"},
    "zone_revisions": {
        "revision_id": "bigint",
        **ZONE_COLUMNS,
        "effective_at": "timestamp_ntz",
        "retired": "boolean",
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(pickup_time=MONDAY, minutes=12.5, route=(10, 11), **overrides) -> dict:
    """Build a valid trip paid by card, with optional column overrides."""
    return {
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 1.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 13.5,
        **overrides,
    }


def make_zone(locationid, name="Plain", borough="North", service_zone="Core") -> dict:
    return dict(zip(ZONE_COLUMNS, (locationid, borough, name, service_zone)))


def make_revision(
    revision_id, locationid, effective_at, name="Renamed", retired=False
) -> dict:
    revision_fields = {
        "revision_id": revision_id,
        "effective_at": effective_at,
        "retired": retired,
    }
    return make_zone(locationid, name) | revision_fields


def make_delivery(
    delivery_id, file_name, landed_day=1, month=date(2025, 1, 1), declared=None
) -> dict:
    values = (delivery_id, file_name, month, datetime(2025, 2, landed_day), declared)
    return dict(zip(COLUMNS["deliveries"], values))


def to_arrow_table(rows, table="bronze_trips") -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, rows, table="bronze_trips"):
    return spark.createDataFrame(
        to_arrow_table(rows, table), sql_schema(COLUMNS[table])
    )


def make_silver_df(spark, rows):
    return silver_trips(frame(spark, rows))


def write(folder: Path, **tables) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    for name in COLUMNS:
        arrow_table = to_arrow_table(tables.get(name, ()), name)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


_NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_EDGE_CASE_VALUES = {
    "vendorid": (None, -3, 2**53, 2**53 + 1),
    PICKUP: (None, datetime(1969, 12, 31, 23, 59, 59), datetime(2025, 2, 1)),
    DROPOFF: (
        None,
        datetime(2024, 12, 31),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 2, 1),
    ),
    "passenger_count": (None, None, None, 0, 6, 7, -1),
    "trip_distance": (*_NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -1.0, 0.005, 987654.32),
    "pulocationid": (None, 0, 264, -5, 2**40),
    "dolocationid": (None, 0, 264, 200),
    "payment_type": (None, 0, 3, 4, 5, 6, 99, 2**40),
    "fare_amount": (*_NULL_AND_NON_FINITE_VALUES, 0.0, -4.5, 0.01, 1.005, 900000000.05),
    "extra": (*_NULL_AND_NON_FINITE_VALUES, 0.005, -1.5),
    "tip_amount": (*_NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -2.675, 0.0001, 5000.0),
    "tolls_amount": (*_NULL_AND_NON_FINITE_VALUES, 6.945),
    "total_amount": (
        *_NULL_AND_NON_FINITE_VALUES,
        0.0,
        -13.5,
        2.675,
        0.004,
        900000001.15,
    ),
    "cbd_congestion_fee": (*_NULL_AND_NON_FINITE_VALUES, -0.75),
}
_ZONE_IDS = (*range(1, 24), 263)

EDGE_CASE_NAMES = (
    None,
    "Twin",
    "Twin",
    "twin ",
    " Padded ",
    'The "Old" Town, Lower',
    "Line\nbreak",
    "Two\r\nbreaks\r",
    "Back\\slash\\",
    "N/A",
    "#hash",
    "Île 東 \U0001f695",
    "Ａ wide",
    "East Airport",
    "airport Road",
)

# Includes intentionally malformed CSV lines.
EDGE_CASE_LINES = (
    "",
    " ",
    ",,,",
    '"LocationID","Borough","Zone","service_zone"',
    "LOCATIONID,a,b,c",
    "LOCATİONID,a,b,c",
    "locationid,a,b",
    '1,North,"Sq, Upper",Core',
    '1,North,"Sq, Upper",Core',
    '"2","","""",N/A',
    '3, padded ,"ends in \\",',
    '4,a,"line\nbreak",c\n',
    '5,a,"unclosed,c',
    '6,a,stray"quote,c',
    '7,a,"closed"early,c',
    '8,a, "padded quote",c',
    "9,a,b,c,d",
    "000000000000000010,Île,東,\U0001f695",
    "1000000000000000000,a,b,c",
    "-11,a,b,c",
    "12\n,a,b,c",
    " 13,a,b,c",
    "١٤,a,b,c",
    '15,a,"' + 'long, ""very"" ' * 20000 + '",c',
)


def _make_edge_case_trips(
    rng: random.Random, count: int, start: datetime, days: int
) -> list[dict]:
    """Generate trips with ties, fractional seconds and cents, edge values, duplicates and reversals."""
    rows = []
    while len(rows) < count:
        pickup_time = start + timedelta(
            days=rng.randrange(days),
            hours=rng.choice((0, 1, 15, 21, 23)),
            minutes=rng.randrange(0, 60, 5),
            microseconds=rng.choice((0, 0, 0, 1, 900_000, 59_999_999)),
        )
        fare = rng.randrange(300, 4000, 25) / 100
        tip = rng.randrange(0, 600, 5) / 100
        row = make_trip(
            pickup_time,
            minutes=rng.choice(
                (0.005, 5, 5, 10, 15, 12.34, 60, 60, 20000, rng.uniform(1, 40))
            ),
            route=(rng.choice((3, rng.choice(_ZONE_IDS))), rng.choice(_ZONE_IDS)),
            vendorid=rng.choice((1, 2)),
            trip_distance=rng.randrange(1, 1500) / 100,
            payment_type=rng.choice((1, 1, 2)),
            fare_amount=fare,
            tip_amount=tip,
            total_amount=round(fare + tip + rng.choice((1.5, 1.5, 1.505, 1.495, 3)), 3),
            cbd_congestion_fee=rng.choice((0.0, 0.0, 0.75)),
        )
        for name in rng.sample(
            sorted(_EDGE_CASE_VALUES), rng.choice((0, 0, 0, 1, 1, 3))
        ):
            row[name] = rng.choice(_EDGE_CASE_VALUES[name])
        rows += [row] * rng.choice((1, 1, 1, 1, 1, 2, 5))
        if rng.random() < 0.05 and row["total_amount"]:
            reversal = {
                **row,
                "fare_amount": -fare,
                "total_amount": -row["total_amount"],
            }
            rows += [reversal] * rng.choice((1, 3))
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    january_trips = _make_edge_case_trips(rng, 2000, datetime(2025, 1, 1), 31)
    january_trips += [
        make_trip(datetime(2025, 1, 1)),
        make_trip(datetime(2025, 1, 31, 23, 59, 59, 999_999)),
    ]
    january_trips += [make_trip(route=(3, 14))] * 1000
    rng.shuffle(january_trips)

    months = [date(2024, 3, 1), date(2024, 11, 1), date(2024, 12, 17), date(2025, 1, 1)]
    archive_trips = [
        {
            **row,
            "file_month": month,
            "passenger_count": rng.choice(
                (1.0, 1.0, 2.0, 6.0, 1.5, 1e30, *_NULL_AND_NON_FINITE_VALUES[:3])
            ),
            "ratecodeid": rng.choice((1.0, 99.0, -0.0, 2.5, 2.0**63)),
        }
        for month in months
        for row in _make_edge_case_trips(
            rng, 200, datetime(month.year, month.month, 1), 33
        )
    ]
    archive_trips += [
        make_trip(datetime(2024, 3, 10, 2, 30), 60, file_month=months[0]),
        make_trip(datetime(2024, 11, 3, 0, 30), 120, file_month=months[1]),
        make_trip(file_month=date(2024, 7, 1)),
    ]

    deliveries = [
        make_delivery(
            delivery_id,
            rng.choice(("a", "A", "a ", "b/é=1", "", "c", "d", "e", "f", "g")),
            landed_day=rng.randrange(1, 7),
            month=rng.choice((date(2025, 1, 1), date(2025, 1, 20), date(2025, 2, 1))),
            declared=rng.choice((None, 0, 20, 25, 30)),
        )
        for delivery_id in range(30)
    ]
    delivered_trips = [
        {
            **row,
            "delivery_id": rng.randrange(4, 33),
            "passenger_count": rng.choice((1, 2, None)),
        }
        for row in _make_edge_case_trips(rng, 700, datetime(2025, 1, 28), 7)
    ]

    names = (*EDGE_CASE_NAMES, *(f"Zone {number}" for number in range(6)))
    lookup = [
        make_zone(
            locationid,
            name,
            borough=(
                "North"
                if name == "Twin"
                else rng.choice(("North", "north", "South ", None))
            ),
            service_zone=rng.choice(("Core", "Core", "core", "Outer", None)),
        )
        for locationid, name in enumerate(names, start=1)
    ] + [make_zone(100), make_zone(263, "West Airport"), make_zone(264, "N/A")]
    revisions = [
        make_revision(
            revision_id,
            rng.choice((1, 2, 3, 3, 3, 22, 300)),
            datetime(2025, 1, 1)
            + timedelta(days=rng.choice((-9, 4, 4, 11, 19, 40)), hours=15),
            name=rng.choice(EDGE_CASE_NAMES),
            retired=rng.random() < 0.3,
        )
        for revision_id in range(30)
    ]
    revisions += revisions[:5] + [make_revision(50, 5, MONDAY) | lookup[4]]

    return {
        "bronze_trips": january_trips,
        "archive_trips": archive_trips,
        "deliveries": deliveries,
        "delivered_trips": delivered_trips,
        "bronze_lookup": lookup,
        "lookup_lines": [
            {"line_no": n, "raw_line": line} for n, line in enumerate(EDGE_CASE_LINES)
        ],
        "zone_revisions": revisions,
    }
