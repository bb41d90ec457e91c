"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic.

Trips are concentrated in a few zones and around midnights and month ends to produce trip chains, ties and boundary
cases. Every nullable column contains some nulls, and a third of the bronze rows are duplicates of one trip.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.schemas import (
    AMOUNTS,
    BIGINT,
    DOUBLE,
    DROPOFF,
    INT,
    PICKUP,
    STRING,
    TRIP,
    schema,
)
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE
from tests.samples import Row, arrow_table, trip

_CURRENT_SCHEMA = schema(
    file_name=STRING,
    **{field.name: field.dataType for field in TRIP[:-1]},
    Airport_fee=DOUBLE,
)
_LEGACY_SCHEMA = schema(
    file_name=STRING,
    meter_note=STRING,
    **{
        field.name: BIGINT if field.dataType == INT else field.dataType
        for field in reversed(TRIP[:-1].fields)
    },
)
_TEXT_SCHEMA = schema(
    file_name=STRING,
    **{name.lower(): STRING for name in TRIP.names if name != "mta_tax"},
)
SCHEMAS: dict[str, StructType] = {
    "bronze_trips": schemas.BRONZE,
    "raw_trips": schema(_CURRENT_SCHEMA, zone_entry_fee=DOUBLE),
    "raw_trips_legacy": _LEGACY_SCHEMA,
    "raw_trips_text": _TEXT_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "zone_editions": schemas.ZONE_VERSIONS,
    "code_mappings": schemas.CODE_MAPPINGS,
    "quality_thresholds": schemas.QUALITY_THRESHOLDS,
    "run_requests": schemas.RUN_REQUESTS,
}

_EDGE_CASE_VALUES = {
    "VendorID": [1, 6, 5],
    "passenger_count": [0.0, 1.9, -1.0, math.nan, 3e10],
    "trip_distance": [0.0, -0.0, -1.0, 1e-50, 45_000.0, math.nan],
    "RatecodeID": [2.0, 99.0, 1.5, 7.0, math.nan],
    "store_and_fwd_flag": ["Y", "y", " N", "", "a|b"],
    "PULocationID": [999, -3, 2**31 - 1],
    "DOLocationID": [999, 0],
    "payment_type": [0, 2, 9],
} | {
    name: [
        0.0,
        -0.0,
        0.004,
        0.005,
        1.005,
        -2.675,
        99_999_999.994,
        1e9,
        math.nan,
        math.inf,
    ]
    for name in AMOUNTS
}
_MALFORMED_VALUES = [
    "",
    " ",
    "n/a",
    "12,50",
    "$8.40",
    "1d",
    "0x10",
    "NaN",
    "99999999999",
    "2024-02-30 10:00:00",
    "2024",
]


def write_snapshot(output_dir: Path, empty: bool = False) -> Path:
    """Write the snapshot tables as Parquet. If ``empty`` is set, write only their schemas."""
    tables = dict.fromkeys(SCHEMAS, ()) if empty else _generate_tables(Random(7))
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return output_dir


def _generate_tables(rng: Random) -> dict[str, list[Row]]:
    trips_by_month = {
        month: _generate_trips(rng, month)
        for month in ("2024-02", "2024-10", "2024-12", "2025-01", "2025-02")
    }
    bronze = [row for rows in trips_by_month.values() for row in rows]
    bronze += [
        row | {"ingestion_timestamp": datetime(2025, 7, 1)}
        for row in trips_by_month["2024-12"][:60]
    ]
    bronze += [
        row | {"ingestion_month": month}
        for row in trips_by_month["2025-01"][:9]
        for month in (None, "2025-1", "")
    ]
    bronze += [trip("2025-02-28 23:59:59.5")] * (len(bronze) // 2)

    revised_trips = [
        row | {"tip_amount": 7.0} if rng.random() < 0.2 else row
        for row in trips_by_month["2025-02"][20:]
    ]
    current = {
        "2024-10": [trip("2025-04-02 10:00:00")] * 2,
        "2025-02": revised_trips
        + _generate_trips(rng, "2025-02")[:20]
        + [trip("2025-02-28 23:59:59.5")] * 40,
        "2025-04": _generate_trips(rng, "2025-04"),
        "2025-06": _generate_trips(rng, "2025-06"),
        "2025-13": [trip()],
    }
    legacy = [
        row | {"VendorID": 2**40} if rng.random() < 0.1 else row
        for row in _generate_trips(rng, "2023-12")
    ]
    return {
        "bronze_trips": bronze,
        "raw_trips": [
            row
            | _file_name_field(month)
            | {"Airport_fee": row["airport_fee"], "zone_entry_fee": row["extra"]}
            for month, rows in current.items()
            for row in rows
        ],
        "raw_trips_legacy": [row | _file_name_field("2023-12") for row in legacy],
        "raw_trips_text": [
            _stringify_row(rng, row) | _file_name_field("2023-08")
            for row in _generate_trips(rng, "2023-08")
        ],
        "zone_lookup": _rows_to_dicts("zone_lookup", _ZONES),
        "zone_editions": _rows_to_dicts(
            "zone_editions",
            [(*entry, index) for index, entry in enumerate(_ZONE_VERSION_ROWS)],
        ),
        "code_mappings": _rows_to_dicts(
            "code_mappings",
            [(index, *entry) for index, entry in enumerate(_CODE_MAPPING_ROWS)],
        ),
        "quality_thresholds": _rows_to_dicts(
            "quality_thresholds",
            [(index, *rule) for index, rule in enumerate(_THRESHOLD_RULES)],
        ),
        "run_requests": _rows_to_dicts(
            "run_requests",
            [
                (
                    index,
                    datetime(2025, 1 + index % 12, 28),
                    "gold" if index % 3 else "bronze",
                    body,
                )
                for index, body in enumerate(_REQUEST_BODIES * 3 + ["{}"])
            ],
        ),
    }


def _generate_trips(rng: Random, month: str) -> list[Row]:
    month_start = datetime.fromisoformat(f"{month}-01")
    midnights = [
        month_start,
        month_start + timedelta(days=14),
        (month_start + timedelta(days=32)).replace(day=1),
    ]
    rows = []
    for _ in range(120):
        offset = rng.choice(
            [0, -1e-6, 300, -900, rng.uniform(-4_000, 4_000), rng.randint(-400, 400)]
        )
        fare = rng.choice([8.0, 8.0, 8.5, 9.0, 11.25, 60.0])
        row = trip(
            rng.choice(midnights) + timedelta(seconds=offset),
            seconds=rng.choice(
                [600, 600, 300, rng.uniform(60, 3_000), 0.4, -60, 3 * 86_400]
            ),
            PULocationID=rng.choice([1, 1, 1, 2, 3, 4]),
            DOLocationID=rng.choice([1, 2, 2, 3, 5]),
            trip_distance=round(rng.uniform(0.3, 9), 2),
            fare_amount=fare,
            total_amount=fare + 2,
            ingestion_month=month,
        )
        for name in TRIP.names:
            if rng.random() < 0.04:
                row[name] = rng.choice([None, *_EDGE_CASE_VALUES.get(name, [])])
        rows += [row, *_generate_duplicates_and_refunds(rng, row)]
    return rows


def _generate_duplicates_and_refunds(rng: Random, row: Row) -> list[Row]:
    """Occasionally return an exact duplicate, refunds, or near-duplicates with clock drift for a trip."""
    scenario = rng.randrange(12)
    if scenario == 0 or None in (row[PICKUP], row[DROPOFF], row["total_amount"]):
        return [row]
    if scenario == 1:
        return [row | {"total_amount": -row["total_amount"]}] * rng.choice([1, 2])
    near_duplicates = []
    for _ in range(4 if scenario == 2 else 0):
        row = row | {
            column: row[column] + timedelta(seconds=rng.choice([-15, 7, 15, 16]))
            for column in (PICKUP, DROPOFF)
        }
        near_duplicates.append(row)
    return near_duplicates


def _stringify_row(rng: Random, row: Row) -> Row:
    def format_field(name: str) -> str | None:
        if rng.random() < 0.05:
            return rng.choice(_MALFORMED_VALUES)
        return (
            None
            if row[name] is None
            else rng.choice(["{}", "{}", " {}  "]).format(row[name])
        )

    return {name.lower(): format_field(name) for name in TRIP.names}


def _file_name_field(month: str) -> Row:
    return {"file_name": FILE_NAME_TEMPLATE.format(month=month)}


def _rows_to_dicts(table: str, rows: list[tuple]) -> list[Row]:
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]


_ZONES = [
    (1, "Harbour", "Quay", "Core"),
    (1, "Harbour", "Quay", "Core"),
    (2, "Hills", None, "Outer"),
    (2, None, "Airfield", "Airport"),
    (3, "HARBOUR ", "Ærø Point", "Airport"),
    (4, None, None, None),
    (6, "Hills", "Reservoir", "airport"),
]
_ZONE_VERSION_ROWS = [
    (1, "Harbour", "Old Quay", "Core", None, date(2024, 10, 15)),
    (1, "Harbour", "Quay", "Core", None, date(2024, 10, 15)),
    (2, "Hills", "Airfield", "Airport", None, date(2024, 10, 15)),
    (4, None, None, None, None, date(2024, 10, 15)),
    (1, "Harbour", "Quay", "Core", 2, date(2025, 1, 1)),
    (2, "Hills", None, "Outer", 77, date(2025, 1, 1)),
    (3, "HARBOUR ", "Ærø Point", "Airport", None, date(2025, 1, 1)),
    (5, "Hills", "Ring", "Outer", 6, date(2025, 1, 1)),
    (6, "Hills", "Reservoir", "airport", 6, date(2025, 1, 1)),
]
_CODE_MAPPING_ROWS = [
    ("payment_type", 1, "Card", date(2020, 1, 1)),
    ("payment_type", 1, "Card (typo)", date(2025, 1, 15)),
    ("payment_type", 1, " Card or wallet", date(2025, 1, 15)),
    ("payment_type", 2, None, date(2024, 12, 15)),
    ("payment_type", None, "No code", date(2020, 1, 1)),
    ("vendor", 2, "Meters Ltd", date(2025, 11, 1)),
    ("vendor", 2, "Meters of the future", date(2025, 11, 2)),
    ("rate_code", 1, "Undated", None),
    ("Vendor", 1, "Wrong case", date(2020, 1, 1)),
    (None, 1, "No set", date(2020, 1, 1)),
]
_THRESHOLD_RULES = [
    ("reject_rate", None, 0.3, "error"),
    ("reject_rate", None, 0.3, "error"),
    ("reject_rate", 0.25, None, "warn"),
    ("avg_total_amount", 15.0, 25.0, None),
    ("null_passenger_rate", None, None, "error"),
    ("negative_total_rate", 0.0, 0.0, "ERROR"),
    ("Reject_Rate", None, 0.0, "error"),
    (None, None, 0.0, "error"),
]
_REQUEST_BODIES = [
    None,
    "",
    "[]",
    '{"start_date": "2025-0',
    '{"start_date": "2024-01"} and more',
    "{'start_date': '2024-01'}",
    *map(
        json.dumps,
        [
            {"start_date": "2024-10", "end_date": "2025-02"},
            {"start_date": "2025-06", "end_date": "2025-07", "write_mode": "append"},
            {"start_date": "2025-03", "end_date": "2025-01"},
            {"start_date": "2025-1", "write_mode": "merge"},
            {"start_date": "2025-01\n"},
            {"start_date": 202501},
            {"end_date": {"month": "2025-01"}},
            {"start_date": None, "write_mode": None, "End_Date": "1999-01"},
            {"write_mode": "Append"},
            [{"start_date": "2024-01"}],
        ],
    ),
]
