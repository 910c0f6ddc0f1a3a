"""Generate a synthetic dataset in which nearly every row is an edge case.

Values are sampled from small pools to produce duplicate keys, sort ties and null comparisons.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripworks.schemas import (
    AMOUNT_TYPE,
    GREEN,
    SERVICES,
    TIMESTAMP_TYPE,
    Columns,
    Service,
    published_name,
)
from tripworks.sources.dataset import TABLES, get_table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}

_TIMESTAMPS = (
    "1969-12-31 23:59:58",
    "2019-03-10 02:30:00",
    "2019-10-01 00:00:00",
    "2019-10-18 12:00:00",
    "2019-10-31 23:59:59",
    "2019-11-03 01:30:00",
    "2020-02-03 08:00:00",
    "2020-04-30 23:59:58",
    "2024-03-14 23:55:00",
    "2024-10-14 22:30:00",
    "2071-06-09 10:00:00",
)

_VALUES = {
    "string": [
        "1",
        "1",
        "2",
        "2",
        "3",
        "12",
        "23",
        "4",
        "5",
        "99",
        " 1",
        "01",
        "1.0",
        "",
        None,
    ],
    "int": [1, 1, 1, 2, 2, 0, 7, -1, None],
    "double": [
        1.0,
        3.0,
        7.5,
        10.0,
        1.005,
        2.675,
        0.004,
        0.0,
        -3.0,
        9999.99,
        float("nan"),
        None,
    ],
    AMOUNT_TYPE: [Decimal("1.00"), Decimal("-0.50"), Decimal("9999999999.99"), None],
}

_ZONES = [
    ("1", "North", "Dock, Old", "Boro Ring"),
    ("2", "North", "Dock, Old", "boro Ring"),
    ("3", "South", 'The "Quay" ', None),
    ("12", "South", None, "N/A"),
    ("23", "East", "Étoile", "Boro Boro"),
    ("4", "Unknown", "NA", "N/A"),
    ("5", None, "Marsh", "Yellow Core"),
    ("6", "West", "Unvisited", "Yellow Core"),
]

_INVALID_JSON_OBJECTS = [
    None,
    "",
    "ping",
    "[{}]",
    '{"a": 1',
    '{"a": 1} x',
    "{},{}",
    "{'a': 1}",
    "null",
    "7",
]
_INVALID_JSON_OBJECTS += ['{"test_data":1}],"x":[1', '{"products":[{}]}],"x":[1']


def write(folder: Path, rows: int = 1500, seed: int = 1) -> str:
    """Write all dataset tables. If `rows` is 0, only the zone lookup is populated."""
    rng = random.Random(seed)
    tables = {
        "zone_lookup": [
            dict(zip(TABLES["zone_lookup"], zone, strict=True)) for zone in _ZONES
        ],
        "archive_tripdata": [_random_archive_row(rng) for _ in range(rows // 10)],
        "trip_file_lines": [
            line
            for s in SERVICES.values()
            for line in _random_csv_lines(rng, s, rows // 30)
        ],
        "green_row_messages": _random_messages(
            rng, [_random_trip_payload(rng, as_text=True) for _ in range(rows // 3)]
        ),
        "green_trip_messages": _random_messages(
            rng, [_random_trip_payload(rng, as_text=False) for _ in range(rows // 3)]
        ),
        "event_messages": _random_messages(
            rng, [_random_event(rng, i) for i in range(rows // 3)]
        ),
        "product_documents": [
            {"doc_id": i, "body": _random_api_page(rng)} for i in range(rows // 30)
        ],
    }
    for service in SERVICES.values():
        filenames = [
            f"{service.table}_{month}.csv"
            for month in ("2019-10", "2019-12", "2020-12")
        ]
        trips = [_row(rng, service.columns) for _ in range(rows)]
        trips_with_duplicates = trips + trips[: rows // 10]
        tables[service.table] = [
            {"filename": rng.choice(filenames), **trip}
            for trip in trips_with_duplicates
        ]
    for name, records in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[sql_type])
                for column, sql_type in TABLES[name].items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), get_table_path(str(folder), name)
        )
    return str(folder)


def _row(rng: random.Random, columns: Columns) -> dict:
    start = datetime.fromisoformat(rng.choice(_TIMESTAMPS))
    start += timedelta(seconds=rng.randrange(20) + rng.choice([0, 0, 0.25, 0.9]))
    timestamps = iter(
        [
            start,
            start + timedelta(seconds=rng.choice([-5, 0, 0.5, 60, 61, 300, 90_000])),
        ]
    )
    return {
        name: (
            rng.choices([next(timestamps), None], [9, 1])[0]
            if sql_type == TIMESTAMP_TYPE
            else rng.choice(_VALUES[sql_type])
        )
        for name, sql_type in columns.items()
    }


def _random_archive_row(rng: random.Random) -> dict:
    service = rng.choice(["green", "yellow", "Green"])
    source_metadata = {"service": service, "data_year": rng.randint(2018, 2020)}
    return {**_row(rng, TABLES["archive_tripdata"]), **source_metadata}


def _format_value(value: object) -> str:
    text = "" if value is None or value != value else str(value)
    return text[:19] if isinstance(value, datetime) else text


def _random_csv_lines(rng: random.Random, service: Service, count: int) -> list[dict]:
    """Generate lines for overlapping CSV files, including corrupt, extra-field and header-only ones."""
    csv_rows = []
    for _ in range(count):
        quote = rng.choice(["", "", '"'])
        csv_rows.append(
            ",".join(
                quote + _format_value(v) + quote
                for v in _row(rng, service.columns).values()
            )
        )
    header = ",".join(service.columns).encode()
    valid_lines = [line.encode() for line in csv_rows]
    malformed_lines = [
        header,
        b" ",
        b'"open,1',
        b"\xff",
        b"caf\xc3\xa9,\xef\xbf\xbd\xe2\x82,\xed\xa0\x80",
    ]
    lines_by_month = {
        "2021-01": [*valid_lines[: count // 2], b"", *valid_lines[:3]],
        "2021-02": [*valid_lines, *malformed_lines],
        "2021-03": valid_lines,
        "2021-04": [*valid_lines[:3], *(line + b',"x,y"' for line in valid_lines[3:6])],
        "2021-05": [],
    }
    return [
        {
            "filename": f"{service.table}_{month}.csv.gz",
            "line_no": 3 * i + 1,
            "line_bytes": line,
        }
        for month, lines in lines_by_month.items()
        for i, line in enumerate([header, *lines] if count else [])
    ]


def _random_trip_payload(rng: random.Random, *, as_text: bool) -> dict:
    row = {
        published_name(name): value for name, value in _row(rng, GREEN.columns).items()
    }
    return {
        key: (
            _format_value(value)
            if as_text or isinstance(value, datetime) or value != value
            else value
        )
        for key, value in row.items()
        if rng.random() > 0.03
    }


def _random_event(rng: random.Random, index: int) -> dict:
    millis = 1_741_571_940_000 + 1000 * (index + rng.choice([0, 0, -1, -2, -70])) + 0.5
    event_time = rng.choice(
        [millis, millis, millis, str(millis), -1500.5, "soon", 1e18, None]
    )
    return {
        "test_data": rng.choice([1, "1", " 02", 2.5, 2**31, "", None]),
        "event_timestamp": event_time,
    }


def _random_messages(rng: random.Random, records: list[dict]) -> list[dict]:
    payloads = [json.dumps(record) for record in records]
    for payload in [*_INVALID_JSON_OBJECTS, " {} ", *payloads[:20]] if records else []:
        payloads.insert(rng.randrange(len(payloads)), payload)
    return [
        {"msg_id": 1000 * i, "payload": payload} for i, payload in enumerate(payloads)
    ]


def _random_api_page(rng: random.Random) -> str | None:
    choices = {
        "brand": [
            "a",
            "A",
            "a ",
            "N/A",
            "",
            "ø",
            None,
            7,
            True,
            {"brand": "x", "n": 1.5},
        ],
        "price": [1.0, 1.01, -2.5, 3, "4.10", " 5", "on request", None, [1.5]],
        "dimensions": [{"price": 99.5}],
    }
    products = [
        {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() > 0.2
        }
        for _ in range(rng.randrange(6))
    ]
    products.insert(0, rng.choice([1, None, [{}], '{"brand": "text"}', {}]))
    page = json.dumps({"products": products}, indent=rng.choice([None, 2]))
    return rng.choice(
        [
            page,
            page,
            page,
            page[:-1],
            '{"products": {}}',
            rng.choice(_INVALID_JSON_OBJECTS),
        ]
    )
