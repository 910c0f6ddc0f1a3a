"""Builders for small test inputs. All trips, zones and messages are synthetic."""

import gzip
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripworks.models.facts import build_facts_from_raw
from tripworks.schemas import MESSAGE_COLUMNS, YELLOW, ZONE_COLUMNS, Service
from tripworks.session import create_local_dataframe

NOON = datetime(2021, 1, 15, 12)

_DEFAULT_TRIP = {
    "vendorid": "1",
    "dispatching_base_num": "B1",
    "pulocationid": "1",
    "dolocationid": "2",
    "passenger_count": 1,
    "trip_distance": 2.0,
    "payment_type": 1,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "total_amount": 12.0,
}


def seconds_after_noon(seconds: float) -> datetime:
    """Return `NOON` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def trip_values(service: Service, **overrides: object) -> list:
    """Return default trip values with overrides; `pickup` and `dropoff` alias the service's columns."""
    trip = {
        **_DEFAULT_TRIP,
        "pickup": NOON,
        "dropoff": seconds_after_noon(600),
        **overrides,
    }
    trip |= {service.pickup: trip["pickup"], service.dropoff: trip["dropoff"]}
    return [trip.get(name) for name in service.columns]


def raw_trips(spark: SparkSession, service: Service, *trips: dict) -> DataFrame:
    """Build a raw trips DataFrame, with each trip given as overrides to the default trip."""
    default_filename = f"{service.table}_2021-01.csv"
    rows = [
        [trip.get("filename", default_filename), *trip_values(service, **trip)]
        for trip in trips
    ]
    return create_local_dataframe(
        spark, rows, {"filename": "string", **service.columns}
    )


def zones(spark: SparkSession) -> DataFrame:
    """Build a lookup of zones 1 to 30 and the unknown zone 264. Zones 2 and 3 share a name."""
    known_zones = [
        (i, "North", f"Zone {2 if i == 3 else i}", "Ring") for i in range(1, 31)
    ]
    columns = {**ZONE_COLUMNS, "locationid": "bigint"}
    return create_local_dataframe(
        spark, [*known_zones, (264, "Unknown", "NA", "N/A")], columns
    )


def facts(spark: SparkSession, *trips: dict) -> DataFrame:
    """Build the fact table from the given yellow taxi trips."""
    return build_facts_from_raw(
        {YELLOW: raw_trips(spark, YELLOW, *trips)}, zones(spark)
    )


def csv_line(service: Service, **overrides: object) -> bytes:
    """Serialize a trip as a CSV line using the service's schema."""
    return ",".join(
        "" if v is None else str(v) for v in trip_values(service, **overrides)
    ).encode()


def write_monthly_file(
    directory: Path, service: Service, month: str, *lines: bytes
) -> Path:
    """Write a gzipped monthly CSV file with a header."""
    path = directory / f"{service.table}_{month}.csv.gz"
    path.write_bytes(
        gzip.compress(b"\n".join([",".join(service.columns).encode(), *lines, b""]))
    )
    return path


def messages(
    spark: SparkSession, *payloads: dict | str | None, first_id: int = 1
) -> DataFrame:
    """Build a messages DataFrame with sequential IDs, serializing dict payloads as JSON."""
    serialized = [
        json.dumps(p, default=str) if isinstance(p, dict) else p for p in payloads
    ]
    return create_local_dataframe(
        spark, enumerate(serialized, start=first_id), MESSAGE_COLUMNS
    )


def column(spark: SparkSession, sql_type: str, *values: object) -> DataFrame:
    """Build a DataFrame with the single column `v`."""
    return create_local_dataframe(
        spark, [(value,) for value in values], {"v": sql_type}
    )


def values(df: DataFrame) -> list:
    """Collect a DataFrame's first column."""
    return [row[0] for row in df.collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
