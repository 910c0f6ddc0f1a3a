"""DuckDB SQL queries that reproduce the results of the ingestion jobs."""

from tripworks.functions.sql import (
    cents,
    parse_number,
    time,
    format_timestamp,
    total,
    union,
    parse_integer,
)
from tripworks.schemas import GREEN, METERED_SERVICES, SERVICES, YELLOW, Service
from tripworks.sources.sql import build_valid_files_sql, build_typed_lines_sql


def fingerprint(service: Service, *amount_cols: str) -> str:
    """Hash the vendor, timestamps and location IDs, followed by the given amount columns."""
    fields = [
        "vendorid",
        format_timestamp(service.pickup),
        format_timestamp(service.dropoff),
    ]
    fields += ["pulocationid", "dolocationid"]
    fields += [
        rf"regexp_replace({cents(c)}::VARCHAR, '\.00$|0$', '')" for c in amount_cols
    ]
    return f"md5(concat({', '.join(fields)}))"


def full_fingerprint(service: Service) -> str:
    """Hash the seven fields that identify a loaded trip."""
    return fingerprint(service, "fare_amount", "trip_distance")


def first_seen_rows(lines_sql: str, row_id_expr: str) -> str:
    """Select rows from valid files, excluding fingerprints found in an earlier valid file."""
    return f"""
    SELECT * FROM (
        SELECT {row_id_expr} AS unique_row_id, * REPLACE (replace(filename, '.gz', '') AS filename)
        FROM ({build_valid_files_sql(lines_sql)})
    ) QUALIFY filename = min(filename) OVER (PARTITION BY unique_row_id)"""


def backfilled_rows(service: Service) -> str:
    """Select the rows that a backfill of a service's files inserts into its trip table."""
    return f"""
    SELECT * FROM ({first_seen_rows(build_typed_lines_sql(service), full_fingerprint(service))})
    WHERE unique_row_id NOT IN (SELECT {full_fingerprint(service)} FROM {service.table})"""


def _format_as_inferred_type(name: str) -> str:
    """Format a string column according to the narrowest type that fits all its values."""
    if name in (GREEN.pickup, GREEN.dropoff):
        return f"{time(name)} AS {name}"
    return f"""
    CASE count({name}) OVER ()
        WHEN count({parse_integer(name)}) OVER () THEN ({parse_integer(name)})::VARCHAR
        WHEN count({parse_number(name)}) OVER () THEN {cents(f"({parse_number(name)})")}::VARCHAR
        ELSE {name} END AS {name}"""


LOAD_MONTH = first_seen_rows(build_typed_lines_sql(YELLOW), full_fingerprint(YELLOW))

MERGE_INTO_DATABASE = LOAD_MONTH

MERGE_MONTH_INTO_DATABASE = union(
    f"""SELECT '{s.name}' AS service,
               * RENAME ({s.pickup} AS pickup_datetime, {s.dropoff} AS dropoff_datetime)
        FROM ({first_seen_rows(build_typed_lines_sql(s), full_fingerprint(s))})"""
    for s in METERED_SERVICES
)

LOAD_CSV_INFERRED = f"""
SELECT filename, {", ".join(map(_format_as_inferred_type, GREEN.columns))}
FROM ({build_typed_lines_sql(GREEN, dict.fromkeys(GREEN.columns, "string"))}) WHERE fault IS NULL"""

WITHDRAW_MONTH = f"""
WITH trips AS (
    SELECT filename, {cents("total_amount")} AS amount,
           filename = min(filename) OVER same AS was_held,
           filename = min(filename) FILTER (filename NOT LIKE '%2019-10%') OVER same AS is_held
    FROM green_tripdata WINDOW same AS (PARTITION BY {full_fingerprint(GREEN)})
)
SELECT filename, count(*) FILTER (was_held) AS rows_before,
       count(*) FILTER (was_held AND is_held IS NOT TRUE) AS rows_removed,
       count(*) FILTER (is_held AND NOT was_held) AS rows_restored,
       count(*) FILTER (is_held) AS rows_after, {total("if(is_held, amount, NULL)")} AS total_amount
FROM trips GROUP BY filename"""

COMPACT_TRIP_TABLE = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(DISTINCT filename) AS files_before,
       least(files_before, ceil(count(*) / 1000000)::BIGINT) AS files_after,
       files_after < files_before AS rewritten, count(*) AS row_count,
       {total(cents("total_amount"))} AS total_amount
FROM green_tripdata GROUP BY 1"""

_WAREHOUSE_TYPES = {
    name: {"int": "bigint", "double": "decimal(18,2)"}.get(sql_type, sql_type)
    for name, sql_type in {**GREEN.columns, "trip_type": "string"}.items()
}
_WAREHOUSE_LINES = build_typed_lines_sql(GREEN, _WAREHOUSE_TYPES, extra_fields=True)

LOAD_MONTH_PARTITIONED = f"""
SELECT *, lpep_pickup_datetime::DATE AS pickup_date
FROM ({first_seen_rows(_WAREHOUSE_LINES, f"unhex({fingerprint(GREEN)})")})"""

_BACKFILLED_ROWS = union(
    f"SELECT filename FROM ({backfilled_rows(s)})" for s in METERED_SERVICES
)
_METERED_LINES = union(
    f"SELECT filename, fault FROM ({build_typed_lines_sql(s)})"
    for s in METERED_SERVICES
)

BACKFILL = f"""
SELECT name AS filename, split_part(name, '_', 1) AS service,
       if(bad > 0, 'failed', 'loaded') AS status, coalesce(lines, 0) AS data_lines,
       coalesce(bad, 0) AS bad_lines, coalesce(inserted, 0) AS rows_inserted
FROM (
    SELECT DISTINCT filename, replace(filename, '.gz', '') AS name FROM trip_file_lines
    WHERE filename NOT LIKE 'fhv%'
)
LEFT JOIN (
    SELECT filename, count(*) AS lines, count(fault) AS bad FROM ({_METERED_LINES}) GROUP BY ALL
) USING (filename)
LEFT JOIN (
    SELECT filename AS name, count(*) AS inserted FROM ({_BACKFILLED_ROWS}) GROUP BY ALL
) USING (name)"""

LOADED_ROWS = f"""
WITH loaded AS (
    SELECT filename FROM green_tripdata UNION ALL SELECT filename FROM yellow_tripdata
    UNION ALL SELECT filename FROM ({_BACKFILLED_ROWS})
)
SELECT service, file_pattern,
       (SELECT count(*) FROM loaded
        WHERE starts_with(filename, service) AND filename LIKE file_pattern) AS row_count
FROM (VALUES ('green', '%2020%'), ('green', '%2021-03%'), ('yellow', '%2020%'),
             ('yellow', '%2021-03%')) AS wanted(service, file_pattern)"""

MERGE_NEW_ROWS = f"""
WITH trips AS (
    SELECT filename, filename[17:23] AS month, {full_fingerprint(YELLOW)} AS id FROM yellow_tripdata
)
SELECT filename,
       count(*) FILTER (month <= '2019-12') AS rows_before,
       count(*) FILTER (month >= '2019-12') AS rows_offered,
       count(*) FILTER (unseen) AS rows_inserted,
       rows_before + rows_inserted AS rows_after
FROM (SELECT *, id NOT IN (SELECT id FROM trips WHERE month <= '2019-12') AS unseen FROM trips)
GROUP BY filename"""

_ALL_LINES = union(
    f"SELECT filename, fault, {s.pickup} AS pickup FROM ({build_typed_lines_sql(s)})"
    for s in SERVICES.values()
)

LAND_FILES = f"""
SELECT split_part(filename, '_', 1) AS service, split_part(filename, '_', 3)[:7] AS file_month,
       count(*) - count(fault) AS landed_rows, count(fault) AS rejected_lines,
       min(pickup) FILTER (fault IS NULL) AS first_pickup,
       max(pickup) FILTER (fault IS NULL) AS last_pickup
FROM ({_ALL_LINES}) GROUP BY ALL"""

CSV_TO_DATABASE = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       count(locationid) AS listed_zone_trips, {total(cents("total_amount"))} AS total_amount,
       max(lpep_dropoff_datetime) AS last_dropoff
FROM ({build_typed_lines_sql(GREEN)}) LEFT JOIN zone_lookup ON {parse_integer("pulocationid")} = locationid::BIGINT
WHERE fault IS NULL GROUP BY 1"""

IMPORT_ARCHIVE = """
SELECT service, data_year, vendor_id AS vendorid,
       if(service = 'yellow', pickup_datetime, NULL) AS tpep_pickup_datetime,
       if(service = 'yellow', dropoff_datetime, NULL) AS tpep_dropoff_datetime,
       if(service = 'green', pickup_datetime, NULL) AS lpep_pickup_datetime,
       if(service = 'green', dropoff_datetime, NULL) AS lpep_dropoff_datetime,
       store_and_fwd_flag, rate_code AS ratecodeid, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, imp_surcharge AS improvement_surcharge,
       total_amount, payment_type, trip_type, pickup_location_id AS pulocationid,
       dropoff_location_id AS dolocationid
FROM archive_tripdata WHERE service IN ('yellow', 'green') AND data_year IN (2019, 2020)"""

EXTERNAL_PARQUET_TABLE = """
SELECT unnest(['external', 'materialized']) AS table_kind, count(*) AS row_count,
       count(DISTINCT pulocationid) AS pickup_locations,
       count(*) FILTER (fare_amount = 0) AS zero_fare_trips
FROM yellow_tripdata"""

PARTITION_AND_CLUSTER = (
    "SELECT *, tpep_dropoff_datetime::DATE AS dropoff_date FROM yellow_tripdata"
)

REPARTITION_PARQUET = "SELECT * FROM yellow_tripdata"
