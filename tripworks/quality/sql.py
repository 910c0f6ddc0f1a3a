"""DuckDB SQL equivalents of the data quality checks and audits."""

from tripworks.functions.sql import (
    NUMBER_PATTERN,
    cents,
    time,
    format_timestamp,
    total,
    union,
    valid_amount,
    parse_integer,
)
from tripworks.ingest.sql import fingerprint, full_fingerprint
from tripworks.models.sql import (
    FACT_TRIPS,
    FHV_TRIPS,
    MONTHLY_ZONE_REVENUE,
    STAGE_FHV,
    STAGED_TRIPS,
)
from tripworks.schemas import CHARGE_COLUMNS, GREEN, METERED_SERVICES, Service
from tripworks.sources.sql import SPLIT_LINES
from tripworks.streaming.sql import build_decode_sql

_STAGED = f"SELECT 'stage_' || lower(service_type) AS model, * FROM ({STAGED_TRIPS})"
_ZONE_IDS = "SELECT locationid::BIGINT FROM zone_lookup"
_EXPECTED_FIELDS = "CASE service WHEN 'yellow' THEN 18 WHEN 'green' THEN 20 ELSE 7 END"

_RAW_METERED = union(
    f"SELECT '{s.name}' AS service, '{s.label}' AS service_type, {s.pickup} AS pickup_datetime,"
    f" {s.dropoff} AS dropoff_datetime, * FROM {s.table}"
    for s in METERED_SERVICES
)
_RAW = f"""
SELECT service_type, filename, vendorid, pickup_datetime FROM ({_RAW_METERED})
UNION ALL SELECT 'FHV', filename, dispatching_base_num, pickup_datetime FROM fhv_tripdata"""


def describe_sql(service: Service) -> str:
    """Build a query that computes summary statistics for a service's numeric columns."""
    return union(
        f"""
        SELECT '{name}' AS column_name, count(v) AS value_count, favg(v) AS mean,
               stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {service.table}) WHERE isfinite(v)"""
        for name, dtype in service.columns.items()
        if dtype in ("int", "double")
    )


CHECK_UNIQUE = f"""
SELECT model, tripid, count(*) AS n_records
FROM (
    SELECT model, tripid FROM ({_STAGED}) UNION ALL SELECT 'fact_trips', tripid FROM ({FACT_TRIPS})
) GROUP BY ALL HAVING n_records > 1"""

CHECK_NOT_NULL = f"""
SELECT revenue_zone, revenue_month, service_type, total_monthly_trips
FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_monthly_total_amount IS NULL"""

CHECK_RELATIONSHIP = union(
    f"""
    SELECT model, tripid, '{column}' AS column_name, {column} AS locationid
    FROM ({_STAGED}) WHERE {column} IS NOT NULL AND {column} NOT IN ({_ZONE_IDS})"""
    for column in ("pickup_locationid", "dropoff_locationid")
)

CHECK_ACCEPTED_VALUES = f"""
SELECT model, payment_type, count(*) AS n_records
FROM ({_STAGED}) WHERE payment_type NOT BETWEEN 1 AND 6 GROUP BY ALL"""

QUALITY_REPORT = f"""
WITH checks AS (
    SELECT unnest(['stage_green', 'stage_yellow']) AS model, *
    FROM (VALUES ('tripid', 'unique'), ('tripid', 'not_null'),
                 ('pickup_locationid', 'relationships'), ('dropoff_locationid', 'relationships'),
                 ('payment_type', 'accepted_values')) AS each_model(column_name, check_name)
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null'
), failed(model, column_name, check_name) AS (
    SELECT model, 'tripid', 'unique' FROM ({CHECK_UNIQUE})
    UNION ALL SELECT model, 'tripid', 'not_null' FROM ({_STAGED}) WHERE tripid IS NULL
    UNION ALL SELECT model, column_name, 'relationships' FROM ({CHECK_RELATIONSHIP})
    UNION ALL SELECT model, 'payment_type', 'accepted_values' FROM ({CHECK_ACCEPTED_VALUES})
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null'
              FROM ({CHECK_NOT_NULL})
)
SELECT model, column_name, check_name,
       if(model = 'monthly_zone_revenue'
          OR (model = 'stage_green' AND column_name = 'dropoff_locationid'), 'error', 'warn')
           AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT checks.*, count(failed.model) AS failures
    FROM checks LEFT JOIN failed USING (model, column_name, check_name) GROUP BY ALL
)"""

ROWS_PER_FILE = f"""
SELECT service, filename,
       count(*) FILTER (is_data AND len(fields) <= {_EXPECTED_FIELDS}) AS parsed_rows,
       count(*) FILTER (is_data AND len(fields) > {_EXPECTED_FIELDS}) AS skipped_lines,
       sum(octet_length(line_bytes) + 1)::BIGINT AS file_bytes
FROM ({SPLIT_LINES}) GROUP BY service, ROLLUP (filename)"""

FIND_INVALID_UTF8 = f"""
SELECT filename, line_no, line_bytes,
       line_no = min(line_no) OVER (PARTITION BY filename) AS is_first
FROM ({SPLIT_LINES}) WHERE NOT is_utf8"""

FIND_SHORT_ROWS = f"""
SELECT filename, line_no, len(fields)::INT AS field_count, {_EXPECTED_FIELDS} AS expected_fields
FROM ({SPLIT_LINES}) WHERE is_data AND field_count < expected_fields"""

INFERRED_FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT filename, line_no, is_data, len(fields) AS width, unnest(fields) AS cell,
           generate_subscripts(fields, 1)::INT AS ordinal
    FROM ({SPLIT_LINES}) WHERE is_utf8
)
SELECT filename, ordinal, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count({parse_integer("v")}) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, {NUMBER_PATTERN})) THEN 'double'
            WHEN count({time("v")}) = count(v) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(v) AS value_count, count(cell) - count(v) AS null_count
FROM (SELECT filename, width, ordinal, cell AS column_name FROM cells WHERE line_no = 1)
LEFT JOIN (SELECT *, nullif(cell, '') AS v FROM cells WHERE is_data)
    USING (filename, width, ordinal)
GROUP BY filename, ordinal, column_name"""

DESCRIBE_TRIPS = describe_sql(GREEN)

ROW_LOSS_FUNNEL = f"""
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (step = 'raw') AS raw_rows,
       count(*) FILTER (step = 'no vendor') AS no_vendor,
       raw_rows - no_vendor - count(*) FILTER (step = 'staged') AS duplicates,
       count(*) FILTER (step = 'staged') - count(*) FILTER (step = 'kept') AS unknown_zone,
       count(*) FILTER (step = 'kept') AS kept_rows
FROM (
    SELECT 'raw' AS step, service_type, pickup_datetime FROM ({_RAW})
    UNION ALL SELECT 'no vendor', service_type, pickup_datetime FROM ({_RAW}) WHERE vendorid IS NULL
    UNION ALL SELECT 'staged', service_type, pickup_datetime FROM ({STAGED_TRIPS})
    UNION ALL SELECT 'staged', 'FHV', pickup_datetime FROM ({STAGE_FHV})
    UNION ALL SELECT 'kept', service_type, pickup_datetime FROM ({FACT_TRIPS})
    UNION ALL SELECT 'kept', 'FHV', pickup_datetime FROM ({FHV_TRIPS})
) GROUP BY 1, 2"""

FINGERPRINT_COLLISIONS = union(
    f"""
    SELECT '{s.name}' AS service, '{kind}' AS kind, {fingerprint_fn(s)} AS fingerprint,
           count(*) AS row_count, count(DISTINCT ({", ".join(s.columns)})) AS distinct_records
    FROM {s.table} GROUP BY ALL HAVING distinct_records > 1"""
    for s in METERED_SERVICES
    for kind, fingerprint_fn in (
        ("five_fields", fingerprint),
        ("seven_fields", full_fingerprint),
    )
)

OUT_OF_MONTH_TRIPS = f"""
SELECT filename, count(*) AS row_count, count(*) FILTER (months = 0) AS in_month,
       count(*) FILTER (months < 0) AS earlier, count(*) FILTER (months > 0) AS later,
       count(*) - count(months) AS no_pickup,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, strptime(split_part(filename, '_', 3)[:7], '%Y-%m') AS file_month,
           date_diff('month', file_month, pickup_datetime) AS months
    FROM ({_RAW})
) GROUP BY filename"""

QUARANTINE_BAD_TRIPS = f"""
SELECT service, filename, outcome, count(*) AS row_count,
       {total(cents("total_amount"))} AS total_amount
FROM (
    SELECT *,
           CASE WHEN (dropoff_datetime >= pickup_datetime) IS NOT TRUE THEN 'bad_time'
                WHEN ({parse_integer("pulocationid")} IN ({_ZONE_IDS})
                      AND {parse_integer("dolocationid")} IN ({_ZONE_IDS})) IS NOT TRUE THEN 'bad_zone'
                WHEN ({valid_amount("trip_distance")} > 0) IS NOT TRUE THEN 'bad_distance'
                WHEN ({valid_amount("fare_amount")} > 0) IS NOT TRUE THEN 'bad_fare'
                WHEN (payment_type BETWEEN 1 AND 6) IS NOT TRUE THEN 'bad_payment'
                ELSE 'accepted' END AS outcome
    FROM ({_RAW_METERED})
) GROUP BY 1, 2, 3"""

MATCH_REFUNDS = f"""
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       abs(paid) AS amount, count(*) FILTER (paid > 0) AS charges,
       count(*) FILTER (paid < 0) AS refunds, greatest(refunds - charges, 0) AS unmatched_refunds
FROM (SELECT *, {cents("total_amount")} AS paid FROM ({_RAW_METERED}))
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING refunds > 0"""

TRIPS_LOST_TO_STAGING = f"""
SELECT service, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(DISTINCT start) AS staged_trips,
       count(*) - count(DISTINCT (start, route)) AS repeated_rows,
       count(DISTINCT (start, route)) - staged_trips AS lost_trips,
       lost_trips / (lost_trips + staged_trips) AS lost_share
FROM (
    SELECT *, (vendorid, {format_timestamp("pickup_datetime")}) AS start,
           ({parse_integer("pulocationid")}, {parse_integer("dolocationid")}) AS route
    FROM ({_RAW_METERED}) WHERE vendorid IS NOT NULL
) GROUP BY 1, 2"""

DELIVERY_CALENDAR = f"""
WITH deliveries AS (
    SELECT split_part(filename, '_', 1) AS service,
           try_cast(split_part(filename, '_', 3)[:7] || '-01' AS DATE) AS file_month,
           count(*) AS n, lag(count(*)) OVER (PARTITION BY service ORDER BY file_month) AS previous
    FROM ({_RAW}) GROUP BY 1, 2
), calendar AS (
    SELECT service,
           unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE
               AS file_month
    FROM deliveries GROUP BY 1
)
SELECT service, file_month, coalesce(n, 0) AS row_count,
       CASE WHEN n IS NULL THEN 'missing' WHEN 2 * n < previous THEN 'low'
            WHEN n > 2 * previous THEN 'high' ELSE 'usual' END AS status
FROM calendar LEFT JOIN deliveries USING (service, file_month)"""

UNBALANCED_TOTALS = f"""
SELECT service, filename, vendorid, count(*) AS trips,
       count(*) FILTER (paid > parts) AS above_parts, count(*) FILTER (paid < parts) AS below_parts,
       {total("paid - parts")} AS net_excess
FROM (
    SELECT *, {cents("total_amount")} AS paid,
           list_sum([0, {", ".join(map(cents, CHARGE_COLUMNS))}]) AS parts
    FROM ({_RAW_METERED})
) GROUP BY ALL"""

_TRIP_KEY_COLUMNS = dict.fromkeys(
    ["vendorid", GREEN.pickup, GREEN.dropoff, "pulocationid", "dolocationid"], "string"
)

RECONCILE_STREAM_WITH_FILE = f"""
SELECT coalesce(vendorid, '') AS vendorid, coalesce(lpep_pickup_datetime, '') AS pickup_text,
       coalesce(lpep_dropoff_datetime, '') AS dropoff_text,
       coalesce(pulocationid, '') AS pulocationid, coalesce(dolocationid, '') AS dolocationid,
       count(*) - count(msg_id) AS file_rows, count(msg_id) AS messages,
       CASE WHEN messages = 0 THEN 'lost' WHEN file_rows = 0 THEN 'unexpected'
            WHEN messages < file_rows THEN 'fewer' ELSE 'more' END AS status
FROM (
    {build_decode_sql("green_row_messages", **_TRIP_KEY_COLUMNS)}
    UNION ALL
    SELECT NULL, vendorid, {format_timestamp(GREEN.pickup)}, {format_timestamp(GREEN.dropoff)}, pulocationid,
           dolocationid
    FROM green_tripdata WHERE filename LIKE '%2019-10%'
) GROUP BY 1, 2, 3, 4, 5 HAVING file_rows <> messages"""

LINKED_TRIP_RECORDS = """
WITH RECURSIVE records AS (
    SELECT DISTINCT [vendorid, pulocationid, dolocationid] AS scope,
           tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM yellow_tripdata
    WHERE list_count(scope) = 3 AND pickup IS NOT NULL AND dropoff IS NOT NULL
), reached AS (
    SELECT *, pickup AS far_pickup, dropoff AS far_dropoff FROM records
    UNION
    SELECT a.scope, a.pickup, a.dropoff, b.pickup, b.dropoff
    FROM reached a JOIN records b
    ON a.scope = b.scope AND (a.far_pickup = b.pickup OR a.far_dropoff = b.dropoff)
)
SELECT scope[1] AS vendorid, scope[2] AS pulocationid, scope[3] AS dolocationid,
       pickup AS pickup_datetime, dropoff AS dropoff_datetime, min(far_pickup) AS group_pickup,
       min([far_pickup, far_dropoff])[2] AS group_dropoff, count(*) AS group_size
FROM reached GROUP BY scope, pickup, dropoff HAVING group_size > 1"""
