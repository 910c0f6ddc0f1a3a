"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from tripworks.functions.sql import (
    cents,
    parse_number,
    format_timestamp,
    total,
    parse_as_type,
    union,
    parse_integer,
)
from tripworks.ingest.sql import first_seen_rows, full_fingerprint
from tripworks.schemas import (
    AMOUNT_TYPE,
    GREEN,
    METERED_SERVICES,
    TIMESTAMP_TYPE,
    published_name,
)
from tripworks.sources.sql import build_text_fields_sql, build_typed_lines_sql


def build_decode_sql(topic: str, **fields: str) -> str:
    """Build SQL selecting `msg_id` and typed `fields` from messages that are JSON objects."""
    select_list = ", ".join(
        parse_as_type(f"(message ->> '{published_name(name)}')", data_type)
        + f" AS {name}"
        for name, data_type in fields.items()
    )
    return f"""
    SELECT msg_id, {select_list} FROM (SELECT msg_id, try_cast(payload AS JSON) AS message FROM {topic})
    WHERE json_type(message) = 'OBJECT'"""


def build_payload_sql(*columns: str) -> str:
    """Build a SQL expression that serializes the columns as a JSON object."""
    return f"json_object({', '.join(f'{published_name(c)!r}, {c}' for c in columns)})::VARCHAR"


def _build_session_window_sql(trips_sql: str) -> str:
    route_window = "PARTITION BY pulocationid, dolocationid ORDER BY dropoff"
    return f"""
    SELECT min(dropoff) AS window_start, max(dropoff) + INTERVAL 5 MINUTE AS window_end,
           pulocationid, dolocationid, count(pulocationid) AS trip_streak
    FROM (
        SELECT *, count(*) FILTER (opens) OVER ({route_window}) AS session
        FROM (
            SELECT *, dropoff > lag(dropoff) OVER ({route_window}) + INTERVAL 5 MINUTE AS opens
            FROM (SELECT *, lpep_dropoff_datetime::TIMESTAMP AS dropoff FROM ({trips_sql}))
            WHERE dropoff IS NOT NULL
        )
    ) GROUP BY pulocationid, dolocationid, session"""


EVENTS = f"""
SELECT msg_id, test_data, if(year(moment) BETWEEN 1 AND 9999, moment, NULL) AS event_timestamp
FROM (
    SELECT *, try(epoch_ms(trunc({parse_number("event_timestamp")})::BIGINT)) AS moment
    FROM ({build_decode_sql("event_messages", test_data="int", event_timestamp="string")})
)"""

COPY_EVENTS = f"SELECT test_data, event_timestamp FROM ({EVENTS})"

_ROW_TYPES = {
    name: (
        "int"
        if name.endswith("id")
        else "string" if data_type == TIMESTAMP_TYPE else data_type
    )
    for name, data_type in GREEN.columns.items()
}

COPY_TRIPS = f"SELECT * EXCLUDE (msg_id) FROM ({build_decode_sql('green_row_messages', **_ROW_TYPES)})"

TUMBLING_COUNTS = f"""
SELECT date_trunc('minute', event_timestamp) AS event_hour, test_data, count(*) AS num_hits
FROM ({EVENTS}) WHERE event_timestamp IS NOT NULL GROUP BY ALL"""

STREAM_COUNTS_TO_DATABASE = TUMBLING_COUNTS

DROP_LATE_ROWS = f"""
SELECT event_hour, test_data, count(*) FILTER (late IS NOT TRUE) AS num_hits,
       count(*) FILTER (late) AS late_hits
FROM (
    SELECT date_trunc('minute', event_timestamp) AS event_hour, test_data,
           event_hour + INTERVAL 61 SECOND <= max(event_timestamp) OVER (
               ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
    FROM ({EVENTS}) WHERE event_timestamp IS NOT NULL
) GROUP BY ALL"""

_TRIP_MESSAGES = build_decode_sql(
    "green_trip_messages",
    lpep_dropoff_datetime=TIMESTAMP_TYPE,
    pulocationid="int",
    dolocationid="int",
)

SESSION_COUNTS = _build_session_window_sql(_TRIP_MESSAGES)

_ROW_MESSAGES = build_decode_sql(
    "green_row_messages",
    vendorid="string",
    lpep_pickup_datetime=TIMESTAMP_TYPE,
    lpep_dropoff_datetime=TIMESTAMP_TYPE,
    pulocationid="int",
    dolocationid="int",
    total_amount=AMOUNT_TYPE,
)

MESSAGE_DELAYS = union(
    f"""
    SELECT '{topic}' AS topic, unnest([0, 1, 5, 15, 60, 3600]) AS allowed_seconds,
           count(*) AS messages,
           unnest([count(*) FILTER (delay > 0), count(*) FILTER (delay > 1000),
                   count(*) FILTER (delay > 5000), count(*) FILTER (delay > 15000),
                   count(*) FILTER (delay > 60000), count(*) FILTER (delay > 3600000)]) AS beyond
    FROM (
        SELECT date_diff('millisecond', {time_col}, max({time_col}) OVER (ORDER BY msg_id)) AS delay
        FROM ({events_sql}) WHERE {time_col} IS NOT NULL
    )"""
    for topic, time_col, events_sql in (
        ("event_messages", "event_timestamp", EVENTS),
        ("green_row_messages", GREEN.pickup, _ROW_MESSAGES),
        ("green_trip_messages", GREEN.dropoff, _TRIP_MESSAGES),
    )
)

STREAM_SLIDING_DEMAND = f"""
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, pulocationid,
       count(*) AS pickups
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, lpep_pickup_datetime) - to_minutes(unnest([0, 5, 10]))
           AS window_start, pulocationid
    FROM ({_ROW_MESSAGES})
) WHERE window_start IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL"""

STREAM_ZONE_REVENUE = f"""
SELECT date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, pulocationid, borough, zone,
       count(*) AS trips, {total("total_amount")} AS revenue
FROM ({_ROW_MESSAGES}) JOIN zone_lookup ON pulocationid = locationid::BIGINT
WHERE borough <> 'Unknown' AND lpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

STREAM_DEDUPE_TRIPS = f"""
SELECT vendorid, lpep_pickup_datetime AS pickup_datetime, msg_id,
       lpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, total_amount
FROM ({_ROW_MESSAGES}) WHERE vendorid <> '' AND lpep_pickup_datetime IS NOT NULL
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY vendorid, lpep_pickup_datetime)"""

CLEAN_TRIPS = f"""
SELECT coalesce({format_timestamp(GREEN.pickup)}, '1970-01-01 00:00:00') AS lpep_pickup_datetime,
       coalesce({format_timestamp(GREEN.dropoff)}, '1970-01-01 00:00:00') AS lpep_dropoff_datetime,
       coalesce({parse_integer("pulocationid", "INT")}, 0) AS pulocationid,
       coalesce({parse_integer("dolocationid", "INT")}, 0) AS dolocationid,
       coalesce(passenger_count, 1) AS passenger_count,
       if(isfinite(trip_distance), trip_distance, 0) AS trip_distance,
       if(isfinite(tip_amount), tip_amount, 0) AS tip_amount
FROM green_tripdata"""

_CLEAN_NUMERIC_COLUMNS = (
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "tip_amount",
)

CLEAN_TRIP_MESSAGES = f"""
SELECT {build_payload_sql(GREEN.pickup, GREEN.dropoff, *_CLEAN_NUMERIC_COLUMNS)} AS payload, * FROM ({CLEAN_TRIPS})"""

FILE_ROW_MESSAGES = f"""
SELECT {build_payload_sql(*GREEN.columns)} AS payload, * EXCLUDE (filename) FROM ({build_text_fields_sql(GREEN)})"""

COUNT_MESSAGES = union(
    f"SELECT '{topic}' AS topic, count(*) AS message_count FROM {topic}"
    for topic in ("event_messages", "green_row_messages", "green_trip_messages")
)

LONGEST_STREAKS = f"""
SELECT *, rank() OVER (ORDER BY trip_streak DESC) AS streak_rank FROM ({_build_session_window_sql(CLEAN_TRIPS)})"""

STREAM_NEW_FILES = union(
    f"""
    SELECT filename, {service.pickup}::DATE AS pickup_date, count(*) AS trips,
           {total(cents("total_amount"))} AS total_amount
    FROM ({first_seen_rows(build_typed_lines_sql(service), full_fingerprint(service))}) GROUP BY 1, 2"""
    for service in METERED_SERVICES
)
