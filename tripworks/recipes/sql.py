"""DuckDB SQL equivalents of the recipes."""

from tripworks.functions.sql import (
    cents,
    seconds_between,
    time,
    format_timestamp,
    total,
    union,
    valid_amount,
    parse_integer,
)
from tripworks.ingest.sql import fingerprint, full_fingerprint
from tripworks.quality.sql import describe_sql
from tripworks.schemas import FHV, GREEN, METERED_SERVICES, TIMESTAMP_TYPE, YELLOW
from tripworks.sources.sql import build_product_fields_sql
from tripworks.streaming.sql import (
    CLEAN_TRIPS,
    EVENTS,
    TUMBLING_COUNTS,
    build_decode_sql,
    build_payload_sql,
)

# Tables

CREATE_TABLE_IF_NOT_EXISTS = "SELECT * FROM green_tripdata"

PARTITION_BY_DAY = "SELECT *, pickup_datetime::DATE AS pickup_date FROM fhv_tripdata"

CREATE_TABLE_AS_SELECT = "SELECT * FROM archive_tripdata WHERE service = 'yellow'"

QUERY_STAGING_VIEW = """
SELECT dispatching_base_num, count(*) AS trips FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL GROUP BY 1"""

APPEND_LATER_YEARS = "SELECT * FROM archive_tripdata"

TRUNCATE_AND_RELOAD = "SELECT * FROM archive_tripdata"

CONFORM_COLUMN_NAMES = """
SELECT * RENAME (
    vendor_id AS vendorid, pickup_datetime AS lpep_pickup_datetime,
    dropoff_datetime AS lpep_dropoff_datetime, rate_code AS ratecodeid,
    imp_surcharge AS improvement_surcharge, pickup_location_id AS pulocationid,
    dropoff_location_id AS dolocationid
) FROM archive_tripdata WHERE service = 'green'"""

COUNT_PICKUPS_BY_SEEDED_ZONE = f"""
SELECT locationid::BIGINT AS locationid, borough, zone, service_zone, count(filename) AS pickups
FROM zone_lookup LEFT JOIN yellow_tripdata ON {parse_integer("pulocationid")} = locationid::BIGINT
GROUP BY 1, 2, 3, 4"""

QUERY_TEMP_VIEW = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM yellow_tripdata GROUP BY 1
"""

# Selecting, joining, grouping and ordering

FARES_WITH_TIPS = """
SELECT vendorid, tpep_pickup_datetime AS pickup_datetime, fare_amount,
       fare_amount + tip_amount AS fare_with_tip
FROM yellow_tripdata"""

YELLOW_WITH_GREEN_COLUMNS = """
SELECT *, 'Yellow' AS service_type, 1 AS trip_type, 0::DOUBLE AS ehail_fee FROM yellow_tripdata"""

TRIPS_WITH_DEFAULTS = CLEAN_TRIPS

SHORT_PAID_CARD_TRIPS = """
SELECT * FROM green_tripdata
WHERE payment_type = 1 AND fare_amount <> 0 AND trip_distance > 1 AND trip_distance <= 3"""

PICKUPS_IN_PERIOD = """
SELECT * FROM green_tripdata WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2019-10'"""

DROPOFFS_BETWEEN = """
SELECT * FROM yellow_tripdata
WHERE tpep_dropoff_datetime >= '2024-03-01' AND tpep_dropoff_datetime <= '2024-03-15'"""

UNPAID_TRIPS = "SELECT * FROM yellow_tripdata WHERE payment_type IN (3, 4, 6)"

FILTER_TRIPS_BY_FILENAME = (
    "SELECT * FROM green_tripdata WHERE contains(filename, '2020')"
)

FILTER_DISPATCHED_TRIPS = (
    "SELECT * FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"
)

_GREEN_ROUTES = f"""(
    SELECT lpep_pickup_datetime, {parse_integer("pulocationid")} AS pickup_locationid,
           {parse_integer("dolocationid")} AS dropoff_locationid, total_amount
    FROM green_tripdata
) t"""
_PICKUP_ZONE_JOIN = "zone_lookup p ON pickup_locationid = p.locationid::BIGINT"
_TRIP_AND_PICKUP_ZONE_COLUMNS = (
    "t.*, p.borough AS pickup_borough, p.zone AS pickup_zone"
)

JOIN_PICKUP_ZONE = f"SELECT {_TRIP_AND_PICKUP_ZONE_COLUMNS} FROM {_GREEN_ROUTES} JOIN {_PICKUP_ZONE_JOIN}"

JOIN_PICKUP_AND_DROPOFF_ZONES = f"""
SELECT {_TRIP_AND_PICKUP_ZONE_COLUMNS}, d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM {_GREEN_ROUTES} JOIN {_PICKUP_ZONE_JOIN}
JOIN zone_lookup d ON dropoff_locationid = d.locationid::BIGINT"""

LEFT_JOIN_PICKUP_ZONE = f"""
SELECT {_TRIP_AND_PICKUP_ZONE_COLUMNS} FROM {_GREEN_ROUTES} LEFT JOIN {_PICKUP_ZONE_JOIN}"""

ANTI_JOIN_PICKUP_ZONE = f"SELECT * FROM {_GREEN_ROUTES} ANTI JOIN {_PICKUP_ZONE_JOIN}"

COUNT_TRIPS = "SELECT count(*) AS trips FROM yellow_tripdata"

COUNT_NON_NULL_VALUES = "SELECT count(COLUMNS(*)) FROM yellow_tripdata"

COUNT_DISTINCT_PICKUP_LOCATIONS = """
SELECT count(DISTINCT pulocationid) AS pickup_locations FROM yellow_tripdata"""

COUNT_TRIPS_BY_LOCATION = (
    "SELECT pulocationid, count(*) AS trips FROM yellow_tripdata GROUP BY 1"
)

SUM_CHARGES_BY_FILE = f"""
SELECT filename, {total(cents("fare_amount"))} AS fare_amount,
       {total(cents("ehail_fee"))} AS ehail_fee, {total(cents("total_amount"))} AS total_amount
FROM green_tripdata GROUP BY 1"""

COMPUTE_VENDOR_AVERAGES = f"""
SELECT vendorid, avg(passenger_count) AS avg_passengers,
       avg({cents("trip_distance")}) AS avg_distance
FROM yellow_tripdata GROUP BY 1"""

GET_MAX_DISTANCE_BY_DAY = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date,
       max({valid_amount("trip_distance")}) AS max_trip_distance
FROM green_tripdata GROUP BY 1"""

GET_HIGH_REVENUE_LOCATIONS = f"""
SELECT * FROM (
    SELECT pulocationid, {total(cents("total_amount"))} AS total_amount
    FROM green_tripdata GROUP BY 1
) WHERE total_amount > 1000"""

COUNT_PICKUPS_BY_ZONE = f"""
SELECT pickup_locationid, pickup_zone, count(*) AS trips
FROM ({JOIN_PICKUP_ZONE}) GROUP BY ALL"""

GET_DISTINCT_ROUTES = "SELECT DISTINCT pulocationid, dolocationid FROM yellow_tripdata"

DESCRIBE_YELLOW_TRIPS = describe_sql(YELLOW)

DEDUPLICATE_FHV_TRIPS = """
SELECT min(filename) AS filename, * EXCLUDE (filename) FROM fhv_tripdata GROUP BY ALL"""

COMPUTE_LAGGED_MONTHLY_REVENUE = f"""
SELECT *, lag(revenue) OVER (PARTITION BY pulocationid ORDER BY pickup_month) AS previous_revenue
FROM (
    SELECT pulocationid, date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month,
           {total(cents("total_amount"))} AS revenue
    FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)"""

GET_SECOND_BUSIEST_DESTINATIONS = """
SELECT pulocationid, dolocationid, count(*) AS trips FROM yellow_tripdata GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY pulocationid ORDER BY trips DESC) = 2"""

TRIPS_LATEST_FIRST = (
    "SELECT * FROM fhv_tripdata ORDER BY pickup_datetime DESC NULLS LAST"
)

GET_LARGEST_TIPS = f"""
SELECT (row_number() OVER (ORDER BY tip DESC NULLS LAST, tpep_pickup_datetime))::INT AS place, *
FROM (SELECT {cents("tip_amount")} AS tip, tpep_pickup_datetime FROM yellow_tripdata)
QUALIFY place <= 10"""

UNION_METERED_TRIPS = union(f"""
    SELECT * RENAME ({service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime)
    FROM {service.table}""" for service in METERED_SERVICES)

# Expressions

STRICTLY_CAST_FIGURES = """
SELECT data_year::SMALLINT AS data_year,
       passenger_count::BIGINT AS passenger_count, fare_amount::DECIMAL(38,9) AS fare_amount,
       trip_distance::DOUBLE AS trip_distance, payment_type::VARCHAR AS payment_type
FROM archive_tripdata"""

IDS_AS_NUMBERS = f"""
SELECT vendorid, {parse_integer("vendorid")} AS vendor_number,
       pulocationid, {parse_integer("pulocationid")} AS pickup_number
FROM yellow_tripdata"""

PAYMENT_TYPES_OR_ZERO = """
SELECT lpep_pickup_datetime, ifnull(payment_type, 0) AS payment_type FROM green_tripdata"""

NAMED_PAYMENTS = """
SELECT payment_type,
       if(payment_type BETWEEN 1 AND 6,
          ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type],
          'EMPTY') AS payment_type_description
FROM green_tripdata"""

MONTHLY_GROWTH = f"""
SELECT *, if(previous_revenue <> 0, revenue::DOUBLE / previous_revenue - 1, 0) AS growth
FROM ({COMPUTE_LAGGED_MONTHLY_REVENUE})"""

ROUNDED_KILOMETRES = """
SELECT trip_distance, round(trip_distance::DECIMAL(28,2) * 1.609344, 2)::DECIMAL(20,2) AS kilometres
FROM archive_tripdata"""

SHORT_FILE_LABELS = """
SELECT lpep_pickup_datetime, 'green ' || filename[16:] AS file_label FROM green_tripdata"""

ROUTE_LABELS = """
SELECT lpep_pickup_datetime, pulocationid || ' to ' || dolocationid AS route FROM green_tripdata"""

TRIP_IDS = f"""
SELECT md5(ifnull(vendorid, '_null_') || '-' || ifnull({format_timestamp(GREEN.pickup)}, '_null_'))
       AS tripid, vendorid, lpep_pickup_datetime
FROM green_tripdata"""

HEX_FINGERPRINTS = f"""
SELECT {full_fingerprint(YELLOW)} AS unique_row_id, filename FROM yellow_tripdata"""

BINARY_FINGERPRINTS = f"""
SELECT unhex({fingerprint(GREEN)}) AS unique_row_id, filename FROM green_tripdata"""

PARSED_PICKUP_TIMES = f"""
SELECT *, {time(GREEN.pickup)} AS pickup_datetime
FROM ({build_decode_sql("green_row_messages", lpep_pickup_datetime="string")})"""

EVENT_TIMES = f"SELECT msg_id, event_timestamp AS event_time FROM ({EVENTS})"

PICKUP_DATES = (
    "SELECT pickup_datetime, pickup_datetime::DATE AS pickup_date FROM fhv_tripdata"
)

PICKUP_MONTHS = """
SELECT pickup_datetime, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM fhv_tripdata
"""

PICKUP_DATE_PARTS = """
SELECT pickup_datetime, year(pickup_datetime)::INT AS year,
       quarter(pickup_datetime)::INT AS quarter, month(pickup_datetime)::INT AS month
FROM fhv_tripdata"""

PICKUP_PERIOD_LABELS = """
SELECT pickup_datetime, year(pickup_datetime) || '/Q' || quarter(pickup_datetime) AS quarter_label,
       strftime(pickup_datetime, '%Y-%m') AS month_label
FROM fhv_tripdata"""

TRIP_SECONDS = f"SELECT pickup_datetime, dropoff_datetime, {seconds_between()} AS seconds FROM fhv_tripdata"

TRIP_HOURS = """
SELECT pickup_datetime, dropoff_datetime,
       date_diff('second', pickup_datetime, dropoff_datetime) / 3600 AS hours
FROM fhv_tripdata"""

LOCAL_PICKUP_TIMES = """
SELECT pickup_datetime, timezone('Europe/Berlin', timezone('UTC', pickup_datetime)) AS local_pickup
FROM fhv_tripdata"""

PRODUCT_ROWS = build_product_fields_sql("id", "title", "category", "tags")

TRIPS_AS_JSON = f"""
SELECT {build_payload_sql("filename", *FHV.columns)} AS payload FROM (
    SELECT * REPLACE ({format_timestamp(FHV.pickup)} AS pickup_datetime,
                      {format_timestamp(FHV.dropoff)} AS dropoff_datetime)
    FROM fhv_tripdata
)"""

# Streaming

ARCHIVE_TOPIC = "SELECT * FROM event_messages"

DECODED_TRIP_MESSAGES = build_decode_sql(
    "green_trip_messages",
    lpep_pickup_datetime="string",
    lpep_dropoff_datetime="string",
    pulocationid="int",
    dolocationid="int",
    passenger_count="int",
    trip_distance="double",
    tip_amount="double",
)

CLOSED_EVENT_WINDOWS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events
FROM ({EVENTS}) WHERE event_timestamp IS NOT NULL GROUP BY 1"""

EVENTS_APPENDED_TO_DATABASE = EVENTS

_TIPS = build_decode_sql(
    "green_trip_messages",
    lpep_dropoff_datetime=TIMESTAMP_TYPE,
    pulocationid="int",
    tip_amount="double",
)

UPSERTED_HOURLY_TIPS = f"""
SELECT date_trunc('hour', lpep_dropoff_datetime) AS dropoff_hour, pulocationid,
       max(tip_amount) AS largest_tip
FROM ({_TIPS}) WHERE lpep_dropoff_datetime IS NOT NULL GROUP BY ALL"""

COUNTS_ACROSS_RESTART = TUMBLING_COUNTS

PUBLISHED_TRIPS = """
SELECT * EXCLUDE (filename) REPLACE (date_trunc('second', pickup_datetime) AS pickup_datetime,
                                     date_trunc('second', dropoff_datetime) AS dropoff_datetime)
FROM fhv_tripdata"""
