"""DuckDB SQL equivalents of the reports."""

from tripworks.functions.sql import (
    cents,
    parse_number,
    total,
    valid_amount,
    parse_integer,
)
from tripworks.models.sql import (
    FACT_TRIPS,
    MONTHLY_FARE_PERCENTILES,
    QUARTERLY_REVENUE,
    TRAVEL_TIME_P90,
    VALID_FARES,
)
from tripworks.sources.sql import build_product_fields_sql

_PICKUP_ZONE_JOIN = (
    f"zone_lookup p ON {parse_integer('pulocationid')} = p.locationid::BIGINT"
)
_DROPOFF_ZONE_JOIN = (
    f"zone_lookup d ON {parse_integer('dolocationid')} = d.locationid::BIGINT"
)

COUNT_TRIPS_BY_DISTANCE_BAND = f"""
SELECT band, (
    SELECT count(*) FROM green_tripdata
    WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2019-10'
      AND strftime(lpep_dropoff_datetime, '%Y-%m') = '2019-10'
      AND {valid_amount("trip_distance")} > low AND trip_distance <= high
) AS trips
FROM (VALUES ('up_to_1', -1e300, 1), ('1_to_3', 1, 3), ('3_to_7', 3, 7), ('7_to_10', 7, 10),
             ('over_10', 10, 1e300)) AS bands(band, low, high)"""

GET_LONGEST_TRIP_DAY = """
SELECT lpep_pickup_datetime::DATE AS pickup_date,
       max(trip_distance) FILTER (NOT isnan(trip_distance)) AS max_trip_distance
FROM green_tripdata
WHERE pickup_date IN ('2019-10-11', '2019-10-24', '2019-10-26', '2019-10-31')
GROUP BY 1 HAVING max_trip_distance IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 1"""

GET_TOP_PICKUP_ZONES = f"""
SELECT * FROM (
    SELECT zone, {total(cents("total_amount"))} AS total_amount
    FROM green_tripdata JOIN {_PICKUP_ZONE_JOIN}
    WHERE lpep_pickup_datetime::DATE = '2019-10-18' GROUP BY zone
) WHERE total_amount > 13000"""

GET_LARGEST_TIP_DROPOFF = f"""
SELECT DISTINCT ON (pickup_zone) * FROM (
    SELECT p.zone AS pickup_zone, d.zone AS dropoff_zone, {cents("tip_amount")} AS tip_amount
    FROM green_tripdata JOIN {_PICKUP_ZONE_JOIN} JOIN {_DROPOFF_ZONE_JOIN}
    WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2019-10'
) WHERE pickup_zone IS NOT NULL AND tip_amount IS NOT NULL ORDER BY tip_amount DESC, dropoff_zone"""

GET_VENDORS_IN_PERIOD = """
SELECT vendorid FROM yellow_tripdata
WHERE tpep_dropoff_datetime >= '2024-03-01' AND tpep_dropoff_datetime <= '2024-03-15' GROUP BY 1"""

COUNT_TRIPS_ON_DAY = """
SELECT time_zone, DATE '2024-10-15' AS pickup_date, (
    SELECT count(*) FROM yellow_tripdata WHERE (tpep_pickup_datetime + ahead)::DATE = '2024-10-15'
) AS trips
FROM (VALUES ('UTC', to_hours(0)), ('Europe/Berlin', to_hours(2))) AS zones(time_zone, ahead)"""

GET_LONGEST_TRIPS = """
SELECT (row_number() OVER (
    ORDER BY duration_hours DESC, tpep_pickup_datetime, tpep_dropoff_datetime))::INT AS place, *
FROM (
    SELECT date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600
               AS duration_hours,
           tpep_pickup_datetime, tpep_dropoff_datetime
    FROM yellow_tripdata
) WHERE duration_hours IS NOT NULL QUALIFY place <= 5"""

GET_LEAST_FREQUENT_PICKUP_ZONES = f"""
SELECT (row_number() OVER (ORDER BY trips, zone))::INT AS place, *
FROM (SELECT zone, count(*) AS trips FROM yellow_tripdata LEFT JOIN {_PICKUP_ZONE_JOIN} GROUP BY zone)
QUALIFY place <= 5"""

COUNT_ZERO_FARE_TRIPS = (
    "SELECT count(*) FILTER (fare_amount = 0) AS trips FROM yellow_tripdata"
)

GET_RECENT_TRIPS = f"SELECT * FROM ({FACT_TRIPS}) WHERE pickup_datetime >= '2024-10-01'"

ADD_FARE_PERCENTILES = f"""
SELECT *, quantile_cont(fare_amount::DOUBLE, 0.97) OVER months AS p97,
       quantile_cont(fare_amount::DOUBLE, 0.95) OVER months AS p95,
       quantile_cont(fare_amount::DOUBLE, 0.90) OVER months AS p90
FROM ({VALID_FARES}) WINDOW months AS (PARTITION BY service_type, year, month)"""

GET_BEST_AND_WORST_QUARTERS = f"""
SELECT service_type,
       '2020/Q' || first(quarter ORDER BY yoy_growth DESC, quarter) AS best_quarter,
       max(yoy_growth) AS best_growth,
       '2020/Q' || first(quarter ORDER BY yoy_growth, quarter) AS worst_quarter,
       min(yoy_growth) AS worst_growth
FROM ({QUARTERLY_REVENUE}) WHERE year = 2020 AND yoy_growth IS NOT NULL GROUP BY service_type"""

GET_FARE_PERCENTILES_FOR_MONTH = f"""
SELECT * FROM ({MONTHLY_FARE_PERCENTILES}) WHERE year = 2020 AND month = 4"""

GET_NTH_SLOWEST_DROPOFF = f"""
SELECT pickup_zone, dropoff_zone, trip_duration_p90 FROM ({TRAVEL_TIME_P90})
WHERE year = 2019 AND month = 11 AND pickup_zone IS NOT NULL AND trip_duration_p90 IS NOT NULL
QUALIFY rank() OVER (PARTITION BY pickup_zone ORDER BY trip_duration_p90 DESC) = 2"""

EXTRACT_PRODUCT_RECORDS = build_product_fields_sql("brand", "price")

COMPUTE_AVERAGE_PRICE_BY_BRAND = f"""
SELECT brand,
       (sign(sum(micros)) * ((abs(sum(micros)) // count(micros) + 5000) // 10000) * 0.01)
           ::DECIMAL(18,2) AS avg_price
FROM (
    SELECT brand, ({parse_number("price", "DECIMAL(24,6)")} * 1000000)::HUGEINT AS micros
    FROM ({EXTRACT_PRODUCT_RECORDS})
) GROUP BY brand"""
