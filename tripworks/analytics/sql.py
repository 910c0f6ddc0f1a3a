"""DuckDB SQL reference queries for the exact (non-approximate) analytics."""

from tripworks.functions.sql import seconds_between, total
from tripworks.models.sql import FACT_TRIPS, FHV_TRIPS

ALL_TRIPS = f"""
SELECT * FROM ({FACT_TRIPS}) UNION ALL BY NAME SELECT 'FHV' AS service_type, * FROM ({FHV_TRIPS})"""

SERVICE_SHARE = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_locationid, pickup_zone,
       count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (service_type = 'Green') AS green_trips,
       count(*) FILTER (service_type = 'FHV') AS fhv_trips,
       fhv_trips / count(*) AS fhv_share,
       CASE WHEN yellow_trips >= greatest(green_trips, fhv_trips) THEN 'Yellow'
            WHEN green_trips >= fhv_trips THEN 'Green' ELSE 'FHV' END AS leading_service
FROM ({ALL_TRIPS}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_DEMAND = f"""
WITH pickups AS (
    SELECT pickup_locationid, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour,
           tripid, fare_amount
    FROM ({FACT_TRIPS}) WHERE pickup_datetime IS NOT NULL
), slots AS (
    SELECT *, unnest(range(24))::INT AS hour
    FROM (SELECT DISTINCT pickup_locationid, unnest(range(1, 8))::INT AS weekday FROM pickups)
)
SELECT slots.*, count(tripid) AS trips,
       trips / sum(trips) OVER (PARTITION BY slots.pickup_locationid) AS share,
       avg(fare_amount) AS avg_fare
FROM slots LEFT JOIN pickups USING (pickup_locationid, weekday, hour) GROUP BY 1, 2, 3"""

PEAK_CONCURRENT_TRIPS = f"""
SELECT service_type, moment::DATE AS pickup_date, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM (
    SELECT *, sum(step) OVER (PARTITION BY service_type ORDER BY moment) AS under_way
    FROM (
        SELECT service_type, unnest([pickup_datetime, dropoff_datetime]) AS moment,
               unnest([1, -1]) AS step
        FROM ({FACT_TRIPS}) WHERE dropoff_datetime > pickup_datetime
    )
) WHERE step = 1 GROUP BY 1, 2"""

TOP_DISPATCH_BASES = f"""
SELECT year, month, pickup_borough,
       (row_number() OVER (market ORDER BY trips DESC, base))::INT AS place,
       base, trips, shared_trips, trips / sum(trips) OVER market AS trip_share
FROM (
    SELECT year, month, pickup_borough,
           translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
           count(*) AS trips, count(*) FILTER (sr_flag = '1') AS shared_trips
    FROM ({FHV_TRIPS}) WHERE year IS NOT NULL AND base <> '' GROUP BY ALL
) WINDOW market AS (PARTITION BY year, month, pickup_borough) QUALIFY place <= 3"""

PAYMENT_MIX = f"""
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       payment_type_description, count(*) AS trips,
       trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS trip_share,
       {total("fare_amount")} AS fares, {total("tip_amount")} AS tips,
       tips::DOUBLE / nullif(fares, 0) AS tip_rate
FROM ({FACT_TRIPS}) GROUP BY 1, 2, 3"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(year, pickup_borough, pickup_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, pickup_borough, pickup_zone, count(*) AS trips, {total("total_amount")} AS revenue
FROM (SELECT *, year(pickup_datetime) AS year FROM ({FACT_TRIPS}))
GROUP BY ROLLUP (year, pickup_borough, pickup_zone)"""

DAILY_REVENUE_TREND = f"""
SELECT *,
       (sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28,2) AS revenue_7d,
       (sum(revenue) OVER (days RANGE INTERVAL 29 DAY PRECEDING))::DECIMAL(28,2) AS revenue_30d,
       (sum(revenue) OVER (PARTITION BY pickup_locationid, year(pickup_date) ORDER BY pickup_date))
           ::DECIMAL(28,2) AS revenue_ytd
FROM (
    SELECT pickup_locationid, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           {total("coalesce(total_amount, 0)")} AS revenue
    FROM ({FACT_TRIPS}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
) WINDOW days AS (PARTITION BY pickup_locationid ORDER BY pickup_date)"""

ROUTE_MATRIX = f"""
SELECT service_type, pickup_locationid, dropoff_locationid, count(*) AS trips,
       trips / sum(trips) OVER (PARTITION BY service_type, pickup_locationid) AS share_of_pickups,
       median({seconds_between()}::DOUBLE) FILTER ({seconds_between()} > 0) AS median_seconds
FROM ({ALL_TRIPS}) GROUP BY 1, 2, 3"""
