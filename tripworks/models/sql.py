"""DuckDB SQL equivalents of the models."""

from tripworks.functions.sql import (
    cents,
    seconds_between,
    format_timestamp,
    total,
    parse_integer,
)
from tripworks.schemas import GREEN, YELLOW, Service


def _staged(service: Service, trip_type: str, ehail_fee: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT md5(vendorid || '-' || coalesce({format_timestamp(service.pickup)}, '_null_')) AS tripid,
               {parse_integer("vendorid")} AS vendorid,
               {parse_integer("ratecodeid")} AS ratecodeid,
               {parse_integer("pulocationid")} AS pickup_locationid,
               {parse_integer("dolocationid")} AS dropoff_locationid,
               {service.pickup} AS pickup_datetime,
               {service.dropoff} AS dropoff_datetime,
               store_and_fwd_flag,
               passenger_count::BIGINT AS passenger_count,
               {cents("trip_distance")} AS trip_distance,
               {trip_type}::BIGINT AS trip_type,
               {cents("fare_amount")} AS fare_amount,
               {cents("extra")} AS extra,
               {cents("mta_tax")} AS mta_tax,
               {cents("tip_amount")} AS tip_amount,
               {cents("tolls_amount")} AS tolls_amount,
               {cents(ehail_fee)} AS ehail_fee,
               {cents("improvement_surcharge")} AS improvement_surcharge,
               {cents("total_amount")} AS total_amount,
               coalesce(payment_type, 0)::BIGINT AS payment_type,
               CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                   WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                   WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
        FROM {service.table} WHERE vendorid IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY tripid
        ORDER BY dropoff_datetime, pickup_locationid, dropoff_locationid, passenger_count,
                 trip_distance, fare_amount, tip_amount, payment_type, ratecodeid, pickup_datetime,
                 store_and_fwd_flag, trip_type, extra, mta_tax, tolls_amount, ehail_fee,
                 improvement_surcharge, total_amount
    ) = 1"""


STAGE_GREEN = _staged(GREEN, "trip_type", "ehail_fee")

STAGE_YELLOW = _staged(YELLOW, "1", "0")

STAGE_FHV = f"""
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       {parse_integer("pulocationid")} AS pickup_locationid, {parse_integer("dolocationid")} AS dropoff_locationid,
       sr_flag, affiliated_base_number
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"""

STAGED_TRIPS = f"""
SELECT 'Green' AS service_type, * FROM ({STAGE_GREEN})
UNION ALL SELECT 'Yellow', * FROM ({STAGE_YELLOW})"""

STAGE_TEST_RUN = f"""
SELECT * FROM ({STAGED_TRIPS})
QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY tripid) <= 100"""

DIM_ZONES = """
SELECT locationid::BIGINT AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup"""

_BOTH_ZONES = f"""
JOIN ({DIM_ZONES}) p ON pickup_locationid = p.locationid AND p.borough <> 'Unknown'
JOIN ({DIM_ZONES}) d ON dropoff_locationid = d.locationid AND d.borough <> 'Unknown'"""

FACT_TRIPS = f"""
SELECT tripid, vendorid, service_type, ratecodeid,
       pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.* EXCLUDE (tripid, vendorid, service_type, ratecodeid, pickup_locationid,
                    dropoff_locationid)
FROM ({STAGED_TRIPS}) t {_BOTH_ZONES}"""

FHV_TRIPS = f"""
SELECT t.*, year(pickup_datetime) AS year, month(pickup_datetime) AS month,
       p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM ({STAGE_FHV}) t {_BOTH_ZONES}"""

MONTHLY_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service_type,
       {total("fare_amount")} AS revenue_monthly_fare,
       {total("extra")} AS revenue_monthly_extra,
       {total("mta_tax")} AS revenue_monthly_mta_tax,
       {total("tip_amount")} AS revenue_monthly_tip_amount,
       {total("tolls_amount")} AS revenue_monthly_tolls_amount,
       {total("ehail_fee")} AS revenue_monthly_ehail_fee,
       {total("improvement_surcharge")} AS revenue_monthly_improvement_surcharge,
       {total("total_amount")} AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS}) GROUP BY ALL"""

QUARTERLY_REVENUE = f"""
SELECT *,
       lag(total_revenue) OVER (PARTITION BY service_type, quarter ORDER BY year)
           AS prev_total_revenue,
       if(prev_total_revenue <> 0, total_revenue::DOUBLE / prev_total_revenue - 1, 0) AS yoy_growth
FROM (
    SELECT year(pickup_datetime) AS year, quarter(pickup_datetime) AS quarter, service_type,
           {total("total_amount")} AS total_revenue
    FROM ({FACT_TRIPS}) GROUP BY ALL
)"""

VALID_FARES = f"""
SELECT service_type, tripid, year(pickup_datetime) AS year, month(pickup_datetime) AS month,
       fare_amount
FROM ({FACT_TRIPS}) WHERE payment_type IN (1, 2) AND fare_amount > 0 AND trip_distance > 0"""

MONTHLY_FARE_PERCENTILES = f"""
SELECT service_type, year, month,
       quantile_cont(fare_amount::DOUBLE, 0.97) AS p97,
       quantile_cont(fare_amount::DOUBLE, 0.95) AS p95,
       quantile_cont(fare_amount::DOUBLE, 0.90) AS p90
FROM ({VALID_FARES}) GROUP BY ALL"""

TRAVEL_TIME_P90 = f"""
SELECT DISTINCT year, month, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       round(quantile_cont({seconds_between()}::DOUBLE, 0.9), 1) AS trip_duration_p90
FROM ({FHV_TRIPS})
GROUP BY year, month, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
         pickup_locationid, dropoff_locationid"""
