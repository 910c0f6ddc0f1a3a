"""DuckDB SQL equivalents of the warehouse build and refresh queries."""

from tripworks.functions.sql import total, union
from tripworks.ingest.sql import backfilled_rows
from tripworks.models import sql as models
from tripworks.quality.sql import QUALITY_REPORT
from tripworks.schemas import METERED_SERVICES

_MODEL_ROW_COUNTS = union(
    f"""
    SELECT '{name}' AS model, '{kind}' AS kind, {from_staging} AS from_staging, count(*) AS size
    FROM ({query})"""
    for name, kind, from_staging, query in (
        ("stage_green", "view", False, models.STAGE_GREEN),
        ("stage_yellow", "view", False, models.STAGE_YELLOW),
        ("stage_fhv", "view", False, models.STAGE_FHV),
        ("dim_zones", "table", False, models.DIM_ZONES),
        ("fact_trips", "table", True, models.FACT_TRIPS),
        ("fhv_trips", "table", False, models.FHV_TRIPS),
        ("monthly_zone_revenue", "table", True, models.MONTHLY_ZONE_REVENUE),
        ("quarterly_revenue", "table", True, models.QUARTERLY_REVENUE),
        ("monthly_fare_percentiles", "table", True, models.MONTHLY_FARE_PERCENTILES),
        ("travel_time_p90", "table", False, models.TRAVEL_TIME_P90),
    )
)

BUILD_STAR_SCHEMA = f"""
WITH report AS (
    SELECT model, count(*) FILTER (status = 'warn') AS warned,
           count(*) FILTER (status = 'error') AS failed
    FROM ({QUALITY_REPORT}) GROUP BY model
)
SELECT model, kind, if(skipped, 'skipped', 'built') AS status, if(skipped, NULL, size) AS row_count,
       if(skipped, NULL, coalesce(warned, 0)) AS warnings,
       if(skipped, NULL, coalesce(failed, 0)) AS errors
FROM (
    SELECT *,
           from_staging AND EXISTS (FROM report WHERE model LIKE 'stage%' AND failed > 0) AS skipped
    FROM ({_MODEL_ROW_COUNTS})
) LEFT JOIN report USING (model)"""

_INCOMING_MONTHS = union(
    f"""
    SELECT '{s.label}' AS label, date_trunc('month', {s.pickup}) AS month FROM {s.table}
    WHERE filename LIKE '%2020-12%' AND vendorid IS NOT NULL"""
    for s in METERED_SERVICES
)

REFRESH_REVENUE_INCREMENTALLY = f"""
SELECT *, EXISTS (
    FROM ({_INCOMING_MONTHS}) WHERE label = service_type AND month IS NOT DISTINCT FROM revenue_month
) AS refreshed
FROM ({models.MONTHLY_ZONE_REVENUE})"""

_TARGET_CTES = ", ".join(
    f"{s.name}_target AS MATERIALIZED ({union([f'FROM {s.table}', backfilled_rows(s)])})"
    for s in METERED_SERVICES
)
_LOADED_MONTHS = union(f"""
    SELECT '{s.label}' AS service_type, date_trunc('month', {s.pickup})::DATE AS pickup_month,
           count(*) AS loaded_rows
    FROM {s.table} GROUP BY ALL""" for s in METERED_SERVICES)

# The inner CTEs shadow the raw tables, so the models also read the backfilled rows.
FILES_TO_MARTS = f"""
WITH {_TARGET_CTES}
FROM (
    WITH green_tripdata AS (FROM green_target), yellow_tripdata AS (FROM yellow_target)
    SELECT l.*, coalesce(trips, 0) AS trips, revenue, p95 AS fare_p95, yoy_growth AS quarter_growth
    FROM ({_LOADED_MONTHS}) l
    LEFT JOIN (
        SELECT service_type, revenue_month, sum(total_monthly_trips)::BIGINT AS trips,
               {total("revenue_monthly_total_amount")} AS revenue
        FROM ({models.MONTHLY_ZONE_REVENUE}) GROUP BY ALL
    ) r ON r.service_type = l.service_type AND revenue_month IS NOT DISTINCT FROM pickup_month
    LEFT JOIN ({models.MONTHLY_FARE_PERCENTILES}) f ON f.service_type = l.service_type
        AND make_date(f.year, f.month, 1) IS NOT DISTINCT FROM pickup_month
    LEFT JOIN ({models.QUARTERLY_REVENUE}) q ON q.service_type = l.service_type
        AND q.year IS NOT DISTINCT FROM year(pickup_month)
        AND q.quarter IS NOT DISTINCT FROM quarter(pickup_month)
)"""
