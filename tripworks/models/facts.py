"""Fact tables for metered and for-hire trips with known pickup and dropoff zones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripworks.functions.times import (
    TimeLike,
    in_period,
    seconds_between,
    year_and_month,
)
from tripworks.models.staging import stage_fhv, stage_trips
from tripworks.models.zones import (
    join_pickup_dropoff_zones,
    filter_known_zones,
    read_zones,
)
from tripworks.operators.combine import union_all
from tripworks.schemas import FHV, METERED_SERVICES, Service
from tripworks.sources.dataset import read_trips

FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)

ROUTE_COLUMNS = ("pickup_locationid", "dropoff_locationid")
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ZONE_NAME_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def fact_trips(
    staged: Mapping[Service, DataFrame],
    zones: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Union staged metered trips and join known zones. The key is (`service_type`, `tripid`)."""
    trips = union_all(
        df.withColumn("service_type", lit(service.label))
        for service, df in staged.items()
    )
    return join_pickup_dropoff_zones(trips, filter_known_zones(zones)).select(*columns)


def build_facts_from_raw(
    raw_by_service: Mapping[Service, DataFrame],
    zones: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build the requested fact columns from raw trips, staging only the columns they require."""
    enrichment_columns = {"service_type", *ZONE_NAME_COLUMNS}
    required_columns = [
        name
        for name in dict.fromkeys([*ROUTE_COLUMNS, *columns])
        if name not in enrichment_columns
    ]
    staged = {
        service: stage_trips(df, service, required_columns)
        for service, df in raw_by_service.items()
    }
    return fact_trips(staged, zones, columns)


def fhv_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich staged for-hire trips between known zones with pickup year, month and zone names."""
    return join_pickup_dropoff_zones(staged, filter_known_zones(zones)).select(
        *staged.columns, *year_and_month("pickup_datetime"), *ZONE_NAME_COLUMNS
    )


def read_facts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = FACT_COLUMNS,
    *,
    services: Sequence[Service] = METERED_SERVICES,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Build a dataset's trip fact table, optionally filtered to pickups from `start` until `end`.

    Duplicates share the same pickup second, so the time filter can be pushed down to the scan.
    """
    raw_by_service = {
        service: read_trips(spark, data_dir, service).filter(
            in_period(service.pickup, start, end)
        )
        for service in services
    }
    return build_facts_from_raw(raw_by_service, read_zones(spark, data_dir), columns)


def read_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset's for-hire vehicle (FHV) fact table."""
    return fhv_trips(
        stage_fhv(read_trips(spark, data_dir, FHV)), read_zones(spark, data_dir)
    )


def read_pickups(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "service_type",
        *ROUTE_COLUMNS,
        *ZONE_NAME_COLUMNS,
        "pickup_datetime",
    ),
    **filters: object,
) -> DataFrame:
    """Like `read_facts`, but truncate pickup times to the second so fewer columns are staged."""
    columns = [
        "pickup_second" if name == "pickup_datetime" else name for name in columns
    ]
    facts = read_facts(spark, data_dir, columns, **filters)
    return facts.withColumnRenamed("pickup_second", "pickup_datetime")


def union_all_services(facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Union both fact tables on their common columns; `service_type` identifies the source."""
    fhv_facts = fhv_facts.withColumn("service_type", lit(FHV.label))
    common_columns = [name for name in facts.columns if name in set(fhv_facts.columns)]
    return facts.select(common_columns).union(fhv_facts.select(common_columns))


def trip_seconds() -> Column:
    """Return a trip's duration in whole seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime")
