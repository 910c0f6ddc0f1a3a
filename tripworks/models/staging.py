"""Staging models: cast types, standardize column names across services and deduplicate trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, isnotnull

from tripworks.functions.amounts import from_hundredths, hundredths, payment_description
from tripworks.functions.keys import surrogate_key
from tripworks.functions.parsing import whole_number
from tripworks.functions.times import from_second_number, second_number, time_text
from tripworks.operators.combine import find_hot_keys, join_aggregate
from tripworks.operators.ranking import first_per_key
from tripworks.schemas import CHARGE_COLUMNS, FHV, Service
from tripworks.sources.dataset import read_trips
from tripworks.sources.scratch import held_briefly, materialize

STAGED_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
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

# Among records with the same vendor and pickup second, keep the first in this sort order.
DEDUP_ORDER = (
    "dropoff_datetime",
    "pickup_locationid",
    "dropoff_locationid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "ratecodeid",
    "pickup_datetime",
    "store_and_fwd_flag",
    "trip_type",
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

STREET_HAIL = 1
MISSING_PAYMENT_TYPE = 0

_FHV_SELECT_EXPRS = (
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    f"{whole_number.sql('pulocationid')} AS pickup_locationid",
    f"{whole_number.sql('dolocationid')} AS dropoff_locationid",
    "sr_flag",
    "affiliated_base_number",
)

_DEDUP_KEY = ("second_number", "vendor_text")
_PICKUP_SECOND = from_second_number.sql("second_number")
_AMOUNT_COLUMNS = ("trip_distance", *CHARGE_COLUMNS, "total_amount")

# Records are compared and shuffled as plain integers. These are derived after deduplication.
_DERIVED_COLUMNS = {
    "tripid": surrogate_key.sql(["vendor_text", time_text.sql(_PICKUP_SECOND)]),
    "pickup_second": _PICKUP_SECOND,
    "vendorid": whole_number.sql("vendor_text"),
    "payment_type_description": payment_description.sql("payment_type"),
    **{name: from_hundredths.sql(name) for name in _AMOUNT_COLUMNS},
}


def stage_trips(
    raw_df: DataFrame, service: Service, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Cast a metered service's trips and deduplicate them by raw vendor ID and pickup second.

    Rows with a null vendor are dropped. Request only the `columns` you need: tiebreakers that
    follow all of them in `DEDUP_ORDER` cannot affect the result, so they are not read or shuffled.
    The optional `pickup_second` column (pickup time truncated to the second) needs no extra
    tiebreakers.
    """
    required_columns = {name.removesuffix("_description") for name in columns}
    last_index = max(
        (i for i, name in enumerate(DEDUP_ORDER) if name in required_columns), default=0
    )
    sort_columns = DEDUP_ORDER[: last_index + 1]
    typed_df = raw_df.filter(isnotnull(service.sender)).selectExpr(
        _record_exprs(service, sort_columns)
    )
    deduped_df = first_per_key(
        typed_df, _DEDUP_KEY, [asc_nulls_last(name) for name in sort_columns]
    )
    return deduped_df.selectExpr(_output_exprs(columns))


def read_staged(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    columns: Sequence[str] = STAGED_COLUMNS,
) -> DataFrame:
    """Read and stage one metered service's trips from a dataset."""
    return stage_trips(read_trips(spark, data_dir, service), service, columns)


def stage_fhv(raw_df: DataFrame) -> DataFrame:
    """Cast the for-hire trips with a non-null dispatching base. Duplicates are preserved."""
    return raw_df.filter(isnotnull(FHV.sender)).selectExpr(*_FHV_SELECT_EXPRS)


def build_staging_sql(
    raw_table: str,
    service: Service,
    sample_size: int | None = None,
    skewed_hours: Sequence[int] = (),
) -> str:
    """Build the SQL query that defines a service's staging view over `raw_table`.

    Metered trips are range-partitioned by pickup time for deduplication, so they can be written by
    month without another shuffle. Trips in `skewed_hours` (see `find_skewed_hours`) are instead
    deduplicated map-side first, so no single task receives all rows of a hot key. The choice of
    hours does not affect the result.

    If `sample_size` is set, a metered service's query returns the same rows as
    `sample_staged_trips`.
    """
    source_sql = f"{raw_table} WHERE {service.sender} IS NOT NULL"
    if service is FHV:
        return f"SELECT {', '.join(_FHV_SELECT_EXPRS)} FROM {source_sql}"
    order_by = ", ".join(f"{name} NULLS LAST" for name in DEDUP_ORDER)
    limit_clause = (
        "" if sample_size is None else f" ORDER BY tripid LIMIT {sample_size:d}"
    )
    key = ", ".join(_DEDUP_KEY)

    def build_dedup_sql(predicate: str, hint: str = "") -> str:
        return f"""
        SELECT {", ".join(_output_exprs(STAGED_COLUMNS))} FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place
            FROM (SELECT {hint} {", ".join(_record_exprs(service, DEDUP_ORDER))} FROM {source_sql} AND {predicate})
        ) WHERE place = 1"""

    range_hint = f"/*+ REPARTITION_BY_RANGE({key}) */"
    if not skewed_hours:
        return build_dedup_sql("true", range_hint) + limit_clause
    is_skewed = f"{_pickup_hour_sql(service)} IN ({', '.join(f'{hour:d}' for hour in skewed_hours)})"
    return f"{build_dedup_sql(f'NOT {is_skewed}', range_hint)} UNION ALL {build_dedup_sql(is_skewed)}{limit_clause}"


def find_skewed_hours(
    spark: SparkSession, raw_table: str, service: Service
) -> list[int]:
    """Return the index of each pickup hour with enough trips to fill a shuffle partition."""
    hourly_counts = spark.sql(
        f"SELECT {_pickup_hour_sql(service)} AS hour, count(*) AS trips FROM {raw_table} GROUP BY ALL"
    )
    with held_briefly(hourly_counts) as counts_df:
        total_rows = counts_df.agg(F.sum("trips")).first()[0] or 0
        return sorted(find_hot_keys(counts_df, "hour", "trips", total_rows))


def staging_model_name(service: Service) -> str:
    """Return the name of a service's staging model."""
    return f"stage_{service.name}"


def sample_staged_trips(
    raw_df: DataFrame, service: Service, sample_size: int = 100
) -> DataFrame:
    """Return a deterministic sample of `stage_trips`: the rows with the lowest trip IDs.

    Trip IDs are derived from just two columns, so only the sampled trips are fully staged.
    """
    distinct_keys = (
        raw_df.filter(isnotnull(service.sender))
        .selectExpr(_record_exprs(service, []))
        .distinct()
    )
    sampled_keys = materialize(
        distinct_keys.selectExpr(_output_exprs(["tripid", *_DEDUP_KEY]))
        .orderBy("tripid")
        .limit(sample_size)
    )
    keyed_df = raw_df.selectExpr("*", *_record_exprs(service, []))
    return stage_trips(
        join_aggregate(keyed_df, sampled_keys, _DEDUP_KEY, "left_semi"), service
    )


def _record_exprs(service: Service, columns: Sequence[str]) -> list[str]:
    """Return select expressions for the deduplication key and the typed `columns`."""
    key_exprs = [
        f"{second_number.sql(service.pickup)} AS second_number",
        "vendorid AS vendor_text",
    ]
    return key_exprs + [
        f"{_typed_column_sql(name, service)} AS {name}" for name in columns
    ]


def _pickup_hour_sql(service: Service) -> str:
    """Return SQL for a raw trip's pickup hour index, which is -1 if the pickup time is null."""
    return f"coalesce({second_number.sql(service.pickup)} DIV 3600, -1)"


def _output_exprs(columns: Sequence[str]) -> list[str]:
    return [f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in columns]


def _typed_column_sql(name: str, service: Service) -> str:
    """Return SQL for a staged column in the representation used to sort duplicates."""
    match name:
        case "pickup_datetime":
            return service.pickup
        case "dropoff_datetime":
            return service.dropoff
        case "pickup_locationid":
            return whole_number.sql("pulocationid")
        case "dropoff_locationid":
            return whole_number.sql("dolocationid")
        case "ratecodeid":
            return whole_number.sql(name)
        case "store_and_fwd_flag":
            return name
        case "payment_type":
            return f"bigint(coalesce({name}, {MISSING_PAYMENT_TYPE}))"
        case "trip_type" if name not in service.columns:
            return f"bigint({STREET_HAIL})"
        case "ehail_fee" if name not in service.columns:
            return "bigint(0)"
        case "passenger_count" | "trip_type":
            return f"try_cast({name} AS bigint)"
        case _:
            return hundredths.sql(name)
