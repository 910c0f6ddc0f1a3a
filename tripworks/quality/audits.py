"""Audits of raw trips for rows dropped during cleaning and potential load errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from tripworks.functions.amounts import cents
from tripworks.functions.columns import first_match
from tripworks.functions.keys import fingerprint_hex
from tripworks.functions.times import month_start, second_number
from tripworks.ingest.trip_table import five_fields, seven_fields
from tripworks.models.facts import ROUTE_COLUMNS
from tripworks.models.staging import stage_fhv, stage_trips
from tripworks.models.zones import join_zone, filter_known_zones, with_location_ids
from tripworks.operators.combine import join_aggregate, union_all
from tripworks.schemas import AMOUNT_SUM_TYPE, CHARGE_COLUMNS, FHV, Service
from tripworks.sources.trip_files import extract_month, extract_service
from tripworks.streaming.messages import decode


def build_row_loss_funnel(
    raw_df: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule, and those retained, per pickup month."""
    if service is FHV:
        staged_df = stage_fhv(raw_df)
        pickup_col = "pickup_datetime"
    else:
        pickup_col = "pickup_second"
        staged_df = stage_trips(raw_df, service, [pickup_col, *ROUTE_COLUMNS])
    raw_counts = raw_df.groupBy(month_start(service.pickup).alias("pickup_month")).agg(
        count("*").alias("raw_rows"), count(service.sender).alias("with_vendor")
    )
    for role in ("pickup", "dropoff"):
        staged_df = join_zone(staged_df, filter_known_zones(zones), role, "left")
    has_known_zones = (
        col("pickup_borough").isNotNull() & col("dropoff_borough").isNotNull()
    )
    staged_counts = staged_df.groupBy(
        month_start(pickup_col).alias("pickup_month")
    ).agg(count("*").alias("staged"), count_if(has_known_zones).alias("kept_rows"))
    return (
        join_aggregate(raw_counts, staged_counts, ["pickup_month"], "left")
        .fillna(0)
        .select(
            lit(service.label).alias("service_type"),
            "pickup_month",
            "raw_rows",
            (col("raw_rows") - col("with_vendor")).alias("no_vendor"),
            (col("with_vendor") - col("staged")).alias("duplicates"),
            (col("staged") - col("kept_rows")).alias("unknown_zone"),
            "kept_rows",
        )
    )


def count_trips_lost_to_staging(raw_df: DataFrame, service: Service) -> DataFrame:
    """Split the rows that staging drops in each pickup month into duplicates and lost trips.

    Staging deduplicates on vendor and pickup second. Rows with different routes cannot be the same
    trip, so each additional route is a trip missing from the marts. These key collisions are more
    frequent for high-volume vendors.
    """
    dedup_keys = ["second", "vendorid", "pickup_month"]
    lost_trips = F.sum("routes") - count("*")
    return (
        with_location_ids(raw_df.filter(isnotnull("vendorid")))
        .withColumn("second", second_number(service.pickup))
        .withColumn("pickup_month", month_start(service.pickup))
        .groupBy(*dedup_keys, *ROUTE_COLUMNS)
        .count()
        .groupBy(*dedup_keys)
        .agg(F.sum("count").alias("records"), count("*").alias("routes"))
        .groupBy(_service_column(service), "pickup_month")
        .agg(
            count("*").alias("staged_trips"),
            (F.sum("records") - F.sum("routes")).alias("repeated_rows"),
            lost_trips.alias("lost_trips"),
            (lost_trips / F.sum("routes")).alias("lost_share"),
        )
    )


def audit_monthly_deliveries(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Classify each month from a service's first `filename` to its last, to plan backfills.

    A month is `missing` if no rows came from its file. It is `low` or `high` if its row count
    differs from the previous delivery's by more than `factor`, as after a truncated or duplicate
    load.
    """
    window = Window.partitionBy("service").orderBy("file_month")
    file_month = extract_month("filename").try_cast("date").alias("file_month")
    months_to_next = months_between(lead("file_month").over(window), "file_month").cast(
        "int"
    )
    deliveries = (
        trips.groupBy("filename")
        .count()
        .groupBy(extract_service("filename").alias("service"), file_month)
        .agg(F.sum("count").alias("rows"))
        .filter(isnotnull("file_month"))
        .withColumn("previous", lag("rows").over(window))
        .withColumn("months", coalesce(months_to_next, lit(1)))
    )
    is_gap = col("offset") > 0
    row_count = col("rows")
    prev_count = col("previous")
    conditions = {
        "missing": is_gap,
        "low": row_count * factor < prev_count,
        "high": row_count > prev_count * factor,
    }
    offsets = sequence(lit(0), col("months") - 1)
    return deliveries.withColumn("offset", explode(offsets)).select(
        "service",
        add_months("file_month", "offset").alias("file_month"),
        when(is_gap, 0).otherwise(row_count).alias("row_count"),
        first_match(conditions, default="usual").alias("status"),
    )


def find_fingerprint_collisions(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return the fingerprints shared by distinct records, which a merge treats as one trip."""
    fields_by_kind = {
        "five_fields": five_fields(service),
        "seven_fields": seven_fields(service),
    }
    fingerprints = [
        fingerprint_hex(fields).alias(kind) for kind, fields in fields_by_kind.items()
    ]
    return (
        raw_df.groupBy(*service.columns)
        .count()
        .select("count", *fingerprints)
        .unpivot("count", list(fields_by_kind), "kind", "fingerprint")
        .groupBy(_service_column(service), "kind", "fingerprint")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_records"))
        .filter(col("distinct_records") > 1)
    )


def count_out_of_month_trips(pickups: DataFrame) -> DataFrame:
    """Count the `pickup` times in, before and after the file's month, per `filename`."""
    file_month = extract_month("filename").try_cast("date")
    pickup_month = month_start("pickup")
    return pickups.groupBy("filename").agg(
        count("*").alias("row_count"),
        count_if(pickup_month == file_month).alias("in_month"),
        count_if(pickup_month < file_month).alias("earlier"),
        count_if(pickup_month > file_month).alias("later"),
        count_if(pickup_month.isNull()).alias("no_pickup"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
    )


def match_refunds(raw_df: DataFrame, service: Service) -> DataFrame:
    """Match each trip's refunds to its charges of the same amount.

    Counting both in one aggregation matches them one-to-one without a self-join.
    """
    total = col("total")
    return (
        raw_df.withColumn("total", cents("total_amount"))
        .groupBy(
            _service_column(service),
            "vendorid",
            col(service.pickup).alias("pickup_datetime"),
            col(service.dropoff).alias("dropoff_datetime"),
            "pulocationid",
            "dolocationid",
            F.abs(total).alias("amount"),
        )
        .agg(count_if(total > 0).alias("charges"), count_if(total < 0).alias("refunds"))
        .filter(col("refunds") > 0)
        .withColumn(
            "unmatched_refunds", greatest(col("refunds") - col("charges"), lit(0))
        )
    )


def count_total_mismatches(raw_df: DataFrame, service: Service) -> DataFrame:
    """Count trips whose total is above or below the sum of their charges, per file and vendor.

    Null charges are treated as 0. A trip with a null total is not counted as a mismatch.
    """
    charge_exprs = [
        f"zeroifnull({cents.sql(name)})"
        for name in CHARGE_COLUMNS
        if name in service.columns
    ]
    excess = col("excess")
    return (
        raw_df.withColumn(
            "excess", expr(" - ".join([cents.sql("total_amount"), *charge_exprs]))
        )
        .groupBy(_service_column(service), "filename", "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(excess > 0).alias("above_parts"),
            count_if(excess < 0).alias("below_parts"),
            F.sum(excess).cast(AMOUNT_SUM_TYPE).alias("net_excess"),
        )
    )


def reconcile_with_topic(
    trips: DataFrame, messages: DataFrame, service: Service
) -> DataFrame:
    """Return the trips whose counts differ between a file and the topic it was published to."""
    keys = ["vendorid", "pickup_text", "dropoff_text", "pulocationid", "dolocationid"]
    message_fields = [
        "vendorid",
        service.pickup,
        service.dropoff,
        "pulocationid",
        "dolocationid",
    ]
    file_df = trips.selectExpr(five_fields(service)).toDF(*keys)
    topic_df = (
        decode(messages, dict.fromkeys(message_fields, "string"))
        .select(message_fields)
        .toDF(*keys)
    )
    row_count = col("file_rows")
    message_count = col("messages")
    status = first_match(
        {
            "lost": message_count == 0,
            "unexpected": row_count == 0,
            "fewer": message_count < row_count,
        },
        default="more",
    )
    return (
        union_all(
            [file_df.withColumn("row", lit(1)), topic_df.withColumn("message", lit(1))]
        )
        .fillna("")
        .groupBy(*keys)
        .agg(count("row").alias("file_rows"), count("message").alias("messages"))
        .filter(row_count != message_count)
        .withColumn("status", status)
    )


def _service_column(service: Service) -> Column:
    return lit(service.name).alias("service")
