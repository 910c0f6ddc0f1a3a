"""Record linkage for successive corrections of the same trip.

A correction changes either the pickup or the dropoff time, which gives the record a new fingerprint
and often a new trip id. The unchanged timestamp links it to the previous record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from tripworks.operators.combine import join_aggregate
from tripworks.operators.components import connected_components
from tripworks.schemas import Service
from tripworks.sources.scratch import materialize

_BLOCKING_KEYS = ("vendorid", "pulocationid", "dolocationid")


def find_linked_trip_records(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return the records that are linked to another, with their group's size and first record.

    Two records with the same vendor and route are linked if they share a pickup or dropoff time.
    Records with the same pickup form a single graph node. Each shared dropoff then links its
    pickups to the earliest one, so there are never more edges than records.
    """
    time_cols = ["pickup_datetime", "dropoff_datetime"]
    keys_df = raw_df.select(*_BLOCKING_KEYS, service.pickup, service.dropoff).toDF(
        *_BLOCKING_KEYS, *time_cols
    )
    records = materialize(keys_df.dropna().distinct())
    dropoff_keys = ["dropoff_datetime", *_BLOCKING_KEYS]
    group_keys = ["group_pickup", *_BLOCKING_KEYS]
    shared_dropoffs = (
        records.groupBy(*dropoff_keys)
        .agg(F.min("pickup_datetime").alias("earliest"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    edges = join_aggregate(records, materialize(shared_dropoffs), dropoff_keys).select(
        _node_key("pickup_datetime").alias("source"),
        _node_key("earliest").alias("target"),
    )
    root_pickup = col("root.pickup_datetime").alias("root")
    roots = connected_components(edges).select("node.*", root_pickup)

    members = join_aggregate(
        records, roots, ["pickup_datetime", *_BLOCKING_KEYS], "left"
    ).withColumn("group_pickup", coalesce("root", "pickup_datetime"))
    groups = (
        members.groupBy(*group_keys)
        .agg(
            F.min(when(isnull("root"), col("dropoff_datetime"))).alias("group_dropoff"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return join_aggregate(members, materialize(groups), group_keys).select(
        *_BLOCKING_KEYS, *time_cols, "group_pickup", "group_dropoff", "group_size"
    )


def _node_key(pickup_col: str) -> Column:
    return struct(col(pickup_col).alias("pickup_datetime"), *_BLOCKING_KEYS)
