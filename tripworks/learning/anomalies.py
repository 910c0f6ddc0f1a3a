"""Score trips against per-route baselines to detect meter faults and overcharging.

Baselines use the median and interquartile range (IQR) on a log scale, which makes them robust to
the outliers themselves. A route with too few trips falls back to the baseline of its borough pair,
then to that of its service type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from tripworks.functions.columns import first_match
from tripworks.models.facts import ROUTE_COLUMNS, trip_seconds
from tripworks.operators.combine import join_aggregate

# Grouping keys of each peer group, in fallback order from most to least specific.
PEER_GROUPS = {
    "route": list(ROUTE_COLUMNS),
    "boroughs": ["pickup_borough", "dropoff_borough"],
    "service": ["service_type"],
}

# The IQR of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Floor on the spread, so a few percent extra isn't flagged in low-variance groups (e.g. flat fares).
_MIN_SPREAD = 0.1
_SKETCH_ACCURACY = 200


def fit_baselines(facts: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the quartiles of each measure for every peer group that has enough trips."""
    keys = [key for group in PEER_GROUPS.values() for key in group]
    peer_group = first_match(
        {name: grouping(group[0]) == 0 for name, group in PEER_GROUPS.items()}
    )
    measures = _log_measures()
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75], _SKETCH_ACCURACY).alias(name)
        for name in measures
    ]
    return (
        facts.withColumns(measures)
        .groupingSets(list(PEER_GROUPS.values()), *keys)
        .agg(peer_group.alias("peers"), count("*").alias("trips"), *quartiles)
        .filter((col("trips") >= min_trips) | (col("peers") == "service"))
    )


def score_trips(
    facts: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each trip by its largest absolute robust z-score across all measures.

    For trips flagged as `unusual`, `reason` names that measure and its direction. `baselines` is
    read once per peer group level, so it should be materialized.
    """
    measures = _log_measures()
    for name, keys in PEER_GROUPS.items():
        baseline = struct("peers", *measures).alias(name)
        group_baselines = baselines.filter(col("peers") == name).select(*keys, baseline)
        facts = join_aggregate(facts, group_baselines, keys, "left")
    z_scores = {
        f"{name}_z": _robust_z_score(measures[name], f"norm.{name}")
        for name in measures
    }
    score = col("score")
    reasons = {}
    for name in measures:
        reasons[f"high_{name}"] = col(f"{name}_z") == score
        reasons[f"low_{name}"] = col(f"{name}_z") == -score
    return (
        facts.withColumn("norm", coalesce(*PEER_GROUPS))
        .withColumns(z_scores)
        .withColumn("score", greatest(lit(0.0), *map(F.abs, z_scores)))
        .select(
            "service_type",
            "tripid",
            *ROUTE_COLUMNS,
            "fare_amount",
            "trip_distance",
            trip_seconds().alias("trip_seconds"),
            col("norm.peers").alias("compared_with"),
            *z_scores,
            score,
            (score > threshold).alias("unusual"),
            when(score > threshold, first_match(reasons)).alias("reason"),
        )
    )


def _log_measures() -> dict[str, Column]:
    """Return the log-scaled measures used to compare trips. Refunds use the absolute fare."""

    def log_scale(value: Column) -> Column:
        return when(value.isNotNull(), log1p(greatest(value.cast("double"), lit(0.0))))

    log_fare = log_scale(F.abs("fare_amount"))
    log_distance = log_scale(col("trip_distance"))
    return {
        "fare": log_fare,
        "distance": log_distance,
        "duration": log_scale(trip_seconds()),
        "fare_for_distance": log_fare - log_distance,
    }


def _robust_z_score(value: Column, quartiles_column: str) -> Column:
    q1, median, q3 = (col(quartiles_column)[i] for i in range(3))
    return (value - median) / greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
