"""Graph analytics with zones as nodes and observed routes as edges.

Trips are aggregated by route first, so iteration cost is independent of the trip count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripworks.models.facts import ROUTE_COLUMNS, trip_seconds
from tripworks.operators.graphs import page_rank, shortest_paths
from tripworks.operators.percentiles import exact_percentiles
from tripworks.sources.scratch import materialize


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of origin pickups and median duration per service and route.

    The median is in seconds and includes only positive durations.
    """
    duration_seconds = when(trip_seconds() > 0, trip_seconds())
    route_stats = exact_percentiles(
        trips,
        [*ROUTE_COLUMNS, "service_type"],
        duration_seconds,
        {"median_seconds": 0.5},
    )
    origin_total = F.sum("row_count").over(
        Window.partitionBy("pickup_locationid", "service_type")
    )
    return route_stats.select(
        "service_type",
        *ROUTE_COLUMNS,
        col("row_count").alias("trips"),
        (col("row_count") / origin_total).alias("share_of_pickups"),
        "median_seconds",
    )


def zone_rank(facts: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score zones by PageRank on the route graph, weighting edges by trip count."""
    scores = page_rank(
        facts.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight"),
        damping,
    )
    zone_scores = scores.withColumnRenamed("node", "locationid").join(
        zones, "locationid"
    )
    return zone_scores.select("locationid", "zone", "score")


def fastest_zone_paths(facts: DataFrame) -> DataFrame:
    """Find the shortest paths between zones, weighting each observed route by median duration."""
    inter_zone_trips = facts.filter(
        (col(ROUTE_COLUMNS[0]) != col(ROUTE_COLUMNS[1])) & (trip_seconds() > 0)
    )
    medians = exact_percentiles(
        inter_zone_trips, ROUTE_COLUMNS, trip_seconds(), {"median": 0.5}
    )
    edges = materialize(
        medians.drop("row_count").toDF("source", "target", "direct_seconds")
    )
    # Medians of whole seconds are multiples of 0.5, so doubling gives whole costs that sum exactly.
    paths = shortest_paths(edges.withColumn("cost", col("direct_seconds") * 2))
    return paths.join(edges, ["source", "target"], "left").select(
        col("source").alias("from_locationid"),
        col("target").alias("to_locationid"),
        (col("cost") / 2).alias("seconds"),
        "legs",
        "direct_seconds",
    )
