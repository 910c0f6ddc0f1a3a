"""Cluster zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, isnotnull, lit, sqrt, zip_with

from tripworks.session import create_local_dataframe
from tripworks.sources.scratch import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_SEEDS = range(20)


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """Return each pickup zone's `trips` count and `profile`, its share of trips per hour of day."""
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        facts.filter(isnotnull("pickup_datetime"))
        .groupBy("pickup_locationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pickup_locationid")
        .agg(F.sum("count").alias("trips"), expr(f"array({shares_sql}) AS profile"))
    )


def cluster_zones(facts: DataFrame, k: int = 4) -> DataFrame:
    """Return each zone's k-means `cluster` and its Euclidean `distance` from the centroid.

    Clusters are numbered from 0, ordered by their minimum zone id. There are fewer than `k`
    clusters only if there are fewer than `k` distinct profiles.
    """
    profiles = materialize(hourly_profiles(facts).orderBy("pickup_locationid"))
    k = profiles.select("profile").distinct().limit(k).count()
    assignments = (
        _assign_clusters(profiles, k) if k > 1 else profiles.withColumn("kind", lit(0))
    )
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("kind").agg(
        F.min("pickup_locationid"), expr(f"array({means_sql})")
    )
    sorted_centroids = sorted(centroids.collect(), key=lambda row: row[1])
    clusters = create_local_dataframe(
        facts.sparkSession,
        [
            (label, cluster_id, centroid)
            for cluster_id, (label, _, centroid) in enumerate(sorted_centroids)
        ],
        {"kind": "int", "cluster": "int", "centre": "array<double>"},
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(clusters, "kind").select(
        "pickup_locationid", "trips", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means, retrying with a new seed if it fails to converge or leaves a cluster empty."""
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=k, predictionCol="kind", tol=1e-12, maxIter=_MAX_ITERATIONS)
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(features_df)
    raise RuntimeError(f"k-means found no {k} stable clusters")
