"""Cluster devices by their hourly traffic profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_distinct,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from sightcount.functions.times import epoch_to_hour
from sightcount.sources.captures import read_dated_archive
from sightcount.workspace import materialize, run_together

_HOURS = range(24)
_RESTARTS = 6


def device_profile_clusters(
    spark: SparkSession, data_dir: str, groups: int = 8, least_captures: int = 20
) -> DataFrame:
    """Cluster devices by hourly capture distribution, to help spread out those that peak together.

    ``distance`` is the Euclidean distance from a device's profile to its cluster centroid.
    """
    captures = read_dated_archive(spark, data_dir)
    profiles = materialize(_build_hourly_profiles(captures, least_captures), "profiles")
    if profiles.select("profile").distinct().limit(2).count() < 2:
        clustered = profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    else:
        clustered = _with_centroid_distance(_with_cluster_no(profiles, groups))
    return clustered.select(
        "device_id", "captures", "peak_hour", "cluster_no", "distance"
    )


def _build_hourly_profiles(captures: DataFrame, least_captures: int) -> DataFrame:
    hourly_counts = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) for hour in _HOURS
    ]
    peak_hour = array_position("by_hour", array_max("by_hour")) - 1
    return (
        captures.groupBy("device_id", epoch_to_hour(col("capture_time")).alias("hour"))
        .agg(count_distinct("capture_id").alias("count"))
        .groupBy("device_id")
        .agg(F.sum("count").alias("captures"), array(*hourly_counts).alias("by_hour"))
        .filter(col("captures") >= least_captures)
        .select(
            "device_id",
            "captures",
            peak_hour.cast("int").alias("peak_hour"),
            transform("by_hour", lambda count: count / col("captures")).alias(
                "profile"
            ),
        )
    )


def _with_cluster_no(profiles: DataFrame, groups: int) -> DataFrame:
    """Assign clusters using the lowest-cost of several parallel k-means fits, to mitigate local optima."""
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    fit_tasks = [
        partial(
            KMeans(k=groups, seed=seed, maxIter=50, predictionCol="cluster_no").fit,
            vectors,
        )
        for seed in range(_RESTARTS)
    ]
    models = run_together(vectors.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroids = clustered.groupBy("cluster_no").agg(
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # With one row per cluster, the centroids are small enough to broadcast.
    return clustered.join(broadcast(centroids), "cluster_no").withColumn(
        "distance", distance
    )
