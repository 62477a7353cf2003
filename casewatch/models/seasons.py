"""Clustering of municipalities by the seasonal distribution of their cases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    lit,
    max_by,
    sqrt,
    transform,
    when,
    zip_with,
)

from casewatch.cases import get_first_rows
from casewatch.functions.columns import array_sum
from casewatch.operators.frames import with_totals
from casewatch.scratch import materialize


def seasonal_profile_clusters(
    raw_df: DataFrame, n_clusters: int = 4, min_cases: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster home municipalities with k-means on their share of cases in each calendar month.

    ``cluster`` is the cluster's lowest municipality code, and ``distance`` is to its centroid.
    Fewer than ``n_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    month = F.month("notified_on")
    monthly_counts = array(
        *(count_if(month == month_number) for month_number in range(1, 13))
    )
    # Sort because centroid initialisation depends on row order.
    profiles = materialize(
        get_first_rows(raw_df, "home_code", "notified_on")
        .dropna()
        .groupBy(col("home_code").alias("municipality_code"))
        .agg(F.count("*").alias("cases"), monthly_counts.alias("months"))
        .filter(col("cases") >= min_cases)
        .withColumn("profile", transform("months", lambda count: count / col("cases")))
        .sortWithinPartitions("municipality_code")
    )
    peak_month = array_position("months", array_max("months")).alias("peak_month")
    return _with_centroid_distances(
        _assign_clusters(profiles, n_clusters, seed)
    ).select("municipality_code", "cases", peak_month, "cluster", "distance")


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumn("label", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, predictionCol="label").fit(
        features_df
    )
    labelled_df = materialize(model.transform(features_df).drop("features"))
    # K-means can leave clusters empty. Reseed each with the profile farthest from its centroid.
    for index in range(k - labelled_df.select("label").distinct().count()):
        distances_df = with_totals(
            _with_centroid_distances(labelled_df), worst=max_by("profile", "distance")
        )
        label = when(col("profile") == col("worst"), -1 - index).otherwise(col("label"))
        labelled_df = materialize(
            distances_df.withColumn("label", label).select(*labelled_df.columns)
        )
    return labelled_df


def _with_centroid_distances(labelled_df: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    centroids_df = labelled_df.groupBy("label").agg(
        F.min("municipality_code").alias("cluster"), centroid.alias("centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, mean: F.pow(x - mean, 2))
    return labelled_df.join(broadcast(centroids_df), "label").withColumn(
        "distance", sqrt(array_sum(squared_diffs, "double"))
    )
