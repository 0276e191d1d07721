"""K-means clustering of series by their standardised yearly sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    stddev_samp,
    transform,
    when,
)

from statmirror.concurrency import run_concurrently
from statmirror.sources.workspace import materialize

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def build_profiles(yearly_sums_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Standardise each series' sums into a `profile`, skipping incomplete or constant series."""
    year, value = col("year"), col("value")
    series_stats_df = (
        yearly_sums_df.filter(year.isin(*years))
        .groupBy("series_id")
        .agg(
            array(
                *(F.max(when(year == target_year, value)) for target_year in years)
            ).alias("sums"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            ((count("*") == len(years)) & (F.min(value) < F.max(value))).alias(
                "has_shape"
            ),
        )
    )
    profile = transform("sums", lambda total: (total - col("mean")) / col("stddev"))
    return series_stats_df.filter("has_shape").select(
        "series_id", profile.alias("profile")
    )


def assign_clusters(profiles_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign a zero-based `cluster` label to each profile using k-means."""
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=num_clusters, seed=seed + i, predictionCol="cluster")
        for i in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def compute_mean_profiles(clustered_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the `series` count and `mean` standardised sum for each cluster and year."""
    scores_by_year = map_from_arrays(lit(list(years)).cast("array<bigint>"), "profile")
    scores_df = clustered_df.select(
        "cluster", explode(scores_by_year).alias("year", "score")
    )
    return scores_df.groupBy("cluster", "year").agg(
        count("*").alias("series"), avg("score").alias("mean")
    )
