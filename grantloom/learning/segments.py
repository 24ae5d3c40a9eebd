"""Segment organisations by activity, funding, leadership and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import count_distinct_projects, positive_funding
from grantloom.learning.repeatable import repartition_deterministically
from grantloom.schemas import COORDINATOR_ROLE, CURRENT_PROGRAMME
from grantloom.scratch import materialise

FEATURES = ["log_projects", "log_funding", "coordinator_share", "recent_share"]


def segment_organisations(
    participations: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each organisation's four features and its k-means `segment`, fitted on unit-variance features."""
    profiles = materialise(
        participations.filter(F.col("organisation_id").isNotNull())
        .groupBy("organisation_id")
        .agg(
            F.log1p(count_distinct_projects()).alias("log_projects"),
            F.log1p(positive_funding()).alias("log_funding"),
            (
                F.count_if(F.col("partner_role") == COORDINATOR_ROLE) / F.count("*")
            ).alias("coordinator_share"),
            (F.count_if(F.col("programme") == CURRENT_PROGRAMME) / F.count("*")).alias(
                "recent_share"
            ),
        )
    )
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    ]
    row_count, *stddevs = profiles.agg(F.count("*"), *stddev_exprs).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(
            repartition_deterministically(features_df, "organisation_id", row_count)
        )
        .transform(features_df)
        .drop("features")
    )


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return the organisation count and mean feature values for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return segments.groupBy("segment").agg(
        F.count("*").alias("organisation_count"), *means
    )
