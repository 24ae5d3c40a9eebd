"""Community detection: find groups of organisations that collaborate more than their sizes would predict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import get_memberships_with_size, get_organisations
from grantloom.operators.relational import join_skewed, first_per_key
from grantloom.scratch import IterationCheckpoint


def collaboration_communities(
    participations: DataFrame, iterations: int = 3
) -> DataFrame:
    """Return each organisation's community id (the lowest member id) and community size."""
    labels = community_labels(get_memberships_with_size(participations), iterations)
    communities = labels.groupBy("community").agg(
        F.min("organisation_id").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return (
        get_organisations(participations)
        .join(join_skewed(labels, communities, "community"), "organisation_id", "left")
        .select(
            "organisation_id",
            F.coalesce("community_id", "organisation_id").alias("community_id"),
            F.coalesce("community_size", F.lit(1)).alias("community_size"),
        )
    )


def community_labels(memberships: DataFrame, iterations: int) -> DataFrame:
    """Assign a `community` to each organisation that has partners, using modularity-guided label propagation.

    Each organisation is initially labelled with its largest project. In each iteration, every project is assigned
    its most over-represented community, and every organisation moves to whichever of its projects' communities
    gives the highest modularity gain. Gains are computed from integer sums, so the result is deterministic.
    """
    memberships = memberships.filter(F.col("size") > 1)
    checkpoint = IterationCheckpoint()
    labels = checkpoint.advance(
        memberships.groupBy("organisation_id").agg(
            F.sum(F.col("size") - 1).alias("weight"),
            F.max_by("project_id", F.struct("size", "project_id")).alias("community"),
        )
    )
    total_weight = labels.agg(F.sum("weight")).first()[0] or 1
    for _ in range(iterations):
        labelled = join_skewed(memberships, labels, "organisation_id")
        labels = checkpoint.advance(
            _update_community_labels(
                labelled,
                _assign_project_communities(labelled, labels, total_weight),
                total_weight,
            )
        )
    return labels.select("organisation_id", "community")


def _assign_project_communities(
    labelled: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Return each project's community, with its member count in the project (`present`) and total weight (`volume`)."""
    volumes = labels.groupBy("community").agg(F.sum("weight").alias("volume"))
    counts = labelled.groupBy("project_id", "size", "community").agg(
        F.count("*").alias("present")
    )
    excess = F.col("present") - F.col("volume") / total_weight * F.col("size")
    assignments = first_per_key(
        join_skewed(counts, volumes, "community"),
        ["project_id"],
        [excess.desc(), "community"],
    )
    return assignments.drop("size")


def _update_community_labels(
    labelled: DataFrame, project_communities: DataFrame, total_weight: int
) -> DataFrame:
    """Return the updated labels. An organisation's own contribution is excluded when scoring its current community."""
    is_current = (F.col("community") == F.col("current")).cast("int")
    gain = F.col("ties") - F.col("volume") / total_weight * F.col("weight")
    candidates = (
        join_skewed(
            labelled.withColumnRenamed("community", "current"),
            project_communities,
            "project_id",
        )
        .withColumn("volume", F.col("volume") - is_current * F.col("weight"))
        .groupBy("organisation_id", "weight", "community", "volume")
        .agg(F.sum(F.col("present") - is_current).alias("ties"))
    )
    best = first_per_key(candidates, ["organisation_id"], [gain.desc(), "community"])
    return best.select("organisation_id", "weight", "community")
