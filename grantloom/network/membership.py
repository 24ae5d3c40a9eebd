"""The two base tables of the network: organisations and their project memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise

# Iteration steps in the same query plan reuse a single shuffle of the memberships.
STEPS_PER_PLAN = 4


def get_organisations(participations: DataFrame) -> DataFrame:
    """Return the distinct non-null organisation ids, including those without partners."""
    return (
        participations.select("organisation_id")
        .filter(F.col("organisation_id").isNotNull())
        .distinct()
    )


def get_memberships(participations: DataFrame) -> DataFrame:
    """Return the distinct (organisation, project) pairs, excluding null ids."""
    has_ids = F.col("organisation_id").isNotNull() & F.col("project_id").isNotNull()
    return (
        participations.filter(has_ids)
        .select("organisation_id", "project_id")
        .distinct()
    )


def get_memberships_with_size(participations: DataFrame) -> DataFrame:
    """Return memberships with their project's `size`, materialised for reuse."""
    memberships = get_memberships(participations)
    return materialise(
        join_skewed(
            memberships,
            memberships.groupBy("project_id").agg(F.count("*").alias("size")),
            "project_id",
        )
    )
