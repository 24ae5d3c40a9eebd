"""Reports that join calls and topics to funded projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import count_distinct_projects, positive_funding
from grantloom.operators.catalogue import project_clusters
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import join_skewed, top_per_key


def call_outcomes(
    catalogue: DataFrame, projects: DataFrame, participations: DataFrame
) -> DataFrame:
    """Return projects, organisations and funding per call, with the median days from deadline to grant signature."""
    calls = (
        catalogue.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.count("*").alias("topic_count"),
            F.min_by("close_date", "row_id").alias("close_date"),
        )
    )
    funded_projects = unique_projects(projects).withColumnRenamed("sub_call", "call_id")
    # The exact median keeps one counter per distinct day, so its memory use stays bounded for very large calls.
    signature_stats = funded_projects.groupBy("call_id").agg(
        F.count("*").alias("project_count"),
        F.median(F.unix_date("ec_signature_date")).alias("median_day"),
    )
    funding_stats = (
        join_skewed(
            participations,
            funded_projects.select("project_id", "call_id"),
            "project_id",
        )
        .groupBy("call_id")
        .agg(
            F.count_distinct("organisation_id").alias("organisation_count"),
            positive_funding().alias("funding"),
        )
    )
    measure_columns = ["project_count", "organisation_count", "funding"]
    days_to_grant = F.col("median_day") - F.unix_date("close_date")
    return (
        calls.join(signature_stats, "call_id", "left")
        .join(funding_stats, "call_id", "left")
        .fillna(0, measure_columns)
        .select(
            "call_id",
            "topic_count",
            "close_date",
            *measure_columns,
            days_to_grant.alias("median_days_to_grant")
        )
    )


def topic_leads(
    topics: DataFrame, selected: DataFrame, projects: DataFrame, top_n: int = 5
) -> DataFrame:
    """For each catalogue row, return the `top_n` selected organisations by project count in the topic's cluster."""
    valid_participations = selected.filter(F.col("organisation_id").isNotNull())
    project_counts = (
        join_skewed(
            valid_participations,
            project_clusters(projects).select("project_id", "cluster_code"),
            "project_id",
        )
        .groupBy("cluster_code", "organisation_id")
        .agg(count_distinct_projects().alias("project_count"))
    )
    leads = top_per_key(
        project_counts,
        ["cluster_code"],
        [F.desc("project_count"), "organisation_id"],
        top_n,
    )
    return join_skewed(topics, leads, "cluster_code").select(
        "polled_at",
        "ccm2_id",
        "place",
        "cluster_code",
        "organisation_id",
        "project_count",
    )
