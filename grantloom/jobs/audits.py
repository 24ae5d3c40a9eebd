"""Run data quality checks and quarantine the flagged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators import quality
from grantloom.sinks.folder import OutputFolder


def audit_participations(
    raw_df: DataFrame, projects_df: DataFrame, countries_df: DataFrame, output: str
) -> OutputFolder:
    """Write flagged participations to `quarantine`, and their counts by source and issue to `issue_counts`."""
    folder = OutputFolder(raw_df.sparkSession, output)
    folder.commit(
        {"quarantine": quality.flag_participations(raw_df, projects_df, countries_df)}
    )
    issues_df = quality.explode_issues(folder.read("quarantine"), "source_id")
    folder.commit(
        {
            "issue_counts": issues_df.groupBy("source_id", "issue").agg(
                F.count("*").alias("row_count")
            )
        }
    )
    return folder


def audit_topics(
    topics_df: DataFrame, clusters_df: DataFrame, output: str
) -> OutputFolder:
    """Write flagged topic feed records to `quarantine`."""
    folder = OutputFolder(topics_df.sparkSession, output)
    folder.commit({"quarantine": quality.flag_topics(topics_df, clusters_df)})
    return folder


def audit_projects(
    projects_df: DataFrame, participations_df: DataFrame, output: str
) -> OutputFolder:
    """Write flagged project records to `quarantine`."""
    folder = OutputFolder(projects_df.sparkSession, output)
    folder.commit({"quarantine": quality.flag_projects(projects_df, participations_df)})
    return folder
