"""ML model entry points. Those that take an `output` path write `results` and an evaluation `report` there."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.jobs.models import publish_with_report
from grantloom.learning import classification, contributions, matching, segments, themes
from grantloom.operators.catalogue import calls_catalogue
from grantloom.scratch import new_scratch_path
from grantloom.sources.tables import Tables


def classify_project_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each project's current thematic cluster from its title, including projects of older programmes."""
    tables = Tables(spark, data_dir)
    return publish_with_report(
        classification.classify_project_cluster(
            tables["projects"], tables["call_clusters"]
        ),
        lambda results: classification.evaluate_held_out_accuracy(
            results, "known_parent", "predicted_parent"
        ),
        output or new_scratch_path(spark, "project-clusters"),
    )


def cluster_funding_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by programme and current cluster, using the predicted cluster when the call has none."""
    tables = Tables(spark, data_dir)
    classified_df = classification.classify_project_cluster(
        tables["projects"], tables["call_clusters"]
    )
    return classification.aggregate_cluster_funding(tables.curated(), classified_df)


def infer_activity_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each organisation's activity type from its name."""
    return publish_with_report(
        classification.infer_activity_type(Tables(spark, data_dir)["participations"]),
        lambda results: classification.evaluate_held_out_accuracy(
            results, "known_type", "predicted_type"
        ),
        output or new_scratch_path(spark, "activity-types"),
    )


def estimate_contribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the typical grant for each participation and return it alongside the recorded amount."""
    tables = Tables(spark, data_dir)
    estimates_df = contributions.estimate_contribution(
        tables.curated(), tables["projects"]
    )
    return publish_with_report(
        estimates_df,
        contributions.held_out_error,
        output or new_scratch_path(spark, "grant-estimates"),
    )


def organisation_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group organisations into six outreach segments by activity, funding, leadership and recency."""
    segments_df = segments.segment_organisations(Tables(spark, data_dir).curated())
    return publish_with_report(
        segments_df,
        segments.segment_profiles,
        output or new_scratch_path(spark, "segments"),
    )


def match_topics_to_projects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each open or forthcoming topic to five funded projects on a similar subject."""
    tables = Tables(spark, data_dir)
    catalogue_df = calls_catalogue(tables["feed_topics"])
    return publish_with_report(
        matching.match_topics_to_projects(catalogue_df, tables["projects"]),
        lambda matches: matching.evaluate_parent_agreement(
            matches, catalogue_df, tables["projects"], tables["call_clusters"]
        ),
        output or new_scratch_path(spark, "topic-matches"),
    )


def project_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from project titles and sum funding by theme and country; unassigned funding has a null theme."""
    tables = Tables(spark, data_dir)
    return themes.summarise_project_themes(tables["projects"], tables.curated())
