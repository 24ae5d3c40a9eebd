"""Data quality checks and entity resolution for organisations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantloom.jobs.audits import audit_participations, audit_projects, audit_topics
from grantloom.network import identity
from grantloom.operators import quality
from grantloom.operators.countries import HOME_REGION
from grantloom.scratch import new_scratch_path
from grantloom.sources.tables import Tables


def participation_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine participations that would distort a report, and return their issues."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "participation-checks")
    audit = audit_participations(
        tables["participations"], tables["projects"], tables["countries"], output
    )
    return quality.explode_issues(audit.read("quarantine"), "source_id")


def project_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine projects that fail id, date range or coordinator checks, and return their issues."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "project-checks")
    audit = audit_projects(tables["projects"], tables["participations"], output)
    return quality.explode_issues(audit.read("quarantine"), "source_id", "project_id")


def topic_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine feed records that violate the catalogue's assumptions, and return their issues."""
    tables = Tables(spark, data_dir)
    audit = audit_topics(
        tables["feed_topics"],
        tables["call_clusters"],
        output or new_scratch_path(spark, "topic-checks"),
    )
    return quality.explode_issues(audit.read("quarantine"), "polled_at", "ccm2_id")


def acronym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acronyms shared by multiple projects, with the funding that the project report omits as a result."""
    return quality.acronym_collisions(Tables(spark, data_dir).curated())


def funding_reconciliation(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Reconcile the funding totals of the four reports, listing the amounts that explain their differences."""
    tables = Tables(spark, data_dir)
    return quality.funding_reconciliation(
        tables.selected(tokens), tables.curated(), tables["projects"]
    )


def match_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each participation with a missing organisation id to its most likely organisation."""
    return identity.match_missing_ids(Tables(spark, data_dir)["participations"])


def organisation_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the organisation ids that refer to the same entity, with each entity's total funding."""
    return identity.organisation_identity_groups(Tables(spark, data_dir).curated())
