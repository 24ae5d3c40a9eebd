"""Queries for topic feed ingestion, the calls catalogue and catalogue change tracking."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.jobs import catalogues
from grantloom.jobs.baselines import listed_files
from grantloom.jobs.calls_update import CallsOutput, Poll, run_calls_update
from grantloom.jobs.comparisons import run_comparisons
from grantloom.jobs.ingest import ingest_topic_feed
from grantloom.operators import catalogue, changes, outcomes, publishing
from grantloom.operators.catalogue import select_published_columns
from grantloom.operators.countries import HOME_REGION
from grantloom.operators.merges import history_as_of
from grantloom.scratch import new_scratch_path
from grantloom.sinks.feed_archive import FeedArchive
from grantloom.sources.feed_profile import profile_json_keys
from grantloom.sources.tables import Tables
from grantloom.sources.topic_feed import explode_page_topics, parse_pages


def read_topic_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all raw feed pages into typed topic rows, quarantining unreadable pages."""
    documents = Tables(spark, data_dir)["feed_documents"]
    return ingest_topic_feed(
        documents, output or new_scratch_path(spark, "topic-feed")
    ).read("topics")


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types of each poll's raw topics to detect renamed, retyped and new fields."""
    return profile_json_keys(Tables(spark, data_dir)["feed_documents"])


def calls_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalogue of thematic topics, with cluster, destination, dates and status."""
    tables = Tables(spark, data_dir)
    return select_published_columns(
        catalogue.calls_catalogue(tables["feed_topics"]), tables["call_clusters"]
    )


def all_topic_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed with one row per topic action."""
    return catalogue.all_topic_actions(Tables(spark, data_dir)["feed_topics"])


def replay_archived_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw feed, then rebuild every poll's catalogue from the archive alone."""
    tables = Tables(spark, data_dir)
    archive = FeedArchive(spark, output or new_scratch_path(spark, "feed-archive"))
    archive.save(
        explode_page_topics(parse_pages(tables["feed_documents"])),
        catalogues.list_polls(tables["feed_documents"]),
    )
    replayed = catalogue.build_catalogues_by_poll(archive.topics())
    return select_published_columns(
        replayed, tables["call_clusters"], before=("polled_at",)
    )


def catalogue_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one catalogue snapshot per poll date, and return all snapshots."""
    tables = Tables(spark, data_dir)
    snapshots = catalogues.snapshot_table(
        spark, output or new_scratch_path(spark, "snapshots")
    )
    catalogues.snapshot_polls(tables["feed_topics"], tables["call_clusters"], snapshots)
    return snapshots.read()


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all polls into the master catalogue and return it. Withdrawn topics are retained."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "master-catalogue")
    return catalogues.update_master_catalogue(
        tables["feed_topics"], tables["call_clusters"], output
    )


def topic_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 topic history: every version of each topic with its validity period."""
    topics = Tables(spark, data_dir)["feed_topics"]
    return catalogues.update_topic_history(
        topics, output or new_scratch_path(spark, "topic-history")
    )


def topics_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instant: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the topics listed as of `instant`, with their status and dates at that time."""
    return history_as_of(topic_history(spark, data_dir, output), F.lit(instant))


def new_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics added in each poll relative to the previous poll."""
    tables = Tables(spark, data_dir)
    added_topics = changes.new_topics_by_poll(tables["feed_topics"])
    return select_published_columns(
        added_topics, tables["call_clusters"], before=("polled_at", "compared_with")
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics added, removed or modified in each poll."""
    tables = Tables(spark, data_dir)
    return changes.catalogue_changes(tables["feed_topics"], tables["call_clusters"])


def publish_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which polls to publish: those with a topic missing from the last published catalogue."""
    return publishing.publish_decisions(Tables(spark, data_dir)["feed_topics"])


def compare_file_choice(
    spark: SparkSession, data_dir: str, explicit_name: str = "HE_calls_2025-04-08.xlsx"
) -> DataFrame:
    """Return each working folder's latest saved catalogue and the file that `explicit_name` resolves to."""
    return publishing.compare_file_choice(
        Tables(spark, data_dir)["catalogue_files"], explicit_name
    ).select(
        "folder",
        "candidate_count",
        F.col("latest.file_name").alias("latest_file"),
        "latest.modified_at",
        F.col("explicit.file_name").alias("explicit_file"),
    )


def saved_catalogue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing topics, withdrawn topics and outdated deadlines in each folder's latest catalogue."""
    tables = Tables(spark, data_dir)
    return publishing.saved_catalogue_drift(
        tables["feed_topics"], tables["catalogue_files"]
    )


def calls_update_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    new_only: bool = True,
    local: bool = False,
    calendars: bool = False,
    compare_file: str | None = None,
) -> DataFrame:
    """Compare the latest raw poll with each folder's latest catalogue, and publish the poll if it has new topics."""
    tables = Tables(spark, data_dir)
    calls_output = CallsOutput(spark, output or new_scratch_path(spark, "calls"))
    baseline = listed_files(
        tables["catalogue_files"], tables["feed_topics"], compare_file
    )
    return run_calls_update(
        tables,
        baseline,
        calls_output,
        new_only=new_only,
        local=local,
        calendars=calendars,
    )


def compare_saved_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    new_only: bool = True,
) -> DataFrame:
    """Count the topics missing from each submitted catalogue workbook, and publish the catalogue if any are missing."""
    tables = Tables(spark, data_dir)
    calls_output = CallsOutput(spark, output or new_scratch_path(spark, "comparisons"))
    files = tables["catalogue_workbooks"].join(
        tables["catalogue_files"], "file_id", "left"
    )
    return run_comparisons(
        files,
        Poll.from_topics(tables["feed_topics"]),
        tables["call_clusters"],
        calls_output,
        new_only,
    )


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each call's resulting projects, organisations, funding and time to signature."""
    tables = Tables(spark, data_dir)
    current_catalogue = catalogue.calls_catalogue(tables["feed_topics"])
    return outcomes.call_outcomes(
        current_catalogue, tables["projects"], tables.curated()
    )


def new_topic_leads(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """For each new topic, return the selected countries' top five organisations by project count in its cluster."""
    tables = Tables(spark, data_dir)
    added_topics = changes.new_topics_by_poll(tables["feed_topics"])
    return outcomes.topic_leads(
        added_topics, tables.selected(tokens), tables["projects"]
    )
