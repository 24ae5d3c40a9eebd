"""Streaming jobs. Each processes all available input and stops; rerunning with the same `output` resumes it."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.jobs.refresh import open_store
from grantloom.scratch import new_scratch_path
from grantloom.sources.tables import Tables
from grantloom.streaming import exports
from grantloom.streaming.following import STREAMS


def stream_new_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each topic once, and return the first occurrence of every topic."""
    return _run_stream_catch_up("new-topics", Tables(spark, data_dir), output)


def stream_feed_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert raw feed pages into a catalogue as they arrive."""
    return _run_stream_catch_up("feed-catalogue", Tables(spark, data_dir), output)


def stream_deadline_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect deadline and status changes as polls arrive."""
    return _run_stream_catch_up("deadline-changes", Tables(spark, data_dir), output)


def stream_export_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the store as archives land, and summarise it by source."""
    tables = Tables(spark, data_dir)
    store = open_store(tables, output or new_scratch_path(spark, "refresh"))
    return exports.stream_export_refresh(
        tables.stream("export_archives"), tables["release_feeds"], store
    ).catch_up()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of release-feed checks that failed and of checks that found a newer export."""
    return _run_stream_catch_up("feed-health", Tables(spark, data_dir), output)


def stream_missing_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect newer exports whose archive did not land within an hour of their announcement."""
    return _run_stream_catch_up("missing-downloads", Tables(spark, data_dir), output)


def stream_country_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running project and funding totals per country and programme as participations arrive."""
    return _run_stream_catch_up("country-totals", Tables(spark, data_dir), output)


def stream_request_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each incoming report request once with its countries' totals, and quarantine invalid requests."""
    return _run_stream_catch_up("request-answers", Tables(spark, data_dir), output)


def _run_stream_catch_up(name: str, tables: Tables, output: str | None) -> DataFrame:
    return STREAMS[name](
        tables, output or new_scratch_path(tables.spark, name)
    ).catch_up()
