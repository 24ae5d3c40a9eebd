"""Queries for deadline calendars and workload analysis."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.jobs.calls_update import (
    CALENDAR_DESCRIPTION,
    CallsOutput,
    Poll,
    describe_calendars,
)
from grantloom.operators import calendars, deadlines
from grantloom.operators.catalogue import calls_catalogue, build_catalogues_by_poll
from grantloom.operators.relational import empty_table
from grantloom.scratch import new_scratch_path
from grantloom.sources.tables import Tables


def call_calendar(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Assign each call a lane in every yearly calendar it appears in."""
    return calendars.call_calendar(*_load_catalogue_and_clusters(spark, data_dir), year)


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, period, midpoint, colour and marker of every calendar bar."""
    return calendars.calendar_bars(
        call_calendar(spark, data_dir), Tables(spark, data_dir)["call_clusters"]
    )


def calendar_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month bands and year dividers of every calendar."""
    return calendars.calendar_axis(
        calendars.calls_by_year(calls_catalogue(Tables(spark, data_dir)["feed_topics"]))
    )


def calendar_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue and calendars for the latest raw poll, and return a summary of each year's calendar."""
    tables = Tables(spark, data_dir)
    calls_output = CallsOutput(spark, output or new_scratch_path(spark, "calls"))
    poll = Poll.from_documents(tables["feed_documents"])
    if poll.label is None:
        return empty_table(spark, CALENDAR_DESCRIPTION)
    calls_output.publish_catalogue(poll, tables["call_clusters"])
    return describe_calendars(
        calls_output.publish_calendars(poll, tables["call_clusters"])
    )


def upcoming_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first- and second-stage deadlines in the 90 days following the latest poll."""
    return deadlines.upcoming_deadlines(*_load_catalogue_and_clusters(spark, data_dir))


def open_topics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, opening and closing topics per parent cluster and day."""
    return deadlines.open_topics_by_day(*_load_catalogue_and_clusters(spark, data_dir))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call, count the overlapping calls in the same parent cluster."""
    return deadlines.overlapping_calls(*_load_catalogue_and_clusters(spark, data_dir))


def deadline_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure slippage from the originally announced deadlines per parent cluster."""
    tables = Tables(spark, data_dir)
    return deadlines.deadline_slippage(
        build_catalogues_by_poll(tables["feed_topics"]), tables["call_clusters"]
    )


def _load_catalogue_and_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return calls_catalogue(tables["feed_topics"]), tables["call_clusters"]
