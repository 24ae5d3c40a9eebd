"""Merge logic for incrementally maintained tables.

Each `merge_*` function takes the existing rows and the new ones, and returns only the rows to upsert.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.operators.catalogue import build_catalogues_by_poll
from grantloom.operators.changes import poll_sequence
from grantloom.operators.relational import union_all

_REGISTER_FIELDS = ("org_name", "short_name", "country", "activity_type", "sme")
_VERSIONED_COLUMNS = ("status", "open_date", "close_date", "s2_date", "topic_title")


def build_register_records(participations: DataFrame) -> DataFrame:
    """Build one record per organisation and programme. Values keep their `row_id`, so merges are order-independent."""

    def tag_with_row_id(column: str) -> Column:
        return F.when(
            F.col(column).isNotNull(), F.struct("row_id", F.col(column).alias("value"))
        )

    records = participations.filter(F.col("organisation_id").isNotNull()).select(
        "organisation_id",
        "programme",
        *(tag_with_row_id(field).alias(field) for field in _REGISTER_FIELDS),
        tag_with_row_id("org_name").alias("first_name"),
        tag_with_row_id("programme").alias("first_programme"),
        tag_with_row_id("programme").alias("last_programme"),
        F.lit(1).alias("row_count"),
    )
    return _combine_records(records, "organisation_id", "programme")


def select_register_values(partial_records: DataFrame) -> DataFrame:
    """Return the user-facing register: one record per organisation, without the row ids."""
    records = _combine_records(partial_records, "organisation_id")
    fields = records.drop("organisation_id", "row_count").columns
    return records.select(
        "organisation_id",
        *(F.col(field)["value"].alias(field) for field in fields),
        "row_count",
    )


def _combine_records(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        *(F.max(field).alias(field) for field in _REGISTER_FIELDS),
        F.min("first_name").alias("first_name"),
        F.min("first_programme").alias("first_programme"),
        F.max("last_programme").alias("last_programme"),
        F.sum("row_count").alias("row_count"),
    )


def to_master_entries(catalogues: DataFrame) -> DataFrame:
    """Convert catalogue rows to master catalogue entries, each seen once at its `polled_at`."""
    tracking_columns = {
        "first_seen": F.col("polled_at"),
        "last_seen": F.col("polled_at"),
        "poll_count": F.lit(1).cast("bigint"),
    }
    return catalogues.withColumns({**tracking_columns, "withdrawn": F.lit(False)}).drop(
        "polled_at"
    )


def merge_master(
    existing: DataFrame, updates: DataFrame, latest_poll: Column
) -> DataFrame:
    """Return topics inserted or updated by `updates`, and existing topics newly withdrawn as of `latest_poll`."""
    value_columns = updates.drop(
        "ccm2_id", "first_seen", "last_seen", "poll_count", "withdrawn"
    ).columns
    return (
        union_all([existing, updates])
        .groupBy("ccm2_id")
        .agg(
            F.max_by(F.struct(*value_columns), "last_seen").alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("poll_count").alias("poll_count"),
            F.bool_and("withdrawn").alias("long_gone"),
        )
        .filter(~F.col("long_gone"))
        .select("ccm2_id", "newest.*", "first_seen", "last_seen", "poll_count")
        .withColumn("withdrawn", F.col("last_seen") < latest_poll)
    )


def build_topic_validity_intervals(topics: DataFrame) -> DataFrame:
    """Build one interval per topic and poll, valid until the next poll. `version` is null until merged."""
    return (
        build_catalogues_by_poll(topics.filter(F.col("ccm2_id").isNotNull()))
        .join(poll_sequence(topics), "polled_at")
        .select(
            "ccm2_id",
            F.lit(None).cast("int").alias("version"),
            F.col("polled_at").alias("valid_from"),
            F.col("next_at").alias("valid_to"),
            *_VERSIONED_COLUMNS,
        )
    )


def merge_history(
    existing: DataFrame, new_intervals: DataFrame, first_new_poll: Column
) -> DataFrame:
    """Return the SCD Type 2 versions that new polls open, extend or close, omitting those closed earlier.

    An interval extends the previous version if it starts where that version ends and has the same values.
    """
    topic_window = Window.partitionBy("ccm2_id").orderBy("valid_from")
    values = F.struct(*_VERSIONED_COLUMNS)
    valid_to = F.col("valid_to")
    extends_previous = (F.lag(valid_to).over(topic_window) == F.col("valid_from")) & (
        F.lag(values).over(topic_window) == values
    )
    return (
        union_all(
            [
                existing.withColumn("valid_to", F.coalesce(valid_to, first_new_poll)),
                new_intervals,
            ]
        )
        .withColumn("starts", F.when(extends_previous, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(topic_window).cast("int"))
        .groupBy("ccm2_id", "version", *_VERSIONED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(valid_to, "valid_from").alias("valid_to"),
        )
        .filter(valid_to.isNull() | (valid_to >= first_new_poll))
        .select(*new_intervals.columns)
    )


def history_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the version of each topic that was valid at `timestamp`."""
    return history.filter(
        (F.col("valid_from") <= timestamp)
        & F.coalesce(timestamp < F.col("valid_to"), F.lit(True))
    )
