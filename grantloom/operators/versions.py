"""Detect stale exports, select the archives to replace them, and diff releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.dates import version_to_date, version_to_timestamp
from grantloom.functions.measures import sum_amounts, total_funding
from grantloom.operators.relational import join_skewed, first_per_key, union_all


def source_versions(load_log: DataFrame) -> DataFrame:
    """Return the latest load log entry per source, with `stored_version` and `stored_day` parsed from it.

    The latest load takes precedence even if an earlier one had a newer version.
    """
    version_text = F.col("version_text")
    latest_loads = first_per_key(load_log, ["source_id"], [F.desc("load_seq")])
    return latest_loads.withColumns(
        {
            "stored_version": version_to_timestamp(version_text),
            "stored_day": version_to_date(version_text),
        }
    )


def with_stored_version(df: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add the `stored_version` of each row's source; null if it was never loaded."""
    return join_skewed(
        df,
        source_versions(load_log).select("source_id", "stored_version"),
        "source_id",
        "left",
    )


def is_newer(version: Column) -> Column:
    """Check that `version` is non-null and that the row's `stored_version` is older or null."""
    return version.isNotNull() & (
        F.col("stored_version").isNull() | (version > F.col("stored_version"))
    )


def get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return the most recent check for each source."""
    return first_per_key(
        checks, ["source_id"], [F.desc("checked_at"), F.desc("check_id")]
    )


def stale_sources(
    remote_versions: DataFrame, load_log: DataFrame, force: bool = False
) -> DataFrame:
    """Flag the sources that need fetching, given one row per source with its `published_at`."""
    is_stale = (
        F.lit(force)
        | F.col("stored_version").isNull()
        | is_newer(F.col("remote_version"))
    )
    return (
        remote_versions.select(
            "source_id", F.col("published_at").alias("remote_version")
        )
        .join(
            source_versions(load_log).select("source_id", "stored_version"),
            "source_id",
            "full",
        )
        .withColumn("stale", is_stale)
    )


def select_newer_archives(usable: DataFrame, load_log: DataFrame) -> DataFrame:
    """Select each source's newest archive if it is newer than the stored version, breaking ties by earliest download."""
    return (
        with_stored_version(_newest(usable), load_log)
        .filter(is_newer(F.col("published_at")))
        .select(*usable.columns)
    )


def select_superseding_archives(usable: DataFrame, load_log: DataFrame) -> DataFrame:
    """Select archives like `select_newer_archives`, but allow for out-of-order arrival.

    The earliest download of a version also replaces a later download of the same version that arrived first.
    """
    stored = source_versions(load_log).select(
        "source_id", "stored_version", F.col("check_id").alias("stored_check")
    )
    wins_tiebreak = (F.col("published_at") == F.col("stored_version")) & (
        F.col("check_id") < F.col("stored_check")
    )
    return (
        _newest(usable)
        .join(stored, "source_id", "left")
        .filter(is_newer(F.col("published_at")) | wins_tiebreak)
        .select(*usable.columns)
    )


def last_downloads(usable: DataFrame, _log: DataFrame) -> DataFrame:
    """Select each source's most recently downloaded archive, regardless of its version or the stored version."""
    return get_latest_checks(usable)


def release_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two releases, returning project organisations that were added, removed, or changed in row count or funding."""
    is_old = F.col("is_old")
    keys = ["source_id", "project_id", "organisation_id"]

    def sum_funding(in_release: Column) -> Column:
        return F.when(
            F.bool_or(in_release),
            sum_amounts(F.when(in_release, F.col("ec_contribution"))),
        )

    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(
            (F.col("old_rows") != F.col("new_rows"))
            | (F.col("old_funding") != F.col("new_funding")),
            "changed",
        )
    )
    return (
        union_all(
            [
                before.withColumn("is_old", F.lit(True)),
                after.withColumn("is_old", F.lit(False)),
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count_if(is_old).alias("old_rows"),
            F.count_if(~is_old).alias("new_rows"),
            sum_funding(is_old).alias("old_funding"),
            sum_funding(~is_old).alias("new_funding"),
        )
        .select(
            *keys,
            change_type.alias("change_type"),
            "old_rows",
            "new_rows",
            "old_funding",
            "new_funding"
        )
        .filter(F.col("change_type").isNotNull())
    )


def source_summary(
    participations: DataFrame,
    projects: DataFrame,
    load_log: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """Summarise each source's archive, version, row counts and funding, including sources with only `rejected` archives."""
    combined = union_all(
        [
            source_versions(load_log).select("source_id", "check_id", "stored_version"),
            participations.select(
                "source_id", F.lit(True).alias("is_participation"), "ec_contribution"
            ),
            projects.select("source_id", F.lit(True).alias("is_project")),
            rejected.select("source_id"),
        ]
    )
    return combined.groupBy("source_id").agg(
        F.max("check_id").alias("check_id"),
        F.max("stored_version").alias("version"),
        F.count("is_participation").alias("participation_rows"),
        F.count("is_project").alias("project_rows"),
        total_funding().alias("funding"),
    )


def _newest(usable: DataFrame) -> DataFrame:
    return first_per_key(usable, ["source_id"], [F.desc("published_at"), "check_id"])
