"""Queries for export versions, archive ingestion and the curated store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.jobs import ingest, refresh
from grantloom.jobs.refresh import open_store, refresh_store
from grantloom.jobs.register import update_register
from grantloom.operators import funding, versions
from grantloom.scratch import new_scratch_path
from grantloom.sources import exports, release_feeds
from grantloom.sources.tables import Tables


def feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export version found by each release feed check."""
    checks = release_feeds.feed_versions(Tables(spark, data_dir)["release_feeds"])
    return checks.select(
        "check_id", "source_id", "programme", "item_count", "published_at"
    )


def source_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's last loaded version, both as a timestamp and as the date written in the version string."""
    latest_loads = versions.source_versions(Tables(spark, data_dir)["stored_versions"])
    return latest_loads.select("source_id", "load_seq", "stored_version", "stored_day")


def stale_sources(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Return each source's published and stored versions, and whether it needs fetching."""
    tables = Tables(spark, data_dir)
    remote_versions = release_feeds.feed_versions(
        versions.get_latest_checks(tables["release_feeds"])
    )
    return versions.stale_sources(remote_versions, tables["stored_versions"], force)


def expand_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack all export archives, and list their member files."""
    folder = ingest.unpack_archives(
        Tables(spark, data_dir)["export_archives"],
        output or new_scratch_path(spark, "members"),
    )
    return folder.read("members").select(
        "check_id", "member_name", "entry_path", "entry_index", "size_bytes", "sha256"
    )


def ingest_participation_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the organisation workbooks from all archives into one typed table."""
    archives = Tables(spark, data_dir)["export_archives"]
    output = output or new_scratch_path(spark, "participation-exports")
    return ingest.ingest_exports(archives, exports.ORGANISATION_SHEET, output).read(
        "rows"
    )


def ingest_project_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the project workbooks from all archives into one typed table."""
    archives = Tables(spark, data_dir)["export_archives"]
    output = output or new_scratch_path(spark, "project-exports")
    return ingest.ingest_exports(archives, exports.PROJECT_SHEET, output).read("rows")


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both workbooks in each archive exist, are readable and match the expected schema."""
    archives = Tables(spark, data_dir)["export_archives"].select(
        "check_id", "programme", "content"
    )
    return exports.detect_schema_drift(exports.decode_exports(archives)).select(
        "check_id",
        "workbook",
        "programme",
        "status",
        "data_rows",
        "missing_headers",
        "extra_headers",
    )


def curated_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store of typed participations and projects if it does not exist, and return its participations."""
    tables = Tables(spark, data_dir)
    store = open_store(tables, output or new_scratch_path(spark, "curated"))
    return (
        store.participations()
        .withColumnRenamed("position", "row_id")
        .select(*tables["participations"].columns)
    )


def scheme_funding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate projects and funding by programme and funding scheme, without shuffling the store's two tables."""
    store = open_store(
        Tables(spark, data_dir), output or new_scratch_path(spark, "curated")
    )
    # Until a refresh loads per-sheet row numbers, `position` alone defines the order of the concatenated exports.
    row_id = (
        F.struct("source_id", "position") if store.load_count else F.col("position")
    )
    return funding.scheme_funding(
        store.participations(), store.projects().withColumn("row_id", row_id)
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every newer export into the store, and return all participations."""
    tables = Tables(spark, data_dir)
    store = open_store(tables, output or new_scratch_path(spark, "refresh"))
    refresh_store(store, tables["export_archives"], tables["release_feeds"])
    return store.participations()


def forced_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload every source from its latest usable download, regardless of version, and return all projects."""
    tables = Tables(spark, data_dir)
    store = open_store(tables, output or new_scratch_path(spark, "refresh"))
    refresh_store(
        store,
        tables["export_archives"],
        tables["release_feeds"],
        versions.last_downloads,
    )
    return store.projects()


def export_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the project organisations that a refresh would add or remove, or whose funding it would change."""
    tables = Tables(spark, data_dir)
    downloads = tables["export_archives"], tables["release_feeds"]
    return refresh.preview_refresh(
        tables.curated(), tables["stored_versions"], *downloads
    )


def refresh_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a refresh would load each archive, with the reason if not."""
    tables = Tables(spark, data_dir)
    return refresh.refresh_outcomes(
        tables["stored_versions"], tables["export_archives"], tables["release_feeds"]
    )


def organisation_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each programme's organisations into the organisation register, and return the register."""
    return update_register(
        Tables(spark, data_dir)["participations"],
        output or new_scratch_path(spark, "register"),
    )
