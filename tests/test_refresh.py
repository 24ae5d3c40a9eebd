"""Tests for incremental and forced refreshes of the curated store."""

from collections import defaultdict

import pytest
from grantloom.jobs.register import update_register
from grantloom.operators.versions import last_downloads, source_versions
from grantloom.plans import exports as plans
from grantloom.plans.sql import build_statement
from grantloom.sinks import folder
from grantloom.sources.tables import Tables
from tests import brute_force
from tests.building import (
    make_timestamp,
    make_export_archive,
    make_rss_feed,
    write_tables,
)
from tests.comparing import assert_same, rows


@pytest.fixture
def tables(spark, tmp_path):
    """Build synthetic exports: newer but empty for source 1, outdated for source 2 and corrupt for source 3."""
    sources = {
        1: (20, make_export_archive()),
        2: (5, make_export_archive(22)),
        3: (20, make_export_archive(33)[:-9]),
    }
    stored_rows = [
        {"source_id": source_id, "project_id": source_id} for source_id in sources
    ]
    data_dir = write_tables(
        tmp_path / "data",
        participations=stored_rows,
        projects=stored_rows,
        stored_versions=[
            {"source_id": source_id, "version_text": "2025-05-10 10:00:00 +0000"}
            for source_id in sources
        ],
        release_feeds=[
            {
                "source_id": source_id,
                "checked_at": make_timestamp(1),
                "rss": make_rss_feed(f"Mon, {day} May 2025 10:00:00 +0000"),
            }
            for source_id, (day, _) in sources.items()
        ],
        export_archives=[
            {"source_id": source_id, "content": content}
            for source_id, (_, content) in sources.items()
        ],
    )
    return Tables(spark, data_dir)


@pytest.fixture
def failing_project_writes(monkeypatch):
    """Return a callable that injects a mid-commit failure: participations are written, but projects are not."""
    write_files = folder.write_files

    def failing_write(df, path, *args):
        if path.endswith("/projects"):
            raise OSError("stopped")
        write_files(df, path, *args)

    return lambda: monkeypatch.setattr(folder, "write_files", failing_write)


def test_force_marks_every_source_stale(tables):
    unforced_df = plans.stale_sources(tables.spark, tables.folder)
    assert rows(unforced_df, "source_id", "stale") == [(1, True), (2, False), (3, True)]
    assert (
        rows(plans.stale_sources(tables.spark, tables.folder, force=True), "stale")
        == [(True,)] * 3
    )


def test_incremental_refresh(spark, data_dir):
    assert_same(
        plans.incremental_refresh(spark, data_dir),
        brute_force.simulate_refresh(data_dir)["participations"],
    )


def test_forced_refresh(spark, data_dir):
    assert_same(
        plans.forced_refresh(spark, data_dir),
        brute_force.simulate_refresh(data_dir, force=True)["projects"],
    )


def test_refresh_outcomes(spark, data_dir):
    loaded_check_ids = brute_force.simulate_refresh(data_dir)["loaded"]
    stored_versions = brute_force.stored_versions(data_dir)
    rss_by_check_id = {
        check["check_id"]: check["rss"]
        for check in brute_force.load(data_dir, "release_feeds")
    }

    def expected_outcome(archive: dict) -> str:
        version = brute_force.parse_published_at(
            rss_by_check_id.get(archive["check_id"])
        )
        stored_version = stored_versions.get(archive["source_id"])
        if not version or not brute_force.is_readable(archive["content"]):
            return "unusable"
        if stored_version and stored_version >= version:
            return "outdated"
        return (
            "loaded"
            if loaded_check_ids[archive["source_id"]] == archive["check_id"]
            else "superseded"
        )

    expected = [
        (archive["check_id"], expected_outcome(archive))
        for archive in brute_force.load(data_dir, "export_archives")
    ]
    assert rows(
        plans.refresh_outcomes(spark, data_dir), "check_id", "outcome"
    ) == sorted(expected)


def test_export_release_diff(spark, data_dir):
    state = brute_force.simulate_refresh(data_dir)
    key_columns = ("source_id", "project_id", "organisation_id")
    amounts_by_key = defaultdict(lambda: ([], []))
    for snapshot_index, snapshot in enumerate(
        [brute_force.load(data_dir, "participations"), state["participations"]]
    ):
        for row in snapshot:
            if row["source_id"] in state["loaded"]:
                amount = brute_force.parse_amount(str(row["ec_contribution"])) or 0
                amounts_by_key[tuple(row[column] for column in key_columns)][
                    snapshot_index
                ].append(amount)
    expected = [
        dict(zip(key_columns, key))
        | {"change_type": "changed" if old and new else "added" if new else "removed"}
        | {"old_rows": len(old), "old_funding": sum(old) if old else None}
        | {"new_rows": len(new), "new_funding": sum(new) if new else None}
        for key, (old, new) in amounts_by_key.items()
        if (len(old), sum(old)) != (len(new), sum(new))
    ]
    assert_same(plans.export_release_diff(spark, data_dir), expected)


def test_register_upsert_is_idempotent_and_order_independent(
    spark, data_dir, db, tmp_path
):
    participations_df = Tables(spark, data_dir)["participations"]
    update_register(participations_df.filter("programme = 'HORIZON'"), str(tmp_path))
    update_register(participations_df, str(tmp_path))
    assert_same(
        update_register(participations_df, str(tmp_path)),
        db.sql(build_statement("organisation_register_upsert")),
    )
