"""Tests for late-arriving, replayed and updated rows in tables persisted across runs."""

from datetime import date
from pathlib import Path

import pytest
from grantloom.jobs.register import update_register
from grantloom.operators.versions import last_downloads
from grantloom.sources.tables import Tables
from tests.building import make_timestamp, make_topic, write_tables
from tests.comparing import rows

POLLS = [
    make_topic(1, make_timestamp(1)),
    make_topic(2, make_timestamp(1)),
    make_topic(1, make_timestamp(2), title="renamed"),
    make_topic(1, make_timestamp(3), title="renamed"),
]
LATE_POLLS = [
    make_topic(3, make_timestamp(1)),
    make_topic(3, make_timestamp(3)),
    make_topic(4, make_timestamp(2)),
]


def list_commit_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("_commits/*.json"))


def test_reloading_programme_replaces_its_register_data(table, tmp_path):
    def upsert(*participations: tuple) -> list[tuple]:
        records = [
            dict(zip(("row_id", "programme", "organisation_id", "org_name"), row))
            for row in participations
        ]
        register_df = update_register(table("participations", records), str(tmp_path))
        return rows(
            register_df,
            "organisation_id",
            "org_name",
            "first_name",
            "last_programme",
            "row_count",
        )

    upsert(
        (1, "FP7", 1, "Old"),
        (5, "HORIZON", 1, "Interim"),
        (6, "HORIZON", 3, "Withdrawn"),
    )
    export_rows = (
        (5, "HORIZON", 1, "Renamed"),
        (6, "HORIZON", 1, None),
        (7, "HORIZON", 2, ""),
    )
    merged_rows = upsert(*export_rows)
    commits_before = list_commit_files(tmp_path)
    assert (
        merged_rows
        == upsert(*export_rows)
        == [(1, "Renamed", "Old", "HORIZON", 3), (2, "", "", "HORIZON", 1)]
    )
    assert list_commit_files(tmp_path) == commits_before
